-- Wide recordings as one ordered sample array per row.
SELECT recording_id, label, list_value(*COLUMNS('^s[0-9]{4}$')) AS samples FROM ppg_recordings
