"""Recordings become batch messages in the order of their ids."""

import json

from pyspark.sql import functions as F

from strata.plans.raw import publish


def test_records_are_batched_by_id_with_repeats_side_by_side(spark):
    ids = [7, 3, None, 3, 12, 3, -1, 7, None, 5]
    rows = spark.createDataFrame([(i, f"r{i}") for i in ids], "recording_id long, label string")
    messages = publish(rows, 4, batch_size=4, record=F.to_json(F.struct("label"))).orderBy("seq").collect()
    assert [(m.msg_key, m.seq, m.n_records) for m in messages] == [("producer_4", 0, 4), ("producer_4", 1, 4), ("producer_4", 2, 2)]
    labels = [record["label"] for m in messages for record in json.loads(m.value)]
    assert labels == [f"r{i}" for i in sorted(ids, key=lambda i: (i is not None, i or 0))]
    assert publish(rows.limit(0), 4, record=F.to_json(F.struct("label"))).count() == 0
