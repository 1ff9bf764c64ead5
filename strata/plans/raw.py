"""The raw record topic: decoding, volumes and publishing recordings to it.

A raw message is a JSON array of up to eight records, each mapping the
sample keys ``"0"`` ... ``"1999"`` to numbers and ``"Label"`` to the label
text.  Payloads are parsed natively (VARIANT), once per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.messages import parse_raw
from strata.operators.ordered import position_in_group, running_total
from strata.sources.schemas import SAMPLE_COLUMNS
from strata.sources.tables import read_input, read_table, table_or_none
from strata.workspace import new_location

MESSAGE_KEY = ["topic_partition", "msg_offset"]
DEFAULT_BATCH_SIZE = 8


def parsed_raw(messages: DataFrame, known_labels: list[str] | None = None) -> DataFrame:
    """Distinct messages with their parsed ``records`` and, given the known labels, a ``reason``."""
    distinct = messages.dropDuplicates(MESSAGE_KEY).select(*MESSAGE_KEY, "msg_key", "msg_ts", "value")
    labels = None
    if known_labels is not None:
        labels = F.array(*[F.lit(x) for x in known_labels]) if known_labels else F.array().cast("array<string>")
    return parse_raw(distinct, "value", labels).drop("value")


def decoded_records(messages: DataFrame) -> DataFrame:
    """One row per record object of each distinct message that is a JSON array."""
    parsed = parsed_raw(messages)
    return (
        parsed.select(*MESSAGE_KEY, "msg_key", F.explode("records").alias("r"))
        .where(F.col("r.is_object"))
        .select(
            *MESSAGE_KEY, "msg_key",
            F.col("r.position").cast("int").alias("position"),
            F.col("r.label").alias("label"),
            F.col("r.has_index").alias("has_index"),
            F.col("r.samples").alias("samples"),
        )
    )


def volume_by_producer(messages: DataFrame, known_labels: list[str]) -> DataFrame:
    """Rows, distinct messages, redeliveries, accepted messages and records, time span, per key."""
    rows = messages.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts")
    )
    parsed = parsed_raw(messages, known_labels)
    per_key = parsed.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_accepted"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.size("records"))), F.lit(0)).cast("long").alias("n_records"),
    )
    return rows.join(per_key, "msg_key", "left").select(
        "msg_key",
        "n_rows",
        F.coalesce("n_messages", F.lit(0)).alias("n_messages"),
        (F.col("n_rows") - F.coalesce("n_messages", F.lit(0))).alias("n_redelivered"),
        F.coalesce("n_accepted", F.lit(0)).alias("n_accepted"),
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        "first_ts",
        "last_ts",
    )


def record_json() -> F.Column:
    """A recording as a JSON record: ``"0"`` ... ``"1999"`` hold the samples, ``"Label"`` the label.

    Built as one SQL expression; nulls are written as JSON null, not dropped.
    """
    fields = ", ".join(f"'{i}', `{c}`" for i, c in enumerate(SAMPLE_COLUMNS))
    return F.to_json(F.expr(f"named_struct({fields}, 'Label', label)"), {"ignoreNullFields": "false"})


def text_record_json() -> F.Column:
    """A recording read as text: samples that are numbers are written as numbers, others as they are."""
    samples = ", ".join(f"`{c}`" for c in SAMPLE_COLUMNS)
    value = "coalesce(to_json(array(try_cast(s AS double))), '[null]')"
    value = f"CASE WHEN s IS NOT NULL AND try_cast(s AS double) IS NULL THEN to_json(array(s)) ELSE {value} END"
    fields = f"transform(array({samples}), (s, i) -> concat('\"', i, '\":', substring({value}, 2, length({value}) - 2)))"
    label = "substring(to_json(named_struct('Label', label), map('ignoreNullFields', 'false')), 2)"
    return F.expr(f"concat('{{', array_join({fields}, ','), ',', {label})")


def publish(recordings: DataFrame, producer_id: int, batch_size: int = DEFAULT_BATCH_SIZE, record: F.Column | None = None) -> DataFrame:
    """Turn recordings into keyed messages of up to ``batch_size`` records.

    Rows are numbered in ``recording_id`` order (repeats next to each other),
    and row ``p`` goes to message ``seq = p div batch_size``.  Only the ids and
    their counts are put in order; the long records then look up where their
    id begins.  ``record`` writes a row as JSON (:func:`record_json` unless
    given).  Returns ``msg_key, seq, n_records, value``.
    """
    key = f"producer_{producer_id}"
    json = record_json() if record is None else record
    # A missing id comes first, as the least number there is; so it can be joined like any other.
    own_id = F.coalesce(F.col("recording_id").cast("long"), F.lit(-(2**63))).alias("_id")
    ids = recordings.select(own_id).groupBy("_id").agg(F.count(F.lit(1)).alias("_rows"))
    upto = running_total(ids.withColumn("msg_key", F.lit(key)), ["msg_key"], ["_id"], "_rows", "_upto")
    rows = recordings.select(own_id, json.alias("_json"))
    within = position_in_group(rows, ["_id"], ["_json"], "_nth", key_counts=ids)
    numbered = within.join(upto, "_id").withColumn("_pos", F.col("_upto") - F.col("_rows") + F.col("_nth"))
    numbered = numbered.withColumn("seq", F.floor((F.col("_pos") - 1) / batch_size).cast("long"))
    grouped = numbered.groupBy("msg_key", "seq").agg(F.sort_array(F.collect_list(F.struct("_pos", "_json"))).alias("_r"))
    return grouped.select(
        "msg_key",
        "seq",
        F.size("_r").alias("n_records"),
        F.concat(F.lit("["), F.array_join(F.transform("_r", lambda r: r["_json"]), ","), F.lit("]")).alias("value"),
    )


PUBLISHED_COLUMNS = ["msg_key", "seq", "n_records", "value"]


def append_to_topic(messages: DataFrame, topic_path: str, partition: int = 0) -> None:
    """Append messages to a topic folder, where streams read them.

    Several producers may append to one topic, each to a partition of its own.
    Offsets go on from the last one in the partition, in order of ``seq``.
    """
    spark = messages.sparkSession
    earlier = table_or_none(spark, topic_path)
    last = None if earlier is None else earlier.where(F.col("topic_partition") == partition).agg(F.max("msg_offset")).first()[0]
    messages.select(
        F.lit(partition).alias("topic_partition"),
        (F.col("seq") + (0 if last is None else last + 1)).alias("msg_offset"),
        F.current_timestamp().alias("msg_ts"),
        *PUBLISHED_COLUMNS,
    ).write.mode("append").parquet(topic_path)


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_messages")


def known_labels(spark: SparkSession, data_dir: str) -> list[str]:
    from strata.plans.signal_model import label_dictionary

    return sorted(label_dictionary(spark, data_dir))


def decode_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic's JSON batches as one row per record with its ordered samples."""
    return decoded_records(raw_messages(spark, data_dir))


def raw_stream_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer: messages, records, usable records and repeated deliveries."""
    return volume_by_producer(raw_messages(spark, data_dir), known_labels(spark, data_dir))


def publish_recordings(spark: SparkSession, data_dir: str, producer_id: int = 0) -> DataFrame:
    """Publish the recordings as producer ``producer_id`` into a new topic folder; returns the topic."""
    topic = new_location(spark, "raw-topic")
    append_to_topic(publish(read_input(spark, data_dir, "ppg_recordings"), producer_id), topic)
    return read_table(spark, topic).select(*PUBLISHED_COLUMNS)
