"""Topic streams and exactly-once tables fed from them.

A topic is read either from Kafka or from a folder of Parquet dumps with the
columns ``topic_partition, msg_offset, msg_key, msg_ts, value``; a message is
identified by ``(topic_partition, msg_offset)`` and may be delivered more
than once.

:class:`KeyedTable` is the sink used by every streaming job here.  Each
micro-batch is written through ``foreachBatch`` into its own folder
``batch_id=<n>`` (overwritten if the batch is replayed after a failure), and
rows whose key was already written by an *earlier* batch are dropped with an
anti-join.  Replaying a batch therefore gives the same folder, and together
with the stream's checkpoint the table holds every message exactly once,
across stops and restarts, without keeping an ever-growing de-duplication
state in the state store.  The anti-join reads only the earlier rows whose
offsets fall in the batch's range for each partition, which Parquet min/max
statistics prune to the recent files.

:class:`RunningSnapshot` keeps a small aggregate (class counts, a confusion
matrix, per-key totals) as one snapshot per batch: snapshot ``n`` is
snapshot ``n-1`` plus batch ``n``'s increment, so it too is replay-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import TOPIC_MESSAGES
from strata.sources.tables import table_or_none

BATCH = "batch_id"
MESSAGE_KEY = ["topic_partition", "msg_offset"]
# A batch takes this many files at most, so a backlog is worked off in bounded steps.
FILES_PER_TRIGGER = 64


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream a topic dumped as Parquet, in one file or a folder of files and sub-folders."""
    path = path.rstrip("/")
    # A stream takes a single file only from a pattern, so the last letter is written as one.
    pattern = f"{path[:-1]}[{path[-1]}]"
    options = {"maxFilesPerTrigger": max_files_per_trigger, "recursiveFileLookup": True}
    return spark.readStream.schema(TOPIC_MESSAGES).options(**options).parquet(pattern)


def read_kafka_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream a Kafka topic from the earliest offset in the same column layout."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("msg_ts"),
        F.col("value").cast("string").alias("value"),
    )


class KeyedTable:
    """An append-only Parquet table holding each key once, fed batch by batch."""

    def __init__(self, path: str, keys: list[str] = MESSAGE_KEY, range_key: tuple[str, str] | None = ("topic_partition", "msg_offset")):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.range_key = range_key

    def _earlier(self, spark: SparkSession, batch_id: int, rows: DataFrame):
        existing = table_or_none(spark, self.path)
        if existing is None:
            return None
        existing = existing.where(F.col(BATCH) < batch_id)
        if self.range_key is not None:
            part, off = self.range_key
            bounds = rows.groupBy(F.col(part).alias("_of")).agg(F.min(off).alias("_low"), F.max(off).alias("_high"))
            # Offsets outside the batch's overall range are skipped by file statistics, the rest by partition.
            low, high = rows.agg(F.min(off), F.max(off)).first()
            within = F.col(part).eqNullSafe(F.col("_of")) & F.col(off).between(F.col("_low"), F.col("_high"))
            if low is not None:
                existing = existing.where(F.col(off).between(low, high))
            existing = existing.join(bounds, within, "left_semi")
        return existing.select(*self.keys)

    def new_rows(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Rows of this batch whose key no earlier batch wrote (one copy per key)."""
        rows = rows.dropDuplicates(self.keys)
        earlier = self._earlier(rows.sparkSession, batch_id, rows)
        return rows if earlier is None else rows.join(earlier, self.keys, "left_anti")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write this batch's new rows; returns them (read back from the written folder)."""
        self.write(self.new_rows(rows, batch_id), batch_id)
        return rows.sparkSession.read.parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        existing = table_or_none(spark, self.path)
        if existing is None:
            raise RuntimeError(f"nothing written yet at {self.path}")
        return existing.drop(BATCH)


class RunningSnapshot:
    """A small cumulative aggregate kept as one snapshot folder per batch."""

    def __init__(self, path: str, keys: list[str], measures: list[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.measures = list(measures)

    def _latest_before(self, spark: SparkSession, batch_id: int):
        existing = table_or_none(spark, self.path)
        if existing is None:
            return None
        earlier = existing.where(F.col(BATCH) < batch_id)
        last = earlier.agg(F.max(BATCH)).first()[0]
        if last is None:
            return None
        return earlier.where(F.col(BATCH) == last).drop(BATCH)

    def update(self, increment: DataFrame, batch_id: int) -> None:
        """Snapshot ``batch_id`` = the previous snapshot plus ``increment``, summed by key."""
        spark = increment.sparkSession
        prev = self._latest_before(spark, batch_id)
        merged = increment.select(*self.keys, *self.measures)
        if prev is not None:
            merged = prev.select(*self.keys, *self.measures).unionByName(merged)
        snap = merged.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])
        snap.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The latest snapshot, or None before the first batch."""
        return self._latest_before(spark, 2**62)

    def lookup(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        return self._latest_before(spark, batch_id)


def run_available(stream: DataFrame, process, checkpoint: str) -> None:
    """Process everything available now through ``process(batch_df, batch_id)``, then stop.

    The checkpoint records which input has been processed, so a later call
    resumes where this one stopped.
    """
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
