"""Live quality metrics of the deployed classifier, from the result topic.

One streaming query reads the result topic and, per micro-batch:

* keeps each valid message once with its own accuracy and micro F1;
* sets malformed messages aside with a reason instead of stopping;
* adds the batch's counts to the running confusion matrix and class counts
  (at most ``K x K`` rows of state).

Each producer's running total of delivered records is derived from the kept
messages when it is read.

Everything is written under one root folder through the replay-safe sinks
of :mod:`strata.streaming.topics`, and the stream's checkpoint lets a
restart resume without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.messages import parse_results
from strata.operators.dictionary import decode
from strata.operators.metrics import full_grid, message_accuracy, message_confusion
from strata.operators.ordered import running_total
from strata.plans.results import DEPLOYED_LABELS
from strata.sources.tables import table_path
from strata.streaming.topics import MESSAGE_KEY, KeyedTable, RunningSnapshot, read_topic_files, run_available
from strata.workspace import new_location


class ResultMetrics:
    """The state and outputs of the result-metrics stream, kept under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.messages = KeyedTable(f"{self.root}/message_metrics")
        self.malformed = KeyedTable(f"{self.root}/malformed")
        self.confusion = RunningSnapshot(f"{self.root}/confusion", ["true_code", "pred_code"], ["n"])
        self.class_counts = RunningSnapshot(f"{self.root}/class_counts", ["code"], ["n"])
        self.checkpoint = f"{self.root}/_checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_results(batch.select(*MESSAGE_KEY, "msg_key", "value")).drop("value").persist()
        try:
            valid = self.messages.new_rows(parsed.where(F.col("reason").isNull()).drop("reason"), batch_id)
            valid = valid.select(
                *MESSAGE_KEY, "msg_key", "y_test", "y_pred",
                F.size("y_test").alias("n"), message_accuracy().alias("accuracy"),
            ).withColumn("f1_micro", F.col("accuracy")).persist()
            self.messages.write(valid, batch_id)
            self.malformed.append(parsed.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "msg_key", "reason"), batch_id)

            conf = message_confusion(valid, [])
            self.confusion.update(conf, batch_id)
            self.class_counts.update(conf.groupBy(F.col("true_code").alias("code")).agg(F.sum("n").alias("n")), batch_id)
            valid.unpersist()
        finally:
            parsed.unpersist()

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.process, self.checkpoint)

    # ------------------------------------------------------------ outputs

    def message_metrics(self, spark: SparkSession) -> DataFrame:
        return self.messages.read(spark).select(
            *MESSAGE_KEY, "msg_key", F.col("n").cast("int").alias("n"), "accuracy", "f1_micro"
        )

    def class_count_table(self, spark: SparkSession, labels: dict = DEPLOYED_LABELS) -> DataFrame:
        snap = self.class_counts.read(spark)
        return snap.select(
            F.col("code").cast("int").alias("code"), decode("code", labels).alias("label"), F.col("n").cast("long").alias("n")
        ).orderBy("code")

    def confusion_table(self, spark: SparkSession, labels: dict = DEPLOYED_LABELS) -> DataFrame:
        return full_grid(self.confusion.read(spark), [], tuple(labels.values()))

    def running_totals(self, spark: SparkSession) -> DataFrame:
        """Records delivered per producer up to each message, in offset order.

        Totals are taken over the stored messages, since files of a topic may
        arrive in any order and a late one changes the totals after it.
        """
        messages = self.messages.read(spark).select(*MESSAGE_KEY, "msg_key", "n")
        totals = running_total(messages, ["msg_key"], ["msg_offset", "topic_partition"], "n", "rows_so_far")
        return totals.withColumns({"n": F.col("n").cast("int"), "rows_so_far": F.col("rows_so_far").cast("long")})


def run_result_metrics(spark: SparkSession, data_dir: str) -> ResultMetrics:
    job = ResultMetrics(new_location(spark, "result-metrics"))
    job.run(read_topic_files(spark, table_path(data_dir, "result_messages")))
    return job


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-message accuracy and micro F1 of the live classifier."""
    return run_result_metrics(spark, data_dir).message_metrics(spark)


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of true classes, sorted by code."""
    return run_result_metrics(spark, data_dir).class_count_table(spark)


def stream_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running confusion matrix over every class pair, zero cells included."""
    return run_result_metrics(spark, data_dir).confusion_table(spark)


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered per producer after each of its messages."""
    return run_result_metrics(spark, data_dir).running_totals(spark)
