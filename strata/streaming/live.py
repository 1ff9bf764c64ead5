"""The signal application as one flow: train, publish, preprocess, classify, measure.

A classifier is trained on one set of recordings.  Producers publish theirs to
one raw topic, each under its own key.  The signal service reads that topic,
sets messages aside that it cannot use, and publishes scored messages; the
metrics read what it publishes.  Both streams keep a checkpoint under the
application's folder, so :meth:`LiveSignals.run` goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.signal_model import ShapeletModel
from strata.plans.raw import append_to_topic
from strata.plans.signal_model import train
from strata.sources.tables import read_table
from strata.streaming.results import ResultMetrics
from strata.streaming.signals import SignalService
from strata.streaming.topics import MESSAGE_KEY, read_topic_files


class LiveSignals:
    """The topics, tables and checkpoints of one application, kept under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.raw_topic = f"{self.root}/raw_topic"
        self.metrics = ResultMetrics(f"{self.root}/metrics")

    def train(self, recordings: DataFrame) -> None:
        """Fit the classifier and its label dictionary, and save both."""
        train(recordings, f"{self.root}/training")

    def publish(self, messages: DataFrame, producer_id: int) -> None:
        """Append a producer's messages to its partition of the raw topic."""
        append_to_topic(messages, self.raw_topic, producer_id)

    def service(self, spark: SparkSession) -> SignalService:
        """The signal service with the saved model."""
        model = ShapeletModel.load(spark, f"{self.root}/training/model")
        return SignalService(f"{self.root}/service", model.dictionary, model)

    def run(self, spark: SparkSession) -> None:
        """Classify and measure everything that has been published since the last run."""
        service = self.service(spark)
        service.run(read_topic_files(spark, self.raw_topic))
        self.metrics.run(read_topic_files(spark, service.result_topic))

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Every published message with the reason it was rejected, or its codes and accuracy."""
        published = read_table(spark, self.raw_topic).select(*MESSAGE_KEY, "msg_key", "seq", "n_records")
        rejected = self.service(spark).rejects.read(spark).select(*MESSAGE_KEY, F.col("reason").alias("reject_reason"))
        measured = self.metrics.messages.read(spark).select(*MESSAGE_KEY, "y_test", "y_pred", "accuracy")
        joined = published.join(rejected, MESSAGE_KEY, "left").join(measured, MESSAGE_KEY, "left")
        return joined.select("msg_key", "seq", "n_records", "reject_reason", "y_test", "y_pred", "accuracy")
