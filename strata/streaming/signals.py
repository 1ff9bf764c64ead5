"""The live signal service over the raw record topic.

One streaming query reads raw messages from the earliest offset and, per
micro-batch and per message (a message stays one unit, so no cross-batch
regrouping state is needed):

* rejects messages it cannot preprocess into a quarantine table, with the
  reason, instead of stopping;
* smooths every record (the recursive filter shifted left one step) and
  codes its label with the model's dictionary: ``X_test`` and ``y_test``,
  kept as a table and published as one ``{X_test, y_test}`` message per
  accepted message under the producer's key;
* with a model, predicts every record and publishes a ``{y_pred, y_test}``
  message under the producer's key.

All outputs go through the replay-safe, exactly-once sinks of
:mod:`strata.streaming.topics`; the checkpoint makes a restart resume
without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.messages import encode_results, parse_raw
from strata.functions.signals import DEFAULT_ALPHA, nested_smoothing_udf
from strata.operators.dictionary import encode
from strata.operators.signal_model import ShapeletModel
from strata.sources.tables import read_input, table_path
from strata.streaming.topics import BATCH, MESSAGE_KEY, KeyedTable, read_topic_files, run_available
from strata.workspace import new_location


class RawLanding:
    """Archive a topic into a table holding each message exactly once."""

    def __init__(self, root: str):
        self.table = KeyedTable(f"{root.rstrip('/')}/landed")
        self.checkpoint = f"{root.rstrip('/')}/_checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch.select(*MESSAGE_KEY, "msg_key", "msg_ts", "value"), batch_id)

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.process, self.checkpoint)


class SignalService:
    """Preprocess raw messages and, given a model, score them."""

    def __init__(self, root: str, dictionary: dict[str, int], model: ShapeletModel | None = None, alpha: float = DEFAULT_ALPHA):
        self.root = root.rstrip("/")
        self.dictionary = dict(dictionary)
        self.model = model
        self.alpha = alpha
        self.preprocessed = KeyedTable(f"{self.root}/preprocessed")
        self.rejects = KeyedTable(f"{self.root}/rejects")
        self.predictions = KeyedTable(f"{self.root}/predictions")
        self.filtered_topic = f"{self.root}/filtered_topic"
        self.result_topic = f"{self.root}/result_topic"
        self.checkpoint = f"{self.root}/_checkpoint"

    def preprocess(self, parsed: DataFrame) -> DataFrame:
        smooth = nested_smoothing_udf(self.alpha, 1.0 - self.alpha, shifted=True)

        def code(r):
            return encode(r["label"], self.dictionary, unknown="null", null="null", code_type=T.IntegerType())

        return parsed.select(
            *MESSAGE_KEY, "msg_key",
            smooth(F.transform("records", lambda r: r["samples"])).alias("X_test"),
            F.transform("records", code).alias("y_test"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        labels = F.array(*[F.lit(x) for x in sorted(self.dictionary)])
        parsed = parse_raw(batch.select(*MESSAGE_KEY, "msg_key", "value"), "value", labels).drop("value").persist()
        try:
            accepted = self.preprocessed.new_rows(parsed.where(F.col("reason").isNull()), batch_id)
            self.preprocessed.write(self.preprocess(accepted), batch_id)
            pre_written = batch.sparkSession.read.parquet(f"{self.preprocessed.path}/{BATCH}={batch_id}")
            pre_written.select(
                *MESSAGE_KEY, "msg_key", F.current_timestamp().alias("msg_ts"),
                F.to_json(F.struct("X_test", "y_test")).alias("value"),
            ).write.mode("overwrite").parquet(f"{self.filtered_topic}/{BATCH}={batch_id}")
            self.rejects.append(parsed.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "msg_key", "reason"), batch_id)
            if self.model is not None:
                pre = batch.sparkSession.read.parquet(f"{self.preprocessed.path}/{BATCH}={batch_id}")
                scored = self.model.transform_nested(pre, "X_test", "y_pred").select(*MESSAGE_KEY, "msg_key", "y_test", "y_pred")
                self.predictions.write(scored, batch_id)
                written = batch.sparkSession.read.parquet(f"{self.predictions.path}/{BATCH}={batch_id}")
                written.select(
                    *MESSAGE_KEY, "msg_key", F.current_timestamp().alias("msg_ts"), encode_results("y_test", "y_pred").alias("value")
                ).write.mode("overwrite").parquet(f"{self.result_topic}/{BATCH}={batch_id}")
        finally:
            parsed.unpersist()

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.process, self.checkpoint)


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_files(spark, table_path(data_dir, "raw_messages"))


def land_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic archived into a table exactly once, read back."""
    landing = RawLanding(new_location(spark, "raw-landing"))
    landing.run(raw_stream(spark, data_dir))
    return landing.table.read(spark)


def _preprocessing_service(spark: SparkSession, data_dir: str) -> SignalService:
    from strata.plans.signal_model import label_dictionary

    service = SignalService(new_location(spark, "signal-service"), label_dictionary(spark, data_dir))
    service.run(raw_stream(spark, data_dir))
    return service


def stream_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw message smoothed and label-coded as one unit, keeping its producer key."""
    service = _preprocessing_service(spark, data_dir)
    return service.preprocessed.read(spark).select(*MESSAGE_KEY, "msg_key", "X_test", "y_test")


def raw_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages the stream cannot preprocess, quarantined with the reason."""
    service = _preprocessing_service(spark, data_dir)
    return service.rejects.read(spark).select(*MESSAGE_KEY, "msg_key", "reason")


def signal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the signal model, then run the live service with it over the raw topic."""
    from strata.plans.signal_model import train

    root = new_location(spark, "signal-stream")
    train(read_input(spark, data_dir, "ppg_recordings"), f"{root}/training")
    model = ShapeletModel.load(spark, f"{root}/training/model")
    service = SignalService(f"{root}/service", model.dictionary, model)
    service.run(raw_stream(spark, data_dir))
    return service.predictions.read(spark).select(*MESSAGE_KEY, "msg_key", "y_test", "y_pred")
