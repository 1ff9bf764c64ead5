"""Signal batch jobs over the wide pulse recordings.

Recordings are read with a declared schema (no inference over 2,001
columns), packed into one array per recording right after the scan, and
smoothed by an Arrow kernel that is also registered as a SQL function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.signals import DEFAULT_ALPHA, iir_smooth_shifted, pack_samples, register_smoothing, register_sql_smoothing
from strata.operators.dictionary import alphabetical_dictionary, frequency_dictionary, with_codes
from strata.sources.current import CurrentTables
from strata.sources.schemas import SAMPLE_COLUMNS
from strata.sources.tables import read_input, read_table, write_table
from strata.workspace import new_location

PACKED_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("samples", T.ArrayType(T.DoubleType())),
    ]
)


def packed(recordings: DataFrame) -> DataFrame:
    """``recording_id, label, samples``: the wide samples as one ordered array."""
    return recordings.select("recording_id", "label", pack_samples(SAMPLE_COLUMNS).alias("samples"))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows evenly over the cluster before a heavy kernel.

    A Parquet file written as one row group is read by one task; a
    round-robin repartition lets every core smooth its share.  A large
    input already read in many splits keeps at least that many partitions,
    so no partition grows beyond a scan split.
    """
    n = max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions())
    return df.repartition(n)


def distinct_recordings(packed_df: DataFrame) -> DataFrame:
    """One row per recording id (repeated rows are identical copies)."""
    return packed_df.dropDuplicates(["recording_id"])


def complete_labelled(packed_df: DataFrame) -> DataFrame:
    """Distinct recordings with a label and no null sample: the training set."""
    has_gap = F.exists("samples", lambda x: x.isNull())
    return distinct_recordings(packed_df).where(F.col("label").isNotNull() & ~has_gap)


def smooth_batch(packed_df: DataFrame, dictionary: DataFrame, function: str = "iir_smooth") -> DataFrame:
    """Code labels by the frequency dictionary and smooth through the SQL function ``function``."""
    coded = with_codes(packed_df, dictionary, "label", "label_code", unknown="null", null="null")
    return coded.selectExpr("recording_id", "label_code", f"{function}(samples) AS smoothed")


def run_signal_batch(spark: SparkSession, recordings: DataFrame, out: str, feedback: bool = False, alpha: float = DEFAULT_ALPHA) -> dict:
    """Pack, code, smooth and overwrite the output table; the dictionary is saved beside it."""
    register_smoothing(spark, alpha)
    pk = packed(recordings)
    write_table(frequency_dictionary(pk, "label"), f"{out}/label_dictionary")
    dictionary = read_table(spark, f"{out}/label_dictionary")
    smoothed = smooth_batch(spread(pk), dictionary, "iir_smooth_feedback" if feedback else "iir_smooth")
    write_table(smoothed, f"{out}/smoothed")
    return {"smoothed": f"{out}/smoothed", "dictionary": f"{out}/label_dictionary"}


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ppg_recordings")


def pack_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the packed recordings for reuse and return them read back."""
    path = new_location(spark, "packed-recordings")
    write_table(packed(recordings(spark, data_dir)), path)
    return read_table(spark, path, schema=PACKED_SCHEMA)


def signal_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings packed, label-coded by frequency and smoothed; replaces the table of the last run and its dictionary."""
    tables = CurrentTables(spark, data_dir)
    paths = run_signal_batch(spark, recordings(spark, data_dir), new_location(spark, "signal-batch"))
    tables.replace(smoothed=paths["smoothed"], smoothed_labels=paths["dictionary"])
    return tables.read("smoothed")


def signal_batch_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal batch with the feedback filter (previous output weighted by alpha)."""
    tables = CurrentTables(spark, data_dir)
    paths = run_signal_batch(spark, recordings(spark, data_dir), new_location(spark, "signal-batch-feedback"), feedback=True)
    tables.replace(feedback_smoothed=paths["smoothed"], feedback_smoothed_labels=paths["dictionary"])
    return tables.read("feedback_smoothed")


def signal_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequency dictionary of the signal batch job, as saved next to its output."""
    paths = run_signal_batch(spark, recordings(spark, data_dir), new_location(spark, "signal-batch"))
    return read_table(spark, paths["dictionary"]).select("label", "n", "code")


def labels_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream's label dictionary: distinct labels coded in sorted order."""
    path = new_location(spark, "signal-labels")
    write_table(alphabetical_dictionary(recordings(spark, data_dir).select("label"), "label"), path)
    return read_table(spark, path)


def smoothed_shifted(packed_df: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    return packed_df.withColumn("smoothed_shifted", iir_smooth_shifted(alpha)("samples"))


def iir_smooth_shifted_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct recording smoothed the way the stream and its model see it.

    De-duplication already hash-partitions the recordings, so they reach the
    kernel spread over the cluster without a further shuffle.
    """
    pk = distinct_recordings(packed(recordings(spark, data_dir)))
    return smoothed_shifted(pk).select("recording_id", "smoothed_shifted")


def sql_smoothed_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct recording smoothed by ``iirf``, called from SQL and run without a Python worker."""
    register_sql_smoothing(spark)
    pk = distinct_recordings(packed(recordings(spark, data_dir)))
    return spark.sql("SELECT recording_id, iirf(samples) AS smoothed FROM {recordings}", recordings=pk)


def recording_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality profile of the recordings per label text (variants and null kept apart).

    ``n_rows`` rows, ``n_recordings`` distinct ids, ``n_repeated`` rows that
    repeat an id, ``n_cut_short`` distinct recordings with missing samples and
    ``min_samples`` the fewest samples present in any recording of the label.
    """
    pk = packed(recordings(spark, data_dir)).select(
        "recording_id", "label", F.size(F.filter("samples", lambda x: x.isNotNull())).alias("_present"), F.size("samples").alias("_n")
    )
    per_id = pk.groupBy("label", "recording_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_present").alias("_present"), F.max("_n").alias("_n")
    )
    return per_id.groupBy("label").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_recordings"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("n_repeated"),
        F.count(F.when(F.col("_present") < F.col("_n"), 1)).alias("n_cut_short"),
        F.min("_present").cast("int").alias("min_samples"),
    )
