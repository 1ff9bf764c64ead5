"""Training, saving and inspecting the signal classifier.

The training set is every distinct recording with a label and no missing
sample, smoothed the way the stream sees it (the recursive filter shifted
left one step).  Labels are coded alphabetically.  The model is a shapelet
transform (32 sampled candidates of length at most 128, ranked by
information gain) followed by a ridge classifier; it is saved with its
label dictionary so the stream codes and decodes labels the same way.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dictionary import alphabetical_dictionary, collect_dictionary, encode
from strata.operators.ridge import fit_ridge
from strata.operators.shapelets import candidate_distances, distance_udf, draw_candidates, information_gain, select_shapelets
from strata.operators.signal_model import ShapeletClassifier, ShapeletModel
from strata.plans.signals import complete_labelled, distinct_recordings, packed, recordings, smoothed_shifted
from strata.sources.tables import read_table, write_table
from strata.workspace import new_location

# Fixed probe shapes: one period of a half sine (64 values) and a ramp (32 values).
BUMP = np.sin(np.pi * np.arange(64) / 63)
RAMP = np.arange(32, dtype=np.float64)
FIXED_SHAPES = {"bump": BUMP, "ramp": RAMP}

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("series", T.ArrayType(T.DoubleType())),
    ]
)


def labels_of(recorded: DataFrame) -> dict[str, int]:
    return collect_dictionary(alphabetical_dictionary(recorded.select("label"), "label"))


def label_dictionary(spark: SparkSession, data_dir: str) -> dict[str, int]:
    return labels_of(recordings(spark, data_dir))


def smoothed_series(packed_df: DataFrame) -> DataFrame:
    """Series as the stream sees them; callers pass de-duplicated (hence hash-spread) recordings."""
    return smoothed_shifted(packed_df).select("recording_id", "label", F.col("smoothed_shifted").alias("series"))


def write_training_series(recorded: DataFrame, path: str) -> DataFrame:
    """Smooth the training recordings once and keep them as a table for the fit."""
    write_table(smoothed_series(complete_labelled(packed(recorded))), path)
    return read_table(recorded.sparkSession, path, schema=SERIES_SCHEMA)


def train(recorded: DataFrame, root: str, classifier: ShapeletClassifier | None = None) -> tuple[ShapeletModel, DataFrame]:
    """Fit the signal classifier and save it (with its dictionary) under ``root/model``."""
    series = write_training_series(recorded, f"{root}/training_series")
    model = (classifier or ShapeletClassifier()).fit(series, labels_of(recorded))
    model.save(recorded.sparkSession, f"{root}/model")
    return model, series


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def train_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save, reload; each training recording's code and the saved model's prediction."""
    root = new_location(spark, "signal-model")
    _, series = train(recordings(spark, data_dir), root)
    loaded = ShapeletModel.load(spark, f"{root}/model")
    scored = loaded.transform(series, "series")
    return scored.select("recording_id", loaded.code_of("label").alias("label_code"), "prediction")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the in-memory model against the same model saved and reloaded in a new session."""
    root = new_location(spark, "signal-model")
    model, _ = train(recordings(spark, data_dir), root)
    whole = distinct_recordings(packed(recordings(spark, data_dir))).where(~F.exists("samples", lambda x: x.isNull()))
    write_table(smoothed_series(whole), f"{root}/all_series")
    series = read_table(spark, f"{root}/all_series", schema=SERIES_SCHEMA)
    before = model.transform(series, "series").select("recording_id", F.col("prediction").alias("prediction_before"))
    write_table(before, f"{root}/before")

    fresh = spark.newSession()
    loaded = ShapeletModel.load(fresh, f"{root}/model")
    after = loaded.transform(read_table(fresh, f"{root}/all_series", schema=SERIES_SCHEMA), "series").select(
        "recording_id", F.col("prediction").alias("prediction_after")
    )
    out = read_table(fresh, f"{root}/before").join(after, "recording_id")
    return out.select("recording_id", "prediction_before", "prediction_after", loaded.label_of("prediction_after").alias("label_after"))


def shapelet_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded candidate subsequences the shapelet classifier chooses from."""
    root = new_location(spark, "shapelet-candidates")
    series = write_training_series(recordings(spark, data_dir), f"{root}/training_series")
    return draw_candidates(series)


def shapelet_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with their information gain, overlap-pruned rank and whether they are kept."""
    root = new_location(spark, "shapelet-select")
    series = write_training_series(recordings(spark, data_dir), f"{root}/training_series")
    # Candidates, distances and gains are each read several times, so each is written once.
    write_table(draw_candidates(series), f"{root}/candidates")
    candidates = read_table(spark, f"{root}/candidates")
    write_table(candidate_distances(series, candidates)[0], f"{root}/distances")
    write_table(information_gain(read_table(spark, f"{root}/distances")), f"{root}/gains")
    ranked = select_shapelets(candidates, read_table(spark, f"{root}/gains"))
    return ranked.select("shapelet_id", "recording_id", "label", "start", "length", "info_gain", "rank", "kept")


def fixed_shape_distances(series: DataFrame) -> DataFrame:
    names = list(FIXED_SHAPES)
    d = series.withColumn("_d", distance_udf([FIXED_SHAPES[n] for n in names])("series"))
    per_shape = F.array(
        *[F.struct(F.lit(n).alias("shape"), F.try_element_at("_d", F.lit(i + 1)).alias("distance")) for i, n in enumerate(names)]
    )
    return d.select("recording_id", "label", F.explode(per_shape).alias("_z")).select(
        "recording_id", "label", F.col("_z.shape").alias("shape"), F.col("_z.distance").alias("distance")
    )


def shapelet_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every distinct recording to the fixed ``bump`` and ``ramp`` shapes."""
    series = smoothed_series(distinct_recordings(packed(recordings(spark, data_dir))))
    return fixed_shape_distances(series).select("recording_id", "shape", "distance")


def ridge_classifier(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge fits on the (bump, ramp) distances of labelled recordings, one row per fitted class."""
    dictionary = label_dictionary(spark, data_dir)
    series = smoothed_series(distinct_recordings(packed(recordings(spark, data_dir))).where(F.col("label").isNotNull()))
    path = new_location(spark, "shape-distances")
    write_table(fixed_shape_distances(series), path)
    wide = (
        read_table(spark, path)
        .groupBy("recording_id", "label")
        .agg(
            F.max(F.when(F.col("shape") == "bump", F.col("distance"))).alias("bump"),
            F.max(F.when(F.col("shape") == "ramp", F.col("distance"))).alias("ramp"),
        )
        .where(F.col("bump").isNotNull() & F.col("ramp").isNotNull())
    )
    coded = wide.select(
        F.array("bump", "ramp").alias("x"), encode("label", dictionary, unknown="null", null="null", code_type=T.IntegerType()).alias("code")
    ).where(F.col("code").isNotNull()).cache()
    classes = sorted(int(r[0]) for r in coded.select("code").distinct().collect())
    coefs = fit_ridge(coded, "x", "code", classes, alpha)
    rows = [(c, b, w[0], w[1]) for c, (b, w) in sorted(coefs.items())]
    schema = "code int, intercept double, w_bump double, w_ramp double"
    return spark.createDataFrame(rows, schema)
