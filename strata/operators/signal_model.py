"""The signal classifier: a shapelet transform followed by a ridge classifier.

:class:`ShapeletClassifier` fits on a DataFrame of smoothed series with
labels and gives a :class:`ShapeletModel`.  Only the model itself reaches
the driver: the label dictionary, the selected shapelets (a few dozen short
arrays) and the ridge coefficients.  ``transform`` is stateless, so the same
model scores a batch or a streaming DataFrame.  A model is saved as small
Parquet tables in one folder and loaded back from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dictionary import decode, dictionary_frame, encode
from strata.operators.ridge import fit_ridge, predict_col, predict_expr
from strata.operators.shapelets import (
    DEFAULT_CANDIDATES,
    DEFAULT_MAX_LENGTH,
    candidate_distances,
    collect_shapes,
    distance_udf,
    nested_distance_udf,
    draw_candidates,
    information_gain,
    select_shapelets,
    shapes_frame,
)


@dataclass
class ShapeletModel:
    dictionary: dict[str, int]
    shapes: list[tuple[int, str, np.ndarray]]
    classes: list[int]
    coefficients: dict[int, tuple[float, list[float]]]
    params: dict = field(default_factory=dict)

    def features(self, df: DataFrame, series_col: str = "series", out: str = "features") -> DataFrame:
        return df.withColumn(out, distance_udf([s for _, _, s in self.shapes])(series_col))

    def transform(self, df: DataFrame, series_col: str = "series", out: str = "prediction") -> DataFrame:
        """Add ``features`` (shapelet distances) and the predicted class code ``out``."""
        f = self.features(df, series_col)
        return f.withColumn(out, predict_expr("features", self.classes, self.coefficients).cast("int"))

    def transform_nested(self, df: DataFrame, batch_col: str = "X_test", out: str = "y_pred") -> DataFrame:
        """Predict every series of a batch column (``array<array<double>>``), keeping the batch as one row."""
        feats = nested_distance_udf([s for _, _, s in self.shapes])(batch_col)
        return df.withColumn("_features", feats).withColumn(
            out, F.transform("_features", lambda f: predict_col(f, self.classes, self.coefficients).cast("int"))
        ).drop("_features")

    def label_of(self, code_col: str) -> F.Column:
        return decode(code_col, self.dictionary)

    def code_of(self, label_col: str, unknown: str = "null") -> F.Column:
        return encode(label_col, self.dictionary, unknown=unknown, null="null", code_type=T.IntegerType())

    def save(self, spark: SparkSession, path: str) -> None:
        dictionary_frame(spark, self.dictionary, code_type=T.IntegerType()).coalesce(1).write.mode("overwrite").parquet(f"{path}/dictionary")
        shapes_frame(spark, self.shapes).coalesce(1).write.mode("overwrite").parquet(f"{path}/shapelets")
        coef_schema = T.StructType(
            [T.StructField("code", T.IntegerType()), T.StructField("intercept", T.DoubleType()), T.StructField("weights", T.ArrayType(T.DoubleType()))]
        )
        spark.createDataFrame(
            [(int(c), float(b), [float(x) for x in w]) for c, (b, w) in self.coefficients.items()], coef_schema
        ).coalesce(1).write.mode("overwrite").parquet(f"{path}/coefficients")
        spark.createDataFrame([(int(c),) for c in self.classes], "code int").coalesce(1).write.mode("overwrite").parquet(f"{path}/classes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShapeletModel":
        dictionary = {r["label"]: int(r["code"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
        shapes = collect_shapes(spark.read.parquet(f"{path}/shapelets"))
        coefficients = {
            int(r["code"]): (float(r["intercept"]), [float(x) for x in r["weights"]])
            for r in spark.read.parquet(f"{path}/coefficients").collect()
        }
        classes = sorted(int(r["code"]) for r in spark.read.parquet(f"{path}/classes").collect())
        return cls(dictionary, shapes, classes, coefficients)


@dataclass
class ShapeletClassifier:
    n_candidates: int = DEFAULT_CANDIDATES
    max_length: int = DEFAULT_MAX_LENGTH
    per_class: int | None = None
    alpha: float = 1.0
    seed: int = 42

    def fit(self, train: DataFrame, dictionary: dict[str, int], series_col: str = "series", label: str = "label") -> ShapeletModel:
        """Fit on rows ``recording_id, label, series`` (labels coded with ``dictionary``)."""
        data = train.select("recording_id", label, series_col).cache()
        if data.limit(1).count() == 0:
            data.unpersist()
            raise ValueError("no complete, labelled recordings to train on")
        try:
            candidates = draw_candidates(data, self.n_candidates, self.max_length, self.seed, label, series_col).cache()
            long, feats, cand_shapes = candidate_distances(data, candidates, label, series_col)
            feats = feats.cache()
            ids = [i for i, _, _ in cand_shapes]
            gains = information_gain(long, label)
            chosen = select_shapelets(candidates, gains, self.per_class, label).where("kept").cache()
            shapes = collect_shapes(chosen)
            positions = [ids.index(i) for i, _, _ in shapes]
            coded = feats.select(
                F.expr("transform(array(" + ",".join(str(p) for p in positions) + "), p -> _d[p])").alias("features"),
                encode(label, dictionary, unknown="null", null="null", code_type=T.IntegerType()).alias("_code"),
            )
            classes = sorted({int(r[0]) for r in coded.select("_code").distinct().collect() if r[0] is not None})
            coefs = fit_ridge(coded, "features", "_code", classes, self.alpha)
            candidates.unpersist()
            chosen.unpersist()
            feats.unpersist()
            return ShapeletModel(dictionary, shapes, classes, coefs, {"alpha": self.alpha, "seed": self.seed})
        finally:
            data.unpersist()
