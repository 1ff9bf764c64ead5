"""Shapelet features: candidate sampling, distances and selection.

A shapelet is a short z-normalized subsequence.  A series' feature for it is
the least mean squared distance between the shapelet and any z-normalized
window of the series of the same length (a window with zero spread becomes
all zeros).  Features feed a linear classifier.

* :func:`draw_candidates` samples candidate subsequences reproducibly from a
  seed: recordings are ranked per class by a seeded hash (a top-k per class
  that Spark plans as a partial ``WindowGroupLimit``, so a large class never
  lands on one task) and start and length come from further hashes.
* :func:`distance_udf` is an Arrow kernel: for each batch of series it
  computes, per shapelet, every window's mean and spread from cumulative
  sums and all window-shapelet dot products by FFT correlation, using
  ``dist = (S2 + W2 - 2 s.w / sigma) / L`` where ``S2`` and ``W2`` are the
  squared norms of the normalized shapelet and window.
* :func:`select_shapelets` ranks candidates by the best one-against-rest
  information gain of a distance threshold, using the skew-safe ordered scan
  (each candidate's distances to every series are one large group), drops a
  candidate that overlaps a better one from the same series, and keeps the
  best per class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.signals import MESSAGES_AT_ONCE, in_parts
from strata.operators.ordered import ordered_scan
from strata.workspace import ship_package

DEFAULT_CANDIDATES = 32
DEFAULT_MAX_LENGTH = 128
MIN_LENGTH = 3
MAX_LABELS = 1000


def znorm(values: np.ndarray) -> np.ndarray:
    """Mean 0 and population standard deviation 1; a constant input gives zeros."""
    v = np.asarray(values, dtype=np.float64)
    if v.size == 0:
        return v
    sd = v.std()
    if sd == 0 or not np.isfinite(sd):
        return np.zeros_like(v)
    return (v - v.mean()) / sd


def _znorm_column(col: str) -> F.Column:
    n = F.size(col)
    mean = F.aggregate(col, F.lit(0.0), lambda a, x: a + x) / n
    var = F.aggregate(col, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n
    sd = F.sqrt(var)
    return F.when(sd == 0, F.transform(col, lambda x: F.lit(0.0))).otherwise(F.transform(col, lambda x: (x - mean) / sd))


def draw_candidates(
    series: DataFrame,
    n_candidates: int = DEFAULT_CANDIDATES,
    max_length: int = DEFAULT_MAX_LENGTH,
    seed: int = 42,
    label: str = "label",
    series_col: str = "series",
) -> DataFrame:
    """``shapelet_id, recording_id, start, length, label, values`` for ``n_candidates`` draws.

    Candidates go to the classes in turn, so every class with a recording is
    drawn from; within a class, recordings are taken in seeded-hash order
    (wrapping around when a class has fewer recordings than draws).
    """
    spark = series.sparkSession
    labels = [r[0] for r in series.select(label).distinct().limit(MAX_LABELS + 1).collect()]
    if len(labels) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} classes")
    labels = sorted(labels)
    k = len(labels)
    if k == 0:
        return spark.createDataFrame(
            [], "shapelet_id int, recording_id bigint, start int, length int, label string, values array<double>"
        ).withColumnRenamed("label", label)
    per_class = math.ceil(n_candidates / k)
    slots = spark.createDataFrame(
        [(j + 1, labels[j % k], j // k) for j in range(n_candidates)],
        T.StructType(
            [T.StructField("shapelet_id", T.IntegerType()), T.StructField(label, T.StringType()), T.StructField("_r", T.IntegerType())]
        ),
    )
    h = F.xxhash64(F.lit(seed), F.col("recording_id"))
    ranked = series.withColumn("_h", h).withColumn("_rn", F.row_number().over(Window.partitionBy(label).orderBy("_h", "recording_id")))
    top = ranked.where(F.col("_rn") <= per_class)
    counts = top.groupBy(label).agg(F.max("_rn").alias("_cnt"))
    picks = (
        slots.join(counts, label)
        .withColumn("_rn", (F.col("_r") % F.col("_cnt")) + 1)
        .join(top.select(label, "_rn", "recording_id", series_col), [label, "_rn"])
    )
    n = F.size(series_col)
    longest = F.least(F.lit(max_length), n)
    length = F.least(n, F.lit(MIN_LENGTH) + F.pmod(F.xxhash64(F.lit(seed), F.lit(1), "shapelet_id", "recording_id"), F.greatest(longest - MIN_LENGTH + 1, F.lit(1))))
    start = F.pmod(F.xxhash64(F.lit(seed), F.lit(2), "shapelet_id", "recording_id"), n - F.col("length") + 1)
    drawn = picks.withColumn("length", length.cast("int")).withColumn("start", start.cast("int"))
    drawn = drawn.withColumn("_slice", F.slice(series_col, F.col("start") + 1, F.col("length")))
    return drawn.select(
        "shapelet_id", "recording_id", "start", "length", label, _znorm_column("_slice").alias("values")
    )


def distances_matrix(block: np.ndarray, shapes: list[np.ndarray]) -> np.ndarray:
    """``rows x shapes`` least normalized squared window distances for equal-length rows.

    Window means and spreads come from cumulative sums of the row-centred
    series; the dot products of every window with a shape are one FFT
    correlation per row and shape (the row's transform is shared by all
    shapes).  A shape longer than the series gives NaN.
    """
    rows, n = block.shape
    out = np.full((rows, len(shapes)), np.nan)
    usable = [k for k, sh in enumerate(shapes) if 0 < len(sh) <= n]
    if rows == 0 or not usable:
        return out
    centred = block - block.mean(axis=1, keepdims=True)
    longest = max(len(shapes[k]) for k in usable)
    nfft = 1 << int(np.ceil(np.log2(n + longest)))
    spectrum = np.fft.rfft(centred, nfft)
    c1 = np.concatenate([np.zeros((rows, 1)), np.cumsum(centred, axis=1)], axis=1)
    c2 = np.concatenate([np.zeros((rows, 1)), np.cumsum(centred * centred, axis=1)], axis=1)
    for k in usable:
        length = len(shapes[k])
        s = znorm(shapes[k])
        s2 = float(np.dot(s, s))
        dots = np.fft.irfft(spectrum * np.fft.rfft(s[::-1], nfft), nfft)[:, length - 1 : n]
        mu = (c1[:, length:] - c1[:, :-length]) / length
        ex2 = (c2[:, length:] - c2[:, :-length]) / length
        var = ex2 - mu * mu
        var = np.where(var <= 1e-12 * np.maximum(np.abs(ex2), 1e-300), 0.0, var)
        sd = np.sqrt(np.maximum(var, 0.0))
        flat = sd == 0
        cross = np.where(flat, 0.0, dots / np.where(flat, 1.0, sd))
        w2 = np.where(flat, 0.0, float(length))
        out[:, k] = ((s2 + w2 - 2.0 * cross) / length).min(axis=1)
    return out


def window_distances(block: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """Least normalized squared distance between ``shape`` and every window of each row."""
    return distances_matrix(block, [np.asarray(shape, dtype=np.float64)])[:, 0]


def distance_udf(shapes: list[np.ndarray]):
    """A pandas UDF ``array<double> -> array<double>`` of distances to each of ``shapes``.

    The shapes travel inside the function (they are small: at most a few
    dozen subsequences of at most a few hundred values).  A series with a
    null value gives null; a distance whose shape is longer than the series
    is null.
    """
    ship_package()
    frozen = [np.asarray(s, dtype=np.float64) for s in shapes]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def distances(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return in_parts(batches, lambda series: pd.Series(_distances_of(list(series), frozen), dtype=object))

    return distances


def _distances_of(arrays: list, frozen: list[np.ndarray]) -> list:
    """Distances for a list of series (None for a null or gappy series)."""
    out = [None] * len(arrays)
    groups: dict[int, list[int]] = {}
    clean = []
    for i, s in enumerate(arrays):
        a = None if s is None else np.asarray(s, dtype=np.float64)
        if a is not None and np.isnan(a).any():
            a = None
        clean.append(a)
        if a is not None:
            groups.setdefault(a.shape[0], []).append(i)
    for _, idx in groups.items():
        block = np.stack([clean[i] for i in idx])
        for start in range(0, len(idx), 64):
            part = idx[start : start + 64]
            d = distances_matrix(block[start : start + 64], frozen)
            for row, i in zip(d, part):
                out[i] = [None if np.isnan(x) else float(x) for x in row]
    return out


def nested_distance_udf(shapes: list[np.ndarray]):
    """Like :func:`distance_udf` over ``array<array<double>>`` (a batch of series per row)."""
    ship_package()
    frozen = [np.asarray(s, dtype=np.float64) for s in shapes]

    def distances_of_messages(messages: pd.Series) -> pd.Series:
        flat, owners = [], []
        for i, rows in enumerate(messages):
            if rows is None:
                continue
            for r in rows:
                flat.append(r)
                owners.append(i)
        done = _distances_of(flat, frozen)
        out = [None if rows is None else [] for rows in messages]
        for owner, d in zip(owners, done):
            out[owner].append(d)
        return pd.Series(out, dtype=object)

    @F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
    def nested_distances(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return in_parts(batches, distances_of_messages, MESSAGES_AT_ONCE)

    return nested_distances


def candidate_distances(series: DataFrame, candidates: DataFrame, label: str = "label", series_col: str = "series"):
    """Distances of every series to every candidate, in long form, plus the wide form.

    Returns ``(long, wide, shapes)``: ``long`` has ``recording_id, label,
    shapelet_id, shapelet_label, distance``; ``wide`` is ``series`` with the
    distance array ``_d`` (candidates in ``shapelet_id`` order); ``shapes``
    are the collected candidates.
    """
    shapes = collect_shapes(candidates)
    ids = [i for i, _, _ in shapes]
    wide = series.withColumn("_d", distance_udf([s for _, _, s in shapes])(series_col))
    index = candidates.select("shapelet_id", F.col(label).alias("shapelet_label")).withColumn(
        "_k", F.array_position(F.array(*[F.lit(i) for i in ids]), F.col("shapelet_id")) - 1
    )
    long = wide.select("recording_id", label, F.posexplode("_d").alias("_k", "distance")).join(index, "_k").drop("_k")
    return long, wide, shapes


def _entropy(p: F.Column) -> F.Column:
    q = 1 - p
    return -(F.when(p > 0, p * F.log2(p)).otherwise(0.0) + F.when(q > 0, q * F.log2(q)).otherwise(0.0))


def information_gain(long_distances: DataFrame, label: str = "label") -> DataFrame:
    """Best one-against-rest information gain of a distance threshold, per candidate.

    ``long_distances`` has ``shapelet_id, shapelet_label, recording_id,
    label, distance``.  A series is positive when its label is the
    candidate's class.  Splits fall between consecutive distances in
    ascending order.
    """
    d = long_distances.where(F.col("distance").isNotNull()).withColumn(
        "_pos", (F.col(label) == F.col("shapelet_label")).cast("long")
    )
    totals = d.groupBy("shapelet_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("_pos").alias("_p"))
    # A threshold cannot separate equal distances, so series are counted per distance first.
    steps = d.groupBy("shapelet_id", "distance").agg(F.count(F.lit(1)).alias("_here"), F.sum("_pos").alias("_pos"))
    order = [F.col("distance").asc()]
    scanned = ordered_scan(steps, ["shapelet_id"], order, "_here", running_sum="_i")
    scanned = ordered_scan(scanned, ["shapelet_id"], order, "_pos", running_sum="_pl").join(totals, "shapelet_id")
    n = F.col("_n").cast("double")
    i = F.col("_i").cast("double")
    pl = F.col("_pl").cast("double")
    pr = F.col("_p") - pl
    gain = _entropy(F.col("_p") / n) - (i / n) * _entropy(pl / i) - ((n - i) / n) * _entropy(pr / (n - i))
    return (
        scanned.where(F.col("_i") < F.col("_n"))
        .groupBy("shapelet_id")
        .agg(F.max(gain).alias("info_gain"))
    )


def select_shapelets(candidates: DataFrame, gains: DataFrame, per_class: int | None = None, label: str = "label") -> DataFrame:
    """Candidates ranked by gain, with overlapping ones from the same series dropped.

    Candidates are taken by gain (ties to the lower id); one is dropped when a
    candidate already kept from the same recording overlaps it.  ``rank``
    orders the kept ones within their class; ``per_class`` keeps only the best.
    The candidates are a small drawn set, grouped by their recording.
    """
    c = candidates.join(gains, "shapelet_id", "left").withColumn("info_gain", F.coalesce("info_gain", F.lit(0.0)))
    entry = F.struct((-F.col("info_gain")).alias("loss"), "shapelet_id", "start", "length")
    by_gain = c.groupBy("recording_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))

    def keep(kept: F.Column, new: F.Column) -> F.Column:
        overlaps = F.exists(
            kept, lambda old: (old["start"] < new["start"] + new["length"]) & (new["start"] < old["start"] + old["length"])
        )
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(new)))

    kept_entries = F.aggregate("entries", F.slice("entries", 1, 0), keep)
    kept_ids = by_gain.select(F.explode(kept_entries).alias("kept_entry")).select("kept_entry.shapelet_id")
    kept = c.join(kept_ids, "shapelet_id", "left_semi")
    rank = F.row_number().over(Window.partitionBy(label).orderBy(F.col("info_gain").desc(), "shapelet_id"))
    ranked = kept.withColumn("rank", rank)
    if per_class is not None:
        ranked = ranked.where(F.col("rank") <= per_class)
    return c.join(ranked.select("shapelet_id", "rank"), "shapelet_id", "left").withColumn("kept", F.col("rank").isNotNull())


def collect_shapes(table: DataFrame, max_shapes: int = 1000) -> list[tuple[int, str, np.ndarray]]:
    """Bring selected shapelets to the driver (bounded by ``max_shapes``)."""
    rows = table.select("shapelet_id", "label", "values").orderBy("shapelet_id").limit(max_shapes + 1).collect()
    if len(rows) > max_shapes:
        raise ValueError(f"more than {max_shapes} shapelets")
    return [(r[0], r[1], np.asarray(r[2], dtype=np.float64)) for r in rows]


def shapes_frame(spark: SparkSession, shapes: list[tuple[int, str, np.ndarray]]) -> DataFrame:
    schema = T.StructType(
        [T.StructField("shapelet_id", T.IntegerType()), T.StructField("label", T.StringType()), T.StructField("values", T.ArrayType(T.DoubleType()))]
    )
    return spark.createDataFrame([(int(i), lbl, [float(x) for x in v]) for i, lbl, v in shapes], schema)
