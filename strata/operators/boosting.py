"""Gradient-boosted trees for several classes, with many models fitted side by side.

One model covers all classes: every round adds a tree for each class, fitted to the
gradient of the softmax log loss.  Models that differ in what they may see (the folds
of a cross-validation) or in their settings grow together.  A level of all their trees
takes one job: each task sums gradients by model, class, node, feature and bin, the
sums of a model are added up in one task, which picks its splits, and the driver gets
only these.  The size of the sums depends on the settings alone, and there is one set for
each partition; so there are no more partitions than cores until these are very large.

The rows are packed into arrays, one block for each partition, together with what
every model predicts for them so far.  They stay on the executors between jobs.  This is
one of the few places where an RDD fits better than a DataFrame: hundreds of short
passes over the same partitions, each an array computation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.workspace import ensure_checkpoint_dir, ship_package

#: A partition takes so many rows before the rows are dealt to another core, and so many once every core has a share.
ROWS_PER_PARTITION = 20_000
MOST_ROWS_PER_PARTITION = 500_000
#: Rows go through the trees in pieces of this size, whose arrays fit the cache of a core.
PIECE = 16_384
BINS = 64
#: Added to the hessian of every leaf, which keeps small leaves near zero.
RIDGE = 1.0
#: A split must leave at least this hessian on both sides.
LEAST_HESSIAN = 1.0
#: After so many rounds the blocks are written to the shared folder, so that a lost one is made again from there.
ROUNDS_PER_CHECKPOINT = 25


@dataclass(frozen=True)
class BoostingParams:
    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    random_state: int = 42
    num_class: int = 3


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: full binary trees as arrays over (round, class, node), and the values of their leaves.

    From node ``i`` a row goes to ``2i + 1`` if the feature is at most the threshold,
    otherwise (also without a value) to ``2i + 2``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The probability of each class for every row of features."""
        rounds, classes, nodes = self.features.shape
        starts = [(1 << level) - 1 for level in range((nodes + 1).bit_length() - 1)]
        columns, margins = np.ascontiguousarray(rows.T), np.zeros((classes, len(rows)))
        for round_, class_ in np.ndindex(rounds, classes):
            features, thresholds = self.features[round_, class_], self.thresholds[round_, class_]
            levels = [(features[i : 2 * i + 1], thresholds[i : 2 * i + 1]) for i in starts]
            margins[class_] += self.leaves[round_, class_].take(_nodes(columns, levels), mode="clip")
        return _softmax(margins).T

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table with one row for each tree."""
        rounds, classes, _ = self.features.shape
        trees = [(r, c, *(part[r, c].tolist() for part in (self.features, self.thresholds, self.leaves))) for r in range(rounds) for c in range(classes)]
        schema = "round int, class int, features array<int>, thresholds array<double>, leaves array<double>"
        spark.createDataFrame(trees, schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        trees = spark.read.parquet(path).orderBy("round", "class").collect()
        rounds, nodes = trees[-1]["round"] + 1, len(trees[0]["features"])
        parts = (("features", int, nodes), ("thresholds", float, nodes), ("leaves", float, nodes + 1))
        return cls(*(np.array([tree[part] for tree in trees], kind).reshape(rounds, len(trees) // rounds, n) for part, kind, n in parts))


class Fit(NamedTuple):
    """One of the models to fit: its settings, and the fold it must not see (``None``: it sees all rows)."""

    params: BoostingParams
    held_out: int | None = None


class _Splits(NamedTuple):
    """One level of a model's trees, as arrays over (class, node of the level)."""

    features: np.ndarray
    bins: np.ndarray


class _Growth(NamedTuple):
    """What one level of a model's trees came to: its splits, the values of the nodes and of both their children, and which nodes have no split that gains."""

    splits: _Splits
    values: np.ndarray
    children: np.ndarray
    settled: np.ndarray


@dataclass
class _Block:
    """The training rows of one partition; ``margins`` holds the sum of leaves by (model, class, row)."""

    bins: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    keys: np.ndarray
    margins: np.ndarray

    def gradient_sums(self, fits: dict[int, Fit], round_: int, levels: list[list[_Splits]], drawn: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        """For each of the models: gradients and hessians summed over (class, drawn feature, node, bin)."""
        classes, width = self.margins.shape[1], 1 << len(levels[next(iter(fits))])
        sums = {i: np.zeros((2, *drawn[i].shape, width * BINS)) for i in fits}
        for start in range(0, len(self.labels), PIECE):
            piece = slice(start, start + PIECE)
            chances = {seed: _uniform(self.keys[piece], seed, round_) for seed in {fit.params.random_state for fit in fits.values()}}
            for i, fit in fits.items():
                drawn_rows = chances[fit.params.random_state] < fit.params.subsample
                seen = np.flatnonzero(drawn_rows if fit.held_out is None else drawn_rows & (self.folds[piece] != fit.held_out))
                bins, labels = _columns(self.bins[:, piece], seen).astype(np.int64), self.labels[piece][seen]
                chance = _softmax(_columns(self.margins[i, :, piece], seen))
                for class_ in range(classes):
                    gradient = (chance[class_] - (labels == class_)).astype(float)
                    hessian = np.maximum(2 * chance[class_] * (1 - chance[class_]), 1e-16).astype(float)
                    cell = _nodes(bins, _of_class(levels[i], class_)) * BINS
                    for n, feature in enumerate(drawn[i][class_]):
                        at = cell + bins[feature]
                        sums[i][0, class_, n] += np.bincount(at, gradient, width * BINS)
                        sums[i][1, class_, n] += np.bincount(at, hessian, width * BINS)
        return ((i, part.reshape(*part.shape[:-1], width, BINS)) for i, part in sums.items())

    def after(self, levels: list[list[_Splits]], leaves: list[np.ndarray]) -> _Block:
        """The block with the leaves of one more round added to its margins."""
        margins = self.margins.copy()
        for start in range(0, len(self.labels), PIECE):
            piece = slice(start, start + PIECE)
            bins = np.ascontiguousarray(self.bins[:, piece])
            for i, class_ in np.ndindex(margins.shape[:2]):
                margins[i, class_, piece] += leaves[i][class_].astype(np.float32).take(_nodes(bins, _of_class(levels[i], class_)), mode="clip")
        return _Block(self.bins, self.labels, self.folds, self.keys, margins)


def _columns(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
    # Each row by itself: many times as fast as indexing the second axis.
    return np.stack([row.take(places, mode="clip") for row in rows])


def _of_class(levels: list[_Splits], class_: int) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(level.features[class_], level.bins[class_]) for level in levels]


def _nodes(columns: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Where a tree has each row after the given levels of (features, limits), counted within the level."""
    values, rows = columns.ravel(), np.arange(columns.shape[1])
    node = np.zeros(len(rows), np.int64)
    for features, limits in levels:
        # All places are within bounds; "clip" only spares the check for them.
        place = (features * len(rows)).take(node, mode="clip") + rows
        right = ~(values.take(place, mode="clip") <= limits.take(node, mode="clip"))
        node += node
        node += right
    return node


def _softmax(margins: np.ndarray, axis: int = 0) -> np.ndarray:
    raised = np.exp(margins - margins.max(axis=axis, keepdims=True))
    return raised / raised.sum(axis=axis, keepdims=True)


def _uniform(keys: np.ndarray, seed: int, round_: int) -> np.ndarray:
    """A number from 0 to 1 for each key, the same in every run, by mixing the key's bits with seed and round."""
    mixed = keys ^ np.uint64((seed * 1_000_003 + round_ + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed ^ (mixed >> np.uint64(31))).astype(float) / 2.0**64


def _bin_edges(train: DataFrame, features: str, count: int) -> list[np.ndarray]:
    """Up to ``BINS - 1`` upper edges for each feature, at even ranks of its values."""
    values = train.select(*(F.col(features)[i].alias(f"f{i}") for i in range(count)))
    ranks = [i / BINS for i in range(1, BINS)]
    return [np.unique(edges) for edges in values.approxQuantile(values.columns, ranks, 0.25 / BINS)]


def _blocks(train: DataFrame, edges: list[np.ndarray], columns: list[str], models: int, classes: int):
    """The rows as an RDD with one block for each partition."""
    features, label, fold, key = columns
    rows = train.select(
        F.transform(features, lambda x: x.cast("double")).alias("features"),
        F.col(label).cast("int").alias("label"),
        (F.col(fold) if fold else F.lit(0)).cast("int").alias("fold"),
        F.xxhash64(key).alias("key"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(edges))
            bins = np.stack([np.searchsorted(cuts, column) for cuts, column in zip(edges, values.T)]).astype(np.uint8)
            parts = [bins.T.tobytes(), *(batch.column(i).to_numpy().tobytes() for i in (1, 2, 3))]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary()) for part in parts], ["bins", "labels", "folds", "keys"])

    def join(packed: Iterator) -> Iterator[_Block]:
        parts = [b"".join(column) for column in zip(*packed)]
        if parts:
            bins = np.ascontiguousarray(np.frombuffer(parts[0], np.uint8).reshape(-1, len(edges)).T)
            labels, folds, keys = (np.frombuffer(part, kind) for part, kind in zip(parts[1:], (np.int32, np.int32, np.uint64)))
            yield _Block(bins, labels, folds, keys, np.zeros((models, classes, len(labels)), np.float32))

    return rows.mapInArrow(pack, "bins binary, labels binary, folds binary, keys binary").rdd.mapPartitions(join)


def _best_splits(sums: np.ndarray, drawn: np.ndarray) -> _Growth:
    """The best split of every node of a model's trees, from sums over (class, drawn feature, node, bin)."""
    left = np.cumsum(sums, axis=-1)
    total = left[..., -1:]
    right = total - left
    worth = lambda part: part[0] ** 2 / (part[1] + RIDGE)
    gain = worth(left) + worth(right) - worth(total)
    gain[(left[1] < LEAST_HESSIAN) | (right[1] < LEAST_HESSIAN)] = 0.0
    by_node = np.moveaxis(gain, 1, 2).reshape(gain.shape[0], gain.shape[2], -1)
    best = by_node.argmax(axis=-1)
    settled = np.take_along_axis(by_node, best[..., None], axis=-1)[..., 0] <= 1e-6
    feature, bin_ = best // BINS, best % BINS
    class_, node = np.ogrid[: best.shape[0], : best.shape[1]]
    value = lambda part: -part[0] / (part[1] + RIDGE)
    children = np.stack([value(side[:, class_, feature, node, bin_]) for side in (left, right)], axis=-1)
    return _Growth(_Splits(drawn[class_, feature], bin_), value(total[:, :, 0, :, 0]), children, settled)


def fit_side_by_side(
    train: DataFrame, fits: list[Fit], features: str = "features", label: str = "label", fold: str | None = None, key: str = "customer_id"
) -> list[BoostedTrees]:
    """Fit several models over the same rows at once; returns them in the order of ``fits``.

    ``features`` holds arrays of numbers of one length (no value counts as larger than
    all others) and ``label`` whole numbers from 0.  Rows are drawn for each round by a
    hash of ``key``.  All models have the same number of rounds and classes; depth, rate and
    sampling may differ.  A model without any rows gives all classes the same chance.
    """
    spark = train.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    rounds, classes = fits[0].params.n_estimators, fits[0].params.num_class
    if any((fit.params.n_estimators, fit.params.num_class) != (rounds, classes) for fit in fits):
        raise ValueError("models fitted side by side need the same number of rounds and classes")
    n_rows, n_features = train.agg(F.count("*"), F.max(F.size(features))).first()
    if not n_rows:
        return [BoostedTrees(np.zeros((1, classes, 0), int), np.zeros((1, classes, 0)), np.zeros((1, classes, 1))) for _ in fits]
    edges = _bin_edges(train, features, n_features)
    cores = spark.sparkContext.defaultParallelism
    parts = max(min(math.ceil(n_rows / ROWS_PER_PARTITION), cores), math.ceil(n_rows / MOST_ROWS_PER_PARTITION))
    spread = train.repartition(parts, key)
    blocks = _blocks(spread, edges, [features, label, fold, key], len(fits), classes).persist(StorageLevel.MEMORY_AND_DISK)

    cuts = np.full((n_features, BINS + 1), np.inf)
    for i, own in enumerate(edges):
        cuts[i, : len(own)] = own
    forests, earlier = [[] for _ in fits], None
    for round_ in range(rounds):
        drawn = [_drawn_features(fit.params, n_features, round_) for fit in fits]
        levels, values = [[] for _ in fits], [np.zeros((classes, 1)) for _ in fits]
        settled = [np.zeros((classes, 1), bool) for _ in fits]
        for level in range(max(fit.params.max_depth for fit in fits)):
            growing = {i: fit for i, fit in enumerate(fits) if level < fit.params.max_depth}
            sums = blocks.flatMap(partial(_Block.gradient_sums, fits=growing, round_=round_, levels=levels, drawn=drawn))
            if parts > 1:
                sums = sums.reduceByKey(np.add, min(parts, len(growing)))
            grown = sums.map(lambda own, drawn=drawn: (own[0], _best_splits(own[1], drawn[own[0]]))).collect()
            if level == 0 and earlier:
                earlier.unpersist()
            for i, growth in grown:
                before = values[i] if level else growth.values
                done = settled[i] | growth.settled
                levels[i].append(_Splits(np.where(done, 0, growth.splits.features), np.where(done, BINS, growth.splits.bins)))
                values[i] = np.where(done[..., None], before[..., None], growth.children).reshape(classes, -1)
                settled[i] = np.repeat(done, 2, axis=1)
        leaves = [own * fit.params.learning_rate for own, fit in zip(values, fits)]
        for forest, own, leaf in zip(forests, levels, leaves):
            thresholds = [cuts[level.features, level.bins] for level in own]
            forest.append([np.concatenate([level.features for level in own], axis=1), np.concatenate(thresholds, axis=1), leaf])
        if round_ + 1 < rounds:
            grow = partial(_Block.after, levels=levels, leaves=leaves)
            earlier, blocks = blocks, blocks.map(grow).persist(StorageLevel.MEMORY_AND_DISK)
            if (round_ + 1) % ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
    blocks.unpersist()
    return [BoostedTrees(*(np.stack(part) for part in zip(*forest))) for forest in forests]


def _drawn_features(params: BoostingParams, count: int, round_: int) -> np.ndarray:
    """The features that the tree of each class may use in this round, in ascending order."""
    rng = np.random.default_rng([params.random_state, round_])
    drawn = max(1, int(params.colsample_bytree * count))
    allowed = rng.random((params.num_class, count)).argsort(axis=1) < drawn
    return np.nonzero(allowed)[1].reshape(params.num_class, drawn)


def with_probabilities(model: BoostedTrees, df: DataFrame, features: str = "features", out: str = "probabilities") -> DataFrame:
    """Add the probability of every class, as an array in class order."""
    ship_package(df.sparkSession)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def score(rows: pd.Series) -> pd.Series:
        parts = (model.probabilities(np.stack(rows[i : i + PIECE]).astype(float)) for i in range(0, len(rows), PIECE))
        return pd.Series([row for part in parts for row in part.tolist()])

    return df.withColumn(out, score(F.transform(features, lambda x: x.cast("double"))))


def most_likely(probabilities: str = "probabilities"):
    """The class of the highest probability, the smaller one of equals."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def predict(model: BoostedTrees, df: DataFrame, features: str = "features", out: str = "prediction") -> DataFrame:
    """Add the most likely class of every row."""
    return with_probabilities(model, df, features, "_probabilities").withColumn(out, most_likely("_probabilities")).drop("_probabilities")
