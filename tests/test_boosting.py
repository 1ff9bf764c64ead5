"""Boosted trees over several classes; all rows are made up for the test."""

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from strata.operators import boosting
from strata.operators.boosting import BoostedTrees, BoostingParams, Fit, fit_side_by_side, predict, with_probabilities

QUICK = BoostingParams(n_estimators=6, max_depth=3)


def made_rows(spark, n=3000):
    """Three classes told apart by two features together; a third feature is noise, and some values are missing."""
    rows = spark.range(n).select(
        F.col("id").cast("string").alias("customer_id"),
        (F.pmod(F.xxhash64("id"), F.lit(10))).cast("double").alias("a"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10))).cast("double").alias("b"),
        (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(5))).cast("double").alias("noise"),
        (F.col("id") % 5 + 1).cast("int").alias("fold"),
    )
    label = F.when((F.col("a") > 4) & (F.col("b") > 4), 2).when(F.col("a") > 4, 1).otherwise(0)
    a = F.when(F.col("a") == 9, F.lit(None).cast("double")).otherwise(F.col("a"))  # no value counts as the largest
    return rows.select("customer_id", "fold", label.alias("label"), F.array(a, "b", "noise").alias("features"))


def predictions(model, rows):
    return {r.customer_id: r.prediction for r in predict(model, rows).collect()}


def test_a_saved_model_predicts_as_the_one_in_memory(spark, tmp_path):
    rows = made_rows(spark)
    (model,) = fit_side_by_side(rows, [Fit(QUICK)])
    model.save(spark, str(tmp_path / "model"))
    loaded = BoostedTrees.load(spark, str(tmp_path / "model"))
    features = np.random.default_rng(1).uniform(-1, 11, (500, 3))
    assert (loaded.probabilities(features) == model.probabilities(features)).all()
    assert np.allclose(model.probabilities(features).sum(axis=1), 1)
    found = predictions(loaded, rows)
    assert all(found[r.customer_id] == r.label for r in rows.collect())


def test_models_side_by_side_equal_models_fitted_alone_on_their_rows(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_PARTITION", 700)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    rows = made_rows(spark)
    shallow = BoostingParams(n_estimators=6, max_depth=1, learning_rate=0.3, random_state=7)
    together = fit_side_by_side(rows, [Fit(QUICK, 2), Fit(QUICK), Fit(shallow, 4)], fold="fold")
    for model, (params, held_out) in zip(together, [(QUICK, 2), (QUICK, 0), (shallow, 4)]):
        (alone,) = fit_side_by_side(rows.where(F.col("fold") != held_out), [Fit(params)])
        chances = lambda fitted: fitted.probabilities(np.array([[a, b, c] for a in range(10) for b in range(10) for c in range(5)], float))
        assert chances(model) == pytest.approx(chances(alone), abs=1e-4)


def test_the_first_split_is_the_best_of_all(spark):
    rows = made_rows(spark, 800).withColumn("label", (F.col("label") > 0).cast("int"))
    params = BoostingParams(n_estimators=1, max_depth=1, subsample=1.1, colsample_bytree=1.0, num_class=2)
    (model,) = fit_side_by_side(rows, [Fit(params)])
    data = [([np.inf if x is None else x for x in r.features], r.label) for r in rows.collect()]
    x, y = np.array([f for f, _ in data]), np.array([label for _, label in data])
    gradient = 0.5 - (y == 0)

    def gain(feature, threshold):
        sides = [gradient[x[:, feature] <= threshold], gradient[x[:, feature] > threshold]]
        return sum(side.sum() ** 2 / (len(side) / 2 + 1) for side in sides)

    best = max(((f, t) for f in range(3) for t in np.unique(x[:, f])[:-1]), key=lambda split: gain(*split))
    assert (model.features[0, 0, 0], model.thresholds[0, 0, 0]) == best


def test_no_rows_and_one_class(spark):
    rows = made_rows(spark, 50)
    (empty,) = fit_side_by_side(rows.limit(0), [Fit(QUICK)])
    assert {round(p, 6) for r in with_probabilities(empty, rows).collect() for p in r.probabilities} == {round(1 / 3, 6)}
    (single,) = fit_side_by_side(rows.withColumn("label", F.lit(1)), [Fit(QUICK)])
    assert set(predictions(single, rows).values()) == {1}


def test_a_shallow_model_grows_no_deeper_beside_a_deep_one(spark):
    shallow, deep = fit_side_by_side(made_rows(spark, 300), [Fit(BoostingParams(n_estimators=2, max_depth=1)), Fit(BoostingParams(n_estimators=2, max_depth=3))])
    assert shallow.leaves.shape == (2, 3, 2) and deep.leaves.shape == (2, 3, 8)


def test_only_splits_reach_the_driver(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_PARTITION", 700)
    sizes, collect = [], RDD.collect

    def measured(rdd):
        found = collect(rdd)
        sizes.append(len(pickle.dumps(found)))
        return found

    monkeypatch.setattr(RDD, "collect", measured)
    fit_side_by_side(made_rows(spark), [Fit(BoostingParams(n_estimators=1, max_depth=3))])
    assert sizes and max(sizes) < 5_000


def test_more_rows_do_not_make_more_partitions_than_cores(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_PARTITION", 100)
    parts, pack = [], boosting._blocks
    monkeypatch.setattr(boosting, "_blocks", lambda train, *args: parts.append(train.rdd.getNumPartitions()) or pack(train, *args))
    fit_side_by_side(made_rows(spark), [Fit(BoostingParams(n_estimators=1, max_depth=1))])
    assert parts == [spark.sparkContext.defaultParallelism]
