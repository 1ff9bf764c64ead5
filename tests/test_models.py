"""Folds, ridge fits, shapelet distances and the signal model."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.folds import kfold_assign
from strata.operators.ridge import fit_ridge, predict_expr
from strata.operators.shapelets import window_distances, znorm
from tests.conftest import data_root


def test_folds_are_balanced_and_stable(spark):
    df = spark.range(1003).select(F.format_string("c%d", "id").alias("k"))
    a = kfold_assign(df, "k", 5, 42)
    sizes = sorted(r["count"] for r in a.groupBy("fold").count().collect())
    assert sizes == [200, 200, 201, 201, 201]
    b = kfold_assign(df.repartition(7), "k", 5, 42)
    assert a.join(b, ["k", "fold"]).count() == 1003
    first = [r["fold"] for r in a.orderBy("k").limit(20).collect()]
    assert len(set(first)) > 1


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(int)
    df = spark.createDataFrame([([float(v) for v in row], int(c)) for row, c in zip(x, y)], "x array<double>, c int")
    coefs = fit_ridge(df, "x", "c", [0, 1], alpha=1.0)
    t = np.where(y == 1, 1.0, -1.0)
    xc = x - x.mean(axis=0)
    w = np.linalg.solve(xc.T @ xc + np.eye(3), xc.T @ (t - t.mean()))
    b = t.mean() - x.mean(axis=0) @ w
    got_b, got_w = coefs[1]
    assert got_b == pytest.approx(b, abs=1e-8) and np.allclose(got_w, w, atol=1e-8)
    pred = df.select(predict_expr("x", [0, 1], coefs).alias("p"), "c").toPandas()
    assert (pred["p"] == pred["c"]).mean() > 0.9


def test_distance_zero_for_planted_shape():
    shape = np.sin(np.pi * np.arange(64) / 63)
    series = np.zeros(500)
    series[100:164] = 3 * shape + 2
    block = np.stack([series, np.arange(500.0)])
    d = window_distances(block, shape)
    assert d[0] == pytest.approx(0.0, abs=1e-9)
    w = znorm(np.arange(64.0))
    assert d[1] == pytest.approx(np.mean((znorm(shape) - w) ** 2), abs=1e-9)


def test_flat_window_normalizes_to_zeros():
    shape = np.arange(8.0)
    block = np.ones((1, 20))
    assert window_distances(block, shape)[0] == pytest.approx(1.0)


def test_signal_model_round_trip(spark):
    from strata.plans.signal_model import model_roundtrip, train_signal

    data_dir = os.path.join(data_root(), "sf0.01")
    trained = train_signal(spark, data_dir).toPandas()
    assert len(trained) > 0 and trained["prediction"].notna().all()
    rt = model_roundtrip(spark, data_dir).toPandas()
    assert (rt["prediction_before"] == rt["prediction_after"]).all()
    assert rt["label_after"].notna().all()
