"""The three recursive filters on worked examples, and packing order."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.functions.signals import SERIES_AT_ONCE, apply_by_length, iir_smooth, iir_smooth_feedback, iir_smooth_shifted, in_parts, pack_samples, register_smoothing


def smooth(spark, udf, x):
    return spark.createDataFrame([(x,)], "x array<double>").select(udf("x").alias("y")).first()["y"]


@pytest.mark.parametrize(
    "x, expected",
    [([1, 2, 3, 4], [1, 1.7, 2.61, 3.583]), ([1, 0, 0], [1, 0.3, 0.09]), ([5], [5]), ([], [])],
)
def test_batch_filter(spark, x, expected):
    assert np.allclose(smooth(spark, iir_smooth(), [float(v) for v in x]), expected)


@pytest.mark.parametrize(
    "x, expected",
    [([1, 2, 3, 4], [1, 1.3, 1.81, 2.467]), ([1, 0, 0], [1, 0.7, 0.49]), ([2, 2, 2], [2, 2, 2])],
)
def test_feedback_filter(spark, x, expected):
    assert np.allclose(smooth(spark, iir_smooth_feedback(), [float(v) for v in x]), expected)


@pytest.mark.parametrize(
    "x, expected",
    [([1, 2, 3, 4], [1.7, 2.61, 3.583, 0]), ([1, 0, 0], [0.3, 0.09, 0]), ([2, 2, 2], [2, 2, 0]), ([5], [0])],
)
def test_shifted_filter(spark, x, expected):
    assert np.allclose(smooth(spark, iir_smooth_shifted(), [float(v) for v in x]), expected)


def test_null_sample_gives_null(spark):
    rows = spark.createDataFrame([([1.0, None, 2.0],), (None,), ([1.0, 2.0],)], "x array<double>")
    got = [r["y"] for r in rows.select(iir_smooth()("x").alias("y")).collect()]
    assert got[0] is None and got[1] is None and np.allclose(got[2], [1.0, 1.7])


def test_sql_function_by_name(spark):
    register_smoothing(spark)
    spark.createDataFrame([([1.0, 2.0, 3.0, 4.0],)], "x array<double>").createOrReplaceTempView("signal_example")
    got = spark.sql("SELECT iir_smooth(x) AS a, iir_smooth_feedback(x) AS b, iir_smooth_shifted(x) AS c FROM signal_example").first()
    assert np.allclose(got["a"], [1, 1.7, 2.61, 3.583]) and np.allclose(got["b"], [1, 1.3, 1.81, 2.467])
    assert np.allclose(got["c"], [1.7, 2.61, 3.583, 0])


def test_pack_follows_column_number_not_name_order(spark):
    cols = [f"s{i:04d}" for i in range(12)]
    df = spark.createDataFrame([tuple(float(i) for i in range(12))], ", ".join(f"{c} double" for c in cols))
    got = df.select(pack_samples(cols).alias("x")).first()["x"]
    assert got == [float(i) for i in range(12)]
    assert df.select(F.size(pack_samples(cols))).first()[0] == 12


def test_batch_filter_full_width_matches_loop(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=2000)
    y = [x[0]]
    for v in x[1:]:
        y.append(0.7 * v + (1 - 0.7) * y[-1])
    assert np.allclose(smooth(spark, iir_smooth(), [float(v) for v in x]), y, rtol=0, atol=1e-12)


def test_sql_defined_filters_match_kernels(spark):
    from strata.functions.signals import register_sql_smoothing

    register_sql_smoothing(spark)
    rows = [([1.0, 2.0, 3.0, 4.0],), ([5.0],), ([],), (None,), ([1.0, None],)]
    spark.createDataFrame(rows, "x array<double>").createOrReplaceTempView("sql_signal_example")
    got = spark.sql(
        "SELECT iir_smooth_sql(x) AS a, iir_smooth_feedback_sql(x) AS b, iir_smooth_shifted_sql(x) AS c FROM sql_signal_example"
    ).collect()
    assert np.allclose(got[0]["a"], [1, 1.7, 2.61, 3.583]) and np.allclose(got[0]["b"], [1, 1.3, 1.81, 2.467])
    assert np.allclose(got[0]["c"], [1.7, 2.61, 3.583, 0])
    assert got[1]["a"] == [5.0] and got[1]["c"] == [0.0]
    assert got[2]["a"] == [] and got[3]["a"] is None and got[4]["a"] is None


def test_spread_never_shrinks_the_partition_count(spark):
    from strata.plans.signals import spread

    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(100).coalesce(1)).rdd.getNumPartitions() == cores
    many = spark.range(1000).repartition(cores * 3)
    assert spread(many).rdd.getNumPartitions() == cores * 3
    assert spread(many).count() == 1000


def test_named_sql_filter_matches_the_kernel_on_whole_recordings(spark, sf01):
    from strata.plans import signals

    by_sql = {r.recording_id: r.smoothed for r in signals.sql_smoothed_recordings(spark, sf01).collect()}
    by_kernel = {r.recording_id: r.smoothed for r in signals.signal_batch_feedback(spark, sf01).collect()}
    assert by_sql.keys() == by_kernel.keys()
    for key, smoothed in by_kernel.items():
        assert (smoothed is None) == (by_sql[key] is None)
        assert smoothed is None or np.allclose(smoothed, by_sql[key], rtol=0, atol=1e-12)


def test_a_large_batch_goes_through_the_kernel_in_bounded_parts():
    heights = []
    series = pd.Series([np.array([float(i), 1.0]) for i in range(2 * SERIES_AT_ONCE + 1)])
    doubled = apply_by_length(series, lambda block: heights.append(len(block)) or 2 * block)
    assert heights == [SERIES_AT_ONCE, SERIES_AT_ONCE, 1]
    assert [row.tolist() for row in doubled] == [[2.0 * i, 2.0] for i in range(len(series))]


def test_results_are_handed_on_before_the_rest_of_a_batch_is_worked_on():
    seen = []
    parts = in_parts(iter([pd.Series(range(5)), pd.Series(range(5, 7))]), lambda part: seen.append(len(part)) or part + 1, rows=2)
    assert next(parts).tolist() == [1, 2] and seen == [2]
    assert [value for part in parts for value in part] == [3, 4, 5, 6, 7]
    assert seen == [2, 2, 1, 2]
