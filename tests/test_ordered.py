"""The skew-safe ordered scan equals a plain per-group scan, for any slicing."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.ordered import forward_fill, group_fill, ordered_scan, position_in_group, running_total

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", "c"]),
        st.integers(0, 30),
        st.one_of(st.none(), st.integers(-5, 50)),
    ),
    min_size=1,
    max_size=120,
)


def brute(rows):
    df = pd.DataFrame(rows, columns=["k", "o", "v"])
    df["id"] = range(len(df))
    df = df.sort_values(["k", "o", "id"])
    df["ffill"] = df.groupby("k")["v"].transform(lambda s: s.ffill())
    df["first"] = df.groupby("k")["v"].transform(lambda s: s.dropna().iloc[0] if s.notna().any() else None)
    df["pos"] = df.groupby("k").cumcount() + 1
    df["cum"] = df.groupby("k")["v"].transform(lambda s: s.astype("float64").fillna(0.0).cumsum())
    df["seen"] = df.groupby("k")["v"].transform(lambda s: s.notna().cumsum() > 0)
    return df


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, slices=st.integers(1, 9), split_above=st.sampled_from([None, 0, 5, 10_000]))
def test_scan_matches_brute_force(spark, rows, slices, split_above):
    sdf = spark.createDataFrame([(k, o, v, i) for i, (k, o, v) in enumerate(rows)], "k string, o int, v int, id int")
    got = ordered_scan(
        sdf, ["k"], [F.col("o"), F.col("id")], "v", position="pos", last_value="ffill", first_value="first", running_sum="cum",
        num_slices=slices, split_above=split_above,
    ).toPandas().sort_values("id")
    assert list(got.columns) == ["k", "o", "v", "id", "pos", "ffill", "first", "cum"]
    want = brute(rows).sort_values("id")
    assert list(got["pos"]) == list(want["pos"])
    assert [None if pd.isna(x) else int(x) for x in got["ffill"]] == [None if pd.isna(x) else int(x) for x in want["ffill"]]
    assert [None if pd.isna(x) else int(x) for x in got["first"]] == [None if pd.isna(x) else int(x) for x in want["first"]]
    for g, w, hv in zip(got["cum"], want["cum"], want["seen"]):
        assert (pd.isna(g) and not hv) or int(g) == int(w)


def test_group_fill_example(spark):
    df = spark.createDataFrame([("c", i, v) for i, v in enumerate([None, 3, None, 5, None])], "k string, o int, v int")
    out = group_fill(df, "k", [F.col("o")], "v", "f").orderBy("o").collect()
    assert [r["f"] for r in out] == [3, 3, 3, 5, 5]
    again = group_fill(group_fill(df, "k", [F.col("o")], "v", "f").drop("v").withColumnRenamed("f", "v"), "k", [F.col("o")], "v", "f")
    assert [r["f"] for r in again.orderBy("o").collect()] == [3, 3, 3, 5, 5]


def test_forward_fill_keeps_leading_gap(spark):
    df = spark.createDataFrame([("c", 0, None), ("c", 1, 4), ("c", 2, None)], "k string, o int, v int")
    assert [r["f"] for r in forward_fill(df, "k", [F.col("o")], "v", "f").orderBy("o").collect()] == [None, 4, 4]


def test_positions_of_hot_key_are_dense(spark):
    df = spark.range(5000).select(F.lit("hot").alias("k"), F.col("id").alias("o"))
    pos = position_in_group(df, ["k"], [F.col("o")], "p", num_slices=7, split_above=100)
    agg = pos.agg(F.min("p"), F.max("p"), F.countDistinct("p")).first()
    assert tuple(agg) == (1, 5000, 5000)
    assert pos.where(F.col("p") != F.col("o") + 1).count() == 0


def test_running_total_over_slices(spark):
    df = spark.range(1000).select(F.lit("k").alias("g"), F.col("id").alias("o"), F.lit(2).alias("n"))
    out = running_total(df, ["g"], [F.col("o")], "n", "cum", num_slices=5, split_above=None)
    assert out.where(F.col("cum") != (F.col("o") + 1) * 2).count() == 0
