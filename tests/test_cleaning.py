"""Cleaners of numbers typed as text, on hand-picked dirty values."""

import pytest
from pyspark.sql import functions as F

from strata.functions.cleaning import clean_float, clean_int, duration_months, is_unusable


@pytest.mark.parametrize(
    "text, expected",
    [("28_", 28), ("-500", 500), ("-7.9", 7), (" 34", 34), ("1e3", 1000), ("1e-3", 1000), ("7_", 7), (None, 0), ("_", None), ("NA", None), ("12d", None)],
)
def test_clean_int(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(clean_int("s").alias("v")).first()["v"]
    assert got == expected


def test_clean_int_keeps_null_when_asked(spark):
    got = spark.createDataFrame([(None,), ("3",)], "s string").select(clean_int("s", null_as=None).alias("v")).collect()
    assert [r["v"] for r in got] == [None, 3]


@pytest.mark.parametrize("text, expected", [("25708.32_", 25708.32), ("-1.5", 1.5), (None, 0.0), ("abc", None)])
def test_clean_float(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(clean_float("s").alias("v")).first()["v"]
    assert got == expected


def test_clean_float_numeric_input_keeps_value(spark):
    rows = spark.createDataFrame([(-1743.5,), (None,), (1.0e-4,)], "x double").select(clean_float("x", numeric=True).alias("v")).collect()
    assert [r["v"] for r in rows] == [1743.5, 0.0, 1.0e-4]


@pytest.mark.parametrize(
    "text, expected",
    [("22 Years and 1 Months", 265), ("3 Yearsand 2 Months", 38), ("1 Year and 2 Months", 0), ("NA", 0), (None, 0), ("x 2 Years and 3 Months y", 27)],
)
def test_duration_months(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(duration_months("s").alias("v")).first()["v"]
    assert got == expected


def test_unusable_flags_only_non_numbers(spark):
    rows = spark.createDataFrame([("28_",), ("!@9#%8",), (None,), ("-4210",)], "s string").select(is_unusable("s").alias("u")).collect()
    assert [r["u"] for r in rows] == [False, True, False, False]
    assert spark.range(1).select(F.lit(1)).count() == 1
