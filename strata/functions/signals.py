"""Pulse-signal kernels: packing wide samples and first-order recursive filters.

A recording arrives as 2,000 sample columns.  :func:`pack_samples` turns them
into one ``array<double>`` straight after the scan (a projection of 2,000
fields is too wide for whole-stage code generation; one array column is not).

The recursive filter ``y[i] = a*x[i] + b*y[i-1]`` cannot be a window (a
window cannot read its own previous output) and building the array with SQL
``aggregate`` copies it at every step.  It runs as a scalar pandas UDF over
Arrow batches: recordings of equal length are stacked into a matrix and the
recursion steps through time once, vectorized across all rows of the batch.

Three variants exist because three smoothing rules are in use:

* ``iir_smooth``          ``y[i] = a*x[i] + (1-a)*y[i-1]``, ``y[0] = x[0]``;
* ``iir_smooth_feedback`` the weights swapped: ``(1-a)*x[i] + a*y[i-1]``;
* ``iir_smooth_shifted``  ``iir_smooth`` moved left one step, ending in 0.

A recording with any null sample gives null; an empty array stays empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.workspace import ship_package

DEFAULT_ALPHA = 0.7

SERIES = T.ArrayType(T.DoubleType())
#: A kernel gets so many series at once, so that its working copies stay small however large a batch is.
SERIES_AT_ONCE = 256
#: The same for rows that each hold the series of one message.
MESSAGES_AT_ONCE = 32


def pack_samples(sample_cols: list[str]) -> Column:
    """The listed sample columns, in the given order, as one ``array<double>``.

    Built as one SQL expression: thousands of separate ``Column`` objects
    would each cost a round trip between Python and the JVM.
    """
    fields = ", ".join(f"`{c}`" for c in sample_cols)
    return F.expr(f"CAST(array({fields}) AS array<double>)")


def recursive_filter(x: np.ndarray, new_weight: float, prev_weight: float) -> np.ndarray:
    """Apply ``y[i] = new_weight*x[i] + prev_weight*y[i-1]`` along the last axis (``y[0] = x[0]``)."""
    y = np.empty_like(x)
    if x.shape[-1] == 0:
        return y
    y[..., 0] = x[..., 0]
    for i in range(1, x.shape[-1]):
        y[..., i] = new_weight * x[..., i] + prev_weight * y[..., i - 1]
    return y


def shift_left(y: np.ndarray) -> np.ndarray:
    """Drop the first step and end with 0, keeping the length."""
    z = np.zeros_like(y)
    if y.shape[-1] > 1:
        z[..., :-1] = y[..., 1:]
    return z


def apply_by_length(series: pd.Series, kernel) -> pd.Series:
    """Run ``kernel`` on matrices of equal-length rows, of bounded height; null or gappy rows give None."""
    out = [None] * len(series)
    groups: dict[int, list[int]] = {}
    arrays = []
    for i, s in enumerate(series):
        if s is None:
            arrays.append(None)
            continue
        a = np.asarray(s, dtype=np.float64)
        if np.isnan(a).any():
            arrays.append(None)
            continue
        arrays.append(a)
        groups.setdefault(a.shape[0], []).append(i)
    for same in groups.values():
        for start in range(0, len(same), SERIES_AT_ONCE):
            idx = same[start : start + SERIES_AT_ONCE]
            for row, i in zip(kernel(np.stack([arrays[i] for i in idx])), idx):
                out[i] = row
    return pd.Series(out, dtype=object)


def in_parts(batches: Iterator[pd.Series], work: Callable[[pd.Series], pd.Series], rows: int = SERIES_AT_ONCE) -> Iterator[pd.Series]:
    """Results of ``work`` on a few rows at a time, handed on one by one: no second copy of a batch is ever held."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield work(batch.iloc[start : start + rows])


def smoothing_udf(new_weight: float, prev_weight: float, shifted: bool = False):
    """A pandas UDF ``array<double> -> array<double>`` for one smoothing rule."""

    ship_package()

    def kernel(block: np.ndarray) -> np.ndarray:
        y = recursive_filter(block, new_weight, prev_weight)
        return shift_left(y) if shifted else y

    @F.pandas_udf(SERIES)
    def smooth(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return in_parts(batches, lambda series: apply_by_length(series, kernel))

    return smooth


def nested_smoothing_udf(new_weight: float, prev_weight: float, shifted: bool = False):
    """The same rule over ``array<array<double>>``: each inner series smoothed on its own.

    Used where a message carries a batch of recordings that must stay one
    unit; the inner series of a few messages are smoothed in one pass.
    """
    ship_package()

    def kernel(block: np.ndarray) -> np.ndarray:
        y = recursive_filter(block, new_weight, prev_weight)
        return shift_left(y) if shifted else y

    def smooth_messages(messages: pd.Series) -> pd.Series:
        flat, owners = [], []
        for i, rows in enumerate(messages):
            if rows is None:
                continue
            for r in rows:
                flat.append(r)
                owners.append(i)
        done = apply_by_length(pd.Series(flat, dtype=object), kernel) if flat else pd.Series([], dtype=object)
        out = [None if rows is None else [] for rows in messages]
        for owner, y in zip(owners, done):
            out[owner].append(y)
        return pd.Series(out, dtype=object)

    @F.pandas_udf(T.ArrayType(SERIES))
    def smooth_nested(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return in_parts(batches, smooth_messages, MESSAGES_AT_ONCE)

    return smooth_nested


def iir_smooth(alpha: float = DEFAULT_ALPHA):
    return smoothing_udf(alpha, 1.0 - alpha)


def iir_smooth_feedback(alpha: float = DEFAULT_ALPHA):
    return smoothing_udf(1.0 - alpha, alpha)


def iir_smooth_shifted(alpha: float = DEFAULT_ALPHA):
    return smoothing_udf(alpha, 1.0 - alpha, shifted=True)


def register_smoothing(spark: SparkSession, alpha: float = DEFAULT_ALPHA) -> None:
    """Make the three filters callable by name from SQL (``iir_smooth(samples)`` ...)."""
    spark.udf.register("iir_smooth", iir_smooth(alpha))
    spark.udf.register("iir_smooth_feedback", iir_smooth_feedback(alpha))
    spark.udf.register("iir_smooth_shifted", iir_smooth_shifted(alpha))


# The SQL-defined filters work through a series in pieces of this many samples.
SQL_PIECE = 64


def register_sql_smoothing(spark: SparkSession, alpha: float = DEFAULT_ALPHA) -> None:
    """SQL-defined variants (``iir_smooth_sql`` ...) that need no Python worker.

    ``iirf`` is the short name of ``iir_smooth_feedback_sql``.  A fold copies the
    output it has built at every step, so each piece of the series is folded on
    its own, starting from the last output of the piece before it; a step then
    copies one piece at most, not the whole series.
    """
    new, prev = f"{alpha!r}D", f"{round(1 - alpha, 15)!r}D"
    rules = {
        "iir_smooth_sql": (new, prev, False),
        "iir_smooth_feedback_sql": (prev, new, False),
        "iirf": (prev, new, False),
        "iir_smooth_shifted_sql": (new, prev, True),
    }
    for name, (new_w, prev_w, shifted) in rules.items():
        piece = (
            f"aggregate(slice(x, 2 + p * {SQL_PIECE}, {SQL_PIECE}), array(element_at(element_at(done, -1), -1)), "
            f"(y, v) -> concat(y, array({new_w} * v + {prev_w} * element_at(y, -1))))"
        )
        smoothed = (
            f"flatten(aggregate(sequence(0, CAST((size(x) - 2) DIV {SQL_PIECE} AS int)), array(array(x[0])), "
            f"(done, p) -> concat(done, array(slice({piece}, 2, {SQL_PIECE})))))"
        )
        if shifted:
            smoothed = f"concat(slice({smoothed}, 2, size(x) - 1), array(0D))"
        spark.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(x ARRAY<DOUBLE>) RETURNS ARRAY<DOUBLE>
            RETURN CASE WHEN x IS NULL OR exists(x, v -> v IS NULL) THEN NULL
                        WHEN size(x) = 0 THEN x
                        ELSE {smoothed} END"""
        )
