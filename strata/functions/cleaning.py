"""Cleaners for numbers typed as text, as native Spark expressions.

Each takes and returns a ``Column``, so cleaning stays inside whole-stage
code generation and Catalyst can still push filters through it (a Python UDF
would be opaque and row-at-a-time).

The dirty values look like ``34_``, `` 34``, ``-4210`` or ``7.9``: spaces and
underscores are deleted, and so is every ``-`` unless negatives are allowed,
then the rest must be a decimal number (an exponent is allowed).  Text that
still is not a number becomes null; ``null_as`` says what a null input gives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number, optionally with an exponent, after marks are deleted.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# "22 Years and 1 Months"; unanchored and case-sensitive, first match wins.
DURATION_PATTERN = r"(\d+) Years\s*and\s*(\d+) Months"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_marks(c, allow_neg: bool = False) -> Column:
    """Delete spaces, ``_`` and (unless ``allow_neg``) every ``-``."""
    return F.translate(_col(c), " _" if allow_neg else " _-", "")


def parse_decimal(c, allow_neg: bool = False) -> Column:
    """Text to double after deleting marks; null when it is still not a number."""
    s = strip_marks(c, allow_neg)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(T.DoubleType()))


def is_unusable(c, allow_neg: bool = False) -> Column:
    """True for non-null text that is not a decimal number once marks are deleted."""
    return _col(c).isNotNull() & ~strip_marks(c, allow_neg).rlike(DECIMAL_PATTERN)


def has_marks(c) -> Column:
    """True for non-null text holding a space, ``_`` or ``-``."""
    return _col(c).rlike("[ _-]")


def clean_float(c, allow_neg: bool = False, null_as: float | None = 0.0, numeric: bool = False) -> Column:
    """Clean a money-like value to double.

    ``numeric=True`` is for a column that already has a numeric type: its
    value is kept (as an absolute value unless ``allow_neg``) instead of being
    passed through text.
    """
    if numeric:
        x = _col(c).cast(T.DoubleType())
        v = x if allow_neg else F.abs(x)
    else:
        v = parse_decimal(c, allow_neg)
    return v if null_as is None else F.when(_col(c).isNull(), F.lit(float(null_as))).otherwise(v)


def clean_int(c, allow_neg: bool = False, null_as: int | None = 0) -> Column:
    """Clean a count to int: parse as a decimal number, then truncate toward zero."""
    v = parse_decimal(c, allow_neg).try_cast(T.IntegerType())
    return v if null_as is None else F.when(_col(c).isNull(), F.lit(int(null_as))).otherwise(v)


def duration_months(c, pattern: str = DURATION_PATTERN, years_group: int = 1, months_group: int = 2) -> Column:
    """``"Y Years and M Months"`` to ``12*Y + M``; a miss or null gives 0."""
    years = F.regexp_extract(_col(c), pattern, years_group).try_cast(T.IntegerType())
    months = F.regexp_extract(_col(c), pattern, months_group).try_cast(T.IntegerType())
    return F.coalesce(years, F.lit(0)) * 12 + F.coalesce(months, F.lit(0))
