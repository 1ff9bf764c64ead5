"""Seeded, shuffled k-fold assignment with exactly balanced folds.

Rows are ordered by a seeded hash of their key (ties by the key) and
numbered in slices, so no task holds them all; row ``p`` goes to fold
``p mod k + 1``.  Folds therefore hold ``floor(n/k)`` or ``ceil(n/k)`` rows,
look shuffled, and do not depend on partitioning or collected row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ordered import position_in_group


def kfold_assign(df: DataFrame, key: str, k: int = 5, seed: int = 42, out: str = "fold") -> DataFrame:
    """Add ``out`` (1..k) to every row of ``df``; ``key`` must be unique."""
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))).withColumn("_all", F.lit(0))
    numbered = position_in_group(hashed, ["_all"], [F.col("_h").asc(), F.col(key).asc()], "_p", split_above=None)
    return numbered.withColumn(out, (F.pmod(F.col("_p") - 1, F.lit(k)) + 1).cast("int")).drop("_h", "_all", "_p")
