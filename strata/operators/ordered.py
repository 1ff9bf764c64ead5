"""Ordered scans within groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task.  When one key holds a large share of all rows (a placeholder
customer, a busy producer) that task holds a large share of the whole table.

:func:`ordered_scan` first counts rows per key (partial aggregation, so the
count itself is skew-safe).  Keys of bounded size keep the plain window.
The rows of hot keys are range-partitioned on ``(key, order)``.  The range
partitioner samples the data, so a hot key is cut into several contiguous
*slices*.  The scan then runs in three steps, all native Spark:

1. a window over ``(slice, key)``: local positions, forward fills and sums;
2. a tiny summary per ``(slice, key)`` and a window over the slices of each
   key (a key spans at most as many slices as there are partitions), giving
   what each slice inherits from the slices before it;
3. a join of the local results with that carry on ``(slice, key)``; the local
   side is already hash-partitioned on those columns, so only the small carry
   side moves (and adaptive execution broadcasts it when it is small).

Rows with equal ``(key, order)`` values always share a slice, so ties behave
as in a single window.

The range bounds come from sampling, and the sampler is seeded per shuffle;
two evaluations of the slicing could therefore cut a key differently.  The
local step is materialised once with a reliable ``checkpoint()`` in the
shared checkpoint folder, so steps 2 and 3 see one fixed slicing, and the
lineage is cut (a lost executor never re-slices).  The checkpoint keeps the
hash partitioning on ``(slice, key)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.workspace import ensure_checkpoint_dir

SLICE = "_slice"


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


# Keys with more rows than this are sliced; the rest use one plain window.
DEFAULT_SPLIT_ABOVE = 5_000_000
# At most this many hot keys are listed on the driver; beyond it every key is sliced.
MAX_HOT_KEYS = 10_000
# Slices hold about this many rows at most.
SLICE_ROWS = 1_000_000


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list,
    value: str | None = None,
    *,
    position: str | None = None,
    last_value: str | None = None,
    first_value: str | None = None,
    running_sum: str | None = None,
    num_slices: int | None = None,
    split_above: int | None = DEFAULT_SPLIT_ABOVE,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add ordered per-group scans to ``df``.

    ``position``    1-based position of the row in ``order`` within its key.
    ``last_value``  last non-null ``value`` up to and including the row.
    ``first_value`` first non-null ``value`` of the whole key.
    ``running_sum`` sum of ``value`` up to and including the row.

    Keys holding more than ``split_above`` rows are *hot*: only their rows
    take the sliced path; every other key is scanned by one plain window
    (a single shuffle, one task per key, which is fine for a key of bounded
    size).  Finding the hot keys is one partial-aggregated count per key.
    ``split_above=None`` slices every key.  A caller that already holds the
    row count per key passes it as ``key_counts`` (``keys`` and ``_rows``).
    """
    outputs = {"position": position, "last_value": last_value, "first_value": first_value, "running_sum": running_sum}
    names = [n for n in outputs.values() if n]
    if split_above is None:
        num_slices = num_slices or _slice_count(df.sparkSession, df.count())
        sliced = _sliced_scan(df, keys, order, value, num_slices=num_slices, **outputs)
        return sliced.select(*df.columns, *names)
    counts = key_counts if key_counts is not None else df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    above = counts.where(F.col("_rows") > split_above)
    hot = above.select(*keys, "_rows").limit(MAX_HOT_KEYS + 1).collect()
    if not hot:
        return _window_scan(df, keys, order, value, **outputs).select(*df.columns, *names)
    if len(hot) > MAX_HOT_KEYS:
        num_slices = num_slices or _slice_count(df.sparkSession, counts.agg(F.sum("_rows")).first()[0])
        return _sliced_scan(df, keys, order, value, num_slices=num_slices, **outputs).select(*df.columns, *names)
    renamed = {k: f"_hot_{i}" for i, k in enumerate(keys)}
    num_slices = num_slices or _slice_count(df.sparkSession, sum(row[-1] for row in hot))
    hot_keys = df.sparkSession.createDataFrame([row[:-1] for row in hot], df.select(*keys).schema).withColumnsRenamed(renamed)
    is_hot = reduce(Column.__and__, (df[k].eqNullSafe(hot_keys[h]) for k, h in renamed.items()))
    cold = df.join(F.broadcast(hot_keys), is_hot, "left_anti")
    warm = df.join(F.broadcast(hot_keys), is_hot, "left_semi")
    return (
        _window_scan(cold, keys, order, value, **outputs)
        .select(*df.columns, *names)
        .unionByName(_sliced_scan(warm, keys, order, value, num_slices=num_slices, **outputs).select(*df.columns, *names))
    )


def _slice_count(spark: SparkSession, rows: int) -> int:
    """Slices for so many rows: as many as a shuffle has partitions, and more for more rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // SLICE_ROWS))


def _window_scan(df, keys, order, value, position=None, last_value=None, first_value=None, running_sum=None) -> DataFrame:
    """The same scans as one window per key (for keys of bounded size)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    extra = {}
    if position:
        extra[position] = F.count(F.lit(1)).over(upto)
    if value is not None:
        v = F.col(value)
        if last_value:
            extra[last_value] = F.last(v, ignorenulls=True).over(upto)
        if first_value:
            extra[first_value] = F.first(v, ignorenulls=True).over(whole)
        if running_sum:
            extra[running_sum] = F.sum(v).over(upto)
    return df.withColumns(extra)


def _sliced_scan(
    df: DataFrame,
    keys: list[str],
    order: list,
    value: str | None = None,
    *,
    num_slices: int,
    position: str | None = None,
    last_value: str | None = None,
    first_value: str | None = None,
    running_sum: str | None = None,
) -> DataFrame:
    """The sliced scan described in the module docstring."""
    spark = df.sparkSession
    order_cols = _cols(order)
    key_cols = _cols(keys)

    sliced = df.repartitionByRange(num_slices, *key_cols, *order_cols).withColumn(SLICE, F.spark_partition_id())

    w = Window.partitionBy(SLICE, *keys).orderBy(*order_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = sliced.withColumn("_lpos", F.count(F.lit(1)).over(upto))
    if value is not None:
        v = F.col(value)
        local = (
            local.withColumn("_llast", F.last(v, ignorenulls=True).over(upto))
            .withColumn("_lfirst", F.first(v, ignorenulls=True).over(whole))
            .withColumn("_lsum", F.sum(v).over(upto))
        )

    ensure_checkpoint_dir(spark)
    local = local.checkpoint(eager=True)

    aggs = [F.max("_lpos").alias("_sn")]
    if value is not None:
        aggs += [
            F.max_by("_llast", "_lpos").alias("_slast"),
            F.max("_lfirst").alias("_sfirst"),
            F.max_by("_lsum", "_lpos").alias("_ssum"),
        ]
    summary = local.groupBy(SLICE, *keys).agg(*aggs)

    sw = Window.partitionBy(*keys).orderBy(SLICE)
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    every = sw.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry_cols = [F.col(SLICE), *key_cols, F.coalesce(F.sum("_sn").over(before), F.lit(0)).alias("_cn")]
    if value is not None:
        carry_cols += [
            F.last("_slast", ignorenulls=True).over(before).alias("_clast"),
            F.first("_sfirst", ignorenulls=True).over(every).alias("_cfirst"),
            F.sum("_ssum").over(before).alias("_csum"),
        ]
    carry = summary.select(*carry_cols)

    # Null is a key like any other, so keys are compared null-safely.
    inherited = {k: f"_carry_{i}" for i, k in enumerate([SLICE, *keys])}
    carry = carry.withColumnsRenamed(inherited)
    same = reduce(Column.__and__, (local[k].eqNullSafe(carry[c]) for k, c in inherited.items()))
    out = local.join(carry, same).drop(*inherited.values())
    extra = {}
    if position:
        extra[position] = F.col("_lpos") + F.col("_cn")
    if value is not None:
        if last_value:
            extra[last_value] = F.coalesce(F.col("_llast"), F.col("_clast"))
        if first_value:
            extra[first_value] = F.col("_cfirst")
        if running_sum:
            extra[running_sum] = F.when(
                F.col("_lsum").isNotNull() | F.col("_csum").isNotNull(),
                F.coalesce(F.col("_lsum"), F.lit(0)) + F.coalesce(F.col("_csum"), F.lit(0)),
            )
    out = out.withColumns(extra)
    internal = [SLICE, "_lpos", "_cn", "_llast", "_lfirst", "_lsum", "_clast", "_cfirst", "_csum"]
    return out.drop(*[c for c in internal if c in out.columns])


def forward_fill(df: DataFrame, key: str, order: list, col: str, out: str, **scan) -> DataFrame:
    """Last non-null ``col`` so far within ``key`` in ``order`` (null before the first)."""
    return ordered_scan(df, [key], order, col, last_value=out, **scan)


def group_fill(df: DataFrame, key: str, order: list, col: str, out: str, **scan) -> DataFrame:
    """Fill forward within ``key``, then fill leading gaps backward from the first value.

    A key with no value at all stays null.  Present values are never changed,
    and applying the fill again changes nothing.
    """
    scanned = ordered_scan(df, [key], order, col, last_value="_fwd", first_value="_bwd", **scan)
    return scanned.withColumn(out, F.coalesce(F.col("_fwd"), F.col("_bwd"))).drop("_fwd", "_bwd")


def position_in_group(df: DataFrame, keys: list[str], order: list, out: str, **scan) -> DataFrame:
    """1-based row number within ``keys`` in ``order`` (ties numbered consecutively)."""
    return ordered_scan(df, keys, order, position=out, **scan)


def running_total(df: DataFrame, keys: list[str], order: list, col: str, out: str, **scan) -> DataFrame:
    """Cumulative sum of ``col`` within ``keys`` in ``order``, up to and including each row."""
    return ordered_scan(df, keys, order, col, running_sum=out, **scan)


def preview_rows(df: DataFrame, order: list, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-n that Spark plans as a partial sort per task."""
    return df.orderBy(*_cols(order)).limit(n)
