"""File layout of written tables: range clustering and compaction.

Both rewrite a table to a new path (never over the path being read):

* :func:`write_clustered` range-partitions on one key and sorts inside each
  file, so files hold disjoint, sorted key ranges and readers skip files by
  the Parquet min/max statistics of that key (one-column Z-ordering is exactly
  range clustering).
* :func:`compact` rewrites a table of many small files as
  ``ceil(total bytes / target)`` files without changing any row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.workspace import new_location

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


def write_clustered(df: DataFrame, path: str, key: str, n_files: int, fmt: str = "parquet") -> None:
    """Write ``df`` as at most ``n_files`` files with disjoint, sorted ``key`` ranges.

    Equal keys always land in one range partition, so one key never spans
    files.  ``repartitionByRange`` samples the key distribution, which keeps
    files even when a few keys are hot.
    """
    (
        df.repartitionByRange(max(1, int(n_files)), F.col(key))
        .sortWithinPartitions(F.col(key))
        .write.format(fmt)
        .mode("overwrite")
        .save(path)
    )


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of the table: ``file_path`` and ``file_size``; the files are listed, not read."""
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("file_path"), F.col("length").alias("file_size"))


def table_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the table's data files."""
    total = table_files(spark, path).agg(F.sum("file_size")).first()[0]
    return int(total or 0)


def compacted_file_count(total_bytes: int, target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def compact(
    spark: SparkSession,
    src: str,
    dst: str,
    target_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    cluster_key: str | None = None,
    fmt: str = "parquet",
) -> int:
    """Rewrite the table at ``src`` into ``dst`` as ``ceil(bytes / target)`` files.

    With ``cluster_key`` the rewrite keeps (or establishes) range clustering on
    that key; otherwise rows are spread round-robin.  Returns the file count
    asked for.
    """
    n = compacted_file_count(table_bytes(spark, src), target_bytes)
    df = spark.read.format(fmt).load(src)
    if cluster_key is not None:
        write_clustered(df, dst, cluster_key, n, fmt)
    else:
        df.repartition(n).write.format(fmt).mode("overwrite").save(dst)
    return n


def file_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of data files and their total bytes, aggregated on the executors."""
    row = table_files(spark, path).agg(F.count(F.lit(1)), F.sum("file_size")).first()
    return int(row[0]), int(row[1] or 0)


def needs_compaction(n_files: int, total_bytes: int, target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> bool:
    """More than one file, and files average under half the target size."""
    return n_files > 1 and total_bytes / n_files < target_bytes / 2


def write_sized_clustered(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    key: str,
    size_hint_bytes: int,
    target_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    fmt: str = "parquet",
) -> str:
    """Cluster ``df`` by ``key`` into files of about ``target_bytes``, compacting only if needed.

    The file count comes from ``size_hint_bytes`` (an estimate of the
    written size), so the table is normally clustered and compact after one
    write.  If the files still come out small, they are copied aside and
    written again as fewer files.  The table always ends at ``path``, which is returned.
    """
    write_clustered(df, path, key, compacted_file_count(size_hint_bytes, target_bytes), fmt)
    n_files, total = file_stats(spark, path)
    if needs_compaction(n_files, total, target_bytes):
        aside = new_location(spark, "uncompacted")
        spark.read.format(fmt).load(path).write.format(fmt).save(aside)
        write_clustered(spark.read.format(fmt).load(aside), path, key, compacted_file_count(total, target_bytes), fmt)
    return path
