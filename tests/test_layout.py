"""File layout: clustered files hold disjoint sorted key ranges; compaction sizes files."""

import os
import tempfile

from pyspark.sql import functions as F

from strata.sources.layout import (
    compact,
    compacted_file_count,
    file_stats,
    needs_compaction,
    table_bytes,
    table_files,
    write_clustered,
    write_sized_clustered,
)


def test_clustered_files_have_disjoint_ranges(spark):
    out = tempfile.mkdtemp(prefix="clustered-") + "/t"
    df = spark.range(20000).select(F.format_string("0x%05x", (F.col("id") * 7919) % 20000).alias("id"), F.col("id").alias("v"))
    write_clustered(df.union(df.limit(50)), out, "id", 8)
    files = (
        spark.read.parquet(out)
        .groupBy("_metadata.file_path")
        .agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n"))
        .orderBy("lo")
        .collect()
    )
    assert 1 < len(files) <= 8
    for a, b in zip(files, files[1:]):
        assert a["hi"] < b["lo"]
    assert sum(f["n"] for f in files) == 20050


def test_compaction_file_count(spark):
    src = tempfile.mkdtemp(prefix="small-") + "/t"
    spark.range(5000).repartition(40).write.parquet(src)
    total = table_bytes(spark, src)
    dst = tempfile.mkdtemp(prefix="compact-") + "/t"
    target = max(1, total // 3)
    n = compact(spark, src, dst, target_bytes=target)
    assert n == compacted_file_count(total, target) == 4
    assert table_files(spark, dst).count() == n
    assert spark.read.parquet(dst).exceptAll(spark.read.parquet(src)).count() == 0
    assert os.path.exists(dst)


def test_file_stats_and_compaction_rule(spark):
    out = tempfile.mkdtemp(prefix="stats-") + "/t"
    spark.range(5000).repartition(5).write.parquet(out)
    n, total = file_stats(spark, out)
    assert n == 5
    assert total == table_bytes(spark, out)
    assert needs_compaction(n, total)
    assert not needs_compaction(1, total)
    assert not needs_compaction(2, 2 * 100 * 2**20)


def test_sized_write_compacts_small_files(spark):
    root = tempfile.mkdtemp(prefix="sized-")
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"))
    final = write_sized_clustered(spark, df, f"{root}/t", "k", size_hint_bytes=4 * 2**30)
    assert final == f"{root}/t"
    assert file_stats(spark, final)[0] == 1
    assert sorted(r["v"] for r in spark.read.parquet(final).collect()) == list(range(3000))
