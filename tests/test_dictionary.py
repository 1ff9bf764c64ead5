"""Dictionaries of many labels, joined to batches and streams; all labels are made up for the test."""

import pytest
from pyspark.sql import functions as F

from strata.operators.dictionary import frequency_dictionary, with_codes, with_labels

N = 20_000


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """Label ``k`` on one row, the label ``often`` on a third of all, and some rows without one."""
    path = str(tmp_path_factory.mktemp("labels") / "rows")
    label = F.when(F.col("id") < N, F.concat(F.lit("label "), F.format_string("%05d", "id"))).when(F.col("id") < 2 * N, "often")
    spark.range(2 * N + 10).select("id", label.alias("label")).write.parquet(path)
    return path


def test_twenty_thousand_labels_in_a_batch(spark, labelled):
    rows = spark.read.parquet(labelled)
    dictionary = frequency_dictionary(rows, "label")
    coded = with_codes(rows, dictionary, "label", "number", null="null")
    assert coded.columns == ["id", "label", "number"] and coded.count() == 2 * N + 10
    expected = F.when(F.col("label") == "often", 0.0).when(F.col("id") < N, F.col("id") + 1.0)
    assert coded.where(~F.col("number").eqNullSafe(expected)).count() == 0
    back = with_labels(coded, dictionary, "number", "again")
    assert back.where(~F.col("again").eqNullSafe(F.col("label"))).count() == 0
    unknown = with_codes(rows.limit(5).withColumn("label", F.lit("new")), dictionary, "label", "number")
    assert {r.number for r in unknown.collect()} == {N + 1.0}


def test_twenty_thousand_labels_in_a_stream(spark, labelled, tmp_path):
    rows = spark.read.parquet(labelled)
    frequency_dictionary(rows, "label").write.parquet(str(tmp_path / "dictionary"))
    dictionary = spark.read.parquet(str(tmp_path / "dictionary"))
    stream = with_codes(spark.readStream.schema(rows.schema).parquet(labelled), dictionary, "label", "number")
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start(str(tmp_path / "coded"))
    query.awaitTermination()
    coded = spark.read.parquet(str(tmp_path / "coded"))
    assert coded.count() == 2 * N + 10 and coded.where(F.col("number") == 0).count() == N
    assert coded.agg(F.count_distinct("number")).first()[0] == N + 2
