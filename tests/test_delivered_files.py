"""Jobs that start from files as delivered: run logs and credit records in CSV."""

import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import types as T

from strata.operators.boosting import BoostingParams
from strata.plans import credit, tabular
from strata.sources.csv_records import csv_records
from strata.sources.schemas import CREDIT_MONTHLY
from strata.sources.tables import BROKEN_LINE, read_delivered_csv

LOG = """resource;stage;value
TIME;OVERALL TIME;1.0
RAM;INIT STAGE;10.0
RAM;INIT STAGE;10.0
RAM;BEFORE ACTION TRIGGER;
RAM;BEFORE ACTION TRIGGER;
RAM;FINAL STAGE;12.0
RAM;FINAL STAGE;13.0
TIME;OVERALL TIME;5.0
RAM;INIT STAGE;20.0
RAM;INIT STAGE;21.0
"""


@pytest.fixture
def folder():
    return Path(tempfile.mkdtemp(prefix="delivered-"))


def test_delivered_csv_keeps_text_and_marks_broken_lines(spark, folder):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()), T.StructField("n", T.IntegerType())])
    (folder / "one.csv").write_text('a,b,n\n" x, ""y"" ", z ,1\n"two\nlines",,2\n"",b\\,\nshort,line\nwrong,type,x\n')
    rows = read_delivered_csv(spark, str(folder), schema)
    whole = rows.where(f"{BROKEN_LINE} IS NULL").collect()
    assert {(r.a, r.b, r.n) for r in whole} == {(' x, "y" ', " z ", 1), ("two\nlines", None, 2), ("", "b\\", None)}
    broken = rows.where(f"{BROKEN_LINE} IS NOT NULL").collect()
    assert {(r.file_name, r[BROKEN_LINE]) for r in broken} == {("one.csv", "short,line"), ("one.csv", "wrong,type,x")}


def test_one_csv_file_is_cut_by_many_tasks_into_the_same_records(spark, folder):
    """Made-up text with quotes, commas and line ends, read in blocks of a few hundred bytes."""
    rng = random.Random(1)
    parts = ["x", " ", ",", "\n", '"', "é", "word\n\n", '",', "long " * 80]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 6))), rng.choice([None, "plain", 'in"side'])) for i in range(2000)]
    quoted = lambda text: '"' + text.replace('"', '""') + '"'
    lines = [f"{i},{quoted(text)},{'' if other is None else other}" for i, text, other in rows]
    (folder / "one.csv").write_text("i,text,other\n" + "\n".join(lines) + "\n")
    (folder / "two.csv").write_text("i,text,other\n-1,\"open\nto the end\n")
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("text", T.StringType()), T.StructField("other", T.StringType())])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for block in ("700", "30k", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", block)
            found = read_delivered_csv(spark, str(folder / "one.csv"), schema)
            assert sorted(tuple(r)[:3] for r in found.where(f"{BROKEN_LINE} IS NULL").collect()) == rows
            assert csv_records(spark, str(folder)).where("is_first").count() == 2
            assert csv_records(spark, str(folder / "two.csv")).where("NOT is_first").first().record == '-1,"open\nto the end'
            if block == "700":
                assert spark.read.text(str(folder / "one.csv")).rdd.getNumPartitions() > 50
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_the_credit_chain_parses_delivered_files_once(spark, folder, monkeypatch):
    """Two made-up records and a line that is cut short."""
    names = CREDIT_MONTHLY.names
    (folder / "one.csv").write_text("\n".join([",".join(names), "a" + "," * (len(names) - 1), "b" + "," * (len(names) - 1), "short,line"]) + "\n")
    parsed = spark.sparkContext.accumulator(0)

    def counted(*args):
        def count(batches):
            for batch in batches:
                parsed.add(batch.num_rows)
                yield batch

        rows = read_delivered_csv(*args)
        return rows.mapInArrow(count, rows.schema)

    monkeypatch.setattr(credit, "read_delivered_csv", counted)
    paths = credit.run_credit_chain_from_csv(spark, str(folder), str(folder / "layers"))
    assert spark.read.parquet(paths["bronze"]).count() == 2 and spark.read.parquet(paths["broken_lines"]).count() == 1
    assert parsed.value == 3


def test_new_records_are_scored_without_their_own_score(spark, sf01):
    scored = tabular.score_new_records(spark, sf01, params=BoostingParams(n_estimators=5)).toPandas()
    known = scored[scored.credit_score.notna()]
    assert scored.id.is_unique and scored.credit_score.isna().any() and set(scored.predicted_score) <= {"Poor", "Standard", "Good"}
    right = (known.credit_score == known.predicted_score).mean()
    assert right >= known.credit_score.value_counts(normalize=True).max() + 0.10
