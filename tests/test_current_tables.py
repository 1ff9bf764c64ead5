"""Tables that a second run replaces; the changed records are made up for the test."""

from pyspark.sql import functions as F

from strata.plans import credit, signals
from strata.sources.current import CurrentTables
from strata.sources.tables import read_input


def test_readers_see_the_tables_of_the_last_run_and_old_files_stay(spark, sf001, tmp_path):
    data_dir, records = str(tmp_path), read_input(spark, sf001, "credit_monthly")
    records.write.parquet(f"{data_dir}/credit_monthly.parquet")
    first = credit.gold_table(spark, data_dir)
    n_customers, tables = first.count(), CurrentTables(spark, data_dir)
    old = {name: tables.path(name) for name in ("bronze", "silver", "gold")}

    newest = records.groupBy("customer_id").agg(F.max_by(F.struct(*records.columns), F.struct("month", "id")).alias("r")).select("r.*")
    later = newest.where("customer_id <> 'CUS_0x3c5a'").limit(5).selectExpr("* EXCEPT (id, month, age)", "concat('later', id) AS id", "'2030-01' AS month", "'77' AS age")
    later.select(*records.columns).write.mode("append").parquet(f"{data_dir}/credit_monthly.parquet")
    credit.credit_layers(spark, data_dir)
    assert tables.read("bronze").count() == records.count() + 5
    assert tables.read("silver").where("month = '2030-01'").count() == tables.read("gold").where("age = 77").count() > 0
    assert all(tables.path(name) != path and spark.read.parquet(path).count() > 0 for name, path in old.items())
    assert first.count() == n_customers and first.where("age = 77").count() < tables.read("gold").where("age = 77").count()
    assert {tuple(r) for r in tables.versions().groupBy("name").agg(F.max("version")).collect()} == {(name, 2) for name in old}


def test_each_data_folder_has_its_own_tables(spark, sf001, odd_dir):
    smoothed = signals.signal_batch(spark, sf001).count()
    signals.signal_batch(spark, odd_dir)
    assert CurrentTables(spark, sf001).read("smoothed").count() == smoothed


def test_a_table_never_made_is_an_error(spark, tmp_path):
    try:
        CurrentTables(spark, str(tmp_path), str(tmp_path / "versions")).read("gold")
    except LookupError as error:
        assert "gold" in str(error)
    else:
        raise AssertionError("expected a LookupError")
