"""The credit layers: raw monthly records to bronze, silver and gold tables.

* bronze - the raw records landed unchanged, with a declared schema;
* silver - ten typed, cleaned columns; rows that stay incomplete are dropped;
* gold   - one ML-ready profile per customer from its latest silver record,
  with the credit score coded by descending frequency.

Every stage reads only the table the stage before wrote.  Silver is laid out
clustered by ``id`` and gold by ``customer_id``, each then compacted, so
readers skip files by key range.

Nothing here calls Python per row: the cleaners are native expressions, the
latest record per customer is an aggregate (map-side partial aggregation
keeps the placeholder customer, which holds a tenth of all rows, from
landing on one task) and the dictionary is a map literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cleaning import (
    DURATION_PATTERN,
    clean_float,
    clean_int,
    duration_months,
    has_marks,
    is_unusable,
    parse_decimal,
)
from strata.operators.dictionary import frequency_dictionary, with_codes
from strata.operators.ordered import forward_fill, group_fill, position_in_group
from strata.sources.current import CurrentTables
from strata.sources.layout import compact, compacted_file_count, table_bytes, write_clustered, write_sized_clustered
from strata.sources.schemas import CREDIT_MONTHLY
from strata.sources.tables import BROKEN_LINE, read_delivered_csv, read_input, read_table, write_table
from strata.workspace import new_location

SILVER_COLUMNS = [
    "id",
    "customer_id",
    "month",
    "age",
    "annual_income",
    "credit_history_age_months",
    "monthly_inhand_salary",
    "num_of_delayed_payment_imputed",
    "credit_utilization_ratio",
    "credit_score",
]

GOLD_FEATURES = [
    "age",
    "annual_income",
    "credit_history_age_months",
    "monthly_inhand_salary",
    "num_of_delayed_payment_imputed",
    "credit_utilization_ratio",
]

GOLD_COLUMNS = ["customer_id", *GOLD_FEATURES, "credit_score", "credit_score_class"]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("annual_income", T.DoubleType()),
        T.StructField("credit_history_age_months", T.IntegerType()),
        T.StructField("monthly_inhand_salary", T.DoubleType()),
        T.StructField("num_of_delayed_payment_imputed", T.IntegerType()),
        T.StructField("credit_utilization_ratio", T.DoubleType()),
        T.StructField("credit_score", T.StringType()),
    ]
)

# Order of a customer's records: month (YYYY-MM text), then id (text).
def record_order() -> list:
    return [F.col("month").asc(), F.col("id").asc()]


def newest_first() -> list:
    return [F.col("month").desc(), F.col("id").desc()]


# ---------------------------------------------------------------- transforms


def silver_expressions(fill_delayed: bool = False) -> dict:
    """The silver column expressions over bronze columns (delayed count before any fill)."""
    return {
        "id": F.col("id"),
        "customer_id": F.col("customer_id"),
        "month": F.col("month"),
        "age": clean_int("age"),
        "annual_income": clean_float("annual_income"),
        "credit_history_age_months": duration_months("credit_history_age"),
        "monthly_inhand_salary": clean_float("monthly_inhand_salary", numeric=True),
        "num_of_delayed_payment_imputed": clean_int("num_of_delayed_payment", null_as=None if fill_delayed else 0),
        "credit_utilization_ratio": F.col("credit_utilization_ratio"),
        "credit_score": F.col("credit_score"),
    }


def clean_credit(bronze: DataFrame, fill_delayed: bool = False) -> DataFrame:
    """Narrow and type bronze records to the silver columns (before the completeness filter).

    By default a null delayed-payment count becomes 0 before the per-customer
    gap fill, which then has nothing to fill, so the fill is skipped.  With
    ``fill_delayed`` a null count stays null and is imputed from the same
    customer's other months: forward from earlier months, backward for
    leading gaps.
    """
    exprs = silver_expressions(fill_delayed)
    cleaned = bronze.select(*[e.alias(c) for c, e in exprs.items()])
    if fill_delayed:
        cleaned = group_fill(
            cleaned.withColumnRenamed("num_of_delayed_payment_imputed", "_delayed"),
            "customer_id", record_order(), "_delayed", "num_of_delayed_payment_imputed",
        )
    return cleaned.select(*SILVER_COLUMNS)


def silver_rows(bronze: DataFrame, fill_delayed: bool = False) -> DataFrame:
    """Cleaned records with every incomplete row (any null or NaN) dropped."""
    return clean_credit(bronze, fill_delayed).dropna(how="any", subset=SILVER_COLUMNS)


def latest_per_customer(silver: DataFrame) -> DataFrame:
    """Each customer's record with the greatest month, ties to the greatest id.

    Written as ``max(struct(month, id, ...))`` per customer: an aggregate, so
    partial aggregation shrinks a hot customer's rows before the shuffle.
    """
    rest = [c for c in silver.columns if c not in ("customer_id", "month", "id")]
    latest = silver.groupBy("customer_id").agg(F.max(F.struct("month", "id", *rest)).alias("_r"))
    return latest.select("customer_id", *[F.col(f"_r.{c}").alias(c) for c in ["id", "month", *rest]])


def credit_score_dictionary(gold_rows: DataFrame) -> DataFrame:
    """``(credit_score, n, code)`` over gold rows: most frequent score first."""
    return frequency_dictionary(gold_rows, "credit_score", label="credit_score")


def encode_credit_score(rows: DataFrame) -> DataFrame:
    """Add ``credit_score_class``, coded by the dictionary of these rows."""
    return with_codes(rows, credit_score_dictionary(rows), "credit_score", "credit_score_class", label="credit_score")


def gold_and_latest(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Gold rows, and the cached latest records they come from (unpersist once written).

    The latest records are cached so the score dictionary and the gold rows
    share one aggregation of silver.
    """
    latest = latest_per_customer(silver).select("customer_id", *GOLD_FEATURES, "credit_score").cache()
    return encode_credit_score(latest).select(*GOLD_COLUMNS), latest


def gold_rows(silver: DataFrame) -> DataFrame:
    """One profile per customer with ``credit_score_class`` coded by frequency."""
    return gold_and_latest(silver)[0]


def reject_reasons(bronze: DataFrame) -> DataFrame:
    """Bronze rows that silver drops, each with the first reason that applies.

    A field is unparsed when it holds text but cleans to null.  Reject rows
    plus silver rows always equal the input rows.
    """
    exprs = silver_expressions()
    incomplete = F.lit(False)
    for c, e in exprs.items():
        incomplete = incomplete | e.isNull()
        if c in ("annual_income", "monthly_inhand_salary", "credit_utilization_ratio"):
            incomplete = incomplete | F.isnan(e)

    def unparsed(raw, cleaned):
        return F.col(raw).isNotNull() & cleaned.isNull()

    reason = (
        F.when(unparsed("age", exprs["age"]), "unparsed_age")
        .when(unparsed("annual_income", exprs["annual_income"]), "unparsed_annual_income")
        .when(unparsed("num_of_delayed_payment", exprs["num_of_delayed_payment_imputed"]), "unparsed_delayed_payments")
        .when(F.col("id").isNull() | F.col("customer_id").isNull() | F.col("month").isNull(), "null_key")
        .when(F.col("credit_utilization_ratio").isNull() | F.isnan("credit_utilization_ratio"), "null_utilization")
        .when(F.col("credit_score").isNull(), "null_score")
        .otherwise("incomplete")
    )
    return bronze.where(incomplete).select("id", "customer_id", "month", reason.alias("reason"))


def field_profile(bronze: DataFrame) -> DataFrame:
    """Missing, marked and unusable counts of the dirty text fields, one row per field."""
    n = F.count(F.lit(1))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    aggs = [n.alias("n_rows")]
    fields = ["age", "annual_income", "num_of_delayed_payment"]
    for f in fields:
        aggs += [
            count_if(F.col(f).isNull()).alias(f"{f}__null"),
            count_if(has_marks(f)).alias(f"{f}__marked"),
            count_if(is_unusable(f)).alias(f"{f}__unusable"),
        ]
    cha = F.col("credit_history_age")
    aggs += [
        count_if(cha.isNull()).alias("credit_history_age__null"),
        count_if(cha.isNotNull() & ~cha.rlike("^" + DURATION_PATTERN + "$")).alias("credit_history_age__marked"),
        count_if(cha.isNotNull() & ~cha.rlike(DURATION_PATTERN)).alias("credit_history_age__unusable"),
    ]
    wide = bronze.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("field"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"{f}__null").alias("n_null"),
            F.col(f"{f}__marked").alias("n_marked"),
            F.col(f"{f}__unusable").alias("n_unusable"),
        )
        for f in [*fields, "credit_history_age"]
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def class_distribution_by_month(raw: DataFrame) -> DataFrame:
    """Rows per (month, credit_score) and each class's share of its month."""
    counts = (
        raw.where(F.col("credit_score").isNotNull())
        .groupBy("month", "credit_score")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_month = Window.partitionBy("month")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_month))


# ---------------------------------------------------------------- stage jobs


def land_bronze(raw: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write the raw records unchanged as the bronze table; check the row count."""
    expected = raw.count()
    write_table(raw, path, fmt)
    written = read_table(raw.sparkSession, path, fmt).count()
    if written != expected:
        raise RuntimeError(f"bronze row count {written} != input row count {expected}")
    return written


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    fill_delayed: bool = False,
    fmt: str = "parquet",
    quarantine_path: str | None = None,
) -> str:
    """Bronze to silver, clustered by ``id`` in compact files; returns the table's path.

    Silver keeps ten narrow columns of bronze's sixteen; half of bronze's
    bytes is the size estimate that sets the file count, and a compaction
    pass runs only if the files come out small.  With ``quarantine_path``
    the rows silver drops are written there with their reason.
    """
    bronze = read_table(spark, bronze_path, fmt, schema=CREDIT_MONTHLY)
    hint = table_bytes(spark, bronze_path) // 2
    final = write_sized_clustered(spark, silver_rows(bronze, fill_delayed), silver_path, "id", hint, fmt=fmt)
    if quarantine_path is not None and not fill_delayed:
        write_table(reject_reasons(bronze), quarantine_path, fmt)
    return final


def build_gold(spark: SparkSession, silver_path: str, gold_path: str, fmt: str = "parquet") -> str:
    """Silver to gold, clustered by ``customer_id`` in compact files; returns the table's path.

    The size estimate is silver's bytes per row times the number of gold
    rows (one per customer, counted on the cached latest records).
    """
    silver = read_table(spark, silver_path, fmt, schema=SILVER_SCHEMA)
    silver_rows_n = max(1, silver.count())
    gold, latest = gold_and_latest(silver)
    hint = table_bytes(spark, silver_path) * gold.count() // silver_rows_n
    try:
        return write_sized_clustered(spark, gold, gold_path, "customer_id", hint, fmt=fmt)
    finally:
        latest.unpersist()


def run_credit_chain(spark: SparkSession, raw: DataFrame, root: str, fmt: str = "parquet") -> dict:
    """Land bronze, clean to silver (rejects quarantined beside it) and profile to gold under ``root``."""
    land_bronze(raw, f"{root}/bronze", fmt)
    return refine_bronze(spark, root, fmt)


def refine_bronze(spark: SparkSession, root: str, fmt: str = "parquet") -> dict:
    """Silver and gold from the bronze table already landed under ``root``."""
    paths = {"bronze": f"{root}/bronze"}
    paths["silver"] = build_silver(spark, paths["bronze"], f"{root}/silver", fmt=fmt, quarantine_path=f"{root}/silver_rejects")
    paths["gold"] = build_gold(spark, paths["silver"], f"{root}/gold", fmt=fmt)
    return paths


def run_credit_chain_from_csv(spark: SparkSession, csv_path: str, root: str) -> dict:
    """The credit chain from delivered CSV files; broken lines go to ``root/broken_lines`` with their file name.

    The parsed lines are kept until both tables are written, so that the files are parsed once.
    """
    delivered = read_delivered_csv(spark, csv_path, CREDIT_MONTHLY).persist()
    write_table(delivered.where(F.col(BROKEN_LINE).isNull()).select(*CREDIT_MONTHLY.names), f"{root}/bronze")
    write_table(delivered.where(F.col(BROKEN_LINE).isNotNull()), f"{root}/broken_lines")
    delivered.unpersist()
    return refine_bronze(spark, root) | {"broken_lines": f"{root}/broken_lines"}


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def credit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "credit_monthly")


def bronze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw credit records as the new bronze table and return it read back."""
    path, tables = new_location(spark, "bronze"), CurrentTables(spark, data_dir)
    land_bronze(credit_records(spark, data_dir), path)
    tables.replace(bronze=path)
    return tables.read("bronze", CREDIT_MONTHLY)


def silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace bronze, then silver; returns the silver table read back."""
    root, tables = new_location(spark, "credit"), CurrentTables(spark, data_dir)
    land_bronze(credit_records(spark, data_dir), f"{root}/bronze")
    tables.replace(bronze=f"{root}/bronze", silver=build_silver(spark, f"{root}/bronze", f"{root}/silver"))
    return tables.read("silver", SILVER_SCHEMA)


def silver_filled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver in which missing delayed-payment counts are imputed, not zeroed."""
    root = new_location(spark, "credit-filled")
    land_bronze(credit_records(spark, data_dir), f"{root}/bronze")
    silver = build_silver(spark, f"{root}/bronze", f"{root}/silver", fill_delayed=True)
    return read_table(spark, silver, schema=SILVER_SCHEMA)


def gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace bronze, silver and gold together; returns the gold table read back."""
    tables = CurrentTables(spark, data_dir)
    tables.replace(**run_credit_chain(spark, credit_records(spark, data_dir), new_location(spark, "credit")))
    return tables.read("gold")


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record that does not reach silver, with its reason, kept as a quarantine table."""
    path = new_location(spark, "silver-rejects")
    write_table(reject_reasons(credit_records(spark, data_dir)), path)
    return read_table(spark, path)


def credit_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dirty text field of the raw records: values missing, needing cleaning, or unusable."""
    return field_profile(credit_records(spark, data_dir))


def credit_class_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per credit-score class and reporting month over the raw records."""
    return class_distribution_by_month(credit_records(spark, data_dir))


def credit_recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver record's rank within its customer, newest month first."""
    silver = silver_rows(credit_records(spark, data_dir))
    ranked = position_in_group(silver.select("id", "customer_id", "month"), ["customer_id"], newest_first(), "rank")
    return ranked.select("id", "customer_id", "month", F.col("rank").cast("int").alias("rank"))


def _delayed_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id", "customer_id", "month",
        parse_decimal("num_of_delayed_payment").try_cast(T.IntegerType()).alias("delayed_payments"),
    )


def credit_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed-payment counts filled forward within each customer (nulls kept before cleaning)."""
    rows = _delayed_payments(credit_records(spark, data_dir))
    out = forward_fill(rows, "customer_id", record_order(), "delayed_payments", "delayed_payments_filled")
    return out.select("id", "customer_id", "month", "delayed_payments", "delayed_payments_filled")


def credit_group_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed-payment counts filled forward, then backward for leading gaps."""
    rows = _delayed_payments(credit_records(spark, data_dir))
    out = group_fill(rows, "customer_id", record_order(), "delayed_payments", "num_of_delayed_payment_imputed")
    return out.select("id", "customer_id", "month", "delayed_payments", "num_of_delayed_payment_imputed")


def credit_score_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold credit-score dictionary, saved next to gold for scoring."""
    silver = silver_rows(credit_records(spark, data_dir))
    latest = latest_per_customer(silver)
    path = new_location(spark, "credit-score-dictionary")
    write_table(credit_score_dictionary(latest), path)
    return read_table(spark, path)


LEAST_CLUSTERED_FILES = 8


def clustered_silver(spark: SparkSession, data_dir: str, n_files: int | None = None) -> DataFrame:
    """Silver rewritten to a new path in files of disjoint, sorted id ranges.

    ``n_files`` defaults to one file per 128 MiB of the unclustered silver
    table, and to eight at least, so that readers can skip files of small tables too.
    """
    src = new_location(spark, "silver")
    write_table(silver_rows(credit_records(spark, data_dir)), src)
    if n_files is None:
        n_files = max(LEAST_CLUSTERED_FILES, compacted_file_count(table_bytes(spark, src)))
    dst = new_location(spark, "silver-clustered")
    write_clustered(read_table(spark, src, schema=SILVER_SCHEMA), dst, "id", n_files)
    return read_table(spark, dst, schema=SILVER_SCHEMA)


def compacted_gold(spark: SparkSession, data_dir: str, target_bytes: int = 128 * 1024 * 1024, small_files: int = 32) -> DataFrame:
    """Gold stored as many small files, then compacted into ``ceil(bytes / target)`` files."""
    src = new_location(spark, "gold-small-files")
    gold = gold_rows(silver_rows(credit_records(spark, data_dir)))
    gold.repartition(small_files).write.mode("overwrite").parquet(src)
    dst = new_location(spark, "gold-compacted")
    compact(spark, src, dst, target_bytes)
    return read_table(spark, dst)


# ---------------------------------------------------------------- incremental gold

UPSERT_CUTOFF = "2024-01-01 00:00:00"


def gold_with_recency(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split latest-per-customer rows into gold rows and the (customer_id, month, id) recency sidecar."""
    latest = latest.cache()
    gold = encode_credit_score(latest).select(*GOLD_COLUMNS)
    return gold, latest.select("customer_id", "month", "id")


def merge_gold(gold: DataFrame, recency: DataFrame, new_silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge newly cleaned records into gold by ``customer_id``.

    A new record replaces the current one only when it is newer (greater
    month, ties to the greater id), so late rows never overwrite fresher
    data.  Each customer contributes at most its current row plus its newest
    incoming row to one small aggregation.  The score dictionary is refitted
    over the merged rows, so codes follow any change in frequency order.
    """
    current = gold.drop("credit_score_class").join(recency, "customer_id")
    incoming = latest_per_customer(new_silver).select(*current.columns)
    merged = latest_per_customer(current.unionByName(incoming))
    return gold_with_recency(merged.select("customer_id", "month", "id", *GOLD_FEATURES, "credit_score"))


def gold_upsert(spark: SparkSession, data_dir: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Build gold from records landed before ``cutoff``, then merge the later ones into it.

    The merge reads the current ``merged_gold`` with its recency sidecar, writes both
    anew and puts them in the place of the old ones.
    """
    raw = credit_records(spark, data_dir)
    landed = F.col("ingest_ts") < F.to_timestamp(F.lit(cutoff))
    root = new_location(spark, "gold-upsert")

    before = silver_rows(raw.where(landed))
    gold1, recency1 = gold_with_recency(latest_per_customer(before))
    write_table(gold1, f"{root}/v1/gold")
    write_table(recency1, f"{root}/v1/recency")
    tables = CurrentTables(spark, data_dir)
    tables.replace(merged_gold=f"{root}/v1/gold", merged_gold_recency=f"{root}/v1/recency")

    after = silver_rows(raw.where(~landed | F.col("ingest_ts").isNull()))
    gold2, recency2 = merge_gold(tables.read("merged_gold"), tables.read("merged_gold_recency"), after)
    # Version 2 holds version 1's customers plus any new ones: its file count
    # comes from version 1's size, and the sized write compacts if the files
    # come out small.
    hint = table_bytes(spark, f"{root}/v1/gold")
    final = write_sized_clustered(spark, gold2, f"{root}/v2/gold", "customer_id", hint)
    write_table(recency2, f"{root}/v2/recency")
    tables.replace(merged_gold=final, merged_gold_recency=f"{root}/v2/recency")
    return tables.read("merged_gold")


def credit_layers(spark: SparkSession, data_dir: str, train=None) -> DataFrame:
    """Run bronze, silver and gold in order, each reading the table the one before wrote, and replace all three.

    ``train`` (a function of ``(spark, gold_path, out_dir)``) then runs on the
    written gold table, e.g. the cross-validation of the credit-score model.
    Returns the gold table as read back.
    """
    root = new_location(spark, "credit-layers")
    tables = CurrentTables(spark, data_dir)
    tables.replace(**run_credit_chain(spark, credit_records(spark, data_dir), root))
    if train is not None:
        train(spark, tables.path("gold"), f"{root}/training")
    return tables.read("gold")
