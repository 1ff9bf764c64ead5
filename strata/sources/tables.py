"""Reading the input tables and writing whole tables.

Input tables are Parquet datasets named ``<data_dir>/<name>.parquet``; each is
read with its declared schema so Catalyst prunes columns and pushes filters
straight into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.csv_records import csv_records
from strata.sources.schemas import DECLARED


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Replace the table at ``path`` whole (the layer-write of bronze, silver, gold)."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_csv(spark: SparkSession, path: str, schema=None, sep: str = ",") -> DataFrame:
    """CSV with a header; pass ``schema`` to skip the inference pass over the data."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path).drop("Unnamed: 0", "_c0")


# Lossless CSV: quotes are doubled inside quoted text, spaces at the edges stay,
# and empty text (``""``) differs from a missing value (nothing).
MISSING = "\u0000"
READ_LOSSLESS = {"header": True, "quote": '"', "escape": '"', "nullValue": MISSING, "emptyValue": "", "multiLine": True, "lineSep": "\n"}
BROKEN_LINE = "_broken_line"


def read_delivered_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header as delivered, broken lines included.

    A line that does not fit ``schema`` (fields missing or left over, a value
    of another type) has its text in ``_broken_line``, which is null otherwise;
    ``file_name`` names the file.  Keep all columns while telling broken lines
    apart: Spark checks only the columns that a query asks for.  Quoted text may span
    lines; a large file is still read by many tasks (see ``csv_records``).
    """
    fields = [*schema.fields, T.StructField(BROKEN_LINE, T.StringType())]
    ddl = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in fields)
    options = {name: str(value) for name, value in READ_LOSSLESS.items() if name != "header"}
    parsed = F.from_csv("record", ddl, options | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN_LINE})
    return csv_records(spark, path).where(~F.col("is_first")).select(parsed.alias("row"), "file_name").select("row.*", "file_name")


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write CSV with a header line and no index column; spaces at the edges of text stay."""
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(header=True, sep=sep, escape='"', **spaces).csv(path)
