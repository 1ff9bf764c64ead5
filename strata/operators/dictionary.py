"""Label dictionaries: text labels to dense codes and back.

A dictionary is fitted by an aggregation (skew-safe thanks to map-side
partial counts) and stays a table.  ``with_codes`` and ``with_labels`` join it to a
batch or a stream, whatever its size; Spark broadcasts it while it is small.

Labels inside arrays cannot be joined.  For those, and for the classes of a model,
``collect_dictionary`` brings a dictionary of checked size to the driver, and
``encode`` and ``decode`` apply it as a map literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_DICTIONARY_SIZE = 10_000


def frequency_dictionary(df: DataFrame, col: str, label: str = "label") -> DataFrame:
    """``(label, n, code)``: most frequent label gets 0.0; equal counts go in text order.

    Nulls are not labels.  The ranking window runs over the dictionary only,
    which has one row per distinct label.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(label)).agg(F.count(F.lit(1)).alias("n"))
    rank = Window.orderBy(F.col("n").desc(), F.col(label).asc())
    return counts.withColumn("code", (F.row_number().over(rank) - 1).cast(T.DoubleType()))


def alphabetical_dictionary(df: DataFrame, col: str, label: str = "label") -> DataFrame:
    """``(label, code)``: distinct non-null labels coded by code-point order from 0."""
    distinct = df.where(F.col(col).isNotNull()).select(F.col(col).alias(label)).distinct()
    rank = Window.orderBy(F.col(label).asc())
    return distinct.withColumn("code", (F.row_number().over(rank) - 1).cast(T.IntegerType()))


def with_codes(
    df: DataFrame, dictionary: DataFrame, column: str, out: str, unknown: str = "keep", null: str = "keep", label: str = "label", code: str = "code"
) -> DataFrame:
    """Add the code of each label by joining the dictionary; ``df`` may be a stream.

    ``unknown="keep"`` gives labels outside the dictionary the number of its entries
    as their code, ``"null"`` gives null; ``null`` says the same for a missing label.
    """
    code_type = dictionary.schema[code].dataType
    table = dictionary.select(F.col(label).alias("_label_of_code"), F.col(code).alias("_code_of_label"))
    after_last = F.lit(dictionary.count() if "keep" in (unknown, null) else None).cast(code_type)
    missing = F.lit(None).cast(code_type)
    found = F.when(F.col(column).isNull(), after_last if null == "keep" else missing).otherwise(
        F.coalesce("_code_of_label", after_last if unknown == "keep" else missing)
    )
    return df.join(table, F.col(column) == F.col("_label_of_code"), "left").withColumn(out, found).drop("_label_of_code", "_code_of_label")


def with_labels(df: DataFrame, dictionary: DataFrame, column: str, out: str, label: str = "label", code: str = "code") -> DataFrame:
    """Add the label of each code by joining the dictionary; a code outside it gets null.  ``df`` may be a stream."""
    table = dictionary.select(F.col(label).alias("_label_of_code"), F.col(code).alias("_code_of_label"))
    return df.join(table, F.col(column) == F.col("_code_of_label"), "left").withColumn(out, F.col("_label_of_code")).drop("_label_of_code", "_code_of_label")


def collect_dictionary(dictionary: DataFrame, label: str = "label", code: str = "code", max_size: int = MAX_DICTIONARY_SIZE) -> dict:
    """Bring a fitted dictionary to the driver, refusing one larger than ``max_size``."""
    rows = dictionary.select(label, code).limit(max_size + 1).collect()
    if len(rows) > max_size:
        raise ValueError(f"label dictionary has more than {max_size} entries")
    return {r[0]: r[1] for r in rows}


def dictionary_frame(spark: SparkSession, mapping: dict, label_type=T.StringType(), code_type=T.DoubleType(), label: str = "label", code: str = "code") -> DataFrame:
    schema = T.StructType([T.StructField(label, label_type), T.StructField(code, code_type)])
    return spark.createDataFrame(sorted(mapping.items(), key=lambda kv: kv[1]), schema)


def _map_literal(mapping: dict, key_type, value_type) -> Column:
    if not mapping:
        return F.create_map().cast(T.MapType(key_type, value_type))
    parts = []
    for k, v in mapping.items():
        parts += [F.lit(k).cast(key_type), F.lit(v).cast(value_type)]
    return F.create_map(*parts)


def encode(col, mapping: dict, unknown: str = "keep", null: str = "keep", code_type=T.DoubleType()) -> Column:
    """Code a label column with a fitted dictionary.

    ``unknown``: ``"keep"`` gives labels outside the dictionary the code
    ``len(mapping)``, ``"null"`` gives null, ``"error"`` fails the query.
    ``null``: ``"keep"`` codes a null label like an unknown one, ``"null"``
    keeps it null.
    """
    c = F.col(col) if isinstance(col, str) else col
    looked_up = F.element_at(_map_literal(mapping, T.StringType(), code_type), c)
    if unknown == "keep":
        miss = F.lit(len(mapping)).cast(code_type)
    elif unknown == "null":
        miss = F.lit(None).cast(code_type)
    elif unknown == "error":
        miss = F.raise_error(F.concat(F.lit("label not in dictionary: "), F.coalesce(c, F.lit("null")))).cast(code_type)
    else:
        raise ValueError(unknown)
    null_code = miss if null == "keep" else F.lit(None).cast(code_type)
    return F.when(c.isNull(), null_code).otherwise(F.coalesce(looked_up, miss))


def decode(col, mapping: dict, label_type=T.StringType()) -> Column:
    """Codes back to labels; a code outside the dictionary gives null."""
    inverse = {v: k for k, v in mapping.items()}
    c = F.col(col) if isinstance(col, str) else col
    key_type = T.IntegerType() if all(isinstance(k, int) for k in inverse) else T.DoubleType()
    return F.when(c.isNull(), F.lit(None).cast(label_type)).otherwise(
        F.element_at(_map_literal(inverse, key_type, label_type), c.cast(key_type))
    )
