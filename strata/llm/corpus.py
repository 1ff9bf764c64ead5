"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import table_path
from strata.workspace import new_location

SLICE_ROWS = 256
#: What separates words: space and the control characters tab to carriage return.
BLANKS = r"\x20\x09-\x0D"
SHINGLE_WORDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which also cuts its lineage."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of few rows, so long texts never pile up in Python."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def crc_bucket(id_column: str, buckets: int) -> Column:
    """``crc32`` of the id written as text, modulo ``buckets``: a stable split of documents."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % buckets


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often and wherever it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_list(text: Column) -> Column:
    """The words of a text: runs without blanks."""
    return F.filter(F.split(text, f"[{BLANKS}]+"), lambda word: word != "")


def shingles(words: Column) -> Column:
    """A hash for each run of five words, in order; fewer words make one run, no words none."""

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - SHINGLE_WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(SHINGLE_WORDS))))

    none = F.array().cast("array<bigint>")
    return F.when(F.size(words) == 0, none).otherwise(bound(F.transform(words, lambda word: F.xxhash64(word)), runs))
