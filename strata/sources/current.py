"""Tables that every run replaces whole, without touching the files of earlier runs.

A run writes its tables to fresh locations.  Then one small file is added to an
append-only table of versions, which names for each table where it now lies.  All
tables of a run are replaced together by that one file.  Readers get the newest
version; those that began before keep the files they were reading.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table, table_or_none
from strata.workspace import shared_root

VERSIONS = "made_from string, name string, version long, published_at timestamp, path string"


class CurrentTables:
    """The tables made from one data folder, by name."""

    def __init__(self, spark: SparkSession, made_from: str, root: str | None = None):
        self._spark, self._made_from = spark, made_from.rstrip("/")
        self._versions_path = root or f"{shared_root(spark)}/strata/table-versions"

    def versions(self) -> DataFrame:
        """Every version of every table made from this folder."""
        found = table_or_none(self._spark, self._versions_path)
        if found is None:
            found = self._spark.createDataFrame([], VERSIONS)
        return found.where(F.col("made_from") == self._made_from)

    def replace(self, **paths: str) -> None:
        """Let the tables written at ``paths`` take the place of those with the same names, all at once."""
        last = self.versions().agg(F.max("version")).first()[0] or 0
        now = datetime.now(timezone.utc)
        rows = [(self._made_from, name, last + 1, now, path) for name, path in paths.items()]
        self._spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(self._versions_path)

    def path(self, name: str) -> str:
        """Where the newest version of a table lies."""
        newest = self.versions().where(F.col("name") == name).orderBy(*map(F.desc, ("version", "published_at", "path"))).first()
        if newest is None:
            raise LookupError(f"no table {name!r} has been made from {self._made_from}")
        return newest.path

    def read(self, name: str, schema=None) -> DataFrame:
        """The newest version of a table."""
        return read_table(self._spark, self.path(name), schema=schema)
