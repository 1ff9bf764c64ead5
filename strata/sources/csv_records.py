"""The records of CSV files of any size, cut by many tasks although quoted text may span lines.

Where a line starts, a quoted value may still be open from the line before.  A block
of a file turns each of these two cases into one of them at its end.  A first pass
finds that for every block; following it from the start of each file tells which
blocks begin inside a quoted value.  A second pass cuts the blocks into records
side by side.  Only the pieces of records that cross from one block to the next are
brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.workspace import ship_package

#: What a row of the second pass is: a whole record, the start of one that its block does not end, or what continues one.
WHOLE, BEGUN, CONTINUED = 0, 1, 2


def _past_closing_quote(line: str, at: int) -> int:
    """The place after the quote that ends the value at ``at``; -1 if the line does not end it.  Two quotes are one in the value."""
    while (quote := line.find('"', at)) >= 0:
        if line[quote + 1 : quote + 2] != '"':
            return quote + 1
        at = quote + 2
    return -1


def ends_inside(line: str, inside: bool, sep: str = ",") -> bool:
    """Whether a quoted value is open at the end of the line, given whether one is at its start.

    A quote opens a value only as its first character; elsewhere it is text.
    """
    at = 0 if inside else 1 if line.startswith('"') else line.find(sep + '"') + 2
    while inside or at > 0:
        inside, closed = False, _past_closing_quote(line, at)
        if closed < 0:
            return True
        opening = line.find(sep + '"', closed)
        at = opening + 2 if opening >= 0 else 0
    return False


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """The lines cut where a file or a block ends, each part with its file and block."""
    for batch in batches:
        first, last = ((batch.column("file")[i].as_py(), batch.column("block")[i].as_py()) for i in (0, -1))
        if first == last:  # a block is read in one go
            yield first, batch
            continue
        keys = list(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()))
        start = 0
        while start < len(keys):
            end = start + 1 if keys[-1] != keys[start] else len(keys)
            while end < len(keys) and keys[end] == keys[start]:
                end += 1
            yield keys[start], batch.slice(start, end - start)
            start = end


def _quoted(lines: pa.Array) -> list[str]:
    """The lines that hold a quote; only these can begin or end inside a quoted value."""
    return pc.filter(lines, pc.match_substring(lines, '"')).to_pylist()


def _open_blocks(lines: DataFrame, sep: str) -> set[tuple[int, int]]:
    """The blocks that begin inside a quoted value.  Two truth values for each block reach the driver."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: dict[tuple[int, int], tuple[bool, bool]] = {}
        for key, part in _by_block(batches):
            outside, inside = ends.get(key, (False, True))
            for line in _quoted(part.column("value")):
                outside, inside = ends_inside(line, outside, sep), ends_inside(line, inside, sep)
            ends[key] = outside, inside
        columns = [[file for file, _ in ends], [block for _, block in ends], [e[0] for e in ends.values()], [e[1] for e in ends.values()]]
        types = [pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file", "block", "outside", "inside"])

    found, last_file, is_open = set(), None, False
    for file, block, outside, inside in sorted(map(tuple, lines.mapInArrow(follow, "file long, block long, outside boolean, inside boolean").collect())):
        is_open = is_open and file == last_file
        if is_open:
            found.add((file, block))
        last_file, is_open = file, inside if is_open else outside
    return found


def csv_records(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Every record of the CSV files at ``path``, headers included: ``record``, ``file_name`` and ``is_first`` of its file.

    Lines end with a line feed.  An unclosed quote makes one record of all that follows
    it in the file.  Empty lines are left out.
    """
    ship_package(spark)
    file = F.xxhash64("_metadata.file_path")
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select("value", F.col("_metadata.file_name").alias("file_name"), file.alias("file"), F.col("_metadata.file_block_start").alias("block"))
    open_blocks = _open_blocks(lines.drop("file_name"), sep)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, name, parts, inside, kind, n_records = None, None, [], False, WHOLE, 0

        def rows(records: pa.Array, kinds: pa.Array, first: int) -> pa.RecordBatch:
            n = len(records)
            same = ((name, pa.string()), (current[0], pa.int64()), (current[1], pa.int64()))
            columns = [records, *(pa.repeat(pa.scalar(value, kind), n) for value, kind in same), kinds]
            is_first = np.zeros(n, bool)
            is_first[:1] = current[1] == 0 and first == 0
            columns.append(pa.array(is_first))
            return pa.RecordBatch.from_arrays(columns, ["record", "file_name", "file", "block", "kind", "is_first"])

        for key, part in _by_block(batches):
            if key != current:
                if parts:  # the block before ends inside a record
                    yield rows(pa.array(["\n".join(parts)]), pa.array([kind or BEGUN], pa.int32()), n_records)
                current, name, parts, inside, n_records = key, part.column("file_name")[0].as_py(), [], key in open_blocks, 0
                kind = CONTINUED if inside else WHOLE
            lines = part.column("value")
            if not inside and not parts and not any(ends_inside(line, False, sep) for line in _quoted(lines)):
                records = pc.filter(lines, pc.not_equal(lines, ""))  # every line is a record of its own
                yield rows(records, pa.repeat(pa.scalar(WHOLE, pa.int32()), len(records)), n_records)
                n_records += len(records)
                continue
            records, kinds = [], []
            for line in lines.to_pylist():
                parts.append(line)
                inside = ends_inside(line, inside, sep) if '"' in line else inside
                if not inside:
                    if line or len(parts) > 1:
                        records.append("\n".join(parts))
                        kinds.append(kind)
                    parts, kind = [], WHOLE
            yield rows(pa.array(records, pa.string()), pa.array(kinds, pa.int32()), n_records)
            n_records += len(records)
        if parts:
            yield rows(pa.array(["\n".join(parts)]), pa.array([kind or BEGUN], pa.int32()), n_records)

    pieces = lines.mapInArrow(cut, "record string, file_name string, file long, block long, kind int, is_first boolean")
    if not open_blocks:  # then only the end of a file can leave a record open
        return pieces.select("record", "file_name", "is_first")
    order = Window.partitionBy("file").orderBy("block", F.desc("kind"))
    crossing = pieces.where(F.col("kind") != WHOLE).withColumn("number", F.count_if(F.col("kind") == BEGUN).over(order))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("block", "record"))), lambda piece: piece["record"])
    joined = crossing.groupBy("file", "file_name", "number").agg(F.array_join(in_order, "\n").alias("record"), F.max("is_first").alias("is_first"))
    whole = pieces.where(F.col("kind") == WHOLE)
    return whole.select("record", "file_name", "is_first").unionByName(joined.select("record", "file_name", "is_first"))
