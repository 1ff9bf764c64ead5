"""Clusters around centroids, with a heap per cluster that says which vectors may have to move.

Every vector has a gap: the distance to its second nearest centroid less that to its
own.  When centroids move, the gap shrinks by no more than its own centroid moved
plus the furthest that another one did.  A cluster adds these drifts up, and keeps its
vectors in a heap by their gap plus the total drift when they were measured.  While
the top of the heap lies above the total drift of today, no vector of the cluster can
have changed its nearest centroid; those that lie below are popped and measured
again, exactly.  So the results are those of measuring everything in every round.

Vectors are packed into blocks of a few thousand.  Each block keeps its own heaps and
the sums of its clusters, and a round is one job over the blocks, which returns
the sums alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus import read_corpus_table, stored
from strata.llm.vector_search import whole_numbers
from strata.workspace import ship_package

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
BLOCK_ROWS = 4096
#: Gaps are rounded floating-point numbers; one this close to the drift counts as used up.
SLACK = 1e-3
#: Components may be this large either way: squared distances then fit 64 bits.
LARGEST = 1 << 24

_BLOCK = "ids array<bigint>, vectors binary, own binary, sums array<bigint>, counts array<bigint>, gaps binary, members binary, heap_sizes array<int>"
_FIELDS = [field.split()[0] for field in _BLOCK.split(", ")]


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one column for each centroid."""
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for number, centroid in enumerate(centroids):
        away = vectors - centroid
        out[:, number] = np.einsum("ij,ij->i", away, away)
    return out


class Block:
    """Vectors with their clusters, the sums of those, and one heap per cluster of (gap plus drift, place)."""

    def __init__(self, vectors: np.ndarray, clusters: int):
        self.vectors = vectors
        self.own = np.full(len(vectors), -1, np.int32)
        self.sums = np.zeros((clusters, vectors.shape[1]), np.int64)
        self.counts = np.zeros(clusters, np.int64)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(clusters)]

    def place(self, centroids: np.ndarray, drift: np.ndarray) -> int:
        """Bring every vector to its nearest centroid, the first of equally near ones; returns how many were measured.

        ``drift`` is the total drift of each cluster up to these centroids.
        """
        due = np.flatnonzero(self.own < 0).tolist()
        for heap, moved in zip(self.heaps, drift.tolist()):
            while heap and heap[0][0] <= moved + SLACK:
                due.append(heappop(heap)[1])
        if not due:
            return 0
        places = np.array(due)
        distances = squared_distances(self.vectors[places], centroids)
        nearest = distances.argmin(axis=1)
        if len(centroids) > 1:
            two = np.sqrt(np.partition(distances, 1, axis=1)[:, :2].astype(float))
            gaps = two[:, 1] - two[:, 0]
        else:
            gaps = np.full(len(places), np.inf)
        changed = nearest != self.own[places]
        before, after, moving = self.own[places][changed], nearest[changed], self.vectors[places[changed]]
        known = before >= 0
        np.subtract.at(self.sums, before[known], moving[known])
        np.subtract.at(self.counts, before[known], 1)
        np.add.at(self.sums, after, moving)
        np.add.at(self.counts, after, 1)
        self.own[places] = nearest
        fresh = [not heap for heap in self.heaps]
        for cluster, key, place in zip(nearest.tolist(), (gaps + drift[nearest]).tolist(), due):
            self.heaps[cluster].append((key, place)) if fresh[cluster] else heappush(self.heaps[cluster], (key, place))
        for heap, new in zip(self.heaps, fresh):
            if new:
                heapify(heap)
        return len(due)

    def columns(self) -> list:
        """The state of the block as the values of its row, without the ids."""
        entries = [entry for heap in self.heaps for entry in heap]
        gaps, members = np.array([e[0] for e in entries], float), np.array([e[1] for e in entries], np.int32)
        packed = [self.own.tobytes(), self.sums.ravel().tolist(), self.counts.tolist(), gaps.tobytes(), members.tobytes()]
        return [self.vectors.astype(np.int32).tobytes(), *packed, list(map(len, self.heaps))]

    @classmethod
    def from_columns(cls, dimensions: int, vectors: bytes, own: bytes, sums: list, counts: list, gaps: bytes, members: bytes, heap_sizes: list) -> Block:
        block = cls(np.frombuffer(vectors, np.int32).reshape(-1, dimensions).astype(np.int64), len(counts))
        block.own = np.frombuffer(own, np.int32).copy()
        block.sums, block.counts = np.array(sums, np.int64).reshape(len(counts), dimensions), np.array(counts, np.int64)
        entries = list(zip(np.frombuffer(gaps).tolist(), np.frombuffer(members, np.int32).tolist()))
        ends = np.cumsum(heap_sizes).tolist()
        block.heaps = [entries[end - size : end] for end, size in zip(ends, heap_sizes)]  # in heap order, as they were
        return block


def _row(ids: pa.Array | list, block: Block) -> pa.RecordBatch:
    long_lists, binaries = pa.list_(pa.int64()), pa.binary()
    types = [long_lists, binaries, binaries, long_lists, long_lists, binaries, binaries, pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip([ids, *block.columns()], types)], _FIELDS)


def _blocks(vectors: DataFrame, dimensions: int, clusters: int) -> DataFrame:
    """Pack ids and whole-number vectors into rows of up to ``BLOCK_ROWS``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, size = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                piece = batch.slice(start, BLOCK_ROWS)
                if size + piece.num_rows > BLOCK_ROWS:
                    yield _row(ids, Block(np.concatenate(parts), clusters))
                    ids, parts, size = [], [], 0
                ids += piece.column(0).to_pylist()
                parts.append(piece.column(1).flatten().to_numpy().reshape(-1, dimensions))
                size += piece.num_rows
        if size:
            yield _row(ids, Block(np.concatenate(parts), clusters))

    return vectors.mapInArrow(pack, _BLOCK)


def _placed(blocks: DataFrame, dimensions: int, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """The blocks after their vectors went to the nearest of ``centroids``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, *state in zip(*(column.to_pylist() for column in batch.columns)):
                block = Block.from_columns(dimensions, *state)
                block.place(centroids, drift)
                yield _row(ids, block)

    return blocks.mapInArrow(place, _BLOCK)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster; an empty cluster keeps its centroid."""
    rows = blocks.select(F.posexplode(F.concat("sums", "counts")).alias("place", "part")).groupBy("place").agg(F.sum("part"))
    totals = np.zeros(centroids.size + len(centroids), np.int64)
    for place, total in rows.collect():
        totals[place] = total
    sums, counts = totals[: centroids.size].reshape(centroids.shape), totals[centroids.size :, None]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def _drifts(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How much nearer another centroid can have come to the vectors of each cluster, relative to their own."""
    moved = np.sqrt(((after - before) ** 2).sum(axis=1).astype(float))
    others = [np.delete(moved, number).max(initial=0.0) for number in range(len(moved))]
    return moved + others


def _with_distances(blocks: DataFrame, dimensions: int, centroids: np.ndarray, id_column: str) -> DataFrame:
    """One row per vector: its id, its cluster and the squared distance to the centroid."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, own in zip(*(column.to_pylist() for column in batch.columns)):
                own = np.frombuffer(own, np.int32)
                away = np.frombuffer(vectors, np.int32).reshape(-1, dimensions) - centroids[own]
                columns = [pa.array(ids, pa.int64()), pa.array(own), pa.array(np.einsum("ij,ij->i", away, away))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    measured = blocks.select("ids", "vectors", "own").mapInArrow(measure, "id bigint, cluster int, distance bigint")
    return measured.withColumnRenamed("id", id_column)


def centroid_clusters(
    vectors: DataFrame,
    id_column: str,
    vector_column: str,
    dimensions: int = DIMENSIONS,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
) -> DataFrame:
    """Put every vector into the cluster of its nearest centroid after ``rounds`` rounds of moving the centroids.

    ``vector_column`` holds arrays of whole numbers.  Those with another length than
    ``dimensions``, with a null or with a component beyond ``LARGEST`` take no part.
    The first centroids are the vectors whose ids have the smallest hashes; with
    fewer vectors than ``clusters`` there are fewer clusters.  Equal distances go to
    the smaller cluster number, means are rounded down, and an empty cluster keeps
    its centroid, so the result is the same in every run.

    Returns ``id_column``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``, a digest of the final centroid's components.  Rows that repeat an
    id stay, each with its own result; a vector with a null id is placed as well, but
    never starts a cluster.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    fits = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    kept = vectors.where((F.size(vector_column) == dimensions) & fits)
    kept = kept.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<bigint>").alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = kept.where("id is not null").orderBy(draw, "vector").limit(clusters).select("vector").collect()
    if not first:
        spread = kept.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"), *(F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")))
        return spread.withColumn("centroid_sha256", F.lit("")).limit(0)

    centroids = np.array([row.vector for row in first], np.int64)
    drift = np.zeros(len(centroids))
    blocks = _blocks(kept, dimensions, len(centroids))
    # Only the newest blocks are kept; a lost one is made again from the table and the centroids of each round.
    for _ in range(rounds):
        earlier, blocks = blocks, _placed(blocks, dimensions, centroids, drift).persist(StorageLevel.DISK_ONLY)
        moved = _moved(blocks, centroids)
        earlier.unpersist()
        if (moved == centroids).all():
            break
        drift, centroids = drift + _drifts(centroids, moved), moved
    final = _placed(blocks, dimensions, centroids, drift)
    placed = stored(_with_distances(final, dimensions, centroids, id_column), "clustered-vectors")
    blocks.unpersist()

    inertias = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    of_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return placed.select(
        "*",
        of_cluster([inertias.get(number, 0) for number in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertias.values())).cast("long").alias("inertia"),
        of_cluster(digests).alias("centroid_sha256"),
    )


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings, in steps of 1/1024 for each component."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return centroid_clusters(embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")), "vec_id", "vector")
