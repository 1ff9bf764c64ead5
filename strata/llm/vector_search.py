"""Exact top-k search by exhaustive accumulation, one vector component at a time.

Every component is a term, and its posting list holds the candidates in which it
is not zero, with their weights.  A query walks the lists of its own non-zero
terms and adds ``query weight x posting weight`` to a dense array of
scores, one place for each candidate.  The best k are then selected from the array.

Queries and candidates are cut into blocks, and each pair of blocks is one unit
of work of bounded size.  Each query keeps k results for each block of
candidates; those are merged in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.corpus import read_corpus_table
from strata.workspace import ship_package

CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 16_384
_QUERIES_AT_ONCE = 64


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows; shorter vectors are filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def accumulate(queries: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]], n_candidates: int) -> np.ndarray:
    """Scores of all candidates for each query, summed term by term."""
    scores = np.zeros((len(queries), n_candidates), np.int64)
    for term, (places, weights) in enumerate(postings[: queries.shape[1]]):
        asking = np.flatnonzero(queries[:, term])
        if not len(asking) or not len(places):
            continue
        added = np.multiply.outer(queries[asking, term], weights)
        if len(asking) == len(queries) and len(places) == n_candidates:
            scores += added
        else:
            scores[np.ix_(asking, places)] += added
    return scores


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """The k best candidates of a block for each query, as arrays of query id, id and score.

    A candidate with the query's own id is left out; equal scores go to the smaller id.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    postings = [(places := np.flatnonzero(column), column[places]) for column in vectors.T]
    lowest = np.iinfo(np.int64).min
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        own = query_ids[start : start + _QUERIES_AT_ONCE]
        scores = accumulate(queries[start : start + _QUERIES_AT_ONCE], postings, len(ids))
        others = ids != own[:, None]
        scores[~others] = lowest
        if len(ids) > k:
            bar = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            bar = np.full(len(own), lowest)
        row, place = np.nonzero((scores >= bar[:, None]) & others)
        # Within a query: high scores first, then small ids, which the places follow.
        order = np.lexsort((place, -scores[row, place], row))
        row, place = row[order], place[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        row, place = row[rank < k], place[rank < k]
        yield own[row], ids[place], scores[row, place]


def top_k(vectors: DataFrame, is_query: Column, id_column: str, vector_column: str, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    ``vector_column`` holds arrays of whole numbers; terms that a shorter vector
    lacks count as zero.  Rows with a null id, a null vector or a null in it take
    no part.  Returns ``query_id``, ``rank`` from 1, ``id_column`` and
    ``score``; a query has fewer rows when there are fewer candidates.  Rows that
    repeat an id are candidates each, but never for a query with that id; a
    repeated query counts once.  Scores are 64-bit sums.
    """
    ship_package(vectors.sparkSession)
    usable = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & ~F.exists(vector_column, lambda x: x.isNull()))
    rows = usable.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<bigint>").alias("vector"), is_query.alias("asks"))
    # Candidates are dealt into blocks by hash, sized from the counts alone.
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_blocks, n_query_blocks = -(-n_rows // CANDIDATE_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1
    dealt = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("id", "vector", dealt(n_blocks).alias("block")).select("*", every(n_query_blocks).alias("query_block"))
    queries = rows.where("asks").dropDuplicates(["id"]).select("id", "vector", dealt(n_query_blocks).alias("query_block"))
    queries = queries.select("id", "vector", every(n_blocks).alias("block"), "query_block")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if asked.num_rows and held.num_rows:
            sides = [(t["id"].to_numpy(), _matrix(t["vector"].combine_chunks())) for t in (asked, held)]
            found += [np.stack(part) for part in best_of_block(*sides[0], *sides[1], k)]
        return pa.table(dict(zip(("query_id", "id", "score"), np.concatenate(found, axis=1))))

    key = ["block", "query_block"]
    best = queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(search, "query_id long, id long, score long")
    merged = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", merged).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def whole_numbers(vector: Column, steps: int = 1024) -> Column:
    """Each component in steps of ``1 / steps``, rounded down; null when one is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, its ten nearest among all others by inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 100 == 0, "vec_id", "vector")
