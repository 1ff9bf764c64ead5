"""Vector search and preference examples; all vectors and turns are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from strata.llm.preferences import preference_examples
from strata.llm.vector_search import best_of_block, top_k, whole_numbers

VECTORS = "vec_id long, vector array<double>, score int"


def test_search_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {i: (rng.integers(-2, 3, 6) * (rng.random(6) < 0.6) / 2.0).tolist() for i in range(300)}
    odd = [(500, None, 0), (600, [1.0, None], 0), (700, [float("nan")] * 6, 0), (800, [float("inf")] * 6, 0), (None, [1.0] * 6, 0)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()] + odd, VECTORS)
    whole = frame.withColumn("vector", whole_numbers(F.col("vector")))
    got = {}
    for r in top_k(whole, F.col("vec_id") % 50 == 0, "vec_id", "vector").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scaled = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors.items()}
    assert set(got) == {i for i in vectors if i % 50 == 0}
    for query, found in got.items():
        scores = [(-sum(a * b for a, b in zip(scaled[query], v)), i) for i, v in scaled.items() if i != query]
        assert found == [(i, -s) for s, i in sorted(scores)[:10]]
    assert top_k(whole.limit(0), F.col("vec_id") % 50 == 0, "vec_id", "vector").count() == 0


def test_few_candidates_and_shorter_vectors():
    found = list(best_of_block(np.array([1]), np.array([[1, 2, 3]]), np.array([1, 5, 4]), np.array([[9, 9], [1, 1], [1, 1]]), 10))
    assert [x.tolist() for x in found[0]] == [[1, 1], [4, 5], [3, 3]]


def test_shared_turns_become_the_prompt(spark):
    turns = "conv_id long, turn int, role string, text string, prompt string"
    chosen = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "hello", ""), (1, 1, "assistant", "hello", ""), (1, 2, "user", "bye", ""), (2, 0, "user", "same", ""), (3, 0, None, None, "")]
    rejected = [(1, 1, "assistant", "what", ""), (1, 0, "user", "hi", ""), (2, 0, "user", "same", ""), (None, 0, "user", "alone", "")]
    examples = preference_examples(spark.createDataFrame(chosen, turns), spark.createDataFrame(rejected, turns))
    got = {r.conv_id: r for r in examples.collect()}
    assert set(got) == {None, 1, 2, 3}
    assert got[1].prompt == "<|user|>\nhi\n"
    assert [tuple(s) for s in got[1].rejected] == [("<|assistant|>\n", False), ("what\n", True)]
    assert [s.text for s in got[1].chosen if s.learned] == ["hello\n"]
    assert (got[2].prompt_turns, got[2].chosen, got[2].rejected) == (1, [], [])
    assert got[None].chosen == [] and len(got[None].rejected) == 2 and got[3].rejected == []
