"""Likeness to a target, against plain Python; all texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from strata.llm.importance_sample import hashed_runs, importance_ranks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VOCABULARY = ["Alpha", "beta", "GAMMA", "é", "İx", "漢字", "7", "δ", "a_b", "it's"]


def runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def bucket(run):
    return zlib.crc32(run.encode()) % 10_000


def texts(rng, n):
    return [" ,.\n"[rng.randrange(4)].join(rng.choices(VOCABULARY, k=rng.randint(0, 40))) for _ in range(n)]


def test_runs_of_words_fall_into_the_buckets_of_their_text():
    many = [None, "", "...", *texts(random.Random(1), 60), "same same same"]
    for longest in (1, 2, 3):
        features, n_words, n_features = hashed_runs(pa.array(many, pa.string()), longest)
        assert n_words.tolist() == [len(runs(t, longest)[0]) for t in many]
        start = 0
        for text, n in zip(many, n_features):
            assert features[start : start + n].tolist() == [bucket(run) for run in runs(text, longest)[1]]
            start += n
        assert start == len(features)


def expected_rows(documents, target, longest):
    found = [(i, *runs(text, longest)) for i, text in documents]
    s, t = Counter(bucket(r) for _, _, f in found for r in f), Counter(bucket(r) for text in target for r in runs(text, longest)[1])
    total_s, total_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t)))
    rows = []
    for i, words, features in found:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(r)) for r in features)
        rows.append([i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words) >= 20])
    eligible = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    ranks = {id(r): place for place, r in enumerate(eligible[: len(eligible) * 10 // 100], 1)}
    return sorted((tuple(r[:4]) + (ranks.get(id(r)),) for r in rows), key=repr)


def test_ranks_equal_plain_python_with_odd_rows(spark):
    rng = random.Random(2)
    documents = [*enumerate(texts(rng, 300)), (5, "beta " * 30), (5, "beta " * 30), (None, "é " * 25), (400, None), (401, ""), (402, "beta " * 50_000)]
    target = ["beta é é beta", None, "beta 漢字", ""]
    frame = spark.createDataFrame([(*row, 0, 0) for row in documents], "doc_id long, text string, features int, score int")
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    for longest in (1, 2):
        got = sorted(map(tuple, importance_ranks(frame, wanted, longest=longest).collect()), key=repr)
        assert got == expected_rows(documents, target, longest)


def test_empty_tables(spark):
    frame = spark.createDataFrame([(i, "beta " * 30) for i in range(20)], "doc_id long, text string")
    assert importance_ranks(frame.limit(0), frame).count() == 0
    assert importance_ranks(frame, frame.limit(0)).where("rank is not null").count() == 2
