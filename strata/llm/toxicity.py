"""Toxicity scores from a factorization machine over hashed terms.

A linear model gives every term one weight, so an insult and the mention of a
group add up whether or not they come together.  A factorization machine also
gives every term a short vector, and two terms that occur in one text add
the product of their vectors, which lets a pair mean more than its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.corpus import bound, crc_bucket, read_corpus_table, unused_name
from strata.workspace import ship_package

SLOTS = 1 << 20
STEM_LETTERS = (4, 5, 6, 7)
#: Terms with less evidence than this (about one in 10,000 by chance) are not learned.
LEAST_EVIDENCE = 15.0
#: Labelled documents a model is fitted on at most.
TRAINING_ROWS = 20_000
#: From this score on a document counts as toxic.
TOXIC_FROM = 0.3


def term_slots(text: Column) -> Column:
    """The slots of the distinct terms of a whole text.

    Terms are the words (runs of letters, in any case) and their first four to
    seven letters, which inflected and compound forms of a word share.
    """
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    slot = lambda term: F.pmod(F.xxhash64(term), F.lit(SLOTS)).cast("int")

    def slots(words: Column) -> Column:
        heads = [F.transform(words, lambda word, n=n: F.when(F.length(word) > n, slot(F.left(word, F.lit(n))))) for n in STEM_LETTERS]
        every = F.concat(F.transform(words, lambda word: F.when(word != "", slot(word))), *heads)
        return F.array_compact(F.array_distinct(every))

    return bound(words, slots)  # else each of the transforms would split the text again


def evidence(texts: np.ndarray, toxic: np.ndarray, n_texts: int, n_toxic: int) -> np.ndarray:
    """How far terms are from telling nothing about the label (the G statistic).

    ``texts`` and ``toxic`` count the texts and the toxic texts that hold each term.
    """

    def cell(seen, expected):
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-12) / np.maximum(expected, 1e-12)), 0)

    share, without, other = n_toxic / n_texts, n_texts - texts, n_toxic - toxic
    return 2 * (cell(toxic, texts * share) + cell(texts - toxic, texts * (1 - share)) + cell(other, without * share) + cell(without - other, without * (1 - share)))


def _summed(places: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(places, values, n).astype(np.float64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class FactorizationMachine:
    """``row_of`` gives each slot its row in the parameters; row 0 is all zeros, for terms not learned."""

    bias: float
    row_of: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @staticmethod
    def _terms(text: np.ndarray, rows: np.ndarray, n_texts: int, weights: np.ndarray, factors: np.ndarray):
        """Per text the length-normalised sums that the score is made of."""
        linear = _summed(text, weights[rows], n_texts)
        sums = np.stack([_summed(text, column[rows], n_texts) for column in factors.T], axis=1)
        squares = _summed(text, (factors**2).sum(axis=1)[rows], n_texts)
        return linear, sums, squares

    @classmethod
    def fit(
        cls,
        texts: list[np.ndarray],
        labels: np.ndarray,
        n_factors: int = 4,
        epochs: int = 30,
        batch: int = 256,
        rate: float = 0.03,
        decay: float = 2e-3,
        seed: int = 7,
    ) -> FactorizationMachine:
        """Fit to texts given as slots, on the terms that tell something about the label."""
        share = float(labels.mean()) if len(labels) else 0.0
        bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        in_texts, in_toxic = np.zeros(SLOTS), np.zeros(SLOTS)
        for slots, label in zip(texts, labels):  # the slots of a text are distinct
            in_texts[slots] += 1
            in_toxic[slots] += label
        telling = evidence(in_texts, in_toxic, max(1, len(labels)), labels.sum()) >= LEAST_EVIDENCE
        row_of = np.where(telling, np.cumsum(telling), 0).astype(np.int32)
        learned = [row_of[slots[telling[slots]]] for slots in texts]
        lengths = np.array([len(rows) for rows in learned], np.int64)
        n_rows, random = int(row_of.max()) + 1, np.random.default_rng(seed)
        weights, factors = np.zeros(n_rows), random.normal(0, 0.01, (n_rows, n_factors))
        factors[0] = 0
        if 0 < share < 1:
            moments = [np.zeros((n_rows, n_factors + 1)) for _ in range(2)]
            step = 0
            for _ in range(epochs):
                order = random.permutation(len(texts))
                for start in range(0, len(order), batch):
                    chosen = order[start : start + batch]
                    text = np.repeat(np.arange(len(chosen)), lengths[chosen])
                    rows = np.concatenate([learned[i] for i in chosen])
                    linear, sums, squares = cls._terms(text, rows, len(chosen), weights, factors)
                    off = _sigmoid(bias + linear + ((sums**2).sum(axis=1) - squares) / 2) - labels[chosen]
                    off /= len(chosen)
                    error = _summed(rows, off[text], n_rows)
                    slope = np.stack([error, *(_summed(rows, off[text] * s[text], n_rows) for s in sums.T)], axis=1)
                    slope[:, 1:] -= error[:, None] * factors
                    slope += decay * np.column_stack([weights, factors]) / len(order) * batch
                    step += 1
                    moments[0] += 0.1 * (slope - moments[0])
                    moments[1] += 0.001 * (slope**2 - moments[1])
                    change = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-6)
                    change[0] = 0
                    weights, factors = weights - change[:, 0], factors - change[:, 1:]
                    bias -= rate * off.sum()
        return cls(bias, row_of, weights, factors)

    def score(self, lengths: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Probabilities for texts given by their numbers of terms and all their slots in a row."""
        rows, text = self.row_of[slots], np.repeat(np.arange(len(lengths)), lengths)
        known = rows > 0
        linear, sums, squares = self._terms(text[known], rows[known], len(lengths), self.weights, self.factors)
        return _sigmoid(self.bias + linear + ((sums**2).sum(axis=1) - squares) / 2)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training_rows: int = TRAINING_ROWS,
) -> FactorizationMachine:
    """Fit on the labelled documents, at most ``training_rows`` of them, drawn by a hash of the id.

    Rows with a null id or label are ignored.  Without labels of both kinds every
    text gets the share of toxic labels as its score.
    """
    chosen = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    chosen = chosen.select(F.col(id_column).alias("of_id"), F.col(label_column).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("of_id"), "of_id").limit(training_rows)
    texts = documents.select(F.col(id_column).alias("own_id"), F.col(text_column).alias("own_text"))
    # The drawn labels are few by construction, so they go to the texts.
    drawn = texts.join(F.broadcast(chosen), F.col("own_id") == F.col("of_id"))
    sample = drawn.select("own_id", "label", term_slots(F.col("own_text")).alias("slots")).toArrow()
    order = np.argsort(sample["own_id"].to_numpy(), kind="stable")
    texts = [slots for chunk in sample["slots"].chunks for slots in np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths())[:-1])]
    return FactorizationMachine.fit([texts[i] for i in order], sample["label"].to_numpy()[order])


def with_toxicity(documents: DataFrame, model: FactorizationMachine, score_column: str, text_column: str = "text") -> DataFrame:
    """Add each whole text's probability of being toxic; null and empty texts get that of a text without terms."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    slots = unused_name(documents, "slots")
    names = [*documents.columns, score_column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(batch.num_columns - 1)
            scores = shared.value.score(own.value_lengths().to_numpy(), own.flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names)

    schema = T.StructType([*documents.schema, T.StructField(score_column, T.DoubleType())])
    return documents.withColumn(slots, term_slots(F.col(text_column))).mapInArrow(score, schema)


def drop_toxic(documents: DataFrame, model: FactorizationMachine, text_column: str = "text", toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The documents that score below ``toxic_from``, with all their columns."""
    score = unused_name(documents, "toxicity")
    return with_toxicity(documents, model, score, text_column).where(F.col(score) < toxic_from).drop(score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model that never saw the labels of a fixed quarter of them."""
    documents, labels = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(documents, labels.where(crc_bucket("doc_id", 4) != 2))
    scored = with_toxicity(documents.select("doc_id", "text"), model, "score")
    held_out = F.coalesce(crc_bucket("doc_id", 4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
