"""Quality scores learned from preferences between documents (Bradley-Terry).

Each document has a worth, a weighted sum of features of its text, and the odds
that one document is preferred to another are the exponential of the difference
of their worths.  The weights are fitted by logistic loss on differences of
features, over pairs of a good and a bad labelled document.  The threshold is then
the quantile of worth that splits the labelled documents in the proportion of their labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus import BLANKS, bound, crc_bucket, read_corpus_table, word_list

#: Labelled documents a model is fitted on at most, and the opponents each of them meets.
TRAINING_ROWS = 20_000
OPPONENTS = 8
#: The score that documents at the threshold get; from it on a document counts as good.
GOOD_FROM = 0.3


def text_features(text: Column) -> Column:
    """What a whole text looks like, as numbers of similar size; null counts as empty."""

    def of_text(text: Column) -> Column:
        n = F.greatest(F.length(text), F.lit(1))
        share = lambda characters: F.length(F.regexp_replace(text, f"[^{characters}]+", "")) / n
        lines = F.filter(F.split(text, r"\n"), lambda line: line.rlike(f"[^{BLANKS}]"))

        def of_words(words: Column) -> list[Column]:
            n_words = F.greatest(F.size(words), F.lit(1))
            return [
                F.log1p(F.size(words)) / 5,
                F.size(F.array_distinct(words)) / n_words,
                F.length(F.array_join(words, "")) / n_words / 10,
            ]

        shares = [F.sqrt(share(characters)) for characters in (r"\p{Lu}", r"\p{Ll}", r"\p{Nd}", "#*$%&<>", "|", "!?", ".,;:")]
        repeated = bound(lines, lambda found: 1 - F.size(F.array_distinct(found)) / F.greatest(F.size(found), F.lit(1)))
        return bound(word_list(text), lambda words: F.array(*of_words(words), repeated, *shares))

    return bound(F.coalesce(text, F.lit("")), of_text)


@dataclass
class WorthModel:
    """Weights of the features, and the worth from which on documents count as good."""

    weights: np.ndarray
    threshold: float

    @classmethod
    def fit(cls, features: np.ndarray, good: np.ndarray, opponents: int = OPPONENTS, decay: float = 1e-3, seed: int = 7) -> WorthModel:
        """Fit by Newton's method on preference pairs; without labels of both kinds all worths are equal."""
        better, worse = features[good], features[~good]
        weights = np.zeros(features.shape[1])
        if not len(better) or not len(worse):
            return cls(weights, 0.0 if len(better) or not len(worse) else np.inf)
        random = np.random.default_rng(seed)
        pairs = [better - worse[random.integers(len(worse), size=len(better))] for _ in range(opponents)]
        pairs += [better[random.integers(len(better), size=len(worse))] - worse for _ in range(opponents)]
        difference = np.concatenate(pairs)
        for _ in range(25):
            preferred = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
            slope = difference.T @ (preferred - 1) / len(difference) + decay * weights
            bend = (difference * (preferred * (1 - preferred))[:, None]).T @ difference / len(difference)
            change = np.linalg.solve(bend + decay * np.eye(len(weights)), slope)
            weights -= change
            if np.abs(change).max() < 1e-8:
                break
        return cls(weights, float(np.quantile(features @ weights, 1 - good.mean())))

    def score(self, features: Column) -> Column:
        """A number from 0 to 1 that grows with worth and is ``GOOD_FROM`` at the threshold."""
        terms = [F.element_at(features, i + 1) * float(w) for i, w in enumerate(self.weights)]
        worth = sum(terms, F.lit(0.0)) - F.lit(float(self.threshold))
        return 1 / (1 + F.exp(-worth) * ((1 - GOOD_FROM) / GOOD_FROM))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    training_rows: int = TRAINING_ROWS,
) -> WorthModel:
    """Fit on the labelled documents, at most ``training_rows`` of them, drawn by a hash of the id.

    Rows with a null id or label are ignored.
    """
    chosen = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    chosen = chosen.select(F.col(id_column).alias("of_id"), (F.col(label_column) > 0).alias("good"))
    chosen = chosen.orderBy(F.xxhash64("of_id"), "of_id").limit(training_rows)
    texts = documents.select(F.col(id_column).alias("own_id"), F.col(text_column).alias("own_text"))
    # The drawn labels are few by construction, so they go to the texts.
    drawn = texts.join(F.broadcast(chosen), F.col("own_id") == F.col("of_id"))
    sample = drawn.select("own_id", "good", text_features(F.col("own_text")).alias("features")).toPandas().sort_values("own_id")
    width = len(sample["features"].iloc[0]) if len(sample) else 0
    return WorthModel.fit(np.array(sample["features"].tolist(), float).reshape(len(sample), width), sample["good"].to_numpy(bool))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model that never saw the labels of a fixed fifth of them."""
    documents, labels = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = fit_quality(documents, labels.where(crc_bucket("doc_id", 5) != 0))
    score = bound(text_features(F.col("text")), model.score)
    held_out = F.coalesce(crc_bucket("doc_id", 5) == 0, F.lit(False))
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
