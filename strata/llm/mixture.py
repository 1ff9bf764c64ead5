"""Mixing a corpus to target shares of its sources, languages and topics.

The corpus is counted in cells, one for each combination of source, language and
topic.  Iterative proportional fitting (raking) scales the tokens of the cells to
the target shares of one column after the other until all hold together.
Documents are then drawn with the rate of their cell, so the expected tokens of
the sample have the target shares.

No document is drawn twice.  A value with too few tokens for its target share gives
all it has, and so does a cell; the others make up for them.  The sample
therefore keeps its size, and ``shares_reached`` tells how near the shares came.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.corpus import read_corpus_table, stored, unused_name, word_list

MARGINS = ("source", "lang", "topic")
#: Target shares are the corpus shares to this power, which lifts small categories.
TEMPER = 0.7
#: Tokens of the sample, as a part of the tokens of the corpus.
BUDGET = 0.8
TOPICS = 8


def with_topics(documents: DataFrame, topic_column: str = "topic", text_column: str = "text", topics: int = TOPICS) -> DataFrame:
    """Add the topic of each whole text: the nearest of ``topics`` clusters of word use.

    The clusters are fitted on all documents, so each copy of a text counts.
    Null and empty texts have no words and get the cluster nearest to that.
    """
    words, counts, vector = (unused_name(documents, stem) for stem in ("words", "word_counts", "word_vector"))
    counter = HashingTF(numFeatures=1024, inputCol=words, outputCol=counts)
    scaler = Normalizer(inputCol=counts, outputCol=vector)
    vectors = lambda rows: scaler.transform(counter.transform(rows.withColumn(words, word_list(F.lower(F.coalesce(text_column, F.lit("")))))))
    fitted_on = stored(vectors(documents.select(text_column)).select(vector), "topic-vectors")
    if fitted_on.isEmpty():
        return documents.withColumn(topic_column, F.lit(0))
    model = KMeans(k=topics, featuresCol=vector, predictionCol=topic_column, seed=7, maxIter=10).fit(fitted_on)
    return model.transform(vectors(documents)).drop(words, counts, vector)


def tempered_shares(cells: DataFrame, column: str, power: float = TEMPER) -> DataFrame:
    """Target shares of the values of ``column``: their shares of the tokens, to a power."""
    totals = cells.groupBy(column).agg(F.sum("tokens").cast("double").alias("total"))
    return totals.select(F.col(column).alias("value"), F.pow("total", F.lit(power)).alias("share"))


def _scaled(cells: DataFrame, column: str, aim: str) -> DataFrame:
    """Scale the weights so that those of each value of ``column`` add up to its aim."""
    have = F.sum("weight").over(Window.partitionBy(column))
    return cells.withColumn("weight", F.when(have > 0, F.col("weight") * F.col(aim) / have).otherwise(0.0))


def _scaled_below_most(cells: DataFrame, column: str, aim: str, order: list[str]) -> DataFrame:
    """As ``_scaled``, with no weight above ``most``: what full cells cannot take goes to the others.

    Cells fill up in the order of ``most / weight``.  With the first of them full,
    the others need the factor ``(aim - most of the full ones) / weight of the others``;
    the largest of these factors is the one that meets the aim.
    """
    room = F.col("most") / F.col("weight")
    fuller = Window.partitionBy(column).orderBy(room, *order).rowsBetween(Window.unboundedPreceding, -1)
    others = Window.partitionBy(column).orderBy(room.desc(), *(F.desc(c) for c in order)).rowsBetween(Window.unboundedPreceding, 0)
    needed = (F.col(aim) - F.coalesce(F.sum("most").over(fuller), F.lit(0.0))) / F.sum("weight").over(others)
    factor = F.max("needed").over(Window.partitionBy(column))
    return cells.withColumn("needed", needed).withColumn("weight", F.least("most", F.col("weight") * factor)).drop("needed")


def _within_supply(values: DataFrame, total: float) -> DataFrame:
    """The aim of each value: in proportion to its ``share``, but no more than its ``supply``; all add up to ``total``.

    With the values that cannot give their part at their supply, the others
    need a larger factor, which may exceed the supply of some more of them.
    """
    factor = 0.0
    while True:
        short = F.col("share") * factor >= F.col("supply")
        full, open_shares = values.agg(F.sum(F.when(short, F.col("supply"))), F.sum(F.when(~short, F.col("share")))).first()
        needed = (total - (full or 0.0)) / open_shares if open_shares else factor
        if needed <= factor * (1 + 1e-12):
            return values.select("value", F.least("supply", F.col("share") * factor).alias("aim"))
        factor = needed


def _furthest_off(cells: DataFrame, aims: dict[str, str]) -> float:
    """The largest distance of a value's weight from its aim, relative to the aim."""
    off = [cells.groupBy(column).agg((F.abs(F.sum("weight") / F.max(aim) - 1)).alias("off")) for column, aim in aims.items()]
    return reduce(DataFrame.union, off).agg(F.max("off")).first()[0] or 0.0


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, most_rounds: int = 10, budget: float | None = None) -> DataFrame:
    """Add ``weight`` to the cells: shares of the whole whose sums meet the targets of every column.

    ``targets`` gives for each column a table of ``value`` and ``share``; shares
    need not add up to one.  Values without a share get no weight.  Rounds
    end when all sums are within ``tolerance`` of their targets, relative to them.

    With a ``budget``, a part of all tokens to be drawn by these weights, no value
    and no cell gets more than it holds.  What a value cannot supply goes to the others
    of its column.  Where columns depend on each other (a source in one
    language only), targets may stay unmet after the last round; the weights still
    add up to one, or to what all values with a share can supply.
    """
    cells = stored(cells.where("tokens > 0"), "cells")
    total_tokens = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    if not total_tokens:
        return cells.withColumn("weight", F.lit(0.0))
    supply = F.sum("tokens") / (total_tokens * budget) if budget else F.lit(float("inf"))
    values = {}
    for column, shares in targets.items():
        # Only shares of values that occur can be met.
        present = cells.groupBy(F.col(column).alias("here")).agg(supply.alias("supply"))
        with_share = present.join(shares.where("share > 0"), F.col("here").eqNullSafe(F.col("value"))).drop("here")
        values[column] = stored(with_share, "target-values")
    total = min([1.0, *(by_value.agg(F.sum("supply")).first()[0] or 0.0 for by_value in values.values())])
    aims = {column: f"aim_{i}" for i, column in enumerate(targets)}
    for column, by_value in values.items():
        aim = _within_supply(by_value, total).select(F.col("value").alias("of_value"), F.col("aim").alias(aims[column]))
        cells = cells.join(aim, F.col(column).eqNullSafe(F.col("of_value"))).drop("of_value")
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    if budget:
        cells = cells.withColumn("most", F.col("tokens") / (budget * total_tokens))
    for _ in range(most_rounds):
        for column, aim in aims.items():
            cells = _scaled_below_most(cells, column, aim, [*targets]) if budget else _scaled(cells, column, aim)
        cells = stored(cells, "raked-cells")
        if _furthest_off(cells, aims) <= tolerance:
            break
    return cells.drop(*aims.values(), "most")


def with_sampling_rates(documents: DataFrame, rate_column: str, tokens_column: str, margins=MARGINS, budget: float = BUDGET) -> DataFrame:
    """Add the rate at which each document is drawn, from 0 to 1.

    The sample has ``budget`` times the tokens of the corpus, on average.
    Null is a value like any other in the ``margins``.  A corpus without tokens has rate 0 throughout.
    """
    cells = stored(documents.groupBy(*margins).agg(F.sum(tokens_column).alias("tokens")).where("tokens > 0"), "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    weighted = rake(cells, {column: tempered_shares(cells, column) for column in margins}, budget=budget)
    rate = F.least(F.lit(budget * float(total)) * F.col("weight") / F.col("tokens"), F.lit(1.0)).alias("cell_rate")
    rates = weighted.select(*(F.col(c).alias(f"cell_{i}") for i, c in enumerate(margins)), rate)
    same = reduce(Column.__and__, (documents[c].eqNullSafe(rates[f"cell_{i}"]) for i, c in enumerate(margins)))
    return documents.join(rates, same, "left").select(*(documents[c] for c in documents.columns), F.coalesce("cell_rate", F.lit(0.0)).alias(rate_column))


def shares_reached(documents: DataFrame, rate_column: str, tokens_column: str, margins=MARGINS) -> DataFrame:
    """Per value of every margin its share of the corpus, the share aimed at, and the expected share of the sample.

    Columns: ``margin``, ``value`` (as text), ``tokens``, ``corpus_share``, ``target_share``
    and ``sample_share``.  A value without enough tokens for its target falls short of it.
    """
    drawn = F.sum(F.col(tokens_column) * F.col(rate_column))
    cells = stored(documents.groupBy(*margins).agg(F.sum(tokens_column).alias("tokens"), drawn.alias("drawn")), "drawn-cells")
    tokens, sample = cells.agg(F.sum("tokens"), F.sum("drawn")).first()

    def of_margin(margin: str) -> DataFrame:
        target = tempered_shares(cells, margin)
        target = target.withColumn("target_share", F.col("share") / F.lit(target.agg(F.sum("share")).first()[0]))
        values = cells.groupBy(F.col(margin).alias("here")).agg(F.sum("tokens").alias("tokens"), F.sum("drawn").alias("drawn"))
        share = lambda part, whole: F.try_divide(F.col(part), F.lit(float(whole or 0)))
        return values.join(target, F.col("here").eqNullSafe(F.col("value"))).select(
            F.lit(margin).alias("margin"),
            F.col("here").cast("string").alias("value"),
            "tokens",
            share("tokens", tokens).alias("corpus_share"),
            "target_share",
            share("drawn", sample).alias("sample_share"),
        )

    return reduce(DataFrame.union, map(of_margin, margins))


def copies_drawn(rate: Column, key: Column, seed: int = 7) -> Column:
    """How often a document is drawn: ``rate`` on average, and the same in every run."""
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return F.floor(rate + draw).cast("int")


def token_estimate(text: Column) -> Column:
    """Words of a whole text, as a measure of its tokens."""
    return F.size(word_list(F.coalesce(text, F.lit("")))).cast("long")


def sample_mixture(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", budget: float = BUDGET) -> DataFrame:
    """The documents drawn for the target mixture, once each, with all their columns.

    Documents without words carry no tokens and are not drawn.  Rows that repeat
    an id are drawn together.
    """
    topic, tokens, rate = (unused_name(documents, stem) for stem in ("topic", "tokens", "rate"))
    labelled = stored(with_topics(documents, topic, text_column).withColumn(tokens, token_estimate(F.col(text_column))), "with-topics")
    rated = with_sampling_rates(labelled, rate, tokens, ("source", "lang", topic), budget)
    return rated.where(copies_drawn(F.col(rate), F.col(id_column)) > 0).select(*documents.columns)


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its cell, its tokens, its rate, which is its probability to be drawn, and its copies in the sample."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    labelled = with_topics(documents).withColumn("tokens", token_estimate(F.col("text"))).drop("text")
    rated = with_sampling_rates(stored(labelled, "with-topics"), "rate", "tokens")
    return rated.withColumn("probability", F.col("rate")).withColumn("copies", copies_drawn(F.col("rate"), F.col("doc_id")))
