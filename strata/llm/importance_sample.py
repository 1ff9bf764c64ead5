"""Drawing the documents that look most like a target collection.

Each text is a bag of features: its words, or runs of up to a few words.  Features
fall into hashed buckets, and the share of each bucket is taken over all documents
and over all target texts.  The gain of a bucket is the logarithm of target share
over corpus share, and the weight of a document is the sum of its gains.  Adding
Gumbel noise to the weights and keeping the highest sums draws without replacement,
with chances in proportion to the exponentials of the weights.

The texts are handled in Arrow columns.  Words become indices into the dictionary
of a slice; longer runs are pairs of a shorter run's index and the index of the word
after it.  Only distinct runs are hashed, and all others take the hash of theirs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.corpus import read_corpus_table, slices, stored
from strata.operators.ordered import position_in_group
from strata.workspace import ship_package

#: What separates words, once A to Z are lower case: all ASCII characters but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Texts with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 10
#: Gains and noise are whole numbers of thousandths, so that sums are exact in any order.
STEPS = 1000


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, and how many each text has."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=SEPARATORS)
    words = pc.list_flatten(parts)
    is_word = pc.not_equal(words, "")  # a separator at the edge of a text leaves an empty part
    ends = np.cumsum(parts.value_lengths().to_numpy())
    words_before = np.concatenate([[0], np.cumsum(is_word.to_numpy(zero_copy_only=False))])
    return pc.dictionary_encode(pc.filter(words, is_word)), np.diff(words_before[ends], prepend=0)


def hashed_runs(texts: pa.Array, longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, text by text; then words and runs per text.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo ``buckets``.
    """
    words, n_words = words_of(texts)
    spelled = [word.encode() for word in words.dictionary.to_pylist()]
    word = words.indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(n_words)), n_words)
    run, crcs = word, np.fromiter(map(zlib.crc32, spelled), np.int64, len(spelled))
    found, owners = [crcs[run] % buckets], [text]
    for length in range(2, longest + 1):
        # Shifted by one: the run that starts at each word, and the word that follows it.
        inside = text[: len(run) - 1] == text[length - 1 :]
        pairs = np.where(inside, run[:-1] * len(spelled) + word[length - 1 :], -1)
        distinct, run = np.unique(pairs, return_inverse=True)
        known = [0 if pair < 0 else zlib.crc32(b" " + spelled[pair % len(spelled)], int(crcs[pair // len(spelled)])) for pair in distinct.tolist()]
        crcs = np.array(known, np.int64)
        found.append((crcs[run] % buckets)[inside])
        owners.append(text[: len(run)][inside])
    owner = np.concatenate(owners)
    by_text = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
    return np.concatenate(found)[by_text], n_words, np.bincount(owner, minlength=len(n_words))


def sums_by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of the values of each text, which stand one after the other; 0 for a text without any."""
    before = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return before[ends] - before[ends - lengths]


def with_features(documents: DataFrame, id_column: str, text_column: str, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Per document ``id_column``, its number of words, and the buckets of its features."""
    ship_package(documents.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, n_words, n_features = hashed_runs(batch.column(1), longest, buckets)
            offsets = pa.array(np.concatenate([[0], np.cumsum(n_features)]).astype(np.int32))
            features = pa.ListArray.from_arrays(offsets, pa.array(features.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), features], [id_column, "n_words", "features"])

    schema = T.StructType(
        [documents.schema[id_column], T.StructField("n_words", T.LongType()), T.StructField("features", T.ArrayType(T.IntegerType()))]
    )
    return documents.select(id_column, text_column).mapInArrow(extract, schema)


def bucket_counts(featured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket; one row for each bucket reaches the driver."""
    counts = np.zeros(buckets, np.int64)
    for bucket, n in featured.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: positive where the target has more than its share."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(STEPS * np.log(ratio)).astype(np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise of the Gumbel distribution in whole steps, the same for a key in every run."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-STEPS * F.log(-F.log(uniform)))


def importance_ranks(
    documents: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest: int = 1,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = 2024,
) -> DataFrame:
    """Rank the documents drawn for their likeness to the texts of ``target``.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are
    drawn, rounded down.  Returns for every document ``id_column``, ``n_features``,
    ``weight``, ``score`` (the weight with noise) and ``rank``: 1, 2, 3 and so on from the
    highest score, equal scores by id, and null if it is not drawn.

    Null and empty texts have no features and weight 0.  Rows that repeat an id get
    the same noise and a rank each.  Other columns take no part.
    """
    featured = stored(with_features(documents, id_column, text_column, longest), "document-features")
    wanted = target.select(F.lit(0).alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(bucket_counts(featured), bucket_counts(with_features(wanted, "id", "text", longest)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_bucket = pa.array(gains)
        for batch in slices(batches):
            lengths = batch.column(2).value_lengths().to_numpy().astype(np.int64)
            weights = sums_by_text(pc.take(of_bucket, pc.list_flatten(batch.column(2))).to_numpy(), lengths)
            columns = [*batch.columns[:2], pa.array(lengths), pa.array(weights)]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "n_words", "n_features", "weight"])

    longs = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    weighed = featured.mapInArrow(weigh, T.StructType([featured.schema[id_column], *longs]))
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(id_column), seed)), "document-scores")
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = position_in_group(scored.where(eligible), [], [F.desc("score"), F.col(id_column)], "rank", split_above=None)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank").cast("long")))
    others = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(id_column, "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those that read most like the benchmark texts."""
    return importance_ranks(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
