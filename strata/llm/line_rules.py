"""Quality rules for texts, from their own words and from lines that many documents share.

Menus, notices and other boilerplate repeat across the documents of a host.
Each line is normalised and hashed, and the documents of its host that hold it
are counted.  Lines above the limit are removed, and a document is
rejected when too few of its words are left.  All of it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus import BLANKS, SHINGLE_WORDS, bound, read_corpus_table, shingles, word_list

def _repeated_window_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the hash of the window at each word."""

    def covered(by_hash: Column) -> Column:
        def same(entry: Column, i: Column) -> Column:
            before = F.get(by_hash, i - 1)["hash"].eqNullSafe(entry["hash"])
            return before | F.get(by_hash, i + 1)["hash"].eqNullSafe(entry["hash"])

        places = F.array_sort(F.transform(F.filter(by_hash, same), lambda entry: entry["at"]))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(
            places,
            zero,
            lambda seen, at: F.struct(
                (at + SHINGLE_WORDS).alias("end"),
                (seen["words"] + at + SHINGLE_WORDS - F.greatest(at, seen["end"])).alias("words"),
            ),
            lambda seen: seen["words"],
        )

    by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bound(by_hash, covered))


def _word_measures(words: Column) -> Column:
    repeated = F.when(F.size(words) <= SHINGLE_WORDS, 0).otherwise(bound(shingles(words), _repeated_window_words))
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated.cast("long").alias("n_repeat_words"),
    )


def _duplicate_lines(text: Column) -> Column:
    with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    return bound(with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _normalised_lines(text: Column) -> Column:
    """Each line that has words, in lower case with single spaces: its hash and number of words."""
    plain = F.regexp_replace(F.lower(text), r"[\x20\x09\x0B-\x0D]+", " ")
    lines = F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")
    return F.transform(
        lines,
        lambda line: F.struct(
            F.xxhash64(line).alias("line"),
            (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("words"),
        ),
    )


def frequent_lines(documents: DataFrame, host_column: str, text_column: str, least_documents: int, share: float) -> DataFrame:
    """Lines (``host``, ``line``) held by too many documents of their host.

    Too many is more than ``least_documents`` and more than ``share`` of the
    host's documents.  A line counts once a document, however often it stands there.
    """
    text, host = F.coalesce(F.col(text_column), F.lit("")), F.col(host_column).alias("host")
    own = F.array_distinct(F.transform(_normalised_lines(text), lambda entry: entry["line"]))
    counted = documents.select(host, F.explode(own).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    sizes = documents.groupBy(F.col(host_column).alias("of_host")).agg(F.count("*").alias("n_documents"))
    common = counted.where(F.col("n") > least_documents)
    above = F.col("n") > share * F.col("n_documents")
    return common.join(sizes, F.col("host").eqNullSafe(F.col("of_host")) & above).select("host", "line")


def apply_line_rules(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    least_documents: int = 20,
    share: float = 0.01,
    least_left: float = 0.3,
) -> DataFrame:
    """Measure every whole text, remove lines its host repeats, and say which documents to keep.

    Returns ``id_column``, the measures, ``n_removed_words``, ``clean_text``
    (the text without those lines), ``base_failed`` and ``kept``.  A document
    fails on its own words with under 10 of them, or with over a fifth of them
    in five-word windows that repeat; it is also rejected when under
    ``least_left`` of its words remain.  Null and empty texts have no words
    and fail.  A null host is a host of its own.  Repeated rows count as
    documents each and give a row each.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    measured = documents.select(
        id_column,
        text.alias("text"),
        F.col(host_column).alias("host"),
        F.xxhash64(text).alias("text_hash"),
        bound(word_list(text), _word_measures).alias("of_words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _duplicate_lines(text).cast("long").alias("n_dup_lines"),
        _normalised_lines(text).alias("lines"),
    )
    frequent = frequent_lines(documents, host_column, text_column, least_documents, share)
    lines = measured.select(F.col(id_column).alias("of_id"), F.col("text_hash").alias("of_text"), "host", F.explode("lines.line").alias("line"))
    same_line = lines["host"].eqNullSafe(frequent["host"]) & (lines["line"] == frequent["line"])
    removed = (
        lines.join(frequent, same_line)
        .groupBy("of_id", "of_text", lines["host"].alias("of_host"))
        .agg(F.collect_set(lines["line"]).alias("removed"))
    )
    same_document = (
        F.col(id_column).eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_text")) & F.col("host").eqNullSafe(F.col("of_host"))
    )
    removed_words = F.aggregate(
        F.filter("lines", lambda entry: F.array_contains("removed", entry["line"])),
        F.lit(0),
        lambda total, entry: total + entry["words"],
    )
    line_hash = lambda line: F.xxhash64(F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09\x0B-\x0D]+", " ")))
    clean = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("removed", line_hash(line))), "\n")
    untouched = F.col("removed").isNull()
    words, repeated = F.col("of_words.n_words"), F.col("of_words.n_repeat_words")
    failed = (words < 10) | (100 * repeated > 20 * words)
    return (
        measured.join(removed, same_document, "left")
        .withColumn("n_removed_words", F.when(untouched, 0).otherwise(removed_words).cast("long"))
        .select(
            id_column,
            "of_words.n_words",
            "of_words.word_chars",
            "n_symbols",
            "n_dup_lines",
            "of_words.n_repeat_words",
            failed.alias("base_failed"),
            (~failed & (words - F.col("n_removed_words") >= least_left * words)).alias("kept"),
            "n_removed_words",
            F.when(untouched, F.col("text")).otherwise(clean).alias("clean_text"),
        )
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its words and by the lines it shares with others of its source."""
    return apply_line_rules(read_corpus_table(spark, data_dir, "documents")).drop("clean_text")
