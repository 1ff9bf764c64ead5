"""Near-duplicate documents: ProbMinHash signatures, banding, and exact verification.

Texts are compared by their runs of five words.  Each run sends out arrivals of
a Poisson process whose rate is the run's weight, and every arrival picks a
register; a register keeps the run that arrived first.  Two texts then agree in
a register with their probability Jaccard similarity.  A run stops sending once
its next arrival would come later than the latest register.

Every run weighs the same, as in the similarity that is asked for.  A text with
repeated runs is signed a second time with weights that grow with their counts,
which also finds texts that repeat the same passages.

Registers are cut into bands, and texts that agree in a whole band share a
bucket.  Copies are one text here, and a bucket of many texts is not
expanded into all pairs:

1. every text of a bucket is compared with one leader, the text that meets most
   others, exactly;
2. texts linked so far form components, and pairs within one need no test;
3. two texts of one bucket but different components are compared only if they
   can be similar: what both share with the leader is enough by itself, or they also share runs
   that the leader lacks.  The latter pairs are found by those runs, of which
   each text lists only as many as a similar text cannot all miss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus import read_corpus_table, shingles, stored, unused_name, word_list
from strata.workspace import ship_package

BANDS, ROWS = 32, 6
_SLICE_SHINGLES = 500_000
#: How many tasks share the rows of one text or class.
SPREAD = 16


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prob_min_hash(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, n_registers: int) -> np.ndarray:
    """The shingle held by each register of each text.

    ``text``, ``shingle`` and ``weight`` list the distinct shingles of all texts.
    """
    earliest = np.full(n_texts * n_registers, np.inf)
    holder = np.zeros(n_texts * n_registers, np.uint64)
    time, turn = np.zeros(len(text)), 0
    while len(text):
        turn += 1
        draw = _mix(shingle + np.uint64((turn * 0x9E3779B97F4A7C15) % 2**64))
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(np.float64) * 2.0**-53) / weight
        register = ((_mix(draw) >> np.uint64(32)) * np.uint64(n_registers)) >> np.uint64(32)
        slot = text * n_registers + register.astype(np.int64)
        np.minimum.at(earliest, slot, time)
        first = earliest[slot] == time
        holder[slot[first]] = shingle[first]
        going = time < earliest.reshape(n_texts, n_registers).max(axis=1)[text]
        text, shingle, weight, time = text[going], shingle[going], weight[going], time[going]
    return holder.reshape(n_texts, n_registers)


def band_hashes(lengths: np.ndarray, shingle: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """A row of band numbers for each signature, text by text, and how many signatures each text has.

    ``shingle`` lists the shingles of all texts in a row.  In the first signature
    all weigh the same.  A text in which some repeat has a second one, where a
    shingle weighs one plus the logarithm of its count.
    """
    text, n_texts = np.repeat(np.arange(len(lengths)), lengths), len(lengths)
    of_text = _mix(shingle ^ _mix(text.astype(np.uint64) + np.uint64(1)))
    _, first, count = np.unique(of_text, return_index=True, return_counts=True)
    text, shingle = text[first], shingle[first]
    repeats = np.zeros(n_texts, bool)
    repeats[text[count > 1]] = True
    again, second = repeats[text], n_texts - 1 + np.cumsum(repeats)
    held = prob_min_hash(
        np.concatenate([text, second[text[again]]]),
        np.concatenate([shingle, shingle[again]]),
        np.concatenate([np.ones(len(text)), 1 + np.log(count[again])]),
        n_texts + int(repeats.sum()),
        bands * rows,
    )
    held = held[np.argsort(np.concatenate([np.arange(n_texts), np.flatnonzero(repeats)]), kind="stable")].reshape(-1, bands, rows)
    out = np.broadcast_to(_mix(np.arange(1, bands + 1, dtype=np.uint64)), held.shape[:2]).copy()
    for row in range(rows):
        out = _mix(out * np.uint64(31) + held[:, :, row])
    return out.view(np.int64), 1 + repeats


def _signed(documents: DataFrame, id_column: str, text_column: str, bands: int, rows: int) -> DataFrame:
    """Per document ``id``, ``text_hash``, ``node`` (equal for equal words) and the hashes of its bands."""
    ship_package(documents.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch.column("runs").value_lengths().to_numpy())
            start = 0
            while start < batch.num_rows:
                done = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, done + _SLICE_SHINGLES, "right")))
                part = batch.slice(start, end - start)
                runs = part.column("runs")
                hashes, signatures = band_hashes(runs.value_lengths().to_numpy(), runs.flatten().to_numpy().view(np.uint64), bands, rows)
                offsets = pa.array(np.concatenate([[0], np.cumsum(signatures) * bands]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.ListArray.from_arrays(offsets, pa.array(hashes.ravel()))], ["id", "text_hash", "node", "bands"]
                )
                start = end

    text = F.col(text_column)
    with_words = documents.select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), shingles(word_list(text)).alias("runs")
    ).where(F.size("runs") > 0)
    return with_words.select("id", "text_hash", F.xxhash64("runs").alias("node"), "runs").mapInArrow(
        sign, "id long, text_hash long, node long, bands array<long>"
    )


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each pair (``a``, ``b``) of nodes with the sizes of their sets and ``common``, the runs in both."""
    left, right = (sets.select(F.col("node").alias(side), F.col("runs").alias(f"{side}_runs")) for side in "ab")
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", "a_runs", "b_runs", F.size("a_runs").alias("a_size"), F.size("b_runs").alias("b_size"),
        F.size(F.array_intersect("a_runs", "b_runs")).alias("common"),
    )


def _jaccard(common: Column, one: Column | str, other: Column | str) -> Column:
    return common / (F.col(one) + F.col(other) - common)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node`` and ``root``.

    ``links`` has the columns ``a`` and ``b``.  Each round points the neighbours
    of every node to the smallest node around it, first the larger neighbours
    and then the smaller ones, until all point straight at their root.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            break
        state = summary
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("b"))
        nearer = larger.join(least.withColumnRenamed("b", "least"), "a").where("b != least").select("b", "least")
        edges = stored(nearer.union(least).distinct().toDF("a", "b"), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _of_several_roots(members: DataFrame, *keys: str) -> DataFrame:
    """The members of those groups in which texts of different components meet."""
    several = members.groupBy(*keys).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return members.join(several.select(*keys), list(keys), "left_semi")


def _unlinked_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) of one bucket but different components that can be similar.

    ``members`` has a row for each bucket and text ``b`` in it, with the size of
    its set, what it has in ``common`` with the leader, and its ``telling`` runs.
    """
    members = stored(_of_several_roots(members, "bucket"), "members")
    x, y = (members.select("bucket", *(F.col(c).alias(f"{c}_{side}") for c in ("b", "b_size", "common", "root"))) for side in "xy")
    enough = _jaccard(F.least("common_x", "common_y"), "b_size_x", "b_size_y") >= similarity
    by_leader = x.join(y, "bucket").where(enough & (F.col("root_x") < F.col("root_y")))
    told = _of_several_roots(members.select("bucket", F.explode("telling").alias("run"), "b", "root"), "bucket", "run")
    x, y = (told.select("bucket", "run", *(F.col(c).alias(f"{c}_{side}") for c in ("b", "root"))) for side in "xy")
    by_run = x.join(y, ["bucket", "run"]).where("root_x < root_y")
    return by_leader.select("b_x", "b_y").union(by_run.select("b_x", "b_y")).toDF("a", "b").distinct()


def _spread_join(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join of ``rows`` to a ``table`` with one row a key; the rows of a frequent key go to several tasks."""
    part = F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int")
    repeated = table.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("part", part).join(repeated, [key, "part"], "left").drop("part")


def _with_class(signed: DataFrame, components: DataFrame) -> DataFrame:
    """``id``, ``text_hash``, ``class_id`` and ``leads`` of each row of ``signed``.

    Classes are worked out between distinct texts; a text that has neither
    copies nor links is its own class.
    """
    row = F.struct("id", "text_hash")
    texts = signed.groupBy("node").agg(F.min(F.when(F.col("id").isNotNull(), row)).alias("known"), F.min(row).alias("any"), F.count("*").alias("n"))
    texts = texts.join(components, "node", "left").where("n > 1 OR root IS NOT NULL").withColumn("root", F.coalesce("root", "node"))
    first = texts.groupBy("root").agg(F.coalesce(F.min("known"), F.min("any")).alias("first"))
    grouped = _spread_join(texts.select("node", "root"), first, "root", "node").select("node", "first")
    placed = _spread_join(signed, grouped, "node", "id").withColumn("first", F.coalesce("first", row))
    return placed.select("id", "text_hash", F.col("first.id").alias("class_id"), row.eqNullSafe(F.col("first")).alias("leads"))


def near_duplicate_classes(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = 0.8,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """One row per document: its id, ``text_hash``, ``class_id``, the smallest id of its class, and ``leads``.

    ``leads`` marks the text that stands for the class: of those with the
    smallest id, the one with the smallest hash.

    Documents are linked when the Jaccard similarity of their sets of five-word
    runs is ``similarity`` or more, and classes are what links connect.  A text
    of one to four words is a single run.  Null texts and texts without words
    are in a class of their own.  Repeated rows and ids each give a row.
    """
    signed = stored(_signed(documents, id_column, text_column, bands, rows), "signatures")
    nodes = signed.groupBy("node").agg(F.min(F.struct("id", "text_hash", "bands")).alias("first"))
    entries = nodes.select("node", F.explode(F.array_distinct("first.bands")).alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(entries.join(sizes, "bucket"), "buckets")
    # The text that meets most others leads: variants of one original all resemble it most.
    meetings = shared.groupBy("node").agg(F.sum("n").alias("meetings"))
    best = F.max(F.struct("meetings", "node"))["node"]
    leaders = shared.join(meetings, "node").groupBy("bucket").agg(best.alias("leader"))
    stars = stored(shared.join(leaders, "bucket").select("bucket", "node", "leader"), "stars")

    involved = stars.select("node").distinct().join(nodes, "node").select("node", "first.id", "first.text_hash")
    texts = documents.select(F.col(id_column).cast("long").alias("own_id"), F.xxhash64(text_column).alias("own_hash"), F.col(text_column).alias("own_text"))
    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash"))
    runs = F.array_distinct(shingles(word_list(F.col("own_text")))).alias("runs")
    sets = stored(texts.join(involved, same).select("node", runs), "shingle-sets")

    pairs = stars.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    compared = _compared(pairs, sets)
    # A text similar to this one shares all but a fifth of its runs, so it cannot miss all of these.
    telling = F.slice(F.array_sort(F.array_except("b_runs", "a_runs")), F.lit(1), F.floor((1 - similarity + 1e-9) * F.col("b_size")).cast("int") + 1)
    measured = stored(compared.select("a", "b", "a_size", "b_size", "common", telling.alias("telling")), "compared")
    linked = measured.where(_jaccard(F.col("common"), "a_size", "b_size") >= similarity).select("a", "b")
    components = connected_components(linked)

    followers = measured.join(components.withColumnRenamed("node", "b"), "b", "left").withColumn("root", F.coalesce("root", "b"))
    members = stars.join(followers, (stars["leader"] == followers["a"]) & (stars["node"] == followers["b"]))
    untested = _unlinked_pairs(members.select("bucket", "b", "b_size", "common", "root", "telling"), similarity)
    alike = _jaccard(F.col("common"), "a_size", "b_size") >= similarity
    more = stored(_compared(untested, sets).where(alike).select("a", "b"), "links")
    if not more.isEmpty():
        components = connected_components(linked.union(more))

    classes = _with_class(signed.select("id", "text_hash", "node"), components)
    wordless = documents.where(F.coalesce(F.size(word_list(F.col(text_column))), F.lit(0)) <= 0)
    alone = wordless.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_hash")).withColumns({"class_id": F.col("id"), "leads": F.lit(True)})
    return classes.union(alone).withColumnRenamed("id", id_column)


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """Keep one document of each class, the one with the smallest id, with all its columns.

    Of rows that repeat an id and its text, one stays.
    """
    names = [unused_name(documents, stem) for stem in ("kept_id", "kept_hash")]
    classes = near_duplicate_classes(documents, id_column, text_column, **settings)
    kept = classes.where("leads").select(id_column, "text_hash").distinct().toDF(*names)
    own_hash = unused_name(documents, "own_hash")
    hashed = documents.withColumn(own_hash, F.xxhash64(text_column))
    same = F.col(id_column).cast("long").eqNullSafe(F.col(names[0])) & (F.col(own_hash) == F.col(names[1]))
    return hashed.join(kept, same, "left_semi").dropDuplicates([id_column, own_hash]).drop(own_hash)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents")).drop("text_hash", "leads")
