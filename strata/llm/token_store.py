"""Token ids of a corpus in compressed binary shards with random access.

A shard holds the ids of consecutive documents, compressed by a grammar
(Re-Pair): the most frequent pairs of neighbouring ids are replaced by new
symbols, then the most frequent pairs of what results, until no pair is
frequent.  A rule says which two symbols a new symbol stands for, and the
stored expansion lengths say how many ids, so a range of ids is found by binary
search and only the symbols that cover it are expanded.

Layout of a shard, all numbers little-endian: the four bytes ``RPG1``; 64-bit
counts of documents, rules and symbols, and the first rule's number as 64 bits;
the id count of each document (64 bits each); the rules (two 32-bit symbols
each); the expansion length of each rule (64 bits each); the symbols (32 bits
each).
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.corpus import read_corpus_table, slices, tokenizer_file
from strata.workspace import new_location, ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
MAGIC = b"RPG1"
SHARD_IDS = 1_000_000
_SLOT_BITS = 18
#: Texts are encoded about this many bytes at a time, and new stretches in them likewise.
_SLICE_BYTES, _ENCODED_BYTES = 8 << 20, 1 << 16


def _pair_codes(symbols: np.ndarray) -> np.ndarray:
    return (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]


def _frequent_pairs(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs, the places where they stand, and which pair stands at each.

    Taken are the pairs at least a sixteenth as frequent as the most frequent
    one.  Pairs are first counted in hashed slots; only those in full slots are
    then counted exactly.
    """
    slots = ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
    filled = np.bincount(slots, minlength=1 << _SLOT_BITS)
    top = int(filled.max())
    while top >= least:
        enough = max(least, top // 16)
        at = np.flatnonzero((filled >= enough)[slots])
        found = pa.array(codes[at]).dictionary_encode()
        pairs, which = found.dictionary.to_numpy(), found.indices.to_numpy()
        counts = np.bincount(which)
        taken = counts >= enough
        if taken.any():
            at, which = at[taken[which]], which[taken[which]]
            return pairs[taken], at, (np.cumsum(taken) - 1)[which]
        top = enough - 1
    return codes[:0], np.empty(0, np.int64), np.empty(0, np.int64)


@dataclass
class Grammar:
    """A sequence of ids as symbols and rules; symbols from ``first_rule`` on are rules."""

    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    first_rule: int

    @classmethod
    def of(cls, ids: np.ndarray, least: int = 32) -> Grammar:
        """Compress ``ids``, replacing pairs that occur ``least`` times or more."""
        symbols = ids.astype(np.uint32)
        first_rule = int(symbols.max()) + 1 if len(symbols) else 0
        rules, lengths = np.empty((0, 2), np.uint32), np.empty(0, np.int64)
        while len(symbols) > 1:
            codes = _pair_codes(symbols)
            pairs, at, rule = _frequent_pairs(codes, least)
            if not len(pairs):
                break
            # Pairs that overlap: of neighbouring places, every other one is replaced.
            new_run = np.diff(at, prepend=-2) > 1
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            replaced = (np.arange(len(at)) - run_start) % 2 == 0
            at, rule = at[replaced], rule[replaced]
            parts = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
            known = cls(symbols, rules, lengths, first_rule)
            symbols = symbols.copy()
            symbols[at] = (rule + first_rule + len(rules)).astype(np.uint32)
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols = symbols[keep]
            lengths = np.concatenate([lengths, known.expansion_lengths(parts).sum(axis=1)])
            rules = np.concatenate([rules, parts])
        return cls(symbols, rules, lengths, first_rule)

    def expansion_lengths(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        out = np.ones(symbols.shape, np.int64)
        is_rule = symbols >= self.first_rule
        out[is_rule] = self.lengths[symbols[is_rule] - self.first_rule]
        return out

    def _expanded_rules(self) -> np.ndarray:
        """What all rules stand for, one after the other."""
        symbols = np.arange(len(self.rules), dtype=np.uint32) + np.uint32(self.first_rule)
        while (is_rule := symbols >= self.first_rule).any():
            starts = np.cumsum(is_rule + 1) - (is_rule + 1)
            longer = np.empty(len(symbols) + int(is_rule.sum()), np.uint32)
            longer[starts[~is_rule]] = symbols[~is_rule]
            parts = self.rules[symbols[is_rule] - self.first_rule]
            longer[starts[is_rule]], longer[starts[is_rule] + 1] = parts[:, 0], parts[:, 1]
            symbols = longer
        return symbols

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        lengths = self.expansion_lengths(symbols)
        ids, is_rule = np.repeat(symbols, lengths), symbols >= self.first_rule
        lengths, rule = lengths[is_rule], symbols[is_rule] - self.first_rule
        # Copy each rule's stretch: its start there, moved back by its start here.
        moved = (np.cumsum(self.lengths) - self.lengths)[rule] - (np.cumsum(lengths) - lengths)
        ids[ids >= self.first_rule] = self._expanded_rules()[np.repeat(moved, lengths) + np.arange(lengths.sum())]
        return ids


@dataclass
class Shard:
    """The ids of consecutive documents."""

    document_lengths: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        g = self.grammar
        head = np.array([len(self.document_lengths), len(g.rules), len(g.symbols), g.first_rule], "<u8")
        body = [(self.document_lengths, "<u8"), (g.rules, "<u4"), (g.lengths, "<u8"), (g.symbols, "<u4")]
        return b"".join([MAGIC, head.tobytes(), *(part.astype(kind).tobytes() for part, kind in body)])

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        if data[:4] != MAGIC:
            raise ValueError("not a token shard")
        n_documents, n_rules, n_symbols, first_rule = map(int, np.frombuffer(data, "<u8", 4, 4))
        at, parts = 36, []
        for count, kind in ((n_documents, "<u8"), (2 * n_rules, "<u4"), (n_rules, "<u8"), (n_symbols, "<u4")):
            parts.append(np.frombuffer(data, kind, count, at))
            at += parts[-1].nbytes
        lengths, rules, rule_lengths, symbols = parts
        return cls(lengths.astype(np.int64), Grammar(symbols, rules.reshape(-1, 2), rule_lengths.astype(np.int64), first_rule))

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``end``, expanding only the symbols that cover them."""
        ends = np.cumsum(self.grammar.expansion_lengths(self.grammar.symbols))
        end = int(ends[-1]) if end is None and len(ends) else end or 0
        if start >= end:
            return np.empty(0, np.uint32)
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left")
        skipped = int(ends[first - 1]) if first else 0
        return self.grammar.expand(self.grammar.symbols[first : last + 1])[start - skipped : end - skipped]

    def document(self, k: int) -> np.ndarray:
        """The ids of document ``k`` of this shard, with its end id."""
        start = int(self.document_lengths[:k].sum())
        return self.ids(start, start + int(self.document_lengths[k]))


def _byte_table(marked: Iterable[int]) -> bytes:
    """A table for ``bytes.translate``: 1 for the bytes in ``marked``, 0 for all others."""
    marked = set(marked)
    return bytes(byte in marked for byte in range(256))


_LETTERS = [*range(65, 91), *range(97, 123)]
_LETTER = _byte_table(_LETTERS)
_ASCII_NO_LETTER = _byte_table(set(range(128)).difference(_LETTERS))
#: First bytes of characters that are never white space.
_SOLID = _byte_table(set(range(256)).difference(range(9, 14), [32, 0xC2, 0xE1, 0xE2, 0xE3]))


def _marks(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), bool)


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer file.

    No token spans two pieces of a text.  Texts are cut at places where a piece
    is sure to begin: before a space that a character other than white space
    follows, and where a run of ASCII letters ends before another ASCII
    character.  Each distinct stretch between two cuts is encoded once and its
    ids are remembered.
    """

    def __init__(self, tokenizer_path: str, remembered_bytes: int = 32 << 20):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # a character stands for a byte
        self._known = self._known_ids = pa.array([], pa.large_binary())
        self._most = remembered_bytes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = [text.encode() for text in texts]
        data, ends = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
        cuts = self._cuts(data, ends)
        # Known stretches come first, so they keep their numbers and new ones follow.
        n_known = len(self._known)
        numbered = pa.concat_arrays([self._known, _stretches(data, cuts)]).dictionary_encode()
        used = numbered.indices[n_known:]
        self._known = numbered.dictionary
        self._known_ids = pa.concat_arrays([self._known_ids, self._encode_new(self._known[n_known:])])
        ids, starts = _content(self._known_ids.take(used))
        if self._known.nbytes + self._known_ids.nbytes > self._most:
            recent = used.unique()
            self._known, self._known_ids = self._known.take(recent), self._known_ids.take(recent)
        bounds = starts[np.searchsorted(cuts, ends)] // 4
        return [np.frombuffer(ids, np.uint32)[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    @staticmethod
    def _cuts(data: bytes, ends: np.ndarray) -> np.ndarray:
        """Where stretches begin, and the end of the data; ``ends`` are those of the texts."""
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (np.frombuffer(data, np.uint8)[:-1] == 32) & _marks(data, _SOLID)[1:]
        cut[ends - 1] = False  # what follows there is another text
        cut[1:-1] |= _marks(data, _LETTER)[:-1] & _marks(data, _ASCII_NO_LETTER)[1:]
        cut[ends] = True
        return np.flatnonzero(cut)

    def _encode_new(self, stretches: pa.Array) -> pa.Array:
        """The ids of each stretch, packed.

        Stretches that begin with a space and a solid character are encoded
        together with those before them, since a piece begins there whatever
        comes before.
        """
        data, starts = _content(stretches)
        begins, padded = starts[:-1], data + b"  "
        joined = (np.frombuffer(padded, np.uint8)[begins] == 32) & _marks(padded, _SOLID)[begins + 1]
        joined &= (np.diff(starts) > 1) & (np.diff(begins // _ENCODED_BYTES, prepend=-1) == 0)
        ids, borders = array("I"), [*begins[~joined].tolist(), len(data)]
        for start, end in zip(borders, borders[1:]):
            [found] = self._tokenizer.encode_batch_fast([data[start:end].decode()], add_special_tokens=False)
            ids.extend(found.ids)
        token_ends = np.cumsum(self._token_bytes[np.array(ids, np.uint32)])
        return _stretches(ids.tobytes(), 4 * np.searchsorted(token_ends, starts, "right"))


def _stretches(data: bytes, borders: np.ndarray) -> pa.Array:
    """``data`` cut at ``borders``, without copying it."""
    buffers = [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, buffers)


def _content(stretches: pa.Array) -> tuple[bytes, np.ndarray]:
    """The joined bytes of an array of byte strings, and the borders between them."""
    if not len(stretches):
        return b"", np.zeros(1, np.int64)
    _, borders, data = stretches.buffers()
    borders = np.frombuffer(borders, np.int64)[stretches.offset : stretches.offset + len(stretches) + 1]
    return data[borders[0] : borders[-1]].to_pybytes(), borders - borders[0]


@lru_cache(maxsize=2)
def load_encoder(tokenizer_path: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_path)


def _even_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(iter([batch]), max(1, batch.num_rows * _SLICE_BYTES // max(1, batch.nbytes)))


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_ids: int = SHARD_IDS,
) -> None:
    """Encode every whole text and write the ids to ``path`` as shards in ascending id order.

    Each document ends with id 0; a null or empty text has that id alone.
    Rows with a null id come first, and rows with equal ids stay next to each
    other in no set order.  A shard closes after ``shard_ids`` ids, at the end
    of a document.  Each row of the table holds a shard, the ids of its
    documents, the count of its token ids, and its place: ``first_id``, then
    ``part``.
    """
    ship_package(documents.sparkSession)
    names = ["first_id", "part", "document_ids", "n_ids", "shard"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, keys, texts, size = load_encoder(tokenizer_path), 0, [], [], 0

        def shard() -> pa.RecordBatch:
            lengths = np.array([len(t) for t in texts], np.int64)
            data = Shard(lengths, Grammar.of(np.concatenate(texts))).to_bytes()
            columns = [pa.array([keys[0]], pa.int64()), pa.array([part], pa.int32()), pa.array([keys], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays([*columns, pa.array([size], pa.int64()), pa.array([data], pa.binary())], names)

        for batch in _even_slices(batches):
            encoded = encoder.encode([text or "" for text in batch.column(1).to_pylist()])
            for key, ids in zip(batch.column(0).to_pylist(), encoded):
                keys.append(key)
                texts.append(np.append(ids, np.uint32(END_ID)))
                size += len(texts[-1])
                if size >= shard_ids:
                    yield shard()
                    part, keys, texts, size = part + 1, [], [], 0
        if keys:
            yield shard()

    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column))
    rows = rows.repartitionByRange(F.col(id_column)).sortWithinPartitions(id_column)
    rows.mapInArrow(encode, "first_id long, part int, document_ids array<long>, n_ids long, shard binary").write.parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the shards at ``path``: where its ids start, their count and their checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            first, part, keys, data = (column[0].as_py() for column in batch.columns)
            shard = Shard.from_bytes(data)
            ids, ends = shard.ids().astype("<u4"), np.cumsum(shard.document_lengths)
            starts = ends - shard.document_lengths
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            n = len(keys)
            columns = [pa.array([first] * n, pa.int64()), pa.array([part] * n, pa.int32()), pa.array(keys, pa.int64())]
            columns += [pa.array(x, pa.int64()) for x in (starts, shard.document_lengths, sums)]
            yield pa.RecordBatch.from_arrays(columns, ["first_id", "part", "doc_id", "within", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(path)
    found = shards.select("first_id", "part", "document_ids", "shard").mapInArrow(
        read, "first_id long, part int, doc_id long, within long, n_tokens long, ids_crc32 long"
    )
    before = Window.orderBy(F.asc_nulls_first("first_id"), "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select(
        F.col("first_id").alias("at_id"),
        F.col("part").alias("at_part"),
        F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"),
    )
    same_shard = F.col("first_id").eqNullSafe(F.col("at_id")) & (F.col("part") == F.col("at_part"))
    return found.join(offsets, same_shard).select(
        "doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole corpus as token shards and index every document from the files read back."""
    path = new_location(spark, "token-shards")
    write_token_shards(read_corpus_table(spark, data_dir, "documents"), path, tokenizer_file(TOKENIZER_FILE))
    return read_token_index(spark, path)
