"""Byte-level byte-pair encoding by dynamic programming over prefixes.

A byte string has exactly one encoding, and so has each of its prefixes.  The
encoding of a prefix ends in one token, and removing that token leaves the
encoding of a shorter prefix.  It is therefore enough to store *the last token
of every prefix*: walking back from any position gives that prefix's encoding.

The last token of a new prefix is the one vocabulary entry that ends there and
may follow the token stored where it begins.  Two tokens may stand next to
each other when merging their joined bytes would never cross the border between
them.  Appending bytes only adds entries, and after an edit only the
pieces around it are encoded again.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.corpus import read_corpus_table, slices, tokenizer_file
from strata.workspace import ship_package

RANK_FILE = "byte_bpe_50k.tiktoken"

#: How text is cut into pieces before pairs are merged; no token spans two pieces.
#: White space is the Unicode property, without the separators U+001C to U+001F.
PIECE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A piece is settled by the characters up to this far from its start and past its end:
#: white space leaves its last character to a word that follows.
_LONGEST_CONTRACTION, _LOOK_AHEAD = 3, 2

_NEVER = float("inf")


class _Memo(dict):
    """A dictionary that computes missing entries and starts anew when it is full."""

    def __init__(self, compute, entries: int):
        super().__init__()
        self._compute, self._entries = compute, entries

    def __missing__(self, key):
        if len(self) >= self._entries:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class BytePairs:
    """A vocabulary of byte strings with merge ranks, and its encoder and decoder."""

    def __init__(self, ranks: dict[bytes, int], remembered_pieces: int = 300_000):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks))
        self._beginnings = {token[:i] for token in ranks for i in range(len(token) + 1)}
        self._moves = _Memo(self._after, 300_000)
        self._left_edges = _Memo(lambda t: self._edge(t, 0), 2 * len(ranks))
        self._right_edges = _Memo(lambda t: self._edge(t, -1), 2 * len(ranks))
        self._adjacent = _Memo(self._may_follow, 300_000)
        self._pieces = _Memo(self._packed, remembered_pieces)

    def _after(self, data: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        """The longest ending of ``data`` that begins a token, and the tokens ``data`` ends in, longest first.

        Only that ending matters for what may follow, so reading on byte by byte
        takes one look-up for each byte.
        """
        while data not in self._beginnings:
            data = data[1:]
        endings = [data[i:] for i in range(len(data))]
        return data, [(len(e), self.ranks[e]) for e in endings if e in self.ranks]

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge forms ``token``; None for bytes and for tokens merging never forms."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            found = [(self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, at = min(found)
            if rank == _NEVER:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts) if len(parts) == 2 else None

    def _edge(self, rank: int, side: int) -> list[tuple[bytes, float]] | None:
        """What stands at one edge of a token while it forms, each with the rank of the merge that ends it."""
        token, ends, edge = self.token_bytes[rank], _NEVER, []
        while len(token) > 1:
            edge.append((token, ends))
            halves = self._halves(token)
            if halves is None:
                return None
            ends, token = self.ranks[token], halves[side]
        return [*edge, (token, ends)][::-1]

    def _may_follow(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of both tokens together leaves the border between them."""
        left, right = self._right_edges[pair[0]], self._left_edges[pair[1]]
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get(a + b, _NEVER)
            # Of equal merges the leftmost comes first: inside the left token, then across.
            if across < a_ends and across <= b_ends:
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``data``, continuing from those of its first prefixes."""
        last, moves, adjacent, begun = list(known or ()), self._moves, self._adjacent, b""
        for at in range(max(0, len(last) - self._longest), len(last)):
            begun = moves[begun + data[at : at + 1]][0]
        for at in range(len(last), len(data)):
            begun, endings = moves[begun + data[at : at + 1]]
            for length, token in endings:
                if adjacent[last[at - length], token] if length <= at else self._right_edges[token] is not None:
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks single bytes")
        return last

    def walk_back(self, last: list[int]) -> list[int]:
        """The encoding of the longest prefix, read off the last tokens."""
        tokens, end = [], len(last)
        while end:
            tokens.append(last[end - 1])
            end -= len(self.token_bytes[last[end - 1]])
        return tokens[::-1]

    def encode_bytes(self, data: bytes) -> list[int]:
        """The encoding of one piece."""
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.walk_back(self.last_tokens(data))

    def _packed(self, piece: str) -> bytes:
        return array("i", self.encode_bytes(piece.encode())).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The encoding of a text; special tokens have no meaning here."""
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, PIECE_PATTERN.findall(text))), np.int32)

    def decode(self, tokens: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, tokens.tolist()))


class EncodedText:
    """A text that stays encoded while it is appended to and edited.

    ``append`` and ``replace`` encode only the pieces whose cut the change can
    move; in the last piece, the prefixes known so far are kept.
    """

    def __init__(self, vocabulary: BytePairs, text: str = ""):
        self._vocabulary, self.text = vocabulary, ""
        self._ends: list[int] = []
        self._last: list[list[int]] = []
        self.append(text)

    @property
    def tokens(self) -> list[int]:
        return list(chain.from_iterable(map(self._vocabulary.walk_back, self._last)))

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, by: str) -> None:
        """Put ``by`` in place of the characters from ``start`` up to ``end``."""
        text, moved = self.text[:start] + by + self.text[end:], len(by) - (end - start)
        kept = 0
        while kept < len(self._ends):
            begins = self._ends[kept - 1] if kept else 0
            if max(self._ends[kept] + _LOOK_AHEAD, begins + _LONGEST_CONTRACTION) > start:
                break
            kept += 1
        old_ends = {e + moved: i for i, e in enumerate(self._ends) if i >= kept and e >= end}
        ends, last, at = self._ends[:kept], self._last[:kept], self._ends[kept - 1] if kept else 0
        first_changed = self.text[at : self._ends[kept]].encode() if kept < len(self._ends) else b""
        while at < len(text):
            piece = PIECE_PATTERN.match(text, at)
            data, known = piece[0].encode(), []
            if len(ends) == kept and data.startswith(first_changed):
                known = self._last[kept] if first_changed else []
            last.append(self._vocabulary.last_tokens(data, known))
            at = piece.end()
            ends.append(at)
            if at in old_ends:  # from a shared border on, both texts are cut alike
                rest = old_ends[at] + 1
                ends += [e + moved for e in self._ends[rest:]]
                last += self._last[rest:]
                break
        self.text, self._ends, self._last = text, ends, last


@lru_cache(maxsize=2)
def load_byte_pairs(rank_file: str) -> BytePairs:
    """Read a rank file: one base64 token and its rank a line."""
    with open(rank_file, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_documents(documents: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_column`` and ``token_ids``.

    A null or empty text has no tokens.  Each row is encoded on its own, so
    repeated ids and rows stay as they are, and other columns take no part.
    """
    ship_package(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_byte_pairs(rank_file)
        for batch in slices(batches):
            ids = [vocabulary.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            token_ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), token_ids], [id_column, "token_ids"])

    schema = T.StructType([documents.schema[id_column], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return documents.select(id_column, text_column).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, rank_file: str, token_column: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids of each row stand for; null ids give no bytes."""
    ship_package(encoded.sparkSession)
    names = [*encoded.columns, "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_byte_pairs(rank_file)
        for batch in slices(batches):
            ids = batch.column(token_column)
            ends = np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy())
            texts = map(vocabulary.decode, np.split(ids.flatten().to_numpy(), ends[:-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(texts), pa.binary())], names)

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per document the number of its tokens, and digests of the ids and of the bytes they decode to."""
    ids_text = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decode_documents(encode_documents(documents, rank_file), rank_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: the check that a corpus survives its tokenizer unchanged."""
    return token_digests(read_corpus_table(spark, data_dir, "documents"), tokenizer_file(RANK_FILE))
