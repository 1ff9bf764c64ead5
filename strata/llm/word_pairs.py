"""Byte-pair encoding of lower-cased words, with a segment tree that finds each next merge.

A text is cut into words.  The bytes of a word are its first symbols, and the last
of them is marked as the word's end.  Again and again, the pair of neighbours with
the lowest merge rank becomes one symbol, the leftmost of equal ones first.

The pairs of a word are the leaves of a segment tree, and every node holds the least
of its leaves, so the root is the next merge.  A merge changes three leaves, and each
change climbs to the root: a word of n bytes takes about n log n steps, however
long it is.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.corpus import read_corpus_table, slices, tokenizer_file, unused_name
from strata.workspace import ship_package

TOKENIZER_FILE = "word_bpe_49k.json"

#: White space is the Unicode property, without the separators U+001C to U+001F; it separates words and is dropped.
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: The same for texts of ASCII characters only, which it cuts faster.
ASCII_WORD_PATTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
WORD_END = "</w>"
#: Longer words are encoded each time they occur, so that remembered words stay small.
_LONGEST_REMEMBERED = 100
_NONE = 1 << 62


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself, or one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class MergeTree:
    """A segment tree over the merge ranks of neighbouring symbols.

    A leaf is the rank of the pair that starts there, followed by its place, as one
    number; so the least leaf is the leftmost pair of lowest rank.
    """

    def __init__(self, leaves: list[int]):
        self._width = 1 << max(0, len(leaves) - 1).bit_length()
        self._nodes = [_NONE] * self._width + leaves + [_NONE] * (self._width - len(leaves))
        for node in range(self._width - 1, 0, -1):
            self._nodes[node] = min(self._nodes[2 * node], self._nodes[2 * node + 1])

    @property
    def least(self) -> int:
        return self._nodes[1]

    def put(self, place: int, leaf: int) -> None:
        """Replace a leaf and the nodes above it, up to the first that stays as it is."""
        nodes, node = self._nodes, self._width + place
        nodes[node] = leaf
        while node > 1:
            node >>= 1
            least = min(nodes[2 * node], nodes[2 * node + 1])
            if nodes[node] == least:
                return
            nodes[node] = least


class _Words(dict):
    """Words and what they encode to; computes what is missing and starts anew when it is full."""

    def __init__(self, encode, most: int):
        super().__init__()
        self._encode, self._most = encode, most

    def __missing__(self, word: str) -> bytes:
        encoded = np.array(self._encode(word), np.int32).tobytes()
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self) >= self._most:
                self.clear()
            self[word] = encoded
        return encoded


class WordPairs:
    """A vocabulary of word parts with ranked merges, and its encoder and decoder."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int], remembered_words: int = 600_000):
        letters = byte_letters()
        self._inner = [ids[letter] for letter in letters]
        self._last = [ids[letter + WORD_END] for letter in letters]
        self._merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self._special = special
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        token_of = {i: token for token, i in (ids | special).items()}
        self._tokens = pa.array([token_of.get(i) for i in range(max(token_of) + 1)], pa.string())
        self._words = _Words(self.encode_word, remembered_words)

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word."""
        data = word.encode()
        symbols = [self._inner[byte] for byte in data[:-1]] + [self._last[data[-1]]]
        size, merges = len(symbols), self._merges
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))

        def leaf(place: int) -> int:
            if place < 0 or after[place] >= size:
                return _NONE
            merge = merges.get((symbols[place], symbols[after[place]]))
            return _NONE if merge is None else merge[0] << 32 | place

        tree = MergeTree([leaf(place) for place in range(size)])
        while (least := tree.least) != _NONE:
            left = least & 0xFFFFFFFF
            right = after[left]
            symbols[left] = merges[symbols[left], symbols[right]][1]
            symbols[right] = -1
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            tree.put(right, _NONE)
            tree.put(left, leaf(left))
            if before[left] >= 0:
                tree.put(before[left], leaf(before[left]))
        return [symbol for symbol in symbols if symbol >= 0]

    def _encode_plain(self, text: str) -> bytes:
        if text.isascii():
            words = ASCII_WORD_PATTERN.findall(text.lower())
        else:
            # Each letter has one lower case here; str.lower() has two for a sigma, by its place in the word.
            words = WORD_PATTERN.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return b"".join(map(self._words.__getitem__, words))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; the names of special tokens, written exactly, become those tokens."""
        parts = self._special_pattern.split(text) if self._special_pattern else [text]
        packed = [self._encode_plain(part) if i % 2 == 0 else np.int32(self._special[part]).tobytes() for i, part in enumerate(parts)]
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """For each list of ids its tokens as they stand in the vocabulary, with a space between them."""
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy())]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pc.take(self._tokens, ids.flatten())), " ")


@lru_cache(maxsize=2)
def load_word_pairs(tokenizer_path: str) -> WordPairs:
    """Read vocabulary, merges and special tokens from a tokenizer's JSON file."""
    with open(tokenizer_path, encoding="utf-8") as file:
        saved = json.load(file)
    special = {token["content"]: token["id"] for token in saved["added_tokens"]}
    return WordPairs(saved["model"]["vocab"], list(map(tuple, saved["model"]["merges"])), special)


def encode_words(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_column`` and ``token_ids``.

    Null, empty and blank texts have no tokens.  Each row is encoded on its own, so
    repeated ids and rows stay as they are, and other columns take no part.
    """
    ship_package(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_word_pairs(tokenizer_path)
        for batch in slices(batches):
            ids = [vocabulary.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            token_ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), token_ids], [id_column, "token_ids"])

    schema = T.StructType([documents.schema[id_column], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return documents.select(id_column, text_column).mapInArrow(encode, schema)


def decode_words(encoded: DataFrame, tokenizer_path: str, token_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """Add the text that the token ids of each row decode to; null ids give an empty text."""
    ship_package(encoded.sparkSession)
    text_column = unused_name(encoded, text_column)
    names, at = [*encoded.columns, text_column], encoded.columns.index(token_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_word_pairs(tokenizer_path)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, vocabulary.decode(batch.column(at))], names)

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField(text_column, T.StringType())]))


def word_token_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the number of its tokens, and digests of the ids and of the text they decode to."""
    ids_text = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decode_words(encode_words(documents, tokenizer_path), tokenizer_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def word_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the vocabulary of lower-cased words, as text encoders beside images use it."""
    return word_token_digests(read_corpus_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER_FILE))
