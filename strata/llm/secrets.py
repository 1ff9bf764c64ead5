"""Finding secrets in text, also below layers of encoding.

A text is scanned as it stands.  Stretches that look encoded (URL escapes,
Unicode escapes, base64, and compressed data inside base64) are put on a
worklist; each is unwrapped by one layer, scanned, and searched for further
encoded stretches, until nothing new turns up.  Escapes are decoded in place and
scanned with the words around them, since they may hide only a part of a secret.
A layer seen before at the same place is not unwrapped again, so encodings that
lead back to themselves end.
Every character of a layer remembers the characters of the original text it
came from, and findings are reported as spans of the original.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import lzma
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.corpus import read_corpus_table, slices, unused_name
from strata.workspace import ship_package

#: What counts as a secret: kind, pattern, the group whose length is judged, and its least length.
KINDS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),  # a run of hex digits is one match, so short runs can be left out
}
_ORDER = {kind: i for i, kind in enumerate(KINDS)}

#: An escaped percent sign and what it escapes are taken together: ``%252541`` is ``A`` at once, not after three layers.
_URL_BYTES = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
_ESCAPED_PERCENT = re.compile(r"%(?:25)+(?=[0-9A-Fa-f]{2})")
_UNICODE_ESCAPE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})")
#: Only the start of a word is tried, so a very long word is read once.
_ENCODED_WORD = re.compile(r"(?<!\S)\S*(?:%[0-9A-Fa-f]{2}|\\[uUx][0-9A-Fa-f{])\S*")
#: From the edge of a stretch: the rest of its word and two more, as a key, its sign and its value can be three words.
_NEIGHBOURS = re.compile(r"\S*(?:\s+\S+){0,2}")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_BASE64_LINE = re.compile(r"[\x20\t]*\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})")
#: Compressed data is unpacked and scanned to its end in pieces of so many bytes, so that it cannot exhaust memory.
PIECE_BYTES = 4 * 1024 * 1024
#: Characters that a piece repeats from the one before; an encoded stretch up to this length is whole in one of them.
OVERLAP = 1024 * 1024
_UNPACKERS = {b"\x1f\x8b": lambda: zlib.decompressobj(31), b"x": zlib.decompressobj, b"BZh": bz2.BZ2Decompressor, b"\xfd7zXZ": lzma.LZMADecompressor}


class Span(NamedTuple):
    """A finding in the original text; ``end`` is exclusive, both count code points."""

    kind: str
    start: int
    end: int


class Layer(NamedTuple):
    """Unwrapped text, and for each of its characters where it came from."""

    text: str
    starts: list[int]
    ends: list[int]

    def part(self, start: int, end: int) -> Layer:
        return Layer(self.text[start:end], self.starts[start:end], self.ends[start:end])


def _matches(text: str) -> Iterator[Span]:
    for kind, (pattern, group, least) in KINDS.items():
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield Span(kind, *match.span())


def _decoded_runs(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """Replace each match by what it decodes to; None when nothing decodes."""
    text, starts, ends, at = [], [], [], 0
    for match in pattern.finditer(layer.text):
        decoded = decode(match)
        if decoded is None:
            continue
        a, b = match.span()
        text += [layer.text[at:a], decoded]
        starts += [*layer.starts[at:a], *[layer.starts[a]] * len(decoded)]
        ends += [*layer.ends[at:a], *[layer.ends[b - 1]] * len(decoded)]
        at = b
    if not at:
        return None
    return Layer("".join(text) + layer.text[at:], starts + layer.starts[at:], ends + layer.ends[at:])


def _unpacker(head: bytes):
    """A new unpacker for data that begins like this; None if it is not compressed."""
    return next((new() for magic, new in _UNPACKERS.items() if head.startswith(magic)), None)


def _unpacked(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """What compressed data holds, in pieces; ends where the data is broken or goes on uncompressed."""
    unpacker, rest, more = None, b"", False
    for piece in pieces:
        rest += piece
        while rest or more:
            unpacker = unpacker or _unpacker(rest)
            if unpacker is None:
                return
            try:
                found = unpacker.decompress(rest, PIECE_BYTES)
            except (zlib.error, OSError, lzma.LZMAError, EOFError, ValueError):
                return
            rest, more = getattr(unpacker, "unconsumed_tail", b""), len(found) == PIECE_BYTES
            if unpacker.eof:
                more, rest, unpacker = False, unpacker.unused_data.lstrip(b"\0"), None  # files can be joined, with zeros between them
            if found:
                yield found


def _compression_layers(data: bytes) -> Iterator[Iterator[bytes]]:
    """The data as it is, then what it unpacks to, and so on until that is not compressed or was there before.

    Each layer is unpacked from the start, in pieces, so none of them is ever held whole.
    """
    seen, depth = set(), 0
    while True:
        layer = iter([data])
        for _ in range(depth):
            layer = _unpacked(layer)
        head = next(layer, b"")
        if not head or hash(head) in seen:
            return
        seen.add(hash(head))
        yield chain([head], layer)
        if _unpacker(head) is None:
            return
        depth += 1


def _texts(data: bytes) -> Iterator[str]:
    """Data as text, and also what it holds if it is compressed, in pieces that overlap."""
    for layer in _compression_layers(data):
        decoder, before = codecs.getincrementaldecoder("utf-8")("replace"), ""
        for piece in layer:
            text = before + decoder.decode(piece)
            yield text
            before = text[-OVERLAP:]


def _url_text(match: re.Match) -> str:
    return bytes.fromhex(_ESCAPED_PERCENT.sub("%", match[0]).replace("%", "")).decode(errors="replace")


def _escaped_character(match: re.Match) -> str | None:
    code = int(next(filter(None, match.groups())), 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def _base64_layers(encoded: str, start: int, end: int) -> Iterator[Layer]:
    """What base64 from ``start`` to ``end`` decodes to; a last character that is too few for a byte is left out."""
    body = encoded.rstrip("=").replace("-", "+").replace("_", "/")
    body = body[: len(body) - (len(body) % 4 == 1)]
    for text in _texts(base64.b64decode(body + "=" * (-len(body) % 4))):
        yield Layer(text, [start] * len(text), [end] * len(text))


def _base64_passages(text: str) -> Iterator[list[tuple[int, int]]]:
    """Start and end of each line of base64, in lists of lines that follow each other."""
    end = 0
    for first in _BASE64.finditer(text):
        if first.start() < end:
            continue
        lines = [first.span()]
        while text[lines[-1][1] - 1] != "=" and (line := _NEXT_BASE64_LINE.match(text, lines[-1][1])):
            lines.append(line.span(1))
        end = lines[-1][1]
        yield lines


def _base64_stretches(lines: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """The lines that may have been encoded as one: all, those of one width with a shorter last one, and each alone.

    Words before and after wrapped base64 can look like lines of it, but hardly have its width.
    """
    yield lines
    if len(lines) > 1:
        widths, start = [b - a for a, b in lines], 0
        for i in range(1, len(lines) + 1):
            if i == len(lines) or widths[i] > widths[i - 1] or widths[i - 1] < widths[start]:
                if 1 < i - start < len(lines):
                    yield lines[start:i]
                start = i
        yield from ([line] for line in lines)


def _unwrapped(layer: Layer) -> Iterator[Layer | Iterator[Layer]]:
    """``layer`` with its escapes decoded in place, and each encoded stretch by itself with one layer of encoding taken off.

    What base64 holds comes as an iterator, since it can be much more than fits in memory.
    """
    words = (layer.part(*word.span()) for word in _ENCODED_WORD.finditer(layer.text))
    for part in chain([layer], words):
        for pattern, decode in ((_URL_BYTES, _url_text), (_UNICODE_ESCAPE, _escaped_character)):
            if inner := _decoded_runs(part, pattern, decode):
                yield inner
    for lines in chain.from_iterable(map(_base64_stretches, _base64_passages(layer.text))):
        encoded = "".join(layer.text[a:b] for a, b in lines)
        yield _base64_layers(encoded, layer.starts[lines[0][0]], layer.ends[lines[-1][1] - 1])


def _escaped_passages(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the words with escapes and their neighbours; passages that meet are one."""
    start = end = 0
    for word in _ENCODED_WORD.finditer(text):
        a, b = word.span()
        if a > end:
            before = _NEIGHBOURS.match(text[end:a][::-1]).end()
            if before < a - end:
                if end:
                    yield start, end
                start = a - before
        end = max(end, _NEIGHBOURS.match(text, b).end())
    if end:
        yield start, end


def _encoded_stretches(text: str) -> Iterator[Layer]:
    """The stretches of a text that look encoded, as layers that map to themselves."""
    for a, b in chain(_escaped_passages(text), ((lines[0][0], lines[-1][1]) for lines in _base64_passages(text))):
        yield Layer(text[a:b], list(range(a, b)), list(range(a + 1, b + 1)))


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """The secrets of the text as it stands, and all secrets with those in its layers, in order."""
    order = lambda span: (span.start, _ORDER[span.kind], span.end)
    plain = sorted(_matches(text), key=order)
    every, seen = set(plain), set()
    for stretch in _encoded_stretches(text):
        worklist = [*_unwrapped(stretch)]
        while worklist:
            layer = worklist.pop()
            if not isinstance(layer, Layer):
                pieces, layer = layer, next(layer, None)
                if layer is None:
                    continue
                worklist.append(pieces)
            place = layer.text and (hash(layer.text), layer.starts[0], layer.ends[-1])
            if not place or place in seen:
                continue
            seen.add(place)
            every.update(Span(s.kind, layer.starts[s.start], layer.ends[s.end - 1]) for s in _matches(layer.text))
            worklist.extend(_unwrapped(layer))
    return plain, sorted(every, key=order)


_SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def with_secret_spans(documents: DataFrame, text_column: str, plain: str, every: str) -> DataFrame:
    """Add the spans of secrets to each row, as two arrays of kind, start and end.

    ``plain`` gets those of the text as it stands, ``every`` those and the ones
    found in its layers.  Null and empty texts have none.  Rows are scanned one
    by one: repeated rows, null ids and further columns stay as they are.
    """
    ship_package(documents.sparkSession)
    names = [*documents.columns, plain, every]
    text_at = documents.columns.index(text_column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [find_secrets(text or "") for text in batch.column(text_at).to_pylist()]
            spans = [pa.array([[s._asdict() for s in row[i]] for row in found], _ARROW_SPANS) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *spans], names)

    return documents.mapInArrow(scan, T.StructType([*documents.schema, T.StructField(plain, _SPANS), T.StructField(every, _SPANS)]))


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with ``mark`` in place of every secret; overlapping secrets get one mark."""
    parts, at = [], 0
    for span in find_secrets(text)[1]:
        if span.start >= at:
            parts += [text[at : span.start], mark]
        at = max(at, span.end)
    return "".join(parts) + text[at:]


def redact_secrets(documents: DataFrame, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """Mask the secrets in every text and keep all documents and columns.

    Where a text changes, ``length_column`` (if the table has it) gets the new
    number of characters.  Null and empty texts stay as they are.
    """
    ship_package(documents.sparkSession)
    text_at, before = documents.columns.index(text_column), unused_name(documents, "length_before")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text and redact(text) for text in batch.column(text_at).to_pylist()]
            columns = [*batch.columns]
            columns[text_at] = pa.array(texts, batch.schema.field(text_at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    measured = documents.withColumn(before, F.length(text_column))
    masked = measured.mapInArrow(mask, measured.schema)
    if length_column in documents.columns:
        new_length = F.length(text_column).cast(documents.schema[length_column].dataType)
        same = F.col(before).eqNullSafe(F.length(text_column))
        masked = masked.withColumn(length_column, F.when(same, F.col(length_column)).otherwise(new_length))
    return masked.drop(before)


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document the number of plain secrets of each kind, a digest of their spans, and all spans as text."""
    found = with_secret_spans(documents.select("doc_id", "text"), "text", "plain", "every")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed("plain").cast("binary"), 256).alias("base_sha256"),
        listed("every").alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials, so that none is learned by a model."""
    return secret_report(read_corpus_table(spark, data_dir, "documents"))
