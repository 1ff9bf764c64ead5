"""Message payload codecs as native expressions (Spark's VARIANT JSON).

``try_parse_json`` turns a payload into a VARIANT (null when the text is
not valid JSON), and ``schema_of_variant`` / ``try_variant_get`` then inspect
its shape without a Python worker or a fixed schema that would silently
null out anything unexpected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Result messages carry parallel arrays of class codes.
RESULT_FIELDS = ("y_test", "y_pred")

RESULT_REASONS = ("not_json", "not_object", "empty", "missing_field", "bad_type", "length_mismatch", "empty_arrays")


def with_json(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``, the payload as a VARIANT, or null unless the whole text is one JSON value.

    The parser stops after the first value and ignores what follows, so the
    text is parsed as the only element of an array.  Text that closes this
    array itself (``..],[..``) is parsed once more as a field of an object.
    """
    text = F.col(value)
    boxed = df.withColumn(out, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    only = F.try_variant_get(out, "$[1]", "variant").isNull()
    closes = text.rlike(r"\]\s*,\s*\[")
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    whole = only & F.when(closes, in_object).otherwise(True)
    return boxed.withColumn(out, F.when(whole, F.try_variant_get(out, "$[0]", "variant")))


def _int_array(v: Column, field: str):
    raw = F.try_variant_get(v, f"$.{field}", "variant")
    return raw, F.try_variant_get(v, f"$.{field}", "array<int>")


def parse_results(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` (null for a valid message), ``y_test`` and ``y_pred`` to ``df``.

    A valid message is a JSON object whose ``y_test`` and ``y_pred`` are
    integer arrays of equal, non-zero length; otherwise ``reason`` is the
    first of :data:`RESULT_REASONS` that applies.  The payload is parsed once
    into a column and every check reads that column (the checks sit in
    conditional branches, where Spark would not share a repeated parse).
    """
    parsed = with_json(df, value, "_v")
    yt_raw, yt = _int_array(F.col("_v"), "y_test")
    yp_raw, yp = _int_array(F.col("_v"), "y_pred")
    parts = parsed.withColumns(
        {"_shape": F.schema_of_variant("_v"), "_yt_raw": yt_raw, "_yp_raw": yp_raw, "_yt": yt, "_yp": yp}
    )

    def ok(raw: str, arr: str) -> Column:
        return (
            F.schema_of_variant(raw).isin("ARRAY<BIGINT>", "ARRAY<VOID>")
            & F.col(arr).isNotNull()
            & ~F.exists(arr, lambda x: x.isNull())
        )

    def present(raw: str) -> Column:
        return F.col(raw).isNotNull() & ~F.is_variant_null(raw)

    reason = (
        F.when(F.col("_v").isNull(), "not_json")
        .when(~F.col("_shape").startswith("OBJECT<"), "not_object")
        .when(F.col("_shape") == "OBJECT<>", "empty")
        .when(~present("_yt_raw") | ~present("_yp_raw"), "missing_field")
        .when(~ok("_yt_raw", "_yt") | ~ok("_yp_raw", "_yp"), "bad_type")
        .when(F.size("_yt") != F.size("_yp"), "length_mismatch")
        .when(F.size("_yt") == 0, "empty_arrays")
    )
    judged = parts.withColumn("reason", reason)
    return judged.withColumns(
        {
            "y_test": F.when(F.col("reason").isNull(), F.col("_yt")),
            "y_pred": F.when(F.col("reason").isNull(), F.col("_yp")),
        }
    ).drop("_v", "_shape", "_yt_raw", "_yp_raw", "_yt", "_yp")


def encode_results(y_test: str | Column = "y_test", y_pred: str | Column = "y_pred") -> Column:
    """A result message payload: JSON ``{"y_pred": [...], "y_test": [...]}``."""
    yt = F.col(y_test) if isinstance(y_test, str) else y_test
    yp = F.col(y_pred) if isinstance(y_pred, str) else y_pred
    return F.to_json(F.struct(yp.alias("y_pred"), yt.alias("y_test")))


# Raw messages carry a JSON array of records; a record maps "0" ... "1999"
# to samples, "Label" to the label text, and may carry a row index.
N_SAMPLE_KEYS = 2000
SAMPLE_KEY_PATTERN = r"^(0|[1-9][0-9]{0,3})$"
LABEL_KEY = "Label"
INDEX_KEY = "Unnamed: 0"

RAW_REASONS = ("not_json", "not_records", "bad_samples", "unknown_label")


def _sample_key(k: str) -> str:
    """A key that is the plain decimal text of an integer in ``[0, N_SAMPLE_KEYS)``.

    Checked by a round trip through ``int`` (no leading zeros, signs or
    spaces survive it), which is cheaper than a regular expression per key.
    """
    return f"(CAST(try_cast({k} AS int) AS string) = {k} AND try_cast({k} AS int) BETWEEN 0 AND {N_SAMPLE_KEYS - 1})"


_NUMERIC_TYPE = "(z.t IN ('BIGINT', 'DOUBLE', 'FLOAT') OR startswith(z.t, 'DECIMAL'))"


RAW_RECORD_VALUES = T.ArrayType(
    T.StructType([T.StructField(str(i), T.DoubleType()) for i in range(N_SAMPLE_KEYS)])
)


def _entry_samples(m: str) -> str:
    """Samples of one record map, ordered by numeric key (the general, slower path)."""
    typed = (
        f"transform(filter(map_entries({m}), z -> {_sample_key('z.key')}), "
        f"z -> named_struct('k', try_cast(z.key AS int), 't', schema_of_variant(z.value), 'v', try_variant_get(z.value, '$', 'double')))"
    )
    found = f"transform({typed}, z -> named_struct('k', z.k, 'blank', 0, 'v', IF({_NUMERIC_TYPE}, z.v, NULL)))"
    blanks = f"transform(sequence(0, {N_SAMPLE_KEYS - 1}), i -> named_struct('k', i, 'blank', 1, 'v', CAST(NULL AS double)))"
    # Sorted once: of a sample and the blank of its key, the first counts.
    first = "filter(s, (z, j) -> j = 0 OR element_at(s, greatest(j, 1)).k <> z.k)"
    return f"transform(array(array_sort(concat({found}, {blanks}))), s -> transform({first}, z -> z.v))[0]"


def raw_records(df: DataFrame, value: str = "value", out: str = "records") -> DataFrame:
    """Add ``out``: an array of per-record structs, or null when the payload is not a JSON array.

    Each struct has ``position`` (place in the array), ``is_object``,
    ``label`` (the ``Label`` value when it is text), ``has_index``,
    ``n_other`` (keys that are neither samples, ``Label`` nor the index),
    ``complete`` (every sample key present with a number) and ``samples``
    (values ordered by the numeric value of the key, null where a key is
    missing or its value is not a number).

    The payload is parsed once into a VARIANT for its shape (objects, key
    counts, label type: one small map per record), and once by
    ``from_json`` with a declared struct, which maps the 2,000 sample keys
    to fields by name and leaves a missing, null or non-numeric sample null.
    The two are paired per record with ``arrays_zip``, outside any lambda,
    so each is computed once per message.  Only an array mixing objects with
    other values, which ``from_json`` cannot type, falls back to ordering
    each record's map entries.  ``_v`` (the VARIANT) is left on the result.
    """
    shaped = with_json(df, value, "_v").withColumn(
        "_typed", F.from_json(F.col(value), RAW_RECORD_VALUES, {"allowNonNumericNumbers": "false"})
    )
    shaped = shaped.withColumn(
        "_shapes",
        F.expr(f"""
        transform(try_variant_get(_v, '$', 'array<variant>'), (e, i) -> named_struct(
            'position', i,
            'm', try_variant_get(e, '$', 'map<string,variant>'),
            'label', CASE WHEN schema_of_variant(try_variant_get(e, '$.{LABEL_KEY}', 'variant')) = 'STRING'
                          THEN try_variant_get(e, '$.{LABEL_KEY}', 'string') END
        ))"""),
    )
    padded = F.coalesce(
        F.col("_typed"), F.array_repeat(F.lit(None).cast(RAW_RECORD_VALUES.elementType), F.size("_shapes"))
    )
    zipped = shaped.withColumn(
        "_zipped", F.when(F.col("_shapes").isNotNull(), F.arrays_zip(F.col("_shapes").alias("s"), padded.alias("t")))
    )
    fields = ", ".join(f"z.t.`{i}`" for i in range(N_SAMPLE_KEYS))
    first = f"""
    transform(_zipped, z -> named_struct(
        'position', z.s.position,
        'is_object', z.s.m IS NOT NULL,
        'label', z.s.label,
        'has_index', coalesce(map_contains_key(z.s.m, '{INDEX_KEY}'), false),
        'samples', CASE WHEN z.s.m IS NULL THEN NULL
                        WHEN z.t IS NOT NULL THEN array({fields})
                        ELSE {_entry_samples('z.s.m')} END,
        'n_keys', size(z.s.m)
                  - CAST(map_contains_key(z.s.m, '{LABEL_KEY}') AS int)
                  - CAST(map_contains_key(z.s.m, '{INDEX_KEY}') AS int)
    ))"""
    second = f"""
    transform(_first, r -> named_struct(
        'position', r.position,
        'is_object', r.is_object,
        'label', r.label,
        'has_index', r.has_index,
        'n_other', r.n_keys - size(filter(r.samples, x -> x IS NOT NULL)),
        'complete', r.is_object AND size(r.samples) = {N_SAMPLE_KEYS} AND forall(r.samples, x -> x IS NOT NULL),
        'samples', r.samples
    ))"""
    return (
        zipped.withColumn("_first", F.expr(first))
        .withColumn(out, F.expr(second))
        .drop("_typed", "_shapes", "_zipped", "_first")
    )


def parse_raw(df: DataFrame, value: str = "value", known_labels: Column | None = None) -> DataFrame:
    """Add ``records`` (see :func:`raw_records`) and, given the known labels, ``reason``."""
    parsed = raw_records(df, value)
    if known_labels is not None:
        parsed = parsed.withColumn("reason", raw_reason("_v", "records", known_labels))
    return parsed.drop("_v")


def raw_reason(parsed: str, records: str, known_labels: Column) -> Column:
    """First reason the stream cannot preprocess a raw message, or null when it can.

    ``parsed`` holds the payload as a VARIANT, ``known_labels`` is an
    ``array<string>`` of the dictionary's labels.
    """
    recs = F.col(records)
    return (
        F.when(F.col(parsed).isNull(), "not_json")
        .when(recs.isNull() | (F.size(recs) == 0) | F.exists(recs, lambda r: ~r["is_object"]), "not_records")
        .when(F.exists(recs, lambda r: (r["n_other"] > 0) | ~r["complete"]), "bad_samples")
        .when(F.exists(recs, lambda r: r["label"].isNull() | ~F.array_contains(known_labels, r["label"])), "unknown_label")
    )
