"""Message codecs on made-up payloads, including malformed ones.

All payloads below are invented for the tests.
"""

from pyspark.sql import functions as F

from strata.functions.messages import parse_raw, parse_results


def reasons(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    return [r["reason"] for r in parse_results(df).orderBy("i").collect()]


def test_result_reasons(spark):
    values = [
        '{"y_pred": [0, 1], "y_test": [1, 1]}',
        "not json",
        '{"y_pred": [0',
        "[1, 2]",
        "{}",
        '{"y_test": [1]}',
        '{"y_pred": null, "y_test": [1]}',
        '{"y_pred": ["a"], "y_test": [1]}',
        '{"y_pred": [1.5], "y_test": [1]}',
        '{"y_pred": [0], "y_test": [1, 1]}',
        '{"y_pred": [], "y_test": []}',
    ]
    assert reasons(spark, values) == [
        None, "not_json", "not_json", "not_object", "empty", "missing_field", "missing_field",
        "bad_type", "bad_type", "length_mismatch", "empty_arrays",
    ]


def record(n=2000, label="MI", extra=None, drop=None, text_at=None):
    parts = []
    for i in range(n):
        if drop is not None and i == drop:
            continue
        parts.append(f'"{i}": ' + ('"x"' if text_at == i else f"{i / 1000:.3f}"))
    if label is not None:
        parts.append(f'"Label": "{label}"')
    if extra:
        parts.append(extra)
    return "{" + ", ".join(parts) + "}"


def test_raw_reasons_and_samples(spark):
    values = [
        "[" + record() + "," + record(label="Normal", extra='"Unnamed: 0": 7') + "]",
        "[" + record()[:-30],
        "[]",
        "{}",
        "[" + record() + ", 5]",
        "[" + record(drop=17) + "]",
        "[" + record(text_at=3) + "]",
        "[" + record(extra='"note": 1') + "]",
        "[" + record(label="Artifact") + "]",
        "[" + record(label=None) + "]",
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    df = parse_raw(df, "value", F.array(F.lit("MI"), F.lit("Normal"))).orderBy("i")
    got = df.select(F.col("reason").alias("r")).collect()
    assert [r["r"] for r in got] == [
        None, "not_json", "not_records", "not_records", "not_records", "bad_samples", "bad_samples",
        "bad_samples", "unknown_label", "unknown_label",
    ]
    first = df.select(F.get("records", 1).alias("r")).first()["r"]
    assert first["label"] == "Normal" and first["has_index"]
    assert first["samples"][0] == 0.0 and first["samples"][1999] == 1.999 and len(first["samples"]) == 2000
    gap = df.select(F.get("records", 0).alias("r")).collect()[5]["r"]
    assert gap["samples"][17] is None and gap["samples"][18] == 0.018
