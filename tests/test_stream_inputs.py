"""Topics stored as folders, files out of order, strict payload checks, and ordered scans with null keys.

All messages here are made up for the test.
"""

import datetime
import time

import pytest
from pyspark.sql import functions as F

from strata.functions.messages import parse_raw, parse_results
from strata.operators.ordered import ordered_scan
from strata.operators.shapelets import information_gain, select_shapelets
from strata.sources.layout import write_sized_clustered
from strata.sources.schemas import TOPIC_MESSAGES
from strata.streaming.results import ResultMetrics
from strata.streaming.topics import read_topic_files
from tests.test_messages import record

WHEN = datetime.datetime(2024, 1, 1)


def test_running_totals_of_a_folder_whose_files_are_out_of_order(spark, tmp_path):
    topic = str(tmp_path / "result_messages.parquet")
    for offsets in ((3, 4), (0, 1, 2)):
        rows = [(0, o, "producer_0", WHEN, '{"y_pred":[0,1],"y_test":[0,0]}') for o in offsets]
        spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(topic)
    job = ResultMetrics(str(tmp_path / "metrics"))
    job.run(read_topic_files(spark, topic, max_files_per_trigger=1))
    totals = {r.msg_offset: r.rows_so_far for r in job.running_totals(spark).collect()}
    assert totals == {0: 2, 1: 4, 2: 6, 3: 8, 4: 10}


@pytest.mark.parametrize("value", ['{"y_pred":[0],"y_test":[0]} xyz', '{"y_pred":[0],"y_test":[0]}],[{}', '{"y_pred":[0],"y_test":[0]},{}', ""])
def test_text_after_the_json_is_not_json(spark, value):
    assert parse_results(spark.createDataFrame([(value,)], "value string")).first().reason == "not_json"


@pytest.mark.parametrize("name", ['"NaN"', '"Infinity"', "NaN"])
def test_samples_given_as_names_of_numbers_are_rejected(spark, name):
    text = "[" + record(text_at=3).replace('"x"', name) + "]"
    known = F.array(F.lit("Normal"), F.lit("MI"))
    row = parse_raw(spark.createDataFrame([(text,)], "value string"), "value", known).first()
    assert row.reason == ("bad_samples" if name[0] == '"' else "not_json")


def test_array_of_records_and_numbers_is_read_quickly(spark):
    text = "[" + ",".join([record()] * 8) + ", 5]"
    frame = spark.createDataFrame([(text,)], "value string")
    parse_raw(frame).collect()
    began = time.time()
    records = parse_raw(frame).first().records
    assert time.time() - began < 10
    assert [r.complete for r in records] == [True] * 8 + [False]


def test_sliced_scans_keep_null_keys(spark):
    rows = [(None, i) for i in range(50)] + [("a", i) for i in range(50)]
    frame = spark.createDataFrame(rows, "k string, o int")
    for above in (None, 10):
        got = ordered_scan(frame, ["k"], [F.col("o")], position="p", num_slices=5, split_above=above).collect()
        assert len(got) == 100 and all(r.p == r.o + 1 for r in got)


def test_rewriting_a_table_with_fewer_rows_replaces_it(spark, tmp_path):
    path = str(tmp_path / "table")
    for n in (3000, 10):
        assert write_sized_clustered(spark, spark.range(n), path, "id", 10 * 2**27) == path
        assert spark.read.parquet(path).count() == n


def test_equal_distances_cannot_be_split(spark):
    rows = [(1, "a", i, "a" if i % 2 else "b", 0.5) for i in range(6)]
    distances = spark.createDataFrame(rows, "shapelet_id int, shapelet_label string, recording_id long, label string, distance double")
    assert not information_gain(distances).first() or information_gain(distances).first().info_gain == 0


def test_only_kept_candidates_drop_what_they_overlap(spark):
    candidates = spark.createDataFrame([(1, 7, "a", 0, 10), (2, 7, "a", 8, 10), (3, 7, "a", 16, 10)], "shapelet_id int, recording_id long, label string, start int, length int")
    gains = spark.createDataFrame([(1, 0.9), (2, 0.8), (3, 0.7)], "shapelet_id int, info_gain double")
    kept = lambda **limits: {r.shapelet_id for r in select_shapelets(candidates, gains, **limits).where("kept").collect()}
    assert kept() == {1, 3}
    assert kept(per_class=1) == {1}
