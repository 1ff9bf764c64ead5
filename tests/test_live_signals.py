"""The connected signal application: every published message has one outcome, also across restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans.raw import publish, text_record_json
from strata.sources.tables import read_input
from strata.streaming.live import LiveSignals


@pytest.fixture(scope="module")
def live_run(spark, sf01):
    """Two producers publish; one of them again after the first run, then a broken message made up for the test."""
    recordings = read_input(spark, sf01, "ppg_recordings").cache()
    root = tempfile.mkdtemp(prefix="live-")
    live = LiveSignals(root)
    live.train(recordings)
    live.publish(publish(recordings, 0), 0)
    live.publish(publish(recordings.where("recording_id % 2 = 0"), 1, batch_size=3), 1)
    live.run(spark)
    first = {tuple(r) for r in live.outcomes(spark).select("msg_key", "seq", "accuracy").collect()}
    again = LiveSignals(root)
    broken = spark.createDataFrame([("producer_1", 0, 0, "[{")], "msg_key string, seq long, n_records int, value string")
    again.publish(broken, 1)
    again.run(spark)
    again.run(spark)
    return recordings, again, first


def test_every_message_is_measured_or_rejected_once(spark, live_run):
    recordings, live, first = live_run
    outcomes = live.outcomes(spark).collect()
    published = spark.read.parquet(live.raw_topic)
    assert published.select("topic_partition", "msg_offset").distinct().count() == published.count() == len(outcomes)
    assert sum(r.n_records for r in outcomes) == recordings.count() + recordings.where("recording_id % 2 = 0").count()
    assert all((r.reject_reason is None) == (r.accuracy is not None) for r in outcomes)
    assert [r.reject_reason for r in outcomes if r.n_records == 0] == ["not_json"]
    assert first == {(r.msg_key, r.seq, r.accuracy) for r in outcomes if r.n_records > 0}
    accepted = [r for r in outcomes if r.reject_reason is None]
    assert all(len(r.y_test) == len(r.y_pred) == r.n_records for r in accepted)


def test_running_counts_cover_the_accepted_records(spark, live_run):
    _, live, _ = live_run
    accepted = sum(r.n_records for r in live.outcomes(spark).where("reject_reason IS NULL").collect())
    assert live.metrics.class_counts.read(spark).agg(F.sum("n")).first()[0] == accepted
    assert live.metrics.confusion.read(spark).agg(F.sum("n")).first()[0] == accepted


def test_text_recordings_keep_what_is_not_a_number(spark, sf01):
    recordings = read_input(spark, sf01, "ppg_recordings").limit(3)
    as_text = recordings.select("recording_id", *[F.col(c).cast("string") for c in recordings.columns[1:]]).withColumn("s0000", F.lit("err"))
    same = "regexp_replace(value, '\"0\":[^,]*,', '')"
    text = publish(as_text, 0, record=text_record_json())
    assert text.selectExpr("get_json_object(value, '$[0].0')").first()[0] == "err"
    assert text.selectExpr(same).collect() == publish(recordings, 0).selectExpr(same).collect()
