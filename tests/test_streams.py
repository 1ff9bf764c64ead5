"""Streams give the batch answer whatever the trigger split, and survive restarts."""

import os
import tempfile
import time

from pyspark.sql import functions as F
from strata.sources.schemas import TOPIC_MESSAGES
from strata.streaming.signals import RawLanding
from strata.streaming.topics import read_topic_files
from tests.conftest import data_root
from tests.helpers import assert_same_rows


def split_topic(spark, table: str, parts: int) -> str:
    """Copy a topic dump into several files written one after another in offset order.

    A file source takes files oldest first, so the stream sees offsets in
    order, as a Kafka partition delivers them.
    """
    folder = tempfile.mkdtemp(prefix="topic-")
    df = spark.read.schema(TOPIC_MESSAGES).parquet(os.path.join(data_root(), "sf0.01", f"{table}.parquet"))
    bounds = df.select(F.percentile_approx("msg_offset", [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col("msg_offset") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("msg_offset") <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return folder


def test_landing_is_exactly_once(spark):
    folder = split_topic(spark, "raw_messages", 3)
    root = tempfile.mkdtemp(prefix="landing-")
    RawLanding(root).run(read_topic_files(spark, folder, max_files_per_trigger=1))
    landing = RawLanding(root)
    landing.run(read_topic_files(spark, folder))
    landed = landing.table.read(spark)
    source = spark.read.schema(TOPIC_MESSAGES).parquet(folder)
    assert landed.count() == source.select("topic_partition", "msg_offset").distinct().count()
    assert landed.select("topic_partition", "msg_offset").distinct().count() == landed.count()


def test_preprocessing_matches_batch_smoothing(spark):
    import numpy as np

    from strata.plans import raw
    from strata.plans.signal_model import label_dictionary
    from strata.streaming.signals import SignalService

    data_dir = os.path.join(data_root(), "sf0.01")
    dictionary = label_dictionary(spark, data_dir)
    service = SignalService(tempfile.mkdtemp(prefix="service-"), dictionary)
    service.run(read_topic_files(spark, os.path.join(data_dir, "raw_messages.parquet")))
    got = {(r["topic_partition"], r["msg_offset"]): r for r in service.preprocessed.read(spark).collect()}
    decoded = raw.decode_raw_messages(spark, data_dir).toPandas()
    assert len(got) == decoded[["topic_partition", "msg_offset"]].drop_duplicates().shape[0]
    for _, rec in decoded.iterrows():
        row = got[(rec["topic_partition"], rec["msg_offset"])]
        x = np.asarray(rec["samples"], dtype=float)
        y = [x[0]]
        for v in x[1:]:
            y.append(0.7 * v + (1 - 0.7) * y[-1])
        shifted = y[1:] + [0.0]
        assert np.allclose(row["X_test"][rec["position"]], shifted, atol=1e-12)
        assert row["y_test"][rec["position"]] == dictionary[rec["label"]]
