"""The credit chain: each layer round-trips, files are clustered, reruns replace tables."""

import os
import tempfile

from pyspark.sql import functions as F

from strata.plans import credit
from strata.sources.tables import read_input, read_table
from tests.conftest import data_root


def file_ranges(spark, path, key):
    return (
        read_table(spark, path)
        .groupBy("_metadata.file_path")
        .agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
        .orderBy("lo")
        .collect()
    )


def test_chain_layers_and_layout(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    raw = read_input(spark, data_dir, "credit_monthly")
    root = tempfile.mkdtemp(prefix="chain-")
    paths = credit.run_credit_chain(spark, raw, root)

    bronze = read_table(spark, paths["bronze"])
    assert bronze.exceptAll(raw).count() == 0 and raw.exceptAll(bronze).count() == 0

    silver = read_table(spark, paths["silver"])
    expected = credit.silver_rows(raw)
    assert silver.exceptAll(expected).count() == 0 and expected.exceptAll(silver).count() == 0

    rejects = read_table(spark, os.path.join(root, "silver_rejects"))
    assert rejects.count() + silver.count() == raw.count()

    for path, key in ((paths["silver"], "id"), (paths["gold"], "customer_id")):
        ranges = file_ranges(spark, path, key)
        for a, b in zip(ranges, ranges[1:]):
            assert a["hi"] < b["lo"]

    gold = read_table(spark, paths["gold"])
    assert gold.count() == gold.select("customer_id").distinct().count() == silver.select("customer_id").distinct().count()

    before = sorted(map(tuple, gold.collect()), key=repr)
    again = credit.run_credit_chain(spark, raw, root)
    assert again == paths
    assert sorted(map(tuple, read_table(spark, again["gold"]).collect()), key=repr) == before
