"""The credit-score classifier: mechanics with few rounds, for speed, and accuracy with all of them."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import boosting
from strata.plans import tabular
from tests.conftest import data_root


@pytest.fixture(scope="module")
def cv(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    gold = tabular.gold_for_training(spark, data_dir)
    quick = boosting.BoostingParams(n_estimators=5, max_depth=3)
    return tabular.cross_validate(spark, gold, tempfile.mkdtemp(prefix="cv-"), params=quick)


def test_every_customer_predicted_once_by_a_model_that_did_not_see_it(spark, cv):
    oof = spark.read.parquet(cv.oof_path)
    gold = spark.read.parquet(cv.gold_path)
    assert oof.count() == gold.count() == oof.select("customer_id").distinct().count()
    folds = spark.read.parquet(f"{cv.root}/training_matrix").select("customer_id", F.col("fold").alias("assigned"))
    assert oof.join(folds, "customer_id").where(F.col("fold") != F.col("assigned")).count() == 0


def test_fold_metrics_match_predictions(spark, cv):
    oof = spark.read.parquet(cv.oof_path).toPandas()
    metrics = spark.read.parquet(cv.fold_metrics_path).toPandas().set_index("fold")
    for fold, g in oof.groupby("fold"):
        assert metrics.loc[fold, "accuracy"] == pytest.approx((g["label"] == g["prediction"]).mean())
    csv = spark.read.option("header", True).csv(cv.fold_metrics_csv)
    assert csv.columns == ["fold", "accuracy", "f1_score"] and csv.count() == 5


def test_run_log_and_summary(spark, cv):
    log = tabular.run_log_rows(spark, cv).toPandas()
    assert set(log["run"]) == {"cv", "fold_1", "fold_2", "fold_3", "fold_4", "fold_5"}
    assert (log[log["run"] != "cv"]["parent_run"] == "cv").all()
    params = dict(log[log["kind"] == "param"][["name", "value"]].values)
    assert params["n_estimators"] == "5" and params["train_path"] == cv.gold_path
    summary = {r["metric"]: r for r in tabular._summary(spark.read.parquet(cv.fold_metrics_path)).collect()}
    logged = dict(log[log["kind"] == "metric"][["name", "value"]].values)
    assert float(logged["mean_cv_accuracy"]) == pytest.approx(summary["accuracy"]["mean"])
    assert len(log) == 11 + 10 + 4


def share_right(predicted):
    return predicted.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]


def test_the_full_model_meets_its_accuracy_bars(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    folds = tabular.train_tabular(spark, data_dir).toPandas()
    final = tabular.final_fit(spark, data_dir)
    shares = final.groupBy("label").count().toPandas()["count"]
    shares = shares / shares.sum()
    assert sorted(folds["fold"]) == [1, 2, 3, 4, 5] and shares.size == 3
    assert folds["accuracy"].mean() > shares.max() + 0.10
    assert share_right(final) >= folds["accuracy"].mean() - 0.02

    chances = tabular.score_probabilities(spark, data_dir)
    sums = chances.groupBy("customer_id").agg(F.sum("probability").alias("p"), F.count("*").alias("n"))
    assert sums.where("abs(p - 1) > 1e-6 OR n <> 3").count() == 0 and sums.count() == final.count()
    gold = spark.read.parquet(tabular.cv_run(spark, data_dir).gold_path)
    true = chances.join(gold.select("customer_id", "credit_score"), ["customer_id", "credit_score"])
    loss = true.agg(F.avg(-F.log("probability"))).first()[0]
    assert loss < 0.75 * -(shares * np.log(shares)).sum()


def test_reports_after_the_credit_layers_train_nothing(spark, monkeypatch):
    data_dir, trained, quick = os.path.join(data_root(), "sf0.001"), [], boosting.BoostingParams(n_estimators=2, max_depth=2)
    cross_validate = tabular.cross_validate
    monkeypatch.setattr(tabular, "cross_validate", lambda *args: trained.append(args) or cross_validate(*args, params=quick))
    tabular.credit_layers_with_training(spark, data_dir)
    assert len(trained) == 1
    assert tabular.train_tabular(spark, data_dir).count() == 5 and tabular.cv_run_log(spark, data_dir).count() == 25
    assert len(trained) == 1


def test_tuning_compares_all_settings_and_saves_the_best(spark, cv, tmp_path):
    quick = boosting.BoostingParams(n_estimators=3)
    rows = tabular.tune(spark, cv.gold_path, str(tmp_path / "tuning"), quick, run_log_path=str(tmp_path / "log")).toPandas()
    assert sorted(zip(rows["max_depth"], rows["learning_rate"])) == [(3, 0.1), (3, 0.3), (6, 0.1), (6, 0.3)]
    best = rows.sort_values(["accuracy", "max_depth", "learning_rate"], ascending=[False, True, True]).iloc[0]
    assert rows["chosen"].sum() == 1 and best["chosen"]
    log = spark.read.parquet(str(tmp_path / "log"))
    assert log.count() == 4 * 25 and log.where("name = 'mean_cv_accuracy'").count() == 4
    model = boosting.BoostedTrees.load(spark, str(tmp_path / "tuning" / "model"))
    assert 2 ** best["max_depth"] <= model.leaves.shape[2] and model.leaves.shape[0] == 3


def test_assembled_features_are_the_six_columns_in_order(spark, cv):
    names = ["age", "annual_income", "credit_history_age_months", "monthly_inhand_salary", "num_of_delayed_payment_imputed", "credit_utilization_ratio"]
    gold = {r.customer_id: r for r in spark.read.parquet(cv.gold_path).collect()}
    rows = tabular.assemble_features(spark.read.parquet(cv.gold_path))
    assert dict(rows.dtypes) == {"customer_id": "string", "features": "array<double>", "label": "int"}
    for r in rows.collect():
        assert r.features == [float(gold[r.customer_id][n]) for n in names] and r.label == gold[r.customer_id].credit_score_class
