"""The credit-score classifier: features, folds, cross-validation, final fit, run log.

Gold rows become a training matrix of six numeric features and an integer
class.  Five seeded folds are validated with boosted trees over all classes.  The
models of all folds and the final one, which sees every row, are fitted side by side.
Each model and the held-out predictions are kept, metrics are written as CSV and as
a long-form run log, and the final model is saved with the class dictionary.  No
data row is collected to the driver: only metrics, parameters and models.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import boosting
from strata.operators.boosting import BoostedTrees, BoostingParams, Fit
from strata.operators.dictionary import with_labels
from strata.operators.folds import kfold_assign
from strata.operators.metrics import confusion_counts, quality
from strata.plans.credit import GOLD_FEATURES, SILVER_COLUMNS, clean_credit, credit_records, gold_rows, silver_rows
from strata.sources.tables import read_table, write_csv, write_table
from strata.workspace import new_location, shared_root

N_FOLDS = 5
SEED = 42
BATCH_SIZE = 1000

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("run", T.StringType()),
        T.StructField("parent_run", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def assemble_features(gold: DataFrame) -> DataFrame:
    """``customer_id, features (six doubles), label (int class)``."""
    return gold.select(
        "customer_id",
        F.array(*[F.col(c).cast("double") for c in GOLD_FEATURES]).alias("features"),
        F.col("credit_score_class").cast("int").alias("label"),
    )


def decimal_text(x: float) -> str:
    """A metric as plain decimal text (no exponent)."""
    return np.format_float_positional(float(x), trim="-")


@dataclass
class CrossValidationRun:
    root: str
    gold_path: str
    run_log_path: str = ""
    experiment: str = ""

    @property
    def fold_metrics_path(self) -> str:
        return f"{self.root}/fold_metrics"

    @property
    def fold_metrics_csv(self) -> str:
        return f"{self.root}/fold_metrics_csv"

    @property
    def oof_path(self) -> str:
        return f"{self.root}/out_of_fold"

    @property
    def final_model_path(self) -> str:
        return f"{self.root}/models/final"

    @property
    def dictionary_path(self) -> str:
        return f"{self.root}/models/final_dictionary"

    def fold_model_path(self, k: int) -> str:
        return f"{self.root}/models/fold_{k}"


def _summary(metrics: DataFrame) -> DataFrame:
    long = metrics.select(
        "fold",
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("v")),
                F.struct(F.lit("f1_score").alias("metric"), F.col("f1_score").alias("v")),
            )
        ).alias("m"),
    ).select("m.metric", "m.v")
    return long.groupBy("metric").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))


def default_run_log(spark: SparkSession) -> str:
    """The run-log table shared by all runs under the session's shared folder."""
    return f"{shared_root(spark)}/strata/run-log"


def _held_out(matrix: DataFrame, fold_models: list[BoostedTrees]) -> DataFrame:
    """Every row with its class probabilities and prediction by the model that did not see its fold."""
    parts = [boosting.with_probabilities(model, matrix.where(F.col("fold") == k)) for k, model in enumerate(fold_models, 1)]
    predicted = reduce(DataFrame.unionByName, parts).withColumn("prediction", boosting.most_likely())
    return predicted.select("customer_id", "fold", "label", "prediction", "probabilities")


def cross_validate(
    spark: SparkSession,
    gold_path: str,
    root: str,
    params: BoostingParams = BoostingParams(),
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    run_log_path: str | None = None,
) -> CrossValidationRun:
    """Cross-validate on the gold table at ``gold_path``; write every output under ``root``.

    Parameters and metrics are appended to the run log at ``run_log_path``
    (by default one table shared by all runs), tagged with this run's
    experiment id; earlier runs' rows stay.
    """
    run = CrossValidationRun(root, gold_path, run_log_path or default_run_log(spark), uuid.uuid4().hex)
    gold = read_table(spark, gold_path)
    write_table(kfold_assign(assemble_features(gold), "customer_id", n_folds, seed), f"{root}/training_matrix")
    matrix = read_table(spark, f"{root}/training_matrix")
    folds = range(1, n_folds + 1)
    *fold_models, final = boosting.fit_side_by_side(matrix, [*(Fit(params, k) for k in folds), Fit(params)], fold="fold")
    for k, model in zip(folds, fold_models):
        model.save(spark, run.fold_model_path(k))
    final.save(spark, run.final_model_path)
    write_table(_held_out(matrix, fold_models), run.oof_path)

    write_table(gold.select("credit_score", "credit_score_class").distinct(), run.dictionary_path)
    oof = read_table(spark, run.oof_path)
    conf = confusion_counts(oof, ["fold"], "label", "prediction")
    metrics = quality(conf, ["fold"]).select(
        F.col("fold").cast("int").alias("fold"), "accuracy", F.col("f1_weighted").alias("f1_score")
    ).orderBy("fold")
    write_table(metrics.coalesce(1), run.fold_metrics_path)
    write_csv(read_table(spark, run.fold_metrics_path).orderBy("fold").coalesce(1), run.fold_metrics_csv)
    artifacts = [("cv", "fold_metrics_csv", run.fold_metrics_csv), ("cv", "final_model", run.final_model_path)]
    artifacts += [(f"fold_{k}", "model", run.fold_model_path(k)) for k in folds]
    rows = _run_log_rows(read_table(spark, run.fold_metrics_path), params, gold_path)
    _append_to_run_log(spark, run.run_log_path, run.experiment, rows, artifacts)
    return run


def _run_log_rows(metrics: DataFrame, params: BoostingParams, train_path: str, parent: str = "cv", fold_prefix: str = "fold_") -> list[tuple]:
    """Parameters and metrics of one cross-validation as ``(run, parent_run, kind, name, value)``."""
    folds = metrics.orderBy("fold").collect()
    summary = {r["metric"]: r for r in _summary(metrics).collect()}
    rows = [
        (parent, None, "param", "objective", "multi:softmax"),
        (parent, None, "param", "num_class", str(params.num_class)),
        (parent, None, "param", "learning_rate", str(params.learning_rate)),
        (parent, None, "param", "max_depth", str(params.max_depth)),
        (parent, None, "param", "n_estimators", str(params.n_estimators)),
        (parent, None, "param", "subsample", str(params.subsample)),
        (parent, None, "param", "colsample_bytree", str(params.colsample_bytree)),
        (parent, None, "param", "random_state", str(params.random_state)),
        (parent, None, "param", "n_folds", str(len(folds))),
        (parent, None, "param", "batch_size", str(BATCH_SIZE)),
        (parent, None, "param", "train_path", train_path),
    ]
    for r in folds:
        child = f"{fold_prefix}{r['fold']}"
        rows.append((child, parent, "metric", "fold_accuracy", decimal_text(r["accuracy"])))
        rows.append((child, parent, "metric", "fold_f1_score", decimal_text(r["f1_score"])))
    for metric in ("accuracy", "f1_score"):
        rows.append((parent, None, "metric", f"mean_cv_{metric}", decimal_text(summary[metric]["mean"])))
        rows.append((parent, None, "metric", f"std_cv_{metric}", decimal_text(summary[metric]["std"])))
    return rows


def _append_to_run_log(spark: SparkSession, path: str, experiment: str, rows: list[tuple], artifacts: list[tuple]) -> None:
    """Append rows and artifacts ``(run, name, path)`` to the log at ``path``, tagged with the experiment."""
    tagged = [(experiment, *row) for row in rows]
    spark.createDataFrame(tagged, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    kept = spark.createDataFrame([(experiment, *a) for a in artifacts], "experiment string, run string, name string, path string")
    kept.coalesce(1).write.mode("append").parquet(f"{path}-artifacts")


# ---------------------------------------------------------------- jobs of (spark, data_dir)

_RUNS: dict[tuple, CrossValidationRun] = {}


def gold_for_training(spark: SparkSession, data_dir: str) -> str:
    path = new_location(spark, "gold")
    write_table(gold_rows(silver_rows(credit_records(spark, data_dir))), path)
    return path


def _run_key(spark: SparkSession, data_dir: str, gold_path: str) -> tuple:
    """What a run is remembered by: the application, the data folder and the content of the gold table."""
    gold = read_table(spark, gold_path)
    content = gold.agg(F.count("*"), F.sum(F.xxhash64(*sorted(gold.columns)).cast("decimal(38,0)"))).first()
    return (spark.sparkContext.applicationId, data_dir, *content)


def cv_run(spark: SparkSession, data_dir: str) -> CrossValidationRun:
    """The cross-validation run over ``data_dir``'s gold table, reused while that table's rows stay the same."""
    gold_path = gold_for_training(spark, data_dir)
    key = _run_key(spark, data_dir, gold_path)
    if key not in _RUNS:
        _RUNS[key] = cross_validate(spark, gold_path, new_location(spark, "credit-cv"))
    return _RUNS[key]


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training matrix: six numeric features and an integer class per gold customer."""
    return assemble_features(gold_rows(silver_rows(credit_records(spark, data_dir))))


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gold customer's cross-validation fold (1-5), reproducible from the seed."""
    gold = gold_rows(silver_rows(credit_records(spark, data_dir)))
    return kfold_assign(gold.select("customer_id"), "customer_id", N_FOLDS, SEED)


def train_tabular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy and weighted F1 per fold of the credit-score classifier."""
    return read_table(spark, cv_run(spark, data_dir).fold_metrics_path).select("fold", "accuracy", "f1_score")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of the fold metrics."""
    return _summary(read_table(spark, cv_run(spark, data_dir).fold_metrics_path))


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gold customer's held-out prediction, with its fold and true class."""
    return read_table(spark, cv_run(spark, data_dir).oof_path).select("customer_id", "fold", "label", "prediction")


def score_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every credit score is for each gold customer, by the model that did not see the customer."""
    run = cv_run(spark, data_dir)
    chances = read_table(spark, run.oof_path).select("customer_id", F.posexplode("probabilities").alias("code", "probability"))
    scores = read_table(spark, run.dictionary_path).withColumn("code", F.col("credit_score_class").cast("int"))
    return chances.join(scores, "code").select("customer_id", "credit_score", "probability")


TUNED_DEPTHS = (3, 6)
TUNED_RATES = (0.1, 0.3)


def tune(spark: SparkSession, gold_path: str, root: str, params: BoostingParams = BoostingParams(), n_folds: int = N_FOLDS, seed: int = SEED, run_log_path: str | None = None) -> DataFrame:
    """Cross-validate every pair of tree depth and learning rate; save the best one, fitted on all rows.

    All models of all settings are fitted side by side on the same folds.  The most
    accurate setting is chosen, then the smaller depth, then the smaller rate; it is
    saved under ``root`` with its score dictionary.  Every setting is a parent run
    in the run log, with a child run for each fold.
    """
    gold = read_table(spark, gold_path)
    write_table(kfold_assign(assemble_features(gold), "customer_id", n_folds, seed), f"{root}/training_matrix")
    matrix = read_table(spark, f"{root}/training_matrix")
    settings = [replace(params, max_depth=depth, learning_rate=rate) for depth in TUNED_DEPTHS for rate in TUNED_RATES]
    fits = [Fit(setting, fold) for setting in settings for fold in (*range(1, n_folds + 1), None)]
    models = boosting.fit_side_by_side(matrix, fits, fold="fold")
    of_setting = [models[i : i + n_folds + 1] for i in range(0, len(models), n_folds + 1)]
    held_out = [_held_out(matrix, own[:-1]).withColumn("setting", F.lit(i)) for i, own in enumerate(of_setting)]
    confusion = confusion_counts(reduce(DataFrame.unionByName, held_out), ["setting", "fold"], "label", "prediction")
    by_fold = quality(confusion, ["setting", "fold"]).select("setting", "fold", "accuracy", F.col("f1_weighted").alias("f1_score"))
    write_table(by_fold.coalesce(1), f"{root}/fold_metrics")
    by_fold = read_table(spark, f"{root}/fold_metrics")

    means = {r.setting: r for r in by_fold.groupBy("setting").agg(F.avg("accuracy").alias("accuracy"), F.avg("f1_score").alias("f1_score")).collect()}
    best = min(means, key=lambda i: (-means[i].accuracy, settings[i].max_depth, settings[i].learning_rate))
    of_setting[best][-1].save(spark, f"{root}/model")
    write_table(gold.select("credit_score", "credit_score_class").distinct(), f"{root}/dictionary")
    rows = []
    for i, setting in enumerate(settings):
        name = f"depth_{setting.max_depth}_rate_{setting.learning_rate}"
        rows += _run_log_rows(by_fold.where(F.col("setting") == i), setting, gold_path, name, f"{name}_fold_")
    chosen_name = f"depth_{settings[best].max_depth}_rate_{settings[best].learning_rate}"
    _append_to_run_log(spark, run_log_path or default_run_log(spark), uuid.uuid4().hex, rows, [(chosen_name, "model", f"{root}/model")])
    result = [(settings[i].max_depth, settings[i].learning_rate, m.accuracy, m.f1_score, i == best) for i, m in sorted(means.items())]
    return spark.createDataFrame(result, "max_depth int, learning_rate double, accuracy double, f1_score double, chosen boolean")


def tune_tabular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose tree depth and learning rate of the credit-score classifier by cross-validation."""
    return tune(spark, gold_for_training(spark, data_dir), new_location(spark, "credit-tuning"))


def final_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gold customer predicted by the final model, reloaded from storage."""
    run = cv_run(spark, data_dir)
    model = BoostedTrees.load(spark, run.final_model_path)
    matrix = read_table(spark, f"{run.root}/training_matrix")
    return boosting.predict(model, matrix).select("customer_id", "label", "prediction")


def run_log_rows(spark: SparkSession, run: CrossValidationRun) -> DataFrame:
    """This run's rows of the (shared, append-only) run log."""
    log = read_table(spark, run.run_log_path)
    return log.where(F.col("experiment") == run.experiment).select("run", "parent_run", "kind", "name", "value")


def cv_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log of one cross-validation: parameters and metrics, a child run per fold."""
    return run_log_rows(spark, cv_run(spark, data_dir))


LANDED_BEFORE = "2024-01-01 00:00:00"


def score_new_records(spark: SparkSession, data_dir: str, cutoff: str = LANDED_BEFORE, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Score records landed from ``cutoff`` on with a model of the profiles landed before it.

    The model and its score dictionary are saved first, and the reloaded ones
    score.  New records are cleaned as silver is, but may lack a credit score.
    """
    raw = credit_records(spark, data_dir)
    landed = F.col("ingest_ts") < F.to_timestamp(F.lit(cutoff))
    root = new_location(spark, "credit-scoring")
    write_table(gold_rows(silver_rows(raw.where(landed))), f"{root}/gold")
    gold = read_table(spark, f"{root}/gold")
    (model,) = boosting.fit_side_by_side(assemble_features(gold), [Fit(params)])
    model.save(spark, f"{root}/model")
    write_table(gold.select("credit_score", "credit_score_class").distinct(), f"{root}/dictionary")

    model = BoostedTrees.load(spark, f"{root}/model")
    scores = read_table(spark, f"{root}/dictionary")
    complete = [c for c in SILVER_COLUMNS if c != "credit_score"]
    new = clean_credit(raw.where(~landed)).dropna(how="any", subset=complete).dropDuplicates(["id"])
    features = F.array(*[F.col(c).cast("double") for c in GOLD_FEATURES])
    scored = boosting.predict(model, new.withColumn("features", features))
    named = with_labels(scored, scores, "prediction", "predicted_score", label="credit_score", code="credit_score_class")
    return named.select("id", "customer_id", "month", "credit_score", "predicted_score")


def train_on_gold(spark: SparkSession, gold_path: str, out_dir: str) -> CrossValidationRun:
    """Cross-validate and refit on an existing gold table (the last step of the credit chain)."""
    return cross_validate(spark, gold_path, out_dir)


def credit_layers_with_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver and gold, then cross-validation of the credit-score model on the written gold.

    The run is remembered within this application, so the model reports (fold
    metrics, summary, predictions, run log) over the same gold rows reuse it.
    """
    from strata.plans.credit import credit_layers

    def train(session: SparkSession, gold_path: str, out_dir: str) -> None:
        _RUNS[_run_key(session, data_dir, gold_path)] = train_on_gold(session, gold_path, out_dir)

    return credit_layers(spark, data_dir, train=train)
