"""Classification quality from (true, predicted) code pairs.

Everything is derived from the confusion counts ``(keys, true, pred, n)``,
an aggregate with at most ``K x K`` rows per key, so hot keys cost nothing
extra and no per-row data reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def positions(messages: DataFrame, keys: list[str], y_test: str = "y_test", y_pred: str = "y_pred") -> DataFrame:
    """One row per array position: ``keys, position, true_code, pred_code``."""
    return messages.select(
        *keys, F.posexplode(F.arrays_zip(F.col(y_test).alias("t"), F.col(y_pred).alias("p"))).alias("position", "_tp")
    ).select(*keys, F.col("position").cast("int").alias("position"), F.col("_tp.t").alias("true_code"), F.col("_tp.p").alias("pred_code"))


def confusion_counts(pairs: DataFrame, keys: list[str], true: str = "true_code", pred: str = "pred_code") -> DataFrame:
    return pairs.groupBy(*keys, F.col(true).alias("true_code"), F.col(pred).alias("pred_code")).agg(F.count(F.lit(1)).alias("n"))


def message_confusion(messages: DataFrame, keys: list[str], y_test: str = "y_test", y_pred: str = "y_pred") -> DataFrame:
    """Confusion counts straight from messages holding parallel code arrays."""
    return confusion_counts(positions(messages, keys, y_test, y_pred), keys)


def class_scores(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and class: support, predicted, tp, precision, recall and F1 (0 over 0 is 0)."""
    # Each cell counts once for its true class (support, tp) and once for its
    # predicted class; one aggregation over both roles avoids a second pass
    # over the cells and a join.
    n = F.col("n").cast("long")
    zero = F.lit(0).cast("long")
    roles = F.array(
        F.struct(
            F.col("true_code").alias("code"),
            n.alias("support"),
            zero.alias("predicted"),
            F.when(F.col("true_code") == F.col("pred_code"), n).otherwise(zero).alias("tp"),
        ),
        F.struct(F.col("pred_code").alias("code"), zero.alias("support"), n.alias("predicted"), zero.alias("tp")),
    )
    s = (
        confusion.select(*keys, F.explode(roles).alias("_r"))
        .groupBy(*keys, F.col("_r.code").alias("code"))
        .agg(
            F.sum("_r.support").cast("long").alias("support"),
            F.sum("_r.predicted").cast("long").alias("predicted"),
            F.sum("_r.tp").cast("long").alias("tp"),
        )
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)

    return s.select(
        *keys,
        "code",
        "support",
        "predicted",
        "tp",
        ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        ratio(F.col("tp"), F.col("support")).alias("recall"),
        ratio(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"),
    )


def quality(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """``n_records, accuracy, f1_micro, f1_weighted`` per key.

    Pooled micro F1 is ``2TP / (2TP + FP + FN)``, which for single-label
    data equals accuracy; weighted F1 averages per-class F1 by true support.
    """
    s = class_scores(confusion, keys)
    agg = s.groupBy(*keys).agg(
        F.sum("support").alias("n_records"),
        F.sum("tp").alias("_tp"),
        F.sum(F.col("support") * F.col("f1")).alias("_wf1"),
    )
    n = F.col("n_records").cast("double")
    fp_fn = 2 * (F.col("n_records") - F.col("_tp"))
    return agg.select(
        *keys,
        F.col("n_records").cast("long").alias("n_records"),
        (F.col("_tp") / n).alias("accuracy"),
        F.when(2 * F.col("_tp") + fp_fn == 0, 0.0).otherwise(2 * F.col("_tp") / (2 * F.col("_tp") + fp_fn)).alias("f1_micro"),
        (F.col("_wf1") / n).alias("f1_weighted"),
    )


def message_accuracy(y_test: str = "y_test", y_pred: str = "y_pred") -> Column:
    """Share of positions where the two arrays agree (arrays of equal, non-zero length)."""
    hits = F.aggregate(
        F.zip_with(F.col(y_test), F.col(y_pred), lambda a, b: F.when(a == b, 1).otherwise(0)), F.lit(0), lambda acc, x: acc + x
    )
    return hits / F.size(F.col(y_test))


def class_set(confusion: DataFrame, base=(0, 1)) -> Column:
    """The class codes ``base`` plus every code seen, in order, as one array for all rows."""
    seen = confusion.select(F.explode(F.array("true_code", "pred_code")).alias("code"))
    known = F.array(*map(F.lit, base)).cast("array<int>")
    return seen.agg(F.array_sort(F.array_union(known, F.collect_set(F.col("code").cast("int"))))).scalar()


def full_grid(confusion: DataFrame, keys: list[str], base=(0, 1)) -> DataFrame:
    """Confusion counts over every (true, pred) pair of the class set, zero cells included.

    The class set holds the codes ``base`` and every code seen under any key.
    Each key gets the whole set twice, for both roles, and the observed counts
    are joined onto that grid.
    """
    classes = class_set(confusion, base)
    groups = confusion.select(*keys).distinct() if keys else confusion.sparkSession.range(1).select()
    grid = groups.withColumn("true_code", F.explode(classes)).withColumn("pred_code", F.explode(classes))
    return grid.join(confusion, [*keys, "true_code", "pred_code"], "left").select(
        *keys, "true_code", "pred_code", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )
