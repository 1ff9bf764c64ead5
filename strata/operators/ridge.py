"""Ridge classification: L2-penalized least squares on +1/-1 class targets.

For each class ``c`` the target is ``+1`` for rows of class ``c`` and ``-1``
otherwise, and the intercept ``b`` and weights ``w`` minimize
``sum (t - b - w.x)^2 + alpha * |w|^2`` (intercept not penalized).  Each fit
is MLlib's distributed normal-equation solver (``LinearRegression`` with
``solver="normal"``): executors aggregate ``X'X`` and ``X't`` and only the
small ``k x k`` system is solved on the driver.  MLlib divides the penalty
by ``n`` and by the target's standard deviation, so ``regParam`` is set to
``alpha * std(t) / n`` to give exactly the objective above.

With two classes only the higher code is fitted and a positive score picks
it; with more, the class with the highest score wins.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ridge(df: DataFrame, features: str, label: str, classes: list[int], alpha: float = 1.0) -> dict[int, tuple[float, list[float]]]:
    """``{code: (intercept, weights)}`` for each fitted class (rows with null features are skipped)."""
    data = df.where(F.col(features).isNotNull() & F.col(label).isNotNull()).select(
        array_to_vector(F.col(features)).alias("_x"), F.col(label).alias("_y")
    ).cache()
    try:
        n = data.count()
        fitted = classes[1:] if len(classes) == 2 else classes
        out = {}
        for c in fitted:
            target = data.select("_x", F.when(F.col("_y") == c, 1.0).otherwise(-1.0).alias("_t"))
            sd = target.agg(F.stddev_pop("_t")).first()[0] or 0.0
            if sd == 0.0 or n == 0:
                # Every target is equal: the best fit is that constant, with zero weights.
                first = target.first() if n else None
                t0 = float(first["_t"]) if first else -1.0
                k = len(first["_x"]) if first else 0
                out[int(c)] = (t0, [0.0] * k)
                continue
            model = LinearRegression(
                featuresCol="_x", labelCol="_t", solver="normal", elasticNetParam=0.0,
                regParam=alpha * sd / n, standardization=False, fitIntercept=True,
            ).fit(target)
            out[int(c)] = (float(model.intercept), [float(w) for w in model.coefficients.toArray()])
        return out
    finally:
        data.unpersist()


def score_col(x: Column, coef: tuple[float, list[float]]) -> Column:
    """``b + w.x`` for a features array column ``x``."""
    b, w = coef
    score = F.lit(float(b))
    for i, wi in enumerate(w):
        score = score + F.lit(float(wi)) * x[i]
    return score


def predict_col(x: Column, classes: list[int], coefs: dict[int, tuple[float, list[float]]]) -> Column:
    """The predicted class code for a features array column ``x`` (null when ``x`` is null)."""
    if len(classes) == 1:
        return F.when(x.isNotNull(), F.lit(int(classes[0])))
    if len(classes) == 2:
        hi = classes[1]
        return F.when(x.isNotNull(), F.when(score_col(x, coefs[hi]) > 0, F.lit(int(hi))).otherwise(F.lit(int(classes[0]))))
    scored = F.array(*[F.struct(score_col(x, coefs[c]).alias("s"), F.lit(-int(c)).alias("neg")) for c in classes])
    return F.when(x.isNotNull(), -F.array_max(scored)["neg"])


def predict_expr(features: str, classes: list[int], coefs: dict[int, tuple[float, list[float]]]) -> Column:
    return predict_col(F.col(features), classes, coefs)
