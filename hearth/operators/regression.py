"""One-feature elastic-net regression of a ZIP's price on its income.

The model is least squares with an elastic-net penalty (``reg_param``
lambda, ``elastic_net_param`` alpha), an unpenalised intercept, and feature
and label standardised, as Spark MLlib's ``LinearRegression`` fits it.  With a
single feature the optimum has a closed form in five moments of the
training rows (count, means, population deviations and covariance), so the
fit is one distributed aggregate rather than an iterative solver:

    slope = sign(r) * max(|r| * sy - lambda * alpha, 0) / (sx * (1 + lambda * (1 - alpha) / sy))
    intercept = mean(y) - slope * mean(x)

``fit_mllib`` fits the same model with MLlib for comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth import defaults
from hearth.functions import safe_ratio


def split_bucket(zipcode: Column, seed: str = defaults.SPLIT_SEED) -> Column:
    """First 8 hex digits of md5(seed + ':' + zipcode), as a number, modulo 100."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), zipcode))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def assign_split(
    features: DataFrame,
    feature: str,
    label: str,
    seed: str = defaults.SPLIT_SEED,
    train_percent: int = defaults.TRAIN_PERCENT,
) -> DataFrame:
    """Rows with both values present, plus ``bucket`` and ``is_train`` (bucket < train_percent).

    The split depends only on the seed and the ZIP, so it is repeatable and
    independent of row order and partitioning.
    """
    rows = features.where(F.col(feature).isNotNull() & F.col(label).isNotNull())
    bucket = split_bucket(F.col("zipcode"), seed)
    return rows.select("zipcode", "state", feature, label, bucket.alias("bucket")).withColumn(
        "is_train", F.col("bucket") < F.lit(train_percent)
    )


@dataclass(frozen=True)
class LineModel:
    """A fitted line ``prediction = intercept + slope * x``."""

    slope: float
    intercept: float
    train_rows: int


def fit_elastic_net(
    train: DataFrame,
    feature: str,
    label: str,
    reg_param: float = defaults.REG_PARAM,
    elastic_net_param: float = defaults.ELASTIC_NET_PARAM,
) -> LineModel:
    """Fit the standardised elastic-net line on ``train`` with one aggregate.

    Raises ``ValueError`` when there are no training rows.  A constant
    feature or label gives slope 0 and the label mean as intercept.
    """
    x, y = F.col(feature), F.col(label)
    stats = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
        F.covar_pop(x, y).alias("cov"),
    ).first()
    n = int(stats["n"])
    if n == 0:
        raise ValueError("cannot fit a regression without training rows")
    sx, sy, cov = stats["sx"] or 0.0, stats["sy"] or 0.0, stats["cov"] or 0.0
    mx, my = stats["mx"], stats["my"]
    if sx == 0.0 or sy == 0.0:
        slope = 0.0
    else:
        r = cov / (sx * sy)
        shrunk = max(abs(r) * sy - reg_param * elastic_net_param, 0.0)
        slope = math.copysign(1.0, r) * shrunk / (sx * (1.0 + reg_param * (1.0 - elastic_net_param) / sy))
    return LineModel(slope=slope, intercept=my - slope * mx, train_rows=n)


def fit_mllib(
    train: DataFrame,
    feature: str,
    label: str,
    reg_param: float = defaults.REG_PARAM,
    elastic_net_param: float = defaults.ELASTIC_NET_PARAM,
    max_iter: int = defaults.MAX_ITER,
) -> LineModel:
    """The same model fitted by MLlib's iterative ``LinearRegression``."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembled = VectorAssembler(inputCols=[feature], outputCol="features").transform(train)
    model = LinearRegression(
        featuresCol="features", labelCol=label, maxIter=max_iter,
        regParam=reg_param, elasticNetParam=elastic_net_param,
    ).fit(assembled.select("features", label))
    return LineModel(
        slope=float(model.coefficients[0]), intercept=float(model.intercept), train_rows=int(model.summary.numInstances)
    )


def predict(model: LineModel, rows: DataFrame, feature: str) -> DataFrame:
    """``rows`` plus ``prediction`` of the fitted line."""
    return rows.withColumn("prediction", F.lit(model.intercept) + F.lit(model.slope) * F.col(feature))


def fit_report(model: LineModel, split: DataFrame, feature: str, label: str) -> DataFrame:
    """One row: slope, intercept and the columns of ``fit_quality``."""
    quality = fit_quality(predict(model, split, feature), label)
    return quality.select(F.lit(model.slope).alias("slope"), F.lit(model.intercept).alias("intercept"), "*")


def fit_quality(scored: DataFrame, label: str) -> DataFrame:
    """One row: training RMSE and R², held-out R² and row counts of rows with ``prediction`` and ``is_train``.

    R² is 1 - residual / total sum of squares about the mean of the same
    rows; held-out R² is null with fewer than two held-out rows.  All
    metrics come from one conditional aggregate over the split rows.
    """
    residual2 = (F.col(label) - F.col("prediction")) ** 2
    train, test = F.col("is_train"), ~F.col("is_train")
    metrics = scored.agg(
        F.count_if(train).alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.sum(F.when(train, residual2)).alias("_train_res"),
        F.sum(F.when(test, residual2)).alias("_test_res"),
        F.var_pop(F.when(train, F.col(label))).alias("_train_var"),
        F.var_pop(F.when(test, F.col(label))).alias("_test_var"),
    )
    train_tot = F.col("_train_var") * F.col("train_rows")
    test_tot = F.col("_test_var") * F.col("test_rows")
    return metrics.select(
        F.sqrt(safe_ratio(F.col("_train_res"), F.col("train_rows").cast("double"))).alias("train_rmse"),
        (F.lit(1.0) - safe_ratio(F.col("_train_res"), train_tot)).alias("train_r2"),
        F.when(F.col("test_rows") >= 2, F.lit(1.0) - safe_ratio(F.col("_test_res"), test_tot)).alias("test_r2"),
        F.col("train_rows").cast("long"),
        F.col("test_rows").cast("long"),
    )


def summary_stats(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name``, ``count``, ``mean``, ``stddev`` (sample), ``min``, ``max`` per column."""
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
        ]
    wide = rows.agg(*aggs)
    stats = ["count", "mean", "stddev", "min", "max"]
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{s}").alias(s) for s in stats]) for c in columns
    ]
    return wide.select(F.inline(F.array(*structs)))
