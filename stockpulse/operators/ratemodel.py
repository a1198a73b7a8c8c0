"""Click-rate model: training window, splits, one-hot registry, baselines, network.

Everything runs as Spark jobs over the rate frame.  The network looks up the
weights of a row's categories by position; each training step is one
distributed pass whose slopes Spark adds up before they reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.config import RateModelConfig
from stockpulse.functions import clip, utc_midnight
from stockpulse.operators.boosting import SparseBoostedTrees
from stockpulse.operators.ranking import global_rank

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

LOG = logging.getLogger(__name__)

RATE_COLUMNS = ["date", "campaign", "content_unit", "previous_week_rate", "external_lt_1",
                "external_lt_2", "internal_lt_1", "internal_lt_2", "click_rate"]


def training_window(frame: DataFrame, run_dt: dt.date, past_days: int) -> DataFrame:
    """Rows dated in [run_dt - past_days, run_dt] (00:00 UTC bounds) with both rates."""
    lo = utc_midnight(run_dt - dt.timedelta(days=past_days))
    hi = utc_midnight(run_dt)
    return (frame.where((F.col("date") >= lo) & (F.col("date") <= hi)
                        & F.col("previous_week_rate").isNotNull()
                        & F.col("click_rate").isNotNull())
            .select(*RATE_COLUMNS))


def temporal_split(rows: DataFrame, test_fraction: float = 0.3) -> DataFrame:
    """'test' for rows dated on or after the cut, the date of the n_test-th latest row.

    Only per-date counts (one row per distinct date) are ordered, never the rows.
    """
    n = rows.select(F.count(F.lit(1))).scalar()
    n_test = F.floor(n * F.lit(test_fraction))
    per_day = rows.groupBy("date").agg(F.count(F.lit(1)).alias("_c"))
    # Rows dated on or after each date: bounded by the number of distinct dates.
    later = Window.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    cut = (per_day.withColumn("_from", F.sum("_c").over(later))
           .where(F.col("_from") >= n_test).select(F.max("date")).scalar())
    split = F.when((n_test > 0) & (F.col("date") >= cut), F.lit("test")).otherwise(F.lit("train"))
    return rows.withColumn("split", split)


def one_hot_registry(rows: DataFrame, columns) -> DataFrame:
    """Feature positions of every (column, value); NULL is the value 'nan'.

    Columns in name order, values in ascending binary order, positions from 0.
    """
    ordered = sorted(columns)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_ci"), F.lit(c).alias("column"),
                 F.coalesce(F.col(c).cast("string"), F.lit("nan")).alias("value"))
        for i, c in enumerate(ordered)]))
    distinct = rows.select(pairs.alias("p")).select("p.*").distinct()
    ranked = global_rank(distinct, (F.asc("_ci"), F.asc("value")), "_pos")
    return ranked.select("column", "value",
                         F.concat_ws("_", "column", "value").alias("feature"),
                         (F.col("_pos") - 1).cast("int").alias("index"))


def naive_mse(rows: DataFrame) -> DataFrame:
    """Error of last week's rate as the forecast, overall and on the last day."""
    err = F.pow(F.col("previous_week_rate") - F.col("click_rate"), 2)
    last = rows.select(F.max("date")).scalar()
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.avg(err).alias("naive_mse"),
                    F.max("date").alias("last_day"),
                    F.avg(F.when(F.col("date") == last, err)).alias("last_day_mse"))


def _with_categories(rows: DataFrame, columns) -> DataFrame:
    return rows.select("*", *[F.coalesce(F.col(c).cast("string"), F.lit("nan")).alias(f"{c}__v")
                              for c in columns])


def feature_pipeline(columns) -> Pipeline:
    """previous_week_rate plus one indicator per category value (alphabetical order)."""
    idx = StringIndexer(inputCols=[f"{c}__v" for c in columns], outputCols=[f"{c}__i" for c in columns],
                        stringOrderType="alphabetAsc", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}__i" for c in columns],
                        outputCols=[f"{c}__o" for c in columns], dropLast=False,
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=["previous_week_rate"] + [f"{c}__o" for c in columns],
                          outputCol="features")
    return Pipeline(stages=[idx, enc, asm])


def _plain_features():
    """The features without the names of all category values, which would go with every task of a fit."""
    return F.col("features").alias("features", metadata={"ml_attr": {"names": "left out"}})


def baseline_regression(rows_split: DataFrame, columns) -> DataFrame:
    """OLS of click rate on last week's rate and one-hot tags; train and test errors."""
    data = _with_categories(rows_split, columns)
    train = data.where(F.col("split") == "train")
    feats = feature_pipeline(columns).fit(train)
    lr = LinearRegression(featuresCol="features", labelCol="click_rate", regParam=0.0,
                          elasticNetParam=0.0, standardization=False)
    model = lr.fit(feats.transform(train))
    scored = model.transform(feats.transform(data)).withColumn(
        "pred", clip("prediction", 0.0, 1.0))
    err = F.pow(F.col("pred") - F.col("click_rate"), 2)
    naive = F.pow(F.col("previous_week_rate") - F.col("click_rate"), 2)
    is_test = F.col("split") == "test"
    return scored.agg(
        F.count_if(~is_test).alias("rows_train"), F.count_if(is_test).alias("rows_test"),
        F.avg(F.when(~is_test, err)).alias("mse_train"),
        F.avg(F.when(is_test, err)).alias("mse_test"),
        F.avg(F.when(is_test, naive)).alias("mse_naive_test"))


def default_regressors() -> dict:
    """Regressors of the comparison by name; any estimator with a features column and this label fits."""
    return {
        "linear": LinearRegression(labelCol="click_rate", regParam=0.0, standardization=False),
        "ridge": LinearRegression(labelCol="click_rate", regParam=1e-4, elasticNetParam=0.0, standardization=False),
        "boosted_trees": SparseBoostedTrees(labelCol="click_rate", maxIter=20, maxDepth=4),
    }


def compare_regressors(rows_split: DataFrame, columns, regressors=None) -> DataFrame:
    """Train and test error of each regressor (by name) on one split, ranked by test error.

    Features are sparse: last week's rate and one indicator per category value.
    """
    data = _with_categories(rows_split, columns)
    train = data.where(F.col("split") == "train")
    # Fitting goes over the rows many times, so they are dealt out to all cores once.
    feats = (feature_pipeline(columns).fit(train).transform(data.repartition(data.sparkSession.sparkContext.defaultParallelism))
             .select(_plain_features(), "split", "click_rate", "previous_week_rate").persist())
    known = feats.where(F.col("split") == "train")
    mean = known.select(F.avg("click_rate")).first()[0]
    is_test, reports = F.col("split") == "test", []
    error = lambda predicted: F.pow(predicted - F.col("click_rate"), 2)
    for name, regressor in (regressors or default_regressors()).items():
        scored = regressor.fit(known).transform(feats).withColumn("pred", clip("prediction", 0.0, 1.0))
        reports.append(scored.agg(
            F.lit(name).alias("model"), F.count_if(~is_test).alias("rows_train"), F.count_if(is_test).alias("rows_test"),
            F.avg(F.when(~is_test, error(F.col("pred")))).alias("mse_train"),
            F.avg(F.when(is_test, error(F.col("pred")))).alias("mse_test"),
            F.avg(F.when(is_test, error(F.col("previous_week_rate")))).alias("mse_naive_test"),
            F.avg(F.when(is_test, error(F.lit(mean)))).alias("mse_mean_test")).first())
    feats.unpersist()
    ranked = sorted(reports, key=lambda r: (r.mse_test is None, r.mse_test, r.model))
    for report in ranked:
        LOG.info("click-rate regressor %s: mse_train %s, mse_test %s", report.model, report.mse_train, report.mse_test)
    return rows_split.sparkSession.createDataFrame(
        [(*r, k) for k, r in enumerate(ranked, 1)],
        "model string, rows_train long, rows_test long, mse_train double, mse_test double, mse_naive_test double, "
        "mse_mean_test double, rank int")


def fit_rate_change(train: DataFrame, validation: DataFrame, columns, penalties=(1e-5, 1e-3, 1e-1)):
    """The model that predicts how the click rate departs from last week's, on sparse indicators.

    The penalty with the least error on ``validation`` is taken.
    """
    label = F.col("click_rate") - F.col("previous_week_rate")
    cores = train.sparkSession.sparkContext.defaultParallelism
    features = feature_pipeline(columns).fit(_with_categories(train, columns))
    # Every penalty is fitted to the same features, made once and dealt out to all cores.
    known, held = (features.transform(_with_categories(rows, columns).repartition(cores))
                   .select(_plain_features(), label.alias("change")).persist() for rows in (train, validation))
    best, least = None, None
    for penalty in penalties:
        model = LinearRegression(labelCol="change", regParam=penalty, elasticNetParam=0.0, standardization=False).fit(known)
        error = model.transform(held).select(F.avg(F.pow(F.col("prediction") - F.col("change"), 2))).first()[0]
        if best is None or (error is not None and error < least):
            best, least = model, error
    known.unpersist()
    held.unpersist()
    return PipelineModel([*features.stages, best])


def predicted_rates(model, rows: DataFrame, columns) -> DataFrame:
    """``rows`` with the predicted click rate, clipped to [0, 1]."""
    return model.transform(_with_categories(rows, columns)).select(
        *rows.columns, clip(F.col("previous_week_rate") + F.col("prediction"), 0.0, 1.0).alias("predicted"))


# ------------------------------------------------------------------ network
#
# All weights form one matrix with a column per hidden unit.  Its rows are the
# category values by position, and after them the four below.
BIAS, RATE, OUTPUT, OTHER = range(4)


def category_positions(columns, fit_on: DataFrame) -> tuple[PipelineModel, list[int]]:
    """Indexers of the category values in ``fit_on``, and each column's first position.

    Values not seen there share one position a column; the last number is that of all positions.
    """
    indexers = [StringIndexer(inputCol=f"{c}__v", outputCol=f"{c}__i", stringOrderType="alphabetAsc", handleInvalid="keep")
                for c in columns]
    model = Pipeline(stages=indexers).fit(_with_categories(fit_on, columns))
    return model, np.cumsum([0, *[len(stage.labels) + 1 for stage in model.stages]]).tolist()


def with_positions(rows: DataFrame, columns, model: PipelineModel, firsts: list[int]) -> DataFrame:
    """``rows`` with ``at``: the positions of their category values."""
    at = F.array(*[(F.col(f"{c}__i") + first).cast("int") for c, first in zip(columns, firsts, strict=False)])
    return model.transform(_with_categories(rows, columns)).select(*rows.columns, at.alias("at"))


def _hidden(weights: np.ndarray, at: np.ndarray, rate: np.ndarray) -> np.ndarray:
    own = weights[len(weights) - 4:]
    return own[BIAS] + rate[:, None] * own[RATE] + weights[at].sum(axis=1)


def network_output(weights: np.ndarray, at: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Last week's rate and the change that the network expects."""
    own = weights[len(weights) - 4:]
    return rate + np.maximum(_hidden(weights, at, rate), 0) @ own[OUTPUT] + own[OTHER][0]


def squared_error_slopes(weights: np.ndarray, at: np.ndarray, rate: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Slopes of the summed squared error, shaped as ``weights``; the last row also has the error and the number of rows."""
    slopes, hidden = np.zeros_like(weights), _hidden(weights, at, rate)
    off = network_output(weights, at, rate) - label
    back = 2 * off[:, None] * weights[len(weights) - 4 + OUTPUT] * (hidden > 0)
    np.add.at(slopes, at, back[:, None])
    own = slopes[len(weights) - 4:]
    own[BIAS], own[RATE], own[OUTPUT] = back.sum(axis=0), rate @ back, 2 * off @ np.maximum(hidden, 0)
    own[OTHER][:3] = 2 * off.sum(), off @ off, len(off)
    return slopes


def train_network(rows: DataFrame, n_positions: int, hidden: int = 16, passes: int = 25, speed: float = 0.003,
                  seed: int = 7) -> np.ndarray:
    """Weights fitted to ``rows`` (at, previous_week_rate, click_rate) by Adam, one pass over the rows a step.

    A row looks up the weights of its own categories, so no long indicator row
    is ever made.  Tasks return slopes of the weights that they used, and Spark
    adds them up by position: one summed gradient reaches the driver a pass,
    whatever the number of tasks.  The weights with the least error are kept;
    those at the start repeat last week's rate.
    """
    spark, rng = rows.sparkSession, np.random.default_rng(seed)
    weights = rng.normal(0, 0.3, (n_positions + 4, hidden))
    weights[n_positions + OUTPUT:] = 0.0
    rows = rows.select("at", "previous_week_rate", "click_rate").persist()
    names = [f"s{i}" for i in range(hidden)]
    mean, square, best, least = np.zeros_like(weights), np.zeros_like(weights), weights, np.inf
    for step in range(1, passes + 2):
        shared = spark.sparkContext.broadcast(weights)

        def slopes(batches, shared=shared):
            total = np.zeros_like(shared.value)
            for batch in batches:
                if len(batch):
                    total += squared_error_slopes(shared.value, np.stack(batch["at"]), batch["previous_week_rate"].to_numpy(),
                                                  batch["click_rate"].to_numpy())
            used = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame(total[used], columns=names).assign(position=used)

        found = (rows.mapInPandas(slopes, ", ".join(f"{x} double" for x in names) + ", position int")
                 .groupBy("position").agg(*[F.sum(x).alias(x) for x in names]).toPandas())
        shared.unpersist()
        slope = np.zeros_like(weights)
        slope[found["position"]] = found[names]
        _, error, n = slope[-1, :3]
        slope[-1, 1:] = 0.0
        if error < least:
            best, least = weights, error
        slope /= max(n, 1)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights = weights - speed * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    rows.unpersist()
    return best


def network_rates(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """``rows`` (at, previous_week_rate and others) with the network's ``prediction`` in [0, 1] instead of ``at``."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def predicted(at: pd.Series, rate: pd.Series) -> pd.Series:
        return pd.Series(np.clip(network_output(shared.value, np.stack(at), rate.to_numpy()), 0, 1))

    return rows.withColumn("prediction", predicted("at", "previous_week_rate")).drop("at")


def rate_model_scores(frame: DataFrame, run_dt: dt.date,
                      cfg: RateModelConfig = RateModelConfig()) -> DataFrame:
    """Train the network on the training window and score the whole rate frame."""
    columns = list(cfg.category_columns)
    window = training_window(frame, run_dt, cfg.past_days)
    model, firsts = category_positions(columns, window)
    weights = train_network(with_positions(window, columns, model, firsts), firsts[-1])
    rows = frame.where(F.col("previous_week_rate").isNotNull()).select(*RATE_COLUMNS)
    return network_rates(with_positions(rows, columns, model, firsts), weights).select(
        "date", "content_unit", "click_rate", "prediction")


def same_encoding(a: DataFrame, b: DataFrame) -> bool:
    """True when two one-hot registries assign the same positions to the same values."""
    cols = ["column", "value", "index"]
    left, right = a.select(*cols), b.select(*cols)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def random_split_exact(rows: DataFrame, fractions=(0.70, 0.15, 0.15), seed: int = 42,
                       labels=("train", "validation", "test")) -> DataFrame:
    """Shuffle rows by a seeded hash and cut the order at exact fractions.

    Unlike Bernoulli sampling, the parts get exactly floor(fraction * n) rows
    (the last part takes the rest).  The order is numbered with the
    distributed ranking, so no single task sees all rows.
    """
    n = rows.select(F.count(F.lit(1))).scalar()
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]))
    ranked = global_rank(keyed, (F.asc("_h"), *[F.asc(c) for c in rows.columns]), "_pos")
    split = None
    bound = F.lit(0.0)
    for frac, label in zip(fractions[:-1], labels[:-1]):
        bound = bound + F.lit(frac)
        cond = F.col("_pos") <= F.floor(n * bound)
        split = F.when(cond, F.lit(label)) if split is None else split.when(cond, F.lit(label))
    split = split.otherwise(F.lit(labels[-1]))
    return ranked.withColumn("split", split).drop("_h", "_pos")
