"""Click-rate model queries over the rate frame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockpulse.config import RateModelConfig
from stockpulse.operators import ratemodel as RM
from stockpulse.sources import Tables

RUN_DT = dt.date(2024, 6, 30)


def window_of(t: Tables) -> DataFrame:
    return RM.training_window(t.rate_frame, RUN_DT, RateModelConfig().past_days)


def training_window(spark: SparkSession, base: str) -> DataFrame:
    return window_of(Tables(spark, base))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return RM.temporal_split(window_of(Tables(spark, base)), 0.3).select(
        "date", "content_unit", "split")


def one_hot_registry(spark: SparkSession, base: str) -> DataFrame:
    return RM.one_hot_registry(window_of(Tables(spark, base)), RateModelConfig().category_columns)


def naive_baseline_mse(spark: SparkSession, base: str) -> DataFrame:
    return RM.naive_mse(window_of(Tables(spark, base)))


def baseline_regression_mse(spark: SparkSession, base: str) -> DataFrame:
    rows = RM.temporal_split(window_of(Tables(spark, base)), 0.3)
    return RM.baseline_regression(rows, list(RateModelConfig().category_columns))


def rate_model_scoring(spark: SparkSession, base: str) -> DataFrame:
    return RM.rate_model_scores(Tables(spark, base).rate_frame, RUN_DT)


# ------------------------------------------------------------------ SQL

TRAINING_WINDOW_SQL = """
SELECT date, campaign, content_unit, previous_week_rate, external_lt_1, external_lt_2,
       internal_lt_1, internal_lt_2, click_rate
FROM rate_frame
WHERE date >= TIMESTAMPTZ '2024-03-02 00:00:00+00' AND date <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
  AND previous_week_rate IS NOT NULL AND click_rate IS NOT NULL"""

TRAIN_TEST_SPLIT_SQL = "WITH w AS (" + TRAINING_WINDOW_SQL + """),
n AS (SELECT CAST(floor(0.3 * count(*)) AS BIGINT) AS n_test FROM w),
ranked AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS rn FROM w),
cut AS (SELECT max(date) AS cut FROM ranked, n WHERE rn = n.n_test)
SELECT date, content_unit,
       CASE WHEN (SELECT n_test FROM n) > 0 AND date >= (SELECT cut FROM cut) THEN 'test'
            ELSE 'train' END AS split
FROM w"""

ONE_HOT_REGISTRY_SQL = "WITH w AS (" + TRAINING_WINDOW_SQL + """),
p AS (
  SELECT DISTINCT 0 AS ci, 'campaign' AS "column", COALESCE(campaign, 'nan') AS value FROM w
  UNION SELECT DISTINCT 1, 'content_unit', COALESCE(content_unit, 'nan') FROM w
  UNION SELECT DISTINCT 2, 'external_lt_1', COALESCE(external_lt_1, 'nan') FROM w
  UNION SELECT DISTINCT 3, 'external_lt_2', COALESCE(external_lt_2, 'nan') FROM w
  UNION SELECT DISTINCT 4, 'internal_lt_1', COALESCE(internal_lt_1, 'nan') FROM w
  UNION SELECT DISTINCT 5, 'internal_lt_2', COALESCE(internal_lt_2, 'nan') FROM w
)
SELECT "column", value, "column" || '_' || value AS feature,
       CAST(row_number() OVER (ORDER BY ci, value COLLATE "C") - 1 AS INTEGER) AS index
FROM p"""

NAIVE_BASELINE_MSE_SQL = "WITH w AS (" + TRAINING_WINDOW_SQL + """)
SELECT count(*) AS rows,
       avg(pow(previous_week_rate - click_rate, 2)) AS naive_mse,
       max(date) AS last_day,
       avg(CASE WHEN date = (SELECT max(date) FROM w)
                THEN pow(previous_week_rate - click_rate, 2) END) AS last_day_mse
FROM w"""
