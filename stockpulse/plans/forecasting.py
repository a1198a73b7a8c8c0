"""Forecast queries: series selection, per-series forecasts and their views."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stockpulse.config import AS_OF, ForecastConfig
from stockpulse.operators import forecast as FC
from stockpulse.operators import heldout as HO
from stockpulse.operators.trend import bending_trend_forecast
from stockpulse.plans.sales import DAILY_SALES_CTE, daily_of, stored_daily_of
from stockpulse.plans.stock import without_stockouts_of
from stockpulse.session import reliable_checkpoint
from stockpulse.sources import Tables, replace_table, run_database

RESEARCH_SKU = "KT-00100000-BLK"
PLANNER_CHOICE = {"level_1": "Kitchen", "warehouse_code": "DE"}


def series_of(t: Tables) -> DataFrame:
    """The series that are forecast: 'USA' sales count as region 'US'."""
    cfg = ForecastConfig()
    return FC.forecastable_series(FC.one_us_region(without_stockouts_of(t)), cfg.top_n_skus, cfg.min_rows_per_sku)


def forecastable_series(spark: SparkSession, base: str) -> DataFrame:
    cfg = ForecastConfig()
    return (FC.forecastable_series(without_stockouts_of(Tables(spark, base)), cfg.top_n_skus, cfg.min_rows_per_sku)
            .select("region", "sku", "date", "y"))


def qr_of(t: Tables) -> DataFrame:
    return FC.forecast_quantity_revenue(series_of(t), t.holidays, AS_OF)


def forecast_quantity_revenue(spark: SparkSession, base: str) -> DataFrame:
    return qr_of(Tables(spark, base))


def weekly_forecast_rollup(spark: SparkSession, base: str) -> DataFrame:
    return FC.weekly_forecast_rollup(qr_of(Tables(spark, base)))


def forecast_window(spark: SparkSession, base: str) -> DataFrame:
    """The planner's view of one category in one warehouse, by month."""
    t = Tables(spark, base)
    return FC.forecast_window(qr_of(t), t.product_hierarchy, facets=PLANNER_CHOICE)


def single_series_forecast(spark: SparkSession, base: str) -> DataFrame:
    return FC.single_series_forecast(daily_of(Tables(spark, base)), RESEARCH_SKU)


def demand_trend(spark: SparkSession, base: str) -> DataFrame:
    return FC.demand_trend(qr_of(Tables(spark, base)))


def sales_and_forecast(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return FC.sales_and_forecast(stored_daily_of(t), qr_of(t))


def holiday_enriched_forecast(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return FC.holiday_enriched_days(daily_of(t), t.holidays)


def changing_trend_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Daily quantity per series with a trend that may change its slope, to see when demand turned."""
    return bending_trend_forecast(series_of(Tables(spark, base)))


def run_forecast_choice(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Write every model's error on 180 held-out days per series, and the best one's forecast of the next 180."""
    t, db = Tables(spark, base), database or run_database(spark)
    series = reliable_checkpoint(series_of(t).select("sku", "region", "date", "y"))
    errors = replace_table(HO.model_errors(series, t.holidays, AS_OF - timedelta(days=180)), "forecast_model_errors", db)
    return replace_table(HO.best_model_forecast(series, t.holidays, errors), "best_model_forecast", db)


def run_forecast_intervals(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Write the weekly forecast of the total, each warehouse and each category, with bounds from held-out weeks."""
    t = Tables(spark, base)
    series = reliable_checkpoint(series_of(t))
    forecast = FC.forecast_quantity_revenue(series, t.holidays, AS_OF)
    return replace_table(HO.forecast_intervals(series, forecast, t.product_hierarchy, t.holidays),
                         "forecast_intervals", database or run_database(spark))


# ------------------------------------------------------------------ SQL

HOLIDAY_ENRICHED_FORECAST_SQL = """
WITH """ + DAILY_SALES_CTE + """,
keys AS (SELECT DISTINCT sku, region FROM daily WHERE region IS NOT NULL),
days AS (SELECT k.sku, k.region, CAST(g.generate_series AS DATE) AS ds
         FROM keys k, generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2024-12-27', INTERVAL 1 DAY) g)
SELECT d.sku, d.region, d.ds, h.holiday
FROM days d LEFT JOIN holidays h ON h.ds = d.ds AND h.region = d.region"""
