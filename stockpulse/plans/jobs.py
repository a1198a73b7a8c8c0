"""Batch jobs: each reads the input tables, computes one stage and replace-writes
its result tables, then returns the written table read back.

``database`` names the catalog database to write into; without one, the
session's run database (a fresh location under the shared checkpoint folder)
is used, so nothing written by an earlier run is ever replaced.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.config import AS_OF, RateModelConfig
from stockpulse.operators import features as FT
from stockpulse.operators import forecast as FC
from stockpulse.operators import pricing as P
from stockpulse.operators import ratemodel as RM
from stockpulse.operators import sales as S
from stockpulse.operators import stock as ST
from stockpulse.plans import forecasting as PF
from stockpulse.plans import ratemodel as PR
from stockpulse.plans import stock as PS
from stockpulse.plans.sales import daily_of
from stockpulse.session import scratch_root
from stockpulse.sources import Tables, replace_table, require_columns, run_database
from stockpulse.sources.reports import read_report_lines


def _db(spark: SparkSession, database: str | None) -> str:
    return database or run_database(spark)


# ------------------------------------------------------------------ sales


def run_sales_normalise(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Normalise order lines of the tables the hierarchy names; quarantine the rest.

    Writes ``normalised_sales`` and ``order_line_quarantine`` and registers the
    daily, weekly, monthly and hierarchy-summary views over the written lines.
    """
    db = _db(spark, database)
    t = Tables(spark, base)
    lines = replace_table(S.normalise_lines(t.order_lines, t.product_hierarchy),
                          "normalised_sales", db)
    replace_table(S.order_line_rejects(t.order_lines, t.product_hierarchy),
                  "order_line_quarantine", db)
    daily = S.daily_sales(lines)
    daily.createOrReplaceTempView("agg_im_sku_daily_sales")
    S.weekly_sales(daily, AS_OF).createOrReplaceTempView("agg_im_sku_weekly_sales")
    S.monthly_sales(daily, AS_OF).createOrReplaceTempView("agg_im_sku_monthly_sales")
    S.hierarchy_sales(t.product_hierarchy, daily, AS_OF).createOrReplaceTempView(
        "product_hierarchy_sales_ui")
    return lines


def order_line_rejects(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Write the quarantined order lines with the first rule each one fails."""
    t = Tables(spark, base)
    return replace_table(S.order_line_rejects(t.order_lines, t.product_hierarchy),
                         "order_line_quarantine", _db(spark, database))


# ------------------------------------------------------------- stock-outs


def run_stockout_detection(spark: SparkSession, base: str,
                           database: str | None = None) -> DataFrame:
    """Replace-write the past stock-out table (one row per key and day)."""
    return replace_table(PS.stockout_scores_of(Tables(spark, base)), "stat_stock_out_past",
                         _db(spark, database))


# ------------------------------------------------------------------ stock

RUNNING_STOCK_COLUMNS = ("sku", "warehouse_code", "ds", "yhat", "intransit_quantity",
                         "running_stock_after_forecast", "is_understock", "is_overstock",
                         "status_date")


def run_stock_status(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Project stock per key and day; write it and its weekly roll-up."""
    db = _db(spark, database)
    rs = require_columns(PS.stock_status_of(Tables(spark, base)), RUNNING_STOCK_COLUMNS,
                         "running stock")
    written = replace_table(rs, "stat_running_stock_forecast", db)
    replace_table(ST.weekly_running_stock(written), "stat_running_stock_forecast_weekly", db)
    return written


# ----------------------------------------------------------------- prices


def price_elasticity(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Replace-write the elasticity table."""
    return replace_table(PS.elasticity_of(Tables(spark, base)),
                         "stat_regression_coeff_avg_price_quantity", _db(spark, database))


def price_quantity_curve(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Replace-write the price-quantity curve table."""
    return replace_table(PS.curve_of(Tables(spark, base)),
                         "stat_regression_avg_price_quantity", _db(spark, database))


def run_price_sensing(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Elasticity and curve tables from one shared price-sensing input."""
    db = _db(spark, database)
    t = Tables(spark, base)
    psi = replace_table(PS.psi_of(t), "price_sensing_input", db)
    elasticity = replace_table(P.price_elasticity(psi, P.seasonal_adjustment(psi)),
                               "stat_regression_coeff_avg_price_quantity", db)
    replace_table(P.price_curve(psi), "stat_regression_avg_price_quantity", db)
    return elasticity


def recommendation_summary(spark: SparkSession, base: str,
                           database: str | None = None) -> DataFrame:
    """Replace-write the recommendation detail and summary tables."""
    db = _db(spark, database)
    detail = replace_table(PS.detail_of(Tables(spark, base)), "stat_price_recommender", db)
    return replace_table(P.recommendation_summary(detail, 120),
                         "stat_price_recommender_summary", db)


def run_price_recommendation(spark: SparkSession, base: str,
                             database: str | None = None) -> DataFrame:
    """Recommend prices over the stock projection; write detail and summary."""
    db = _db(spark, database)
    t = Tables(spark, base)
    rs = replace_table(PS.stock_status_of(t), "stat_running_stock_forecast", db)
    elasticity = replace_table(PS.elasticity_of(t), "stat_regression_coeff_avg_price_quantity", db)
    inp = P.recommendation_input(rs, P.reference_price(t.price_reference), elasticity)
    detail = replace_table(P.recommendation_detail(P.evaluate_candidates(inp)),
                           "stat_price_recommender", db)
    return replace_table(P.recommendation_summary(detail, 120),
                         "stat_price_recommender_summary", db)


# --------------------------------------------------------------- forecast


def run_sales_forecast(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Forecast quantity and revenue per (sku, region, day) with the day's holidays; write and return both.

    Also writes the weekly sums that the dashboard reads.
    """
    db = _db(spark, database)
    t = Tables(spark, base)
    names = t.holidays.groupBy("ds", "region").agg(
        F.array_join(F.sort_array(F.collect_set("holiday")), ", ").alias("holiday"))
    written = replace_table(FC.add_holidays(PF.qr_of(t), names), "stat_forecast_quantity_revenue", db)
    replace_table(FC.weekly_forecast_rollup(written), "stat_forecast_quantity_revenue_weekly", db)
    return written


def run_forecast_backtest(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Hold out the last 180 days of every series and write the forecast's error on them."""
    t = Tables(spark, base)
    errors = FC.backtest(PF.series_of(t), t.holidays, AS_OF - timedelta(days=180))
    return replace_table(errors, "forecast_backtest", _db(spark, database))


def run_sku_warehouse_info(spark: SparkSession, base: str,
                           database: str | None = None) -> DataFrame:
    """Master row per (sku, warehouse) and the long actuals-then-forecast table."""
    db = _db(spark, database)
    t = Tables(spark, base)
    replace_table(P.sku_master(P.reference_price(t.price_reference), t.product_hierarchy,
                               t.lead_times), "sku_warehouse_master", db)
    long = FC.sales_and_forecast(daily_of(t), PF.qr_of(t))
    return replace_table(long, "sku_warehouse_sales_and_forecast", db)


# -------------------------------------------------------------- features


def build_abt(spark: SparkSession, base: str, database: str | None = None, frequency: str = "W") -> DataFrame:
    """Sales per sku and day, week or month ('D', 'W', 'M') with their features, written as a table.

    Calendar, holiday distance and weather are those of the period's last day;
    quantities of the three periods before and the share of rebates come with them.
    """
    t = Tables(spark, base)
    daily = daily_of(t)
    sold = FT.lag_features(daily, 3, frequency)
    rebates = (daily.groupBy("sku", FT.FEATURE_PERIOD_END[frequency]("date").alias("date"))
               .agg(F.sum(F.coalesce("promotional_rebates", F.lit(0.0))).alias("_rb"),
                    F.sum("revenue").alias("revenue"))
               .withColumn("rebate_pct", F.coalesce(
                   F.try_divide(F.col("_rb"), F.col("revenue") + F.col("_rb")) * 100, F.lit(0.0)))
               .drop("_rb"))
    cal = FT.calendar_features(sold.select("date"), t.holidays, "UK")
    dist = FT.holiday_distance(t.holidays, "UK")
    weather = (t.weather.select(F.col("datetime").alias("date"), "temp_max", "temp_min",
                                "precip_mm")
               .groupBy("date").agg(F.avg("temp_max").alias("temp_max"),
                                    F.avg("temp_min").alias("temp_min"),
                                    F.avg("precip_mm").alias("precip_mm")))
    abt = (sold.join(rebates, ["sku", "date"], "left")
           .join(F.broadcast(cal), "date", "left")
           .join(F.broadcast(dist), "date", "left")
           .join(F.broadcast(weather), "date", "left")
           .orderBy("sku", "date"))
    return replace_table(abt, "sales_abt", _db(spark, database))


# ------------------------------------------------------------- rate model


def run_rate_model_training(spark: SparkSession, base: str,
                            database: str | None = None) -> DataFrame:
    """Train the click-rate model on the trailing window and report its test error.

    Steps: filter the training window, register the one-hot encoding, split
    70/15/15 at random with exact part sizes, fit on train (validation picks
    the penalty), keep the model, and report test error next to the naive
    previous-week rate.
    """
    cfg = RateModelConfig()
    db = _db(spark, database)
    cols = list(cfg.category_columns)
    window = replace_table(PR.window_of(Tables(spark, base)), "rate_training_window", db)
    replace_table(RM.one_hot_registry(window, cols), "rate_one_hot_registry", db)
    parts = replace_table(RM.random_split_exact(window, (0.70, 0.15, 0.15), seed=42), "rate_training_split", db)
    train, validation, test = (parts.where(F.col("split") == name) for name in ("train", "validation", "test"))
    model = RM.fit_rate_change(train, validation, cols)
    model.write().overwrite().save(f"{scratch_root(spark)}/rate_model/{db}")
    error = lambda column: F.avg(F.pow(F.col(column) - F.col("click_rate"), 2))
    report = RM.predicted_rates(model, test, cols).agg(
        F.count(F.lit(1)).alias("rows_test"), error("predicted").alias("mse_test"),
        error("previous_week_rate").alias("mse_naive"))
    rows_window = window.select(F.count(F.lit(1))).scalar()
    out = report.select(rows_window.alias("rows_window"), "rows_test", "mse_test", "mse_naive")
    return replace_table(out, "rate_model_report", db)


def run_rate_model_comparison(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Fit interchangeable regressors of click rate on one split; write their errors, best first."""
    rows = RM.temporal_split(PR.window_of(Tables(spark, base)), 0.3)
    return replace_table(RM.compare_regressors(rows, list(RateModelConfig().category_columns)),
                         "rate_model_comparison", _db(spark, database))


# ------------------------------------------------------------------ reports


def run_report_ingest(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Read raw monthly report files into typed report lines and write them."""
    return replace_table(read_report_lines(Tables(spark, base).report_files),
                         "report_lines", _db(spark, database))

