"""Batch jobs write their tables, register their views and round-trip through CSV."""

import os
import tempfile

from pyspark.sql import functions as F

from stockpulse.plans import dashboard as dash
from stockpulse.plans import jobs
from stockpulse.plans import sales as sp
from stockpulse.plans import stock as st
from stockpulse.sources import export_csv


def test_sales_normalise_job_writes_and_registers_views(spark, sf001):
    lines = jobs.run_sales_normalise(spark, sf001, database="sp_jobs_test")
    assert lines.columns == ["line_id", "date", "sku", "marketplace", "quantity", "channel",
                             "region", "revenue", "promotional_rebates"]
    assert lines.count() == sp.normalised_sales_lines(spark, sf001).count()
    assert spark.table("agg_im_sku_daily_sales").count() == sp.daily_sales(spark, sf001).count()
    for view in ("agg_im_sku_weekly_sales", "agg_im_sku_monthly_sales",
                 "product_hierarchy_sales_ui"):
        assert spark.table(view).count() > 0
    quarantined = spark.table("sp_jobs_test.order_line_quarantine")
    total = spark.read.parquet(f"{sf001}/order_lines.parquet").select("line_id").distinct().count()
    # Lines reaching daily sales: normalised lines with an event time.
    loaded = lines.where(F.col("date").isNotNull()).select("line_id").distinct().count()
    assert quarantined.count() + loaded == total


def test_stockout_job_writes_every_scored_day(spark, sf001):
    written = jobs.run_stockout_detection(spark, sf001)
    assert written.count() == st.stockout_scores(spark, sf001).count()
    assert written.where("out_of_stock").count() > 0


def test_forecast_job_writes_days_and_weeks(spark, sf001):
    written = jobs.run_sales_forecast(spark, sf001, database="sp_forecast_test")
    assert written.where(F.col("holiday").isNotNull()).count() > 0
    assert written.groupBy("sku", "region", "ds").count().where("count > 1").count() == 0
    weekly = spark.table("sp_forecast_test.stat_forecast_quantity_revenue_weekly")
    totals = [df.agg(F.sum("quantity"), F.sum("revenue")).first() for df in (written, weekly)]
    assert all(abs(a - b) <= 1e-6 * a for a, b in zip(*totals))


def test_abt_has_one_row_per_sku_week(spark, sf001):
    abt = jobs.build_abt(spark, sf001)
    lags = dash.lag_features(spark, sf001)
    assert abt.count() == lags.count()
    assert {"is_holiday", "before_next_holiday", "temp_max", "rebate_pct"} <= set(abt.columns)


def test_sku_warehouse_info_has_actuals_then_forecast(spark, sf001):
    long = jobs.run_sku_warehouse_info(spark, sf001)
    kinds = {r["kind"] for r in long.select("kind").distinct().collect()}
    assert kinds == {"actual", "forecast"}
    last_actual = long.where("kind = 'actual'").agg(F.max("date")).first()[0]
    first_forecast = long.where("kind = 'forecast'").agg(F.min("date")).first()[0]
    assert last_actual < first_forecast


def test_csv_export_round_trip(spark, sf001):
    df = sp.sku_totals(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="sp-csv-"), "sku_totals")
    export_csv(df, path)
    back = spark.read.option("header", True).schema(df.schema).csv(path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
