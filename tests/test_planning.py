"""Refunds and master-data faults against SQL, plans by value."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import planning as PL
from stockpulse.plans import planning as pl
from tests.oracle import duckdb_frame, same_rows


@pytest.mark.parametrize(("query", "sql"), [(pl.refund_report, pl.REFUND_REPORT_SQL),
                                            (pl.run_master_data_audit, pl.MASTER_DATA_AUDIT_SQL)])
def test_matches_sql(spark, sf001, query, sql):
    same_rows(query(spark, sf001), duckdb_frame(sf001, sql))


def test_reorder_dates_and_quantities(spark):
    day = lambda n: dt.date(2024, 7, 1) + dt.timedelta(days=n)
    stock = spark.createDataFrame(
        [("a", "US", day(n), 2.0, 30.0 - 10 * n, n >= 2) for n in range(4)] + [("b", "US", day(0), 1.0, 500.0, False)]
        + [("c", "DE", day(0), 1.0, None, None)],
        "sku string, warehouse_code string, ds date, yhat double, running_stock_after_forecast double, is_understock boolean")
    leads = spark.createDataFrame([("a", 5), ("a", 3), ("b", None)], "sku string, product_lead_time_days int")
    price = lambda name: spark.createDataFrame([("a", "US", 9.5)], f"sku string, warehouse_code string, {name} double")
    rows = PL.replenishment_plan(stock, leads, price("ref_price"), price("price_elasticity"), price("price_new")).collect()
    assert sorted(map(tuple, rows)) == [
        ("a", "US", 5, day(2), day(-3), True, 230.0, 9.5, 9.5, 9.5),
        ("b", "US", 90, None, None, False, 0.0, None, None, None),
        ("c", "DE", 90, None, None, False, None, None, None, None)]


def test_category_plan_has_equal_totals_at_each_frequency(spark):
    sales = [(dt.date(2024, 6, 28), "a", "USA", 3, 9.0), (dt.date(2024, 6, 30), "a", "US", 1, 2.0),
             (dt.date(2024, 6, 30), "b", "FR", 5, None), (dt.date(2024, 6, 1), "b", None, 7, 7.0)]
    daily = spark.createDataFrame(sales, "date date, sku string, region string, quantity long, revenue double")
    forecast = daily.select(F.date_add("date", 10).alias("ds"), "sku", "region", F.col("quantity").cast("double"), "revenue")
    paths = [("a", "Tools", None), ("a", "Home", None), ("a", "Home", "Lamps")]
    hierarchy = spark.createDataFrame([(*p, None, None) for p in paths],
                                      "im_sku string, level_1 string, level_2 string, level_3 string, level_4 string")
    rows = PL.category_demand_plan(daily, forecast, hierarchy).collect()
    for kind in ("actual", "forecast"):
        for frequency in ("D", "W-MON", "M"):
            assert sum(r.quantity for r in rows if (r.kind, r.frequency) == (kind, frequency)) == 9
    week = [r for r in rows if (r.kind, r.frequency, r.region) == ("actual", "W-MON", "US")]
    assert [(r.date, r.warehouse_code, r.level_1, r.level_2, r.quantity, r.revenue) for r in week] == [
        (dt.date(2024, 7, 1), "US", "Home", "Lamps", 4.0, 11.0)]


def test_category_plan_makes_weeks_and_months_where_the_days_are(spark):
    day = dt.date(2024, 6, 28)
    daily = spark.createDataFrame(
        [(day, "bare", "US", 1, 1.0), (day, "unlisted", "US", 2, None), (day, None, "USA", None, 4.0), (day, "bare", "US", 8, 8.0)],
        "date date, sku string, region string, quantity long, revenue double")
    forecast = daily.select(F.col("date").alias("ds"), "sku", "region", F.col("quantity").cast("double"), "revenue")
    levels = "level_1 string, level_2 string, level_3 string, level_4 string"
    hierarchy = spark.createDataFrame([("bare", None, None, None, None), (None, "Home", None, None, None)], f"im_sku string, {levels}")
    plan = PL.category_demand_plan(daily, forecast, hierarchy)
    # Products without a category are one group, whether the hierarchy lists them or not.
    assert sorted((r.frequency, r.date, r.level_1, r.quantity, r.revenue) for r in plan.collect()) == [
        ("D", day, None, 11.0, 13.0), ("M", dt.date(2024, 6, 30), None, 11.0, 13.0), ("W-MON", dt.date(2024, 7, 1), None, 11.0, 13.0)]
    after_days, generate, _ = plan._jdf.queryExecution().executedPlan().toString().partition("Generate explode")
    assert generate and "Exchange" not in after_days
