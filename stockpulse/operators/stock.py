"""Stock projection: demand stand-in, running stock, under/overstock flags.

The running stock s_t = max(0, s_{t-1} + in_t - demand_t) is a row recursion.
It is computed in closed form with two ordered windows per key:
C_t = s_0 + cumulative(in - demand), s_t = C_t - least(0, running_min(C)).
No Python loop and no UDF; each key's days stay in one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions import db_week, sku_label, strip_merchant_prefix, utc_date, warehouse_of
from stockpulse.operators.ranking import top_n
from stockpulse.session import spread_by_key

DEMAND_FROM = dt.date(2024, 5, 6)
DEMAND_TO = dt.date(2024, 6, 30)
HORIZON_FROM = dt.date(2024, 7, 1)
HORIZON_DAYS = 180


def weekday_demand(sales: DataFrame, keys, start: dt.date = DEMAND_FROM,
                   end: dt.date = DEMAND_TO, horizon_from: dt.date = HORIZON_FROM,
                   horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Demand stand-in: per key, the average quantity sold on each weekday.

    ``sales`` has ``keys``, ``date`` and ``quantity``.  Every key with sales in
    [start, end] gets one row per day of the horizon whose ``yhat`` is the
    quantity sold on that weekday in the window divided by the number of
    weeks.  One aggregation per key (seven conditional sums), then a
    ``sequence`` generator for the horizon: no join, no extra shuffle.
    """
    weeks = ((end - start).days + 1) / 7.0
    recent = sales.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))
    per_key = recent.groupBy(*keys).agg(
        *[F.sum(F.when(F.weekday("date") == d, F.col("quantity"))).alias(f"_w{d}")
          for d in range(7)])
    profile = F.array(*[F.coalesce(F.col(f"_w{d}"), F.lit(0)).cast("double") / F.lit(weeks)
                        for d in range(7)])
    last = horizon_from + dt.timedelta(days=horizon_days - 1)
    days = F.explode(F.sequence(F.lit(horizon_from), F.lit(last))).alias("ds")
    return (spread_by_key(per_key, *keys).select(*keys, profile.alias("_profile"), days)
            .select(*keys, "ds", F.element_at("_profile", F.weekday("ds") + 1).alias("yhat")))


def warehouse_demand(lines: DataFrame) -> DataFrame:
    """Stand-in demand per (sku, warehouse) from normalised sales lines."""
    sales = (lines.where(F.col("date").isNotNull())
             .select(strip_merchant_prefix("sku").alias("sku"),
                     warehouse_of("region", "replace").alias("warehouse_code"),
                     utc_date("date").alias("date"), "quantity"))
    return weekday_demand(sales, ["sku", "warehouse_code"])


def forecast_by_warehouse(regional: DataFrame, factor: float = 1.25) -> DataFrame:
    """Sum regional demand over the regions sharing a warehouse, times ``factor``."""
    return (regional.withColumn("warehouse_code", warehouse_of("region", "replace"))
            .groupBy("sku", "warehouse_code", "ds")
            .agg((F.sum("yhat") * F.lit(factor)).alias("yhat")))


def regional_demand(daily: DataFrame) -> DataFrame:
    """Stand-in demand per (sku without 'M-', region) from daily sales."""
    sales = (daily.where(F.col("region").isNotNull())
             .select(strip_merchant_prefix("sku").alias("sku"), "region", "date", "quantity"))
    return weekday_demand(sales, ["sku", "region"])


def latest_stock(stock_levels: DataFrame) -> DataFrame:
    """Per (sku, warehouse) the latest-uploaded row; ties go to the larger stock."""
    best = F.max(F.struct(F.col("upload_date_max"), F.col("available"))).alias("_b")
    return (stock_levels.groupBy(F.col("im_sku").alias("sku"), "warehouse_code").agg(best)
            .select("sku", "warehouse_code", F.col("_b.available").alias("available")))


def arrivals_after(arrivals: DataFrame, status_day: Column) -> DataFrame:
    """Units arriving per (sku, warehouse, day) strictly after the stock day."""
    return (arrivals
            .withColumn("warehouse_code", warehouse_of("warehouse_code", "replace"))
            .where(F.col("expected_arrival_date") > status_day)
            .groupBy(F.col("im_sku").alias("sku"), "warehouse_code",
                     F.col("expected_arrival_date").alias("ds"))
            .agg(F.sum(F.coalesce("intransit_quantity", F.lit(0.0))).alias("intransit_quantity")))


def running_stock(df: DataFrame, keys, init: str, inflow: str, outflow: str,
                  order: str = "ds", out: str = "running_stock") -> DataFrame:
    """s_t = max(0, s_{t-1} + inflow_t - outflow_t), s_{-1} = ``init``, per key.

    Closed form: with C_t = init + sum_{i<=t}(inflow_i - outflow_i),
    s_t = C_t - least(0, min_{i<=t} C_i).  A NULL ``init`` gives NULL throughout.
    """
    upto = (Window.partitionBy(*keys).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    c = F.col(init) + F.sum(F.col(inflow) - F.col(outflow)).over(upto)
    return (df.withColumn("_c", c)
            .withColumn(out, F.col("_c") - F.least(F.lit(0.0), F.min("_c").over(upto)))
            .drop("_c"))


def stock_status(demand: DataFrame, stock_levels: DataFrame, arrivals: DataFrame,
                 cover_days: int = 180) -> DataFrame:
    """Daily stock projection per (sku, warehouse) with under/overstock flags."""
    status = stock_levels.select(F.max("upload_date_max")).scalar()
    stock = latest_stock(stock_levels)
    inbound = arrivals_after(arrivals, utc_date(status))
    keys = ["sku", "warehouse_code"]
    rows = (demand.join(stock, keys, "left")
            .join(inbound, keys + ["ds"], "left")
            .withColumn("intransit_quantity", F.coalesce("intransit_quantity", F.lit(0.0))))
    rows = running_stock(rows, keys, "available", "intransit_quantity", "yhat",
                         out="running_stock_after_forecast")
    s = F.col("running_stock_after_forecast")
    mean_yhat = F.avg("yhat").over(Window.partitionBy(*keys))
    return rows.select(
        "sku", "warehouse_code", "ds", "yhat", "intransit_quantity",
        "running_stock_after_forecast",
        F.coalesce(s < F.col("yhat"), F.lit(False)).alias("is_understock"),
        F.coalesce(s > mean_yhat * F.lit(float(cover_days)), F.lit(False)).alias("is_overstock"),
        status.alias("status_date"))


def weekly_running_stock(rs: DataFrame) -> DataFrame:
    """Weekly roll-up: demand, lowest stock, arrival week, units in transit."""
    week = db_week("ds")
    return (rs.groupBy("sku", "warehouse_code", week.alias("ds"))
            .agg(F.sum("yhat").alias("yhat"),
                 F.min("running_stock_after_forecast").alias("running_stock_after_forecast"),
                 F.max(F.when(F.col("intransit_quantity") > 0, F.lit(1))).alias("_arr"),
                 F.sum("intransit_quantity").alias("intransit_quantity"),
                 F.min("status_date").alias("status_date"))
            .select("sku", "warehouse_code", "ds", "yhat", "running_stock_after_forecast",
                    F.when(F.col("_arr") == 1, F.col("ds")).alias("expected_arrival_week"),
                    "intransit_quantity", "status_date"))


def stock_diagnostics(rs: DataFrame) -> DataFrame:
    """Per projected day: keys, under/overstocked counts, demand total, mean stock."""
    return (rs.groupBy("ds")
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.count_if("is_understock").alias("understocked"),
                 F.count_if("is_overstock").alias("overstocked"),
                 F.sum("yhat").alias("yhat_sum"),
                 F.avg("running_stock_after_forecast").alias("stock_avg")))


def holiday_season_stock(rs: DataFrame, months=(10, 11, 12, 1)) -> DataFrame:
    return (rs.where(F.month("ds").isin(list(months)))
            .groupBy("sku", "warehouse_code")
            .agg(F.min("running_stock_after_forecast").alias("min_stock"),
                 F.avg("running_stock_after_forecast").alias("avg_stock"),
                 F.count_if("is_understock").alias("understock_days")))


def product_stock_chart(rs: DataFrame, sku: str, warehouse: str) -> DataFrame:
    rows = rs.where((F.col("sku") == sku) & (F.col("warehouse_code") == warehouse))
    whole = Window.partitionBy("sku", "warehouse_code")
    return rows.select("ds", "running_stock_after_forecast", "yhat", "intransit_quantity",
                       F.max("running_stock_after_forecast").over(whole).alias("max_stock"),
                       F.max("yhat").over(whole).alias("max_yhat"))


def _ranked_with_total(per_key: DataFrame, measure: str, n: int) -> DataFrame:
    order = (F.desc_nulls_last(measure), F.asc("sku"), F.asc("warehouse_code"))
    total = per_key.select(F.sum(measure)).scalar()
    return top_n(per_key, order, n).withColumn("total", total)


def stockout_loss(rs: DataFrame, ref_price: DataFrame, n: int = 50) -> DataFrame:
    """Keys losing the most revenue on understocked days, plus the total over all keys."""
    keys = ["sku", "warehouse_code"]
    per_key = (rs.where(F.col("is_understock")).join(ref_price, keys, "inner")
               .groupBy(*keys).agg(F.sum(F.col("yhat") * F.col("ref_price")).alias("loss"))
               .where(F.col("loss") > 0))
    return (_ranked_with_total(per_key, "loss", n)
            .select("rank", "sku", "warehouse_code",
                    sku_label("sku", "warehouse_code", " - ").alias("label"), "loss", "total"))


def overstock_loss(rs: DataFrame, ref_price: DataFrame, n: int = 50,
                   cover_days: int = 180) -> DataFrame:
    """Capital tied in stock above ``cover_days`` of demand at the last overstocked day."""
    keys = ["sku", "warehouse_code"]
    per_key = (rs.groupBy(*keys)
               .agg(F.avg("yhat").alias("_mean"),
                    F.max(F.when(F.col("is_overstock"),
                                 F.struct("ds", "running_stock_after_forecast"))).alias("_last"))
               .where(F.col("_last").isNotNull())
               .select(*keys, F.col("_last.ds").alias("ds"),
                       (F.col("_last.running_stock_after_forecast")
                        - F.col("_mean") * F.lit(float(cover_days))).alias("excess")))
    valued = (per_key.join(ref_price, keys, "left")
              .withColumn("value", F.col("excess") * F.col("ref_price"))
              .where(F.col("value").isNotNull() & ~F.isnan("value")
                     & (F.abs(F.col("value")) != F.lit(float("inf"))) & (F.col("value") > 0)))
    return (_ranked_with_total(valued, "value", n)
            .select("rank", "sku", "warehouse_code",
                    sku_label("sku", "warehouse_code", " ").alias("label"),
                    "ds", "excess", "value", "total"))


def product_report(monthly: DataFrame, rs: DataFrame, since: dt.date,
                   until: dt.date) -> DataFrame:
    """Last 12 months of sales next to the next six months' stock risk, per key."""
    keys = ["sku", "warehouse_code"]
    past = (monthly.where(F.col("date") >= F.lit(since))
            .select(strip_merchant_prefix("sku").alias("sku"),
                    warehouse_of("region", "map").alias("warehouse_code"),
                    "quantity", "revenue")
            .where(F.col("warehouse_code").isNotNull())
            .groupBy(*keys).agg(F.sum("quantity").alias("quantity_12m"),
                                F.sum("revenue").alias("revenue_12m")))
    future = (rs.where(F.col("ds") < F.lit(until)).groupBy(*keys)
              .agg(F.count_if("is_understock").alias("understock_days"),
                   F.count_if("is_overstock").alias("overstock_days"),
                   F.sum("yhat").alias("expected_demand")))
    both = past.join(future, keys, "full_outer")
    return both.select(
        *keys,
        F.coalesce("quantity_12m", F.lit(0)).cast("long").alias("quantity_12m"),
        F.coalesce("revenue_12m", F.lit(0.0)).alias("revenue_12m"),
        F.coalesce("understock_days", F.lit(0)).cast("long").alias("understock_days"),
        F.coalesce("overstock_days", F.lit(0)).cast("long").alias("overstock_days"),
        F.coalesce("expected_demand", F.lit(0.0)).alias("expected_demand"))
