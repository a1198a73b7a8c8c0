"""Reports and plans that combine sales, stock, forecast and master data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.config import AS_OF
from stockpulse.functions import (
    closing_monday,
    money_sum,
    month_end,
    month_start,
    strip_merchant_prefix,
    utc_date,
    warehouse_of,
)
from stockpulse.operators.sales import named_tables
from stockpulse.operators.stock import latest_stock

WAREHOUSES = ("US", "UK", "CA", "DE")


def refund_report(order_lines: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Units and money sold and refunded per internal sku, region and month, and the refunded share of units.

    A refund counts in its own month, not in that of the sale, so the share
    can exceed 1; it is null where nothing was sold.
    """
    is_sale = (F.col("type") == "Order") & (F.col("quantity") > 0)
    lines = (order_lines.where((is_sale | (F.col("type") == "Refund")) & F.col("clean_datetime").isNotNull())
             .join(named_tables(hierarchy), "sales_table", "left_semi")
             .select("line_id", "clean_datetime", "sku", "region", "type", "quantity", "total").distinct())
    skus = hierarchy.select(F.col("marketplace_sku").alias("listed"), "im_sku")
    sold, refunded = F.col("type") == "Order", F.col("type") == "Refund"
    total = lambda kind, column, add: F.coalesce(add(F.when(kind, F.abs(column))), F.lit(0))
    return (lines.join(skus, F.col("sku") == F.col("listed"))
            .groupBy(F.col("im_sku").alias("sku"), "region", month_start(utc_date("clean_datetime")).alias("month"))
            .agg(total(sold, "quantity", F.sum).cast("long").alias("sold_units"),
                 total(sold, "total", money_sum).cast("double").alias("sold_revenue"),
                 total(refunded, "quantity", F.sum).cast("long").alias("refunded_units"),
                 total(refunded, "total", money_sum).cast("double").alias("refunded_revenue"))
            .withColumn("refund_share", F.try_divide("refunded_units", "sold_units")))


def replenishment_plan(stock: DataFrame, lead_times: DataFrame, ref_price: DataFrame, elasticity: DataFrame,
                       recommended: DataFrame, as_of: dt.date = AS_OF, cover_days: int = 120,
                       default_lead: int = 90) -> DataFrame:
    """By when and how much to reorder each (sku, warehouse), beside its prices.

    ``stock`` is the projected running stock.  The order must go out a lead
    time before the first understocked day and brings the stock of that day up
    to ``cover_days`` of the average demand.
    """
    first = F.min(F.when(F.col("is_understock"), F.struct("ds", "running_stock_after_forecast")))
    plan = (stock.groupBy("sku", "warehouse_code")
            .agg(first.alias("low"), F.avg("yhat").alias("demand"),
                 F.count("running_stock_after_forecast").alias("known")))
    lead = (lead_times.where("product_lead_time_days is not null").groupBy("sku")
            .agg(F.max("product_lead_time_days").cast("int").alias("lead_time_days")))
    keys = ["sku", "warehouse_code"]
    plan = (plan.join(lead, "sku", "left").join(ref_price.select(*keys, "ref_price"), keys, "left")
            .join(elasticity.select(*keys, "price_elasticity"), keys, "left")
            .join(recommended.select(*keys, "price_new"), keys, "left")
            .withColumn("lead_time_days", F.coalesce("lead_time_days", F.lit(default_lead)))
            .withColumn("understock_from", F.col("low.ds"))
            .withColumn("order_by", F.date_sub("understock_from", F.col("lead_time_days"))))
    missing = F.greatest(F.lit(0.0), cover_days * F.col("demand") - F.col("low.running_stock_after_forecast"))
    quantity = F.when(F.col("known") == 0, F.lit(None)).when(F.col("understock_from").isNull(), 0.0).otherwise(missing)
    return plan.select(*keys, "lead_time_days", "understock_from", "order_by",
                       F.coalesce(F.col("order_by") < F.lit(as_of), F.lit(False)).alias("is_late"),
                       quantity.cast("double").alias("order_quantity"), "ref_price", "price_elasticity", "price_new")


def stock_transfer_plan(stock: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Which stock to move between warehouses so that spare units in one cover coming shortages in another.

    ``stock`` is the projected running stock.  Spare is what can leave today
    unmissed: the smaller of today's stock and the lowest projected one.  Short
    is the demand that stock will not serve.  Of each sku the smaller total
    moves, shared out in proportion to what warehouses can give and lack.
    """
    keys = ["sku", "warehouse_code"]
    known = latest_stock(stock_levels).where("available is not null")
    before = F.coalesce(F.lag("running_stock_after_forecast").over(Window.partitionBy(*keys).orderBy("ds")), "available")
    lacking = F.greatest(F.lit(0.0), F.col("yhat") - F.col("intransit_quantity") - F.col("before"))
    projected = (stock.join(known, keys).withColumn("before", before).groupBy(*keys)
                 .agg(F.min("running_stock_after_forecast").alias("lowest"), F.sum(lacking).alias("short")))
    # A warehouse that is ever short has nothing to spare, whatever rounding left of its lowest stock.
    short = F.coalesce("short", F.lit(0.0))
    places = known.join(projected, keys, "left").select(*keys, short.alias("short"), F.when(
        short > 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least("available", "lowest"))).alias("spare"))
    whole = Window.partitionBy("sku")
    places = places.withColumn("all_spare", F.sum("spare").over(whole)).withColumn("all_short", F.sum("short").over(whole))
    gives = places.where("spare > 0 and all_short > 0").select(
        "sku", F.col("warehouse_code").alias("from_warehouse"), "spare", "all_spare", "all_short")
    takes = places.where("short > 0 and all_spare > 0").select("sku", F.col("warehouse_code").alias("to_warehouse"), "short")
    moved = F.least("all_spare", "all_short") * F.col("spare") / F.col("all_spare") * F.col("short") / F.col("all_short")
    return gives.join(takes, "sku").select("sku", "from_warehouse", "to_warehouse", "spare", "short", moved.alias("quantity"))


def category_demand_plan(daily: DataFrame, forecast: DataFrame, hierarchy: DataFrame,
                         as_of: dt.date = AS_OF) -> DataFrame:
    """Sales and forecast per day, week and month for every warehouse, region and category path.

    A sku belongs to the alphabetically first of its category paths, so it
    counts once; its total is the same at each frequency.
    """
    levels = [f"level_{n}" for n in range(1, 5)]
    # Missing levels come last: the flag before each level sorts them there.
    order = F.struct(*[c for x in levels for c in (F.col(x).isNull().alias(f"no_{x}"), F.col(x))])
    path = hierarchy.groupBy(F.col("im_sku").alias("sku")).agg(F.min(order).alias("path")).select(
        "sku", *[f"path.{x}" for x in levels])
    rows = (daily.select(F.lit("actual").alias("kind"), "date", "sku", "region", F.col("quantity").cast("double"), "revenue")
            .unionByName(forecast.where(F.col("ds") >= F.lit(as_of)).select(
                F.lit("forecast").alias("kind"), F.col("ds").alias("date"), "sku", "region", "quantity", "revenue"))
            .where("region is not null")
            .withColumn("region", F.when(F.col("region") == "USA", "US").otherwise(F.col("region")))
            .join(path, "sku", "left"))
    sums = F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")
    # Summed to days first: a category then has one row a day to move, and its weeks and months are made where its days are.
    days = rows.groupBy("kind", "date", "region", *levels).agg(*sums).repartition("region", *levels)
    periods = F.explode(F.array(*[F.struct(F.lit(name).alias("frequency"), end.alias("end")) for name, end in (
        ("D", F.col("date")), ("W-MON", closing_monday("date")), ("M", month_end("date")))])).alias("period")
    return (days.select("*", periods)
            .groupBy("kind", F.col("period.frequency").alias("frequency"), F.col("period.end").alias("date"),
                     warehouse_of("region", "replace").alias("warehouse_code"), "region", *levels)
            .agg(*sums))


def master_data_audit(hierarchy: DataFrame, prices: DataFrame, lead_times: DataFrame, stock_levels: DataFrame,
                      arrivals: DataFrame) -> DataFrame:
    """Master-data faults by (issue, value) with the number of conflicting entries, or 0 where one is missing."""
    def several(key: str, entry: str, issue: str, rows: DataFrame) -> DataFrame:
        return (rows.groupBy(F.col(key).alias("value")).agg(F.count_distinct(entry).alias("found"))
                .where("found > 1 and value is not null").select(F.lit(issue).alias("issue"), "value", "found"))

    products = hierarchy.where("im_sku not like 'M-%'").select(F.col("im_sku").alias("value")).distinct()

    def without(rows: DataFrame, key: str, entry: str, issue: str) -> DataFrame:
        known = rows.where(F.col(entry).isNotNull()).select(F.col(key).alias("value"))
        return products.join(known, "value", "left_anti").select(F.lit(issue).alias("issue"), "value", F.lit(0).cast("long").alias("found"))

    own = hierarchy.withColumn("product", strip_merchant_prefix("im_sku"))
    mixed = several("product", "level_1", "mixed_category", own).join(products, "value", "left_semi")
    codes = (stock_levels.select(F.col("warehouse_code").alias("value"), F.col("warehouse_code").alias("mapped"))
             .unionByName(arrivals.select(F.col("warehouse_code").alias("value"),
                                          warehouse_of("warehouse_code", "map").alias("mapped"))))
    unknown = (codes.where(~F.coalesce(F.col("mapped").isin(*WAREHOUSES), F.lit(False))).groupBy("value")
               .agg(F.count("*").alias("found")).select(F.lit("unknown_warehouse").alias("issue"), "value", "found"))
    parts = [several("marketplace_sku", "im_sku", "ambiguous_sku", hierarchy), mixed.select("issue", "value", "found"),
             without(prices, "sku", "price", "no_price"),
             without(lead_times, "sku", "product_lead_time_days", "no_lead_time"),
             without(stock_levels, "im_sku", "available", "no_stock"), unknown]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
