"""Order lines to sales tables.

``normalise_lines`` turns raw marketplace order lines into one sales-line table
keyed by internal sku; the daily, weekly and monthly sales tables, the
hierarchy summary and the sku rankings are aggregations of it.  Aggregations
run with map-side partial aggregation, so a hot sku (a tenth of all lines) is
pre-summed in every task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.config import AS_OF
from stockpulse.functions import (
    db_week,
    money_sum,
    month_end,
    month_start,
    unit_price,
    utc_date,
    warehouse_of,
)
from stockpulse.operators.ranking import global_rank, top_n

SALES_COLUMNS = ["date", "sku", "region", "channel", "promotional_rebates",
                 "quantity", "revenue", "price"]


def named_tables(hierarchy: DataFrame) -> DataFrame:
    """The marketplace order tables the hierarchy names (one row per table)."""
    return (hierarchy.select(F.col("marketplace_sales_table").alias("sales_table"))
            .where(F.col("sales_table").isNotNull()).distinct())


def normalise_lines(order_lines: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """One row per (order line, matching hierarchy row).

    Lines of tables the hierarchy does not name are skipped; a line id
    delivered more than once counts once; only orders with quantity > 0 stay;
    the marketplace sku is replaced by the internal sku of every hierarchy row
    that lists it (a sku on two rows gives two rows).
    """
    # Copies of a line id are identical rows, so a hash ``distinct`` over the
    # kept columns removes them (pre-aggregated map-side; no sort of all lines).
    lines = (order_lines
             .where((F.col("quantity") > 0) & (F.col("type") == "Order"))
             .join(named_tables(hierarchy), "sales_table", "left_semi")
             .select("line_id", "clean_datetime", "sku", "quantity", "channel",
                     "region", "total", "promotional_rebates")
             .distinct())
    h = hierarchy.select(F.col("marketplace_sku").alias("_msku"),
                         F.col("im_sku"), F.col("marketplace"))
    return (lines.join(h, lines["sku"] == h["_msku"], "inner")
            .select("line_id",
                    F.col("clean_datetime").alias("date"),
                    F.col("im_sku").alias("sku"),
                    "marketplace", "quantity", "channel", "region",
                    F.col("total").alias("revenue"),
                    "promotional_rebates"))


def _sum_sales(df: DataFrame, date_expr, keys=("sku", "region", "channel")) -> DataFrame:
    return (df.groupBy(date_expr.alias("date"), *keys)
            .agg(money_sum("promotional_rebates").alias("promotional_rebates"),
                 F.sum("quantity").cast("long").alias("quantity"),
                 money_sum("revenue").alias("revenue"))
            .withColumn("price", unit_price("revenue", "quantity")))


def daily_sales(lines: DataFrame) -> DataFrame:
    """Rebates, quantity, revenue and unit price per (UTC day, sku, region, channel)."""
    return _sum_sales(lines.where(F.col("date").isNotNull()), utc_date("date"))


def weekly_sales(daily: DataFrame, as_of: dt.date = AS_OF, weeks: int = 156) -> DataFrame:
    """Weekly sums keyed by the reporting database's Monday rule, last ``weeks`` weeks."""
    start = as_of - dt.timedelta(weeks=weeks)
    return _sum_sales(daily.where(F.col("date") >= F.lit(start)), db_week("date"))


def monthly_sales(daily: DataFrame, as_of: dt.date = AS_OF, years: int = 3) -> DataFrame:
    """Monthly sums keyed by the first day of the month, last ``years`` years."""
    start = F.add_months(F.lit(as_of), -12 * years)
    return _sum_sales(daily.where(F.col("date") >= start), month_start("date"))


def hierarchy_sales(hierarchy: DataFrame, daily: DataFrame,
                    as_of: dt.date = AS_OF) -> DataFrame:
    """Revenue and units of the last 3 and 12 months per hierarchy node.

    Daily sales are first reduced to four conditional sums per sku, so the
    hierarchy joins one row per sku instead of every sales day.  Identical
    hierarchy rows each add their matches, as a row-level join would.
    """
    m3 = F.add_months(F.lit(as_of), -3)
    m12 = F.add_months(F.lit(as_of), -12)
    per_sku = (daily.groupBy(F.col("sku").alias("_sku"))
               .agg(money_sum(F.when(F.col("date") >= m3, F.col("revenue"))).alias("_r3"),
                    money_sum(F.when(F.col("date") >= m12, F.col("revenue"))).alias("_r12"),
                    F.sum(F.when(F.col("date") >= m3, F.col("quantity"))).alias("_q3"),
                    F.sum(F.when(F.col("date") >= m12, F.col("quantity"))).alias("_q12")))
    keys = ["im_sku", "level_1", "level_2", "level_3", "level_4", "level_5",
            "channel", "region"]
    joined = hierarchy.select(*keys).join(
        per_sku, F.col("im_sku") == F.col("_sku"), "left")
    return (joined.groupBy(*keys)
            .agg(F.coalesce(F.sum("_r3"), F.lit(0.0)).alias("sum_sales_3_months"),
                 F.coalesce(F.sum("_r12"), F.lit(0.0)).alias("sum_sales_1_year"),
                 F.coalesce(F.sum("_q3"), F.lit(0)).cast("long").alias("orders_3_months"),
                 F.coalesce(F.sum("_q12"), F.lit(0)).cast("long").alias("orders_1_year"))
            .withColumnRenamed("im_sku", "sku"))


def sales_slice(daily: DataFrame, region: str | None = None, channel: str | None = None,
                date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Daily sales restricted by the optional facets (empty = no filter)."""
    out = daily
    if region:
        out = out.where(F.col("region") == region)
    if channel:
        out = out.where(F.col("channel") == channel)
    if date_from:
        out = out.where(F.col("date") >= F.lit(date_from))
    if date_to:
        out = out.where(F.col("date") <= F.lit(date_to))
    return out


def sku_totals(daily: DataFrame) -> DataFrame:
    return (daily.groupBy("sku")
            .agg(F.sum("quantity").cast("long").alias("quantity"),
                 money_sum("revenue").alias("revenue")))


def monthly_by_warehouse(daily: DataFrame, as_of: dt.date = AS_OF, years: int = 3) -> DataFrame:
    """Monthly quantity and revenue per (sku, warehouse), months labelled by their last day."""
    start = F.add_months(F.lit(as_of), -12 * years)
    return (daily.where(F.col("date") > start)
            .withColumn("warehouse_code", warehouse_of("region", "map"))
            .where(F.col("warehouse_code").isNotNull())
            .groupBy("sku", "warehouse_code", month_end("date").alias("date"))
            .agg(F.sum("quantity").cast("long").alias("quantity"),
                 money_sum("revenue").alias("revenue")))


def revenue_order():
    """Revenue descending (NULL last), ties by sku ascending."""
    return (F.desc_nulls_last("revenue"), F.asc("sku"))


def top_skus_by_revenue(daily: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` skus with the highest total revenue, ranked, ties by sku."""
    per_sku = daily.groupBy("sku").agg(money_sum("revenue").alias("revenue"))
    return top_n(per_sku, revenue_order(), n).select("sku", "revenue", "rank")


def sku_revenue_rank(daily: DataFrame, hierarchy: DataFrame, months: int = 3) -> DataFrame:
    """Every hierarchy sku ranked by revenue over the last ``months`` months of sales."""
    known = daily.join(hierarchy.select(F.col("im_sku").alias("sku")).distinct(),
                       "sku", "left_semi")
    latest = known.select(F.max("date")).scalar()
    recent = known.where(F.col("date") >= F.add_months(latest, -months))
    per_sku = recent.groupBy("sku").agg(money_sum("revenue").alias("revenue"))
    return global_rank(per_sku, revenue_order()).select("sku", "revenue", "rank")


def top_selling_products(monthly: DataFrame, as_of: dt.date = AS_OF,
                         months: int = 12, n: int = 10) -> DataFrame:
    """Top ``n`` skus of the last ``months`` months by quantity and by revenue."""
    recent = monthly.where(F.col("date") >= F.add_months(F.lit(as_of), -months))
    per_sku = recent.groupBy("sku").agg(F.sum("quantity").alias("quantity"),
                                        money_sum("revenue").alias("revenue"))
    parts = []
    for measure in ("quantity", "revenue"):
        ranked = top_n(per_sku.select("sku", F.col(measure).cast("double").alias("value")),
                       (F.desc_nulls_last("value"), F.asc("sku")), n)
        parts.append(ranked.select(F.lit(measure).alias("measure"), "rank", "sku", "value"))
    return parts[0].unionByName(parts[1])


def order_line_rejects(order_lines: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Order lines that reach no daily sales row, each with the first rule it fails."""
    lines = order_lines.select("line_id", "sku", "sales_table", "type", "quantity",
                               "clean_datetime").distinct()
    tables = named_tables(hierarchy).withColumn("_known_table", F.lit(True))
    skus = (hierarchy.select(F.col("marketplace_sku").alias("_msku"))
            .where(F.col("_msku").isNotNull()).distinct()
            .withColumn("_known_sku", F.lit(True)))
    flagged = (lines.join(tables, "sales_table", "left")
               .join(skus, F.col("sku") == F.col("_msku"), "left"))
    reason = (F.when(F.col("_known_table").isNull(), F.lit("unknown_table"))
              .when(F.col("type").isNull() | (F.col("type") != "Order"), F.lit("not_order"))
              .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity"))
              .when(F.col("_known_sku").isNull(), F.lit("unknown_sku"))
              .when(F.col("clean_datetime").isNull(), F.lit("null_date")))
    return (flagged.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("line_id", "sku", "sales_table", "reason"))


def approx_distinct_skus(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct skus per (region, month).

    The sketch is merged map-side, so no task ever holds a group's sku list.
    """
    return (daily.groupBy("region", month_start("date").alias("date"))
            .agg(F.approx_count_distinct("sku", rsd).cast("long").alias("skus")))
