"""The planner dashboard's questions over daily sales.

The dashboard window ends one week before the latest sale day and reaches
twelve months back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.config import AS_OF
from stockpulse.functions import PERIOD_END, closing_monday, money_sum, month_end, period_days, warehouse_of
from stockpulse.operators.ranking import top_n


def with_warehouse(daily: DataFrame) -> DataFrame:
    """Daily sales with the mapped warehouse; unmapped or NULL regions dropped."""
    return (daily.withColumn("warehouse_code", warehouse_of("region", "map"))
            .where(F.col("warehouse_code").isNotNull()))


def _meeting(rows: DataFrame, facets: dict[str, str]) -> DataFrame:
    for facet, value in facets.items():
        rows = rows.where(F.col(facet) == value)
    return rows


def _by_place(rows: DataFrame, facets: dict[str, str] | None) -> tuple[dict[str, str], dict[str, str]]:
    """The facets with a choice: those that are columns of ``rows``, and those to look up in the product hierarchy."""
    chosen = {facet: value for facet, value in (facets or {}).items() if value}
    own = {facet: value for facet, value in chosen.items() if facet in rows.columns}
    return own, {facet: value for facet, value in chosen.items() if facet not in own}


def with_facets(rows: DataFrame, hierarchy: DataFrame | None, facets: dict[str, str] | None,
                keys: tuple[str, ...] = ("sku",)) -> DataFrame:
    """``rows`` that meet a planner's choice of facets; empty choices filter nothing.

    A facet that ``rows`` has as a column (region, channel, warehouse_code) is
    read there, any other in the product hierarchy, whose entries belong to
    the rows equal in ``keys``.
    """
    own, other = _by_place(rows, facets)
    if other:
        entries = _meeting(hierarchy, other).withColumn("sku", F.col("im_sku")).select(*keys)
        rows = rows.join(entries, list(keys), "left_semi")
    return _meeting(rows, own)


def dashboard_window(daily: DataFrame, latest: dt.date | None = None, months: int = 12, lag_days: int = 7):
    """Rows strictly inside (E - months, E), E = latest day - ``lag_days``.

    ``latest`` is the latest sale day with a mapped region; without it the
    sales are read once more to find it.

    Returns the window rows and the Column holding E.
    """
    mapped = with_warehouse(daily)
    end = F.date_sub(F.lit(latest) if latest else mapped.select(F.max("date")).scalar(), lag_days)
    rows = mapped.where((F.col("date") > F.add_months(end, -months)) & (F.col("date") < end))
    return rows, end


def growth_movers(daily: DataFrame, n: int = 8, latest: dt.date | None = None) -> DataFrame:
    """Fastest-growing and fastest-falling (sku, warehouse) pairs.

    change = (last month's quantity - twelve months' quantity) / twelve months'
    quantity, ranked among keys that sold in the last month.
    """
    rows, end = dashboard_window(daily, latest)
    per_key = (rows.groupBy("sku", "warehouse_code")
               .agg(F.sum(F.when(F.col("date") > F.add_months(end, -1), F.col("quantity")))
                    .cast("long").alias("m1"),
                    F.sum("quantity").cast("long").alias("y"))
               .where(F.col("m1").isNotNull())
               .withColumn("change", F.try_divide(F.col("m1") - F.col("y"),
                                                  F.col("y").cast("double"))))
    winners = top_n(per_key, (F.desc_nulls_last("change"), F.asc("sku"),
                              F.asc("warehouse_code")), n)
    losers = top_n(per_key, (F.asc_nulls_last("change"), F.asc("sku"),
                             F.asc("warehouse_code")), n)
    cols = ["rank", "sku", "warehouse_code", "m1", "y", "change"]
    return (winners.select(F.lit("winners").alias("side"), *cols)
            .unionByName(losers.select(F.lit("losers").alias("side"), *cols)))


def regional_trend(daily: DataFrame, latest: dt.date | None = None, hierarchy: DataFrame | None = None,
                   facets: dict[str, str] | None = None) -> DataFrame:
    """Monthly quantity and revenue per region over the dashboard window, under a choice of facets."""
    rows, _ = dashboard_window(daily, latest)
    rows = with_facets(rows, hierarchy, facets, ENTRY)
    return (rows.groupBy("region", month_end("date").alias("date"))
            .agg(F.sum("quantity").cast("long").alias("quantity"),
                 money_sum("revenue").alias("revenue")))


#: What a sale and its entries in the product hierarchy have in common.
ENTRY = ("sku", "channel", "region")


def with_category(rows: DataFrame, hierarchy: DataFrame, facets: dict[str, str] | None = None) -> DataFrame:
    """Attach level_1 by (sku, channel, region); a row under two categories counts twice.

    Under a choice of facets only the entries count that meet it.
    """
    own, other = _by_place(rows, facets)
    rows, hierarchy = _meeting(rows, own), _meeting(hierarchy, other)
    cats = (hierarchy.select(F.col("im_sku").alias("sku"), "channel", "region", "level_1")
            .distinct())
    return rows.join(cats, ["sku", "channel", "region"], "inner")


def category_trend(daily: DataFrame, hierarchy: DataFrame, latest: dt.date | None = None,
                   facets: dict[str, str] | None = None) -> DataFrame:
    """Monthly quantity and revenue per top category over the dashboard window, under a choice of facets."""
    rows, _ = dashboard_window(daily, latest)
    return (with_category(rows, hierarchy, facets)
            .groupBy("level_1", month_end("date").alias("date"))
            .agg(F.sum("quantity").cast("long").alias("quantity"),
                 money_sum("revenue").alias("revenue")))


def hierarchy_treemap(daily: DataFrame, hierarchy: DataFrame, latest: dt.date | None = None,
                      facets: dict[str, str] | None = None) -> DataFrame:
    """Revenue and quantity at every level of channel > region > level_1 > sku, under a choice of facets.

    One ``rollup`` computes all five levels in a single aggregation; the
    level of a node is read from ``grouping_id``.
    """
    rows, _ = dashboard_window(daily, latest)
    joined = with_category(rows, hierarchy, facets)
    out = (joined.rollup("channel", "region", "level_1", "sku")
           .agg(money_sum("revenue").alias("revenue"),
                F.sum("quantity").cast("long").alias("quantity"),
                F.grouping_id().alias("_gid")))
    level = (F.lit(4) - F.bit_count(F.col("_gid"))).cast("int")
    return out.select(level.alias("node_level"), "channel", "region", "level_1", "sku",
                      "revenue", "quantity")


def top_earner_series(daily: DataFrame, n: int = 10, latest: dt.date | None = None) -> DataFrame:
    """Monthly revenue of the ``n`` (sku, warehouse) pairs earning most in the window."""
    rows, _ = dashboard_window(daily, latest)
    per_key = rows.groupBy("sku", "warehouse_code").agg(money_sum("revenue").alias("revenue"))
    top = top_n(per_key, (F.desc_nulls_last("revenue"), F.asc("sku"),
                          F.asc("warehouse_code")), n).select("sku", "warehouse_code", "rank")
    return (rows.join(F.broadcast(top), ["sku", "warehouse_code"], "inner")
            .groupBy("sku", "warehouse_code", month_end("date").alias("date"), "rank")
            .agg(money_sum("revenue").alias("revenue"))
            .select("sku", "warehouse_code", "date", "revenue", "rank"))


FACETS = ("channel", "warehouse_code", "region", "level_1", "level_2", "level_3", "level_4")


def facet_options(hierarchy: DataFrame, **choice) -> DataFrame:
    """Distinct values of every facet among hierarchy rows passing the choice.

    ``choice`` maps facet names to the selected value; empty values are ignored.
    """
    rows = hierarchy.withColumn("warehouse_code", warehouse_of("region", "map"))
    for facet, value in choice.items():
        if value:
            rows = rows.where(F.col(facet) == value)
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).alias("value"))
                                for f in FACETS]))
    return (rows.select(pairs.alias("p")).select("p.facet", "p.value")
            .where(F.col("value").isNotNull()).distinct())


def facet_counts(hierarchy: DataFrame, choice: dict[str, str]) -> DataFrame:
    """(facet, value, products, is_chosen): how many products remain if the planner picks each value.

    A row of the hierarchy counts for a facet's value if it meets the choices
    of all other facets, that is, if it fails none or only that facet's own.
    One pass answers every facet at once, whatever is chosen; empty choices
    filter nothing.
    """
    chosen = {facet: value for facet, value in choice.items() if value}
    rows = hierarchy.withColumn("warehouse_code", warehouse_of("region", "map"))
    fails = {facet: (~F.col(facet).eqNullSafe(F.lit(value))).cast("int") for facet, value in chosen.items()}
    failed = sum(fails.values(), F.lit(0))
    options = F.explode(F.array(*[F.struct(
        F.lit(facet).alias("facet"), F.col(facet).alias("value"),
        (failed == fails.get(facet, F.lit(0))).alias("counts"),
        F.coalesce(F.col(facet) == F.lit(chosen.get(facet)), F.lit(False)).alias("is_chosen")) for facet in FACETS])).alias("option")
    return (rows.select("im_sku", options).where("option.value is not null")
            .groupBy("option.facet", "option.value", "option.is_chosen")
            .agg(F.count_distinct(F.when(F.col("option.counts"), F.col("im_sku"))).alias("products"))
            .select("facet", "value", "products", "is_chosen"))


def resample_dense(daily: DataFrame, sku: str, frequency: str = "W") -> DataFrame:
    """One sku's series per day, week or month ('D', 'W', 'M'), named by the period's last day; empty periods are 0.

    Weeks end on Monday.
    """
    rows = daily.where(F.col("sku") == sku).withColumn("date", PERIOD_END[frequency]("date"))
    sold = rows.groupBy("date").agg(F.sum("quantity").cast("long").alias("quantity"),
                                    money_sum("revenue").alias("revenue"),
                                    F.avg("price").alias("price"))
    span = sold.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    periods = (span.select(F.explode(period_days("lo", "hi", frequency)).alias("date"))
               .withColumn("date", PERIOD_END[frequency]("date")))
    return (periods.join(sold, "date", "left")
            .select("date",
                    F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    "price"))


def price_volume_timeline(daily: DataFrame, as_of: dt.date = AS_OF,
                          months: int = 14) -> DataFrame:
    """Weekly price and volume per (sku, warehouse) with a 4-week quantity trend."""
    rows = with_warehouse(daily.where(F.col("date") >= F.add_months(F.lit(as_of), -months)))
    weekly = (rows.groupBy("sku", "warehouse_code", closing_monday("date").alias("date"))
              .agg(F.sum("quantity").cast("long").alias("quantity"),
                   money_sum("revenue").alias("revenue"),
                   F.avg("price").alias("price"),
                   F.avg("promotional_rebates").alias("promotional_rebates")))
    w = Window.partitionBy("sku", "warehouse_code").orderBy("date").rowsBetween(-3, 0)
    trend = F.when(F.count(F.lit(1)).over(w) == 4, F.avg("quantity").over(w))
    return weekly.withColumn("trend_4w", trend)
