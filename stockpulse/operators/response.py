"""What really sold at which price: observed demand curves and the gap to the list price."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions import money_sum, month_start, warehouse_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

SINCE = dt.date(2023, 7, 1)


def never_rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The never-rising sequence with the least weighted squared distance to ``values``.

    Neighbours that rise are pooled at their mean, again and again, until none is left.
    """
    pools: list[tuple[float, float, int]] = []  # weighted sum, weight, number of values
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        total, n = value * weight, 1
        while pools and total * pools[-1][1] > pools[-1][0] * weight:
            before = pools.pop()
            total, weight, n = total + before[0], weight + before[1], n + before[2]
        pools.append((total, weight, n))
    return np.repeat([total / weight for total, weight, _ in pools], [n for *_, n in pools])


def _cents(amount: Column) -> Column:
    return F.round(amount * 100).cast("long")


def observed_price_response(daily: DataFrame, since: dt.date = SINCE) -> DataFrame:
    """Per (sku, warehouse) and observed net price: days, mean quantity, and the best never-rising curve.

    The price of a row is what customers paid a unit, in whole cents rounded
    down.  Rows are added up by price before a key's prices come together, so
    a task holds a key's different prices, not its sales.
    """
    keys = ["sku", "warehouse_code"]
    net = _cents(F.col("revenue")) - F.coalesce(_cents(F.col("promotional_rebates")), F.lit(0))
    prices = (daily.where((F.col("date") >= F.lit(since)) & F.col("revenue").isNotNull() & (F.col("quantity") > 0))
              .withColumn("warehouse_code", warehouse_of("region", "map")).where("warehouse_code is not null")
              .select(*keys, "quantity", net.alias("net"))
              .groupBy(*keys, F.expr("(net - pmod(net, quantity)) div quantity").alias("price_cents"))
              .agg(F.count("*").alias("days"), (F.sum("quantity") / F.count("*")).alias("mean_quantity")))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("price_cents")
        return rows.assign(fitted_quantity=never_rising(rows["mean_quantity"].to_numpy(), rows["days"].to_numpy()))

    return prices.groupBy(*keys).applyInPandas(
        fit, "sku string, warehouse_code string, price_cents long, days long, mean_quantity double, fitted_quantity double")


def list_price_gap(daily: DataFrame, prices: DataFrame, since: dt.date = SINCE) -> DataFrame:
    """Revenue against what the same units would have brought at the list price in force.

    In force is the latest price listed for the sku and region on or before the
    day; the highest of several on one date.  Sales and price changes are put
    in one order per sku and region, so a price reaches its days without a join.
    """
    keys = ["sku", "region"]
    sold = (daily.where((F.col("date") >= F.lit(since)) & F.col("region").isNotNull() & F.col("revenue").isNotNull())
            .groupBy(*keys, "date").agg(F.sum("quantity").alias("quantity"), money_sum("revenue").alias("revenue")))
    listed = (prices.where("price is not null and date is not null and sku is not null and region is not null")
              .groupBy(*keys, "date").agg(F.max("price").alias("price")))
    days = (sold.unionByName(listed, allowMissingColumns=True).groupBy(*keys, "date")
            .agg(F.max("quantity").alias("quantity"), F.max("revenue").alias("revenue"), F.max("price").alias("price")))
    so_far = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    in_force = F.last("price", ignorenulls=True).over(so_far)
    priced = days.withColumn("price", in_force).where("quantity is not null")
    has_price = F.col("price").isNotNull()
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("quantity"))), F.lit(0)).cast("long")
    return (priced.groupBy(*keys, month_start("date").alias("month"))
            .agg(total(has_price).alias("quantity"), money_sum(F.when(has_price, F.col("revenue"))).alias("revenue"),
                 F.sum(F.col("quantity") * F.col("price")).alias("list_revenue"), total(~has_price).alias("unpriced_quantity"))
            .select(*keys, "month", "quantity", "revenue", "list_revenue",
                    (F.col("list_revenue") - F.col("revenue")).alias("gap"), "unpriced_quantity"))
