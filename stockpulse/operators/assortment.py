"""How many different skus sell, counted from small daily summaries.

A sku sold on several days counts once, so daily counts cannot be added up.
Each region and day gets a sketch instead, a few kilobytes that estimate the
number of different skus and can be merged for any period without the sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's size; the usual error is 0.8 %.
SKETCH_SIZE = 14


def daily_sku_sketches(daily: DataFrame) -> DataFrame:
    """(region, date, skus): the sketch of the skus that each region sold on each day."""
    return daily.groupBy("region", "date").agg(F.hll_sketch_agg("sku", SKETCH_SIZE).alias("skus"))


def _merged(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_skus(sketches: DataFrame, periods: tuple[int, ...] = (7, 28, 365)) -> DataFrame:
    """(region, date, skus_<n>d): different skus sold in the ``n`` days that end with each day, for each period.

    Every day from a region's first to its last sale has a row.  Sketches of
    1, 2, 4, ... days are merged from two halves each; a period is two such
    stretches that may overlap, as a sku in both counts once.
    """
    span = sketches.groupBy("region").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = span.select("region", F.explode(F.sequence("first", "last")).alias("date"))
    known = sketches.select(F.col("region").alias("of_region"), F.col("date").alias("on_date"), "skus")
    rows = days.join(known, F.col("region").eqNullSafe(F.col("of_region")) & (F.col("date") == F.col("on_date")), "left").select(
        "region", "date", "skus")
    order = Window.partitionBy("region").orderBy("date")
    length, done = 1, []
    for period in sorted(periods):
        while 2 * length <= period:
            rows = rows.withColumn("skus", _merged(F.col("skus"), F.lag("skus", length).over(order)))
            length *= 2
        whole = _merged(F.col("skus"), F.lag("skus", period - length).over(order)) if period > length else F.col("skus")
        name = f"skus_{period}d"
        rows = rows.withColumn(name, F.coalesce(F.hll_sketch_estimate(whole), F.lit(0)).cast("long"))
        done.append(name)
    return rows.select("region", "date", *done)
