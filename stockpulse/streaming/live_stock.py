"""Stock per product and warehouse kept current from streams of order lines and arrivals.

Both inputs are read as one stream.  Each micro-batch, in ``foreachBatch``:

1. takes the sales and arrivals of stocked products in the period and drops
   those already stored: copies fall on the same day, so only the stored
   events of the batch's days are read;
2. appends the new ones to the stored events (partitioned by day) and adds up
   exactly the days that changed;
3. projects the stock anew from the first changed day on, starting from the
   stock of the day before, and overwrites only those days.

A late line thus corrects its own day and all later ones.  A batch replayed
after a failure finds its events stored and rebuilds the same days.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions import strip_merchant_prefix, utc_date, warehouse_of
from stockpulse.operators.sales import normalise_lines
from stockpulse.operators.stock import latest_stock, running_stock
from stockpulse.session import reliable_checkpoint, scratch_root
from stockpulse.sources import Tables
from stockpulse.sources.tables import TABLE_SCHEMAS
from stockpulse.streaming.daily_sales_stream import ORDER_LINE_SCHEMA, _exists, read_stream

KEYS = ["sku", "warehouse_code"]
FIRST, LAST = dt.date(2024, 5, 1), dt.date(2024, 6, 30)


class StockKeeper:
    """The stored events, daily sums and stock below ``target``.

    ``opening`` has sku, warehouse_code and available, the stock counted at the
    start of the day ``first``; other products are not kept.
    """

    def __init__(self, target: str, hierarchy: DataFrame, opening: DataFrame, first: dt.date, last: dt.date):
        self.hierarchy, self.opening, self.first, self.last = hierarchy, opening, first, last
        self.events, self.sums, self.stock = (os.path.join(target, x) for x in ("events", "sums", "stock"))

    def events_of(self, batch: DataFrame) -> DataFrame:
        """(sku, warehouse_code, day, id, sold, arrived) of a batch of order lines and arrivals."""
        sales = normalise_lines(batch.where("container_ref is null"), self.hierarchy).select(
            strip_merchant_prefix("sku").alias("sku"), warehouse_of("region", "replace").alias("warehouse_code"),
            utc_date("date").alias("day"), F.concat(F.lit("line "), "line_id").alias("id"),
            F.col("quantity").cast("long").alias("sold"), F.lit(0.0).alias("arrived"))
        arrived = batch.where("container_ref is not null").select(
            F.col("im_sku").alias("sku"), warehouse_of("warehouse_code", "replace").alias("warehouse_code"),
            F.col("expected_arrival_date").alias("day"), F.concat(F.lit("container "), "container_ref").alias("id"),
            F.lit(0).cast("long").alias("sold"), F.coalesce("intransit_quantity", F.lit(0.0)).alias("arrived")).distinct()
        return (sales.unionByName(arrived).where(F.col("day").between(F.lit(self.first), F.lit(self.last)))
                .join(self.opening.select(*KEYS), KEYS, "left_semi"))

    def apply(self, batch: DataFrame) -> None:
        """Store a batch's events and correct the days they change."""
        spark = batch.sparkSession
        events = self.events_of(batch).persist()
        try:
            # At most one entry per day of the period.
            days = sorted(row.day for row in events.select("day").distinct().collect())
            if not days:
                return
            new = events
            if _exists(spark, self.events):
                stored = spark.read.parquet(self.events).where(F.col("day").isin(days))
                new = events.join(stored.select("id").distinct(), "id", "left_anti")
            new.repartition("day").write.mode("append").partitionBy("day").parquet(self.events)
        finally:
            events.unpersist()
        changed = spark.read.parquet(self.events).where(F.col("day").isin(days))
        self.replace_days(changed.groupBy(*KEYS, "day").agg(F.sum("sold").alias("sold"), F.sum("arrived").alias("arrived")),
                          self.sums)
        self.project(spark, days[0])

    def project(self, spark: SparkSession, since: dt.date) -> None:
        """Compute the stock of every product from the day ``since`` on."""
        before = self.opening
        if since > self.first:
            earlier = spark.read.parquet(self.stock).where(F.col("day") == F.lit(since - dt.timedelta(days=1)))
            before = reliable_checkpoint(earlier.select(*KEYS, F.col("stock").alias("available")))
        days = before.select(*KEYS, "available", F.explode(F.sequence(F.lit(since), F.lit(self.last))).alias("day"))
        if _exists(spark, self.sums):
            days = days.join(spark.read.parquet(self.sums).where(F.col("day") >= F.lit(since)), [*KEYS, "day"], "left")
        else:
            days = days.withColumns({"sold": F.lit(None), "arrived": F.lit(None)})
        days = days.select(*KEYS, "available", "day", F.coalesce("sold", F.lit(0)).cast("long").alias("sold"),
                           F.coalesce("arrived", F.lit(0.0)).alias("arrived"))
        self.replace_days(running_stock(days, KEYS, "available", "arrived", "sold", order="day", out="stock")
                          .drop("available"), self.stock)

    @staticmethod
    def replace_days(rows: DataFrame, path: str) -> None:
        (rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(path))


def run_live_stock_stream(spark: SparkSession, lines: str, arrivals: str, hierarchy: DataFrame, opening: DataFrame,
                          target: str, first: dt.date = FIRST, last: dt.date = LAST,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all files available under ``lines`` and ``arrivals``; return the stock per product and day.

    ``target`` holds the stored events, the stock and the stream's checkpoint;
    calling again with the same target resumes where the last run stopped.
    """
    hierarchy, opening = hierarchy.persist(), opening.persist()
    keeper = StockKeeper(target, hierarchy, opening, first, last)
    if not _exists(spark, keeper.stock):
        keeper.project(spark, first)
    both = read_stream(spark, ORDER_LINE_SCHEMA, lines, max_files_per_trigger).unionByName(
        read_stream(spark, TABLE_SCHEMAS["arrivals"], arrivals, max_files_per_trigger), allowMissingColumns=True)
    query = (both.writeStream.foreachBatch(lambda batch, _: keeper.apply(batch))
             .option("checkpointLocation", os.path.join(target, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    hierarchy.unpersist()
    opening.unpersist()
    return spark.read.parquet(keeper.stock).select(*KEYS, F.col("day").alias("date"), "sold", "arrived", "stock")


def run_live_stock(spark: SparkSession, base: str) -> DataFrame:
    """Stream the order lines and arrivals of ``base`` into a fresh stock table for May and June 2024.

    The latest counted stock stands in for the one at the start of May.
    """
    t = Tables(spark, base)
    hierarchy = t.product_hierarchy.select("marketplace_sku", "im_sku", "marketplace", "marketplace_sales_table")
    target = os.path.join(scratch_root(spark), f"stock-{uuid.uuid4().hex[:12]}")
    return run_live_stock_stream(spark, os.path.join(base, "order_lines*.parquet"), os.path.join(base, "arrivals*.parquet"),
                                 hierarchy, latest_stock(t.stock_levels), target)
