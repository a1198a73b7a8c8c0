"""Daily sales kept current from a stream of order lines.

Order lines are read with Structured Streaming (file source, fixed schema,
files taken in arrival order).  Each micro-batch, in ``foreachBatch``:

1. normalises its lines (tables named in the hierarchy, orders with quantity
   > 0, fan-out over matching hierarchy rows, non-null event time);
2. drops line ids already stored: duplicates of a line carry the same event
   time, so only the stored partitions of the batch's days are read;
3. recomputes daily sales for exactly the days the batch touched, from their
   stored lines and the new ones, and overwrites only those partitions of the
   daily table;
4. appends the new lines to the stored line table (partitioned by day).

A batch costs the stored rows of its days and a file per day, so a backlog of
many files is taken in few large batches and not file by file.

Late lines (any lateness) simply touch an older day, which is recomputed.
A batch replayed after a failure is harmless: lines that it had stored are
found in step 2, and step 3 rebuilds the same days from the same lines, so a
restart neither loses nor double-counts lines.  The stream's checkpoint
records which files were consumed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions import utc_date
from stockpulse.operators.sales import daily_sales, normalise_lines
from stockpulse.session import scratch_root
from stockpulse.sources import Tables

ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("clean_datetime", T.TimestampType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("channel", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("promotional_rebates", T.DoubleType()),
    T.StructField("type", T.StringType()),
    T.StructField("sales_table", T.StringType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

#: Bytes of input that a micro-batch takes at most, if it isn't told a number of files.
BATCH_BYTES = 2 << 30

DAILY_COLUMNS = ["date", "sku", "region", "channel", "promotional_rebates", "quantity",
                 "revenue", "price"]


def read_stream(spark: SparkSession, schema, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``source``, in batches of so many files or else of ``BATCH_BYTES``."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def upsert_batch(batch: DataFrame, hierarchy: DataFrame, lines_path: str,
                 daily_path: str) -> None:
    """Apply one micro-batch of raw order lines to the stored lines and daily table."""
    spark = batch.sparkSession
    first = not _exists(spark, lines_path)
    arrived = normalise_lines(batch, hierarchy).where(F.col("date").isNotNull()).withColumn("day", utc_date("date"))
    arrived = (arrived.repartition("day") if first else arrived).persist()
    new = touched = arrived
    try:
        # The days a batch touches: at most one entry per day of the calendar.
        days = [r["day"] for r in arrived.select("day").distinct().collect()]
        if not days:
            return
        if not first:
            stored = spark.read.parquet(lines_path).where(F.col("day").isin(days))
            new = (arrived.join(stored.select("line_id").distinct(), "line_id", "left_anti")
                   .repartition("day").persist())
            touched = stored.unionByName(new)
        (daily_sales(touched.drop("day")).withColumn("day", F.col("date")).repartition("day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(daily_path))
        # Last, because it changes what counts as stored, and so what is new.
        new.write.mode("append").partitionBy("day").parquet(lines_path)
    finally:
        new.unpersist()
        arrived.unpersist()


def run_daily_sales_stream(spark: SparkSession, source: str, hierarchy: DataFrame,
                           target: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all order-line files available under ``source`` and return the daily table.

    ``target`` holds the stored lines, the daily table and the stream checkpoint;
    calling again with the same target resumes where the last run stopped.
    """
    lines_path = os.path.join(target, "lines")
    daily_path = os.path.join(target, "daily")
    stream = read_stream(spark, ORDER_LINE_SCHEMA, source, max_files_per_trigger)
    h = hierarchy.select("marketplace_sku", "im_sku", "marketplace",
                         "marketplace_sales_table").persist()
    query = (stream.writeStream
             .foreachBatch(lambda df, _: upsert_batch(df, h, lines_path, daily_path))
             .option("checkpointLocation", os.path.join(target, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    h.unpersist()
    return read_daily(spark, daily_path)


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    return spark.read.parquet(daily_path).select(*DAILY_COLUMNS)


def streaming_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Stream the order-line table of ``base`` into a fresh daily table."""
    target = os.path.join(scratch_root(spark), f"stream-{uuid.uuid4().hex[:12]}")
    source = os.path.join(base, "order_lines*.parquet")
    return run_daily_sales_stream(spark, source, Tables(spark, base).product_hierarchy, target)
