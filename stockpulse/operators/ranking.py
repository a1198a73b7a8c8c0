"""Ordering and ranking without funnelling a whole table through one task.

* ``top_n``: ``orderBy(...).limit(n)`` is planned as a per-partition top-n
  followed by a merge of at most n rows per partition; the rank is then
  numbered over those n rows only.
* ``global_rank``: a dense 1..N position for every row.  The table is
  range-partitioned and sorted (``orderBy``), materialised once in the shared
  checkpoint folder, and each row's position is its partition's offset (from a
  per-partition count, one row per partition) plus its place inside the
  partition.  No window without ``partitionBy``, so no single-task sort.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import reliable_checkpoint


def top_n(df: DataFrame, order, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under the total order ``order``, numbered from 1."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col,
                           F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order, rank_col: str = "rank") -> DataFrame:
    """Number every row 1..N in the total order ``order`` (must be total)."""
    # The range partitioner samples its input before sorting; keep the input
    # cached so sampling, sorting and the checkpoint share one computation.
    base = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered = reliable_checkpoint(base.orderBy(*order))
    finally:
        base.unpersist()
    tagged = (ordered.withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the table is bounded by the partition count.
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + local + 1).cast("int"))
            .drop("_part", "_mono", "_offset"))


def preview(df: DataFrame, order, n: int = 100) -> DataFrame:
    """The first ``n`` rows under a sort order, as a table view shows them."""
    return df.orderBy(*order).limit(n)
