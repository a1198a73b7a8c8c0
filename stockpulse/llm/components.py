"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import reliable_checkpoint


def loose(df: DataFrame) -> DataFrame:
    """``df`` without its known hash partitioning.

    A join above then shuffles both of its sides, which lets adaptive
    execution split a key that holds a large share of the rows.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(max(2, parts))


def _lowest(edges: DataFrame) -> DataFrame:
    return loose(edges.groupBy("a").agg(F.min("b").alias("low")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node to the node's lowest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.where("b > a").join(_lowest(both), "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them."""
    low = _lowest(edges)
    return (edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the component's smallest node.

    Alternates the large-star and small-star steps until the edges no longer
    change; then every node points at its root.  The number of steps grows
    with the logarithm of the component size.  Every step is written to the
    shared checkpoint folder, so a lost executor costs one step at most.
    Self-loops, nulls and repeated or reversed edges are allowed: a null end
    drops the edge, a node that only has a self-loop is not returned.
    """
    edges = reliable_checkpoint(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct())
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = seen
        edges = reliable_checkpoint(_small_star(_large_star(edges)))
