"""Gradient-boosted regression trees for sparse features.

Spark ML's trees keep an entry of every feature for every row.  With one
indicator per category value, the entries grow with rows times values.  Here a
row keeps only the indicators that it has.  Each level of a tree is one pass:
tasks add up what is still unexplained by (node, indicator), Spark sums and
compares the possible splits, and the driver receives the best one per node.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package


def _number_and_indicators() -> tuple[Column, Column]:
    """The first feature, and the positions of the others that are set."""
    vector = F.unwrap_udt("features")
    entries = F.map_from_arrays(F.coalesce(vector.indices, F.sequence(F.lit(0), F.size(vector["values"]) - 1)), vector["values"])
    return (F.coalesce(F.try_element_at(entries, F.lit(0)), F.lit(0.0)),
            F.map_keys(F.map_filter(entries, lambda at, value: (at > 0) & (value != 0))))


def _unpacked(number: pa.Array, at: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many bounds each row's number exceeds, the indicators of all rows, and the row of each."""
    rows = np.repeat(np.arange(len(at)), at.value_lengths().to_numpy(zero_copy_only=False))
    return np.searchsorted(bounds, number.to_numpy(zero_copy_only=False)), at.flatten().to_numpy(zero_copy_only=False), rows


def _nodes(asks: np.ndarray, over: np.ndarray, at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The node of a tree that each row ends in; node i leads to 2i and, if its question is true, to 2i + 1.

    Question q > 0 is whether indicator q is set, -k whether the number exceeds k bounds; 0 ends the way.
    """
    node = np.ones(len(over), dtype=np.int64)
    for _ in range(len(asks).bit_length() - 2):
        ask = asks[node]
        true = (ask < 0) & (over >= -ask)
        true[rows[at == ask[rows]]] = True
        node = np.where(ask == 0, node, 2 * node + true)
    return node


def _predicted(trees: list, *row_parts: np.ndarray) -> np.ndarray:
    return sum((means[_nodes(asks, *row_parts)] for asks, means in trees), np.zeros(len(row_parts[0])))


class BoostedTreesModel:
    def __init__(self, trees: list, bounds: np.ndarray):
        self.trees, self.bounds = trees, bounds

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``prediction``."""
        trees, bounds = self.trees, self.bounds

        @F.arrow_udf("double")
        def predicted(number: pa.Array, at: pa.Array) -> pa.Array:
            return pa.array(_predicted(trees, *_unpacked(number, at, bounds)))

        return rows.withColumn("prediction", predicted(*_number_and_indicators()))


class SparseBoostedTrees:
    """Fits trees to ``features``: first a number, split at ``bins`` quantiles, then indicators that are 0 or 1."""

    def __init__(self, labelCol: str, maxIter: int = 20, maxDepth: int = 4, stepSize: float = 0.2, bins: int = 32):
        self.label, self.trees, self.depth, self.step, self.bins = labelCol, maxIter, maxDepth, stepSize, bins

    def fit(self, rows: DataFrame) -> BoostedTreesModel:
        number, at = _number_and_indicators()
        rows = rows.select(number.alias("number"), at.alias("at"), F.col(self.label).cast("double").alias("label")).persist()
        n, total, last = rows.select(F.count("label"), F.sum("label"), F.max(F.array_max("at"))).first()
        bounds = np.unique(rows.approxQuantile("number", [k / self.bins for k in range(1, self.bins)], 0.001))
        trees = []
        for _ in range(self.trees if n else 0):
            # The first tree explains the sum of the labels, so what is left sums to 0.
            asks, means = self._tree(rows, trees, bounds, (last or 0) + 1, n, 0.0 if trees else total)
            trees.append((asks, means * (self.step if trees else 1.0)))
        rows.unpersist()
        return BoostedTreesModel(trees, bounds)

    def _tree(self, rows: DataFrame, trees: list, bounds: np.ndarray, width: int, n: int, total: float):
        """Questions and means of the tree that best explains what ``trees`` leave."""
        asks, means = np.zeros(2 << self.depth, dtype=np.int64), np.zeros(2 << self.depth)
        means[1], level = total / n, {1: (n, total)}
        while level and min(level) < 1 << self.depth:
            sums = (rows.mapInArrow(_sums_of(trees, asks, bounds, sorted(level), width), "node int, ask int, n long, total double")
                    .groupBy("node", "ask").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
            whole = F.create_map(*[F.lit(x) for node, (n, total) in level.items() for x in (node, float(n))])[F.col("node")]
            whole_total = F.create_map(*[F.lit(x) for node, (n, total) in level.items() for x in (node, float(total))])[F.col("node")]
            gain = (F.pow("total", F.lit(2)) / F.col("n") + F.pow(whole_total - F.col("total"), F.lit(2)) / (whole - F.col("n"))
                    - F.pow(whole_total, F.lit(2)) / whole)
            best = (sums.where(F.col("n") < whole).withColumn("gain", gain).where("gain > 1e-12").groupBy("node")
                    .agg(F.max(F.struct("gain", "ask", "n", "total")).alias("best")).select("node", "best.*").collect())
            below = {}
            for split in best:
                n, total = level[split.node]
                asks[split.node] = split.ask
                below[2 * split.node], below[2 * split.node + 1] = (n - split.n, total - split.total), (split.n, split.total)
            for node, (n, total) in below.items():
                means[node] = total / n
            level = below
        return asks, means


def _sums_of(trees: list, asks: np.ndarray, bounds: np.ndarray, level: list[int], width: int):
    """A task's number of rows and unexplained total for every question that is true at a node of ``level``."""
    def sums(batches):
        place = np.full(len(asks), -1)
        place[level] = range(len(level))
        by_indicator, by_bound = np.zeros((2, len(level) * width)), np.zeros((2, len(level) * (len(bounds) + 1)))
        for batch in batches:
            over, at, of = _unpacked(batch["number"], batch["at"], bounds)
            left = batch["label"].to_numpy(zero_copy_only=False) - _predicted(trees, over, at, of)
            own = place[_nodes(asks, over, at, of)]
            open_, its = own >= 0, own[of] >= 0
            for out, value in enumerate((np.ones(len(left)), left)):
                by_indicator[out] += np.bincount(own[of][its] * width + at[its], value[of][its], by_indicator.shape[1])
                by_bound[out] += np.bincount((own * (len(bounds) + 1) + over)[open_], value[open_], by_bound.shape[1])
        # A number over k bounds is over all lower ones too.
        above = by_bound.reshape(2, len(level), -1)[:, :, ::-1].cumsum(axis=2)[:, :, ::-1][:, :, 1:]
        for found, sign in ((by_indicator.reshape(2, len(level), -1)[:, :, 1:], 1), (above, -1)):
            node, ask = np.nonzero(found[0])
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(np.array(level)[node], pa.int32()), "ask": pa.array(sign * (ask + 1), pa.int32()),
                "n": pa.array(found[0][node, ask].astype(np.int64)), "total": pa.array(found[1][node, ask])})

    return sums
