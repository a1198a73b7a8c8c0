"""Boosted trees on sparse features: splits found by hand, and many category values."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import functions as F

from stockpulse.operators.boosting import SparseBoostedTrees

SCHEMA = "number double, value int, label double"


def test_a_tree_finds_the_indicator_and_the_bound(spark):
    # Label 5 where the second indicator is set, else 1 above and 0 up to 0.5.
    rows = [(x / 10, k) for x in range(10) for k in (1, 2, 3)]
    data = spark.createDataFrame([(x, k, 5.0 if k == 2 else float(x > 0.5)) for x, k in rows], SCHEMA).withColumn(
        "features", array_to_vector(F.array("number", *[(F.col("value") == k).cast("double") for k in (1, 2, 3)])))
    model = SparseBoostedTrees("label", maxIter=1, maxDepth=2).fit(data)
    assert [model.trees[0][0][1], len(model.trees)] == [2, 1]
    assert all(abs(r.prediction - r.label) < 1e-9 for r in model.transform(data).collect())


def test_many_category_values_cost_only_those_of_a_row(spark):
    # Dense entries of these 20,000 rows would take 200,000 x 20,000 x 4 bytes, 16 GB.
    vector = F.udf(lambda n: SparseVector(200_000, {0: n % 7 / 7, 1 + n * 9: 1.0, 199_999 - n % 2: 1.0}), VectorUDT())
    data = spark.range(20_000).select(vector(F.col("id").cast("int")).alias("features"), (F.col("id") % 2 * 1.0).alias("label"))
    model = SparseBoostedTrees("label", maxIter=2, maxDepth=3).fit(data)
    error = model.transform(data).select(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    assert np.isclose(error, 0)
