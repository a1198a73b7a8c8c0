"""Column functions on hand-made micro tables."""

import math

from pyspark.sql import functions as F

from stockpulse.functions import (
    clip,
    elasticity_band,
    elasticity_bucket,
    rebate_share,
    season,
    strip_merchant_prefix,
    unit_price,
    warehouse_of,
)


def test_region_mapping_modes(spark):
    df = spark.createDataFrame([("USA",), ("US",), ("FR",), ("XX",), (None,)], "r string")
    got = df.select(warehouse_of("r", "replace").alias("a"), warehouse_of("r", "map").alias("b"),
                    warehouse_of("r", "us_only").alias("c")).collect()
    assert [r.a for r in got] == ["US", "US", "DE", "XX", None]
    assert [r.b for r in got] == ["US", "US", "DE", None, None]
    assert [r.c for r in got] == ["US", "US", "FR", "XX", None]


def test_prices_rebates_and_clipping(spark):
    rows = [(10.0, 0, -1.0), (10.0, 2, None), (0.0, 1, 0.0), (5.0, 1, -5.0), (None, 1, -1.0)]
    df = spark.createDataFrame(rows, "rev double, q long, reb double")
    got = df.select(unit_price("rev", "q").alias("p"),
                    rebate_share("rev", "reb").alias("s")).collect()
    assert got[0].p is None and got[1].p == 5.0
    assert math.isclose(got[0].s, -1.0 / 9.0 * 100)
    assert got[1].s == 0.0          # no rebate
    assert got[2].s == 0.0          # 0 / 0 is NaN -> 0
    assert got[3].s == float("-inf")  # -5 / 0 stays -inf
    assert got[4].s == 0.0          # NULL revenue -> 0
    c = spark.createDataFrame([(-7.0,), (-3.0,), (0.5,), (None,)], "x double")
    assert [r.y for r in c.select(clip("x", -5, -1).alias("y")).collect()] == [-5.0, -3.0, -1.0, None]


def test_bands_buckets_season_and_prefix(spark):
    df = spark.createDataFrame([(-5.0,), (-3.0,), (-1.0,), (-0.5,), (0.0,), (0.1,), (None,)],
                               "e double")
    got = df.select(elasticity_band("e").alias("b"), elasticity_bucket("e").alias("k")).collect()
    assert [r.b for r in got] == ["Highly Elastic", "Highly Elastic", "Elastic",
                                  "Unitary/Inelastic", "Unitary/Inelastic", None, None]
    assert [r.k for r in got] == ["elastic", "elastic", "unit", "inelastic", "positive",
                                  "positive", None]
    months = spark.range(1, 13).select(season(F.col("id").cast("int")).alias("s"))
    assert [r.s for r in months.collect()] == [0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 0]
    skus = spark.createDataFrame([("M-AB-1",), ("AB-M-1",), ("M-",)], "s string")
    assert [r.t for r in skus.select(strip_merchant_prefix("s").alias("t")).collect()] == \
        ["AB-1", "AB-M-1", ""]
