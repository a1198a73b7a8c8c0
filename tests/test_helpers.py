import os
import tempfile

from pyspark.sql import functions as F

from stockpulse.operators.ranking import global_rank, preview, top_n
from stockpulse.operators.ratemodel import same_encoding
from stockpulse.plans import ratemodel as rm
from stockpulse.sources import read_weather


def test_registry_equality(spark, sf001):
    reg = rm.one_hot_registry(spark, sf001)
    assert same_encoding(reg, reg)
    shifted = reg.withColumn("index", F.col("index") + F.when(F.col("index") == 0, 1).otherwise(0))
    assert not same_encoding(reg, shifted)


def test_weather_csv_reader(spark):
    folder = tempfile.mkdtemp(prefix="sp-weather-")
    # Made-up weather rows for the test.
    with open(os.path.join(folder, "w.csv"), "w") as fh:
        fh.write("datetime,temp_max,temp_min,precip_mm,humidity,wind_kmh\n")
        fh.write("2024-01-01,5.5,1.0,0.0,80,10\n2024-01-02,,0.5,2.5,,12\n")
    rows = read_weather(spark, folder).orderBy("datetime").collect()
    assert [r.temp_max for r in rows] == [5.5, None]
    assert rows[1].precip_mm == 2.5


def test_rankings_with_ties_and_many_partitions(spark):
    # Ties on the value are broken by the key; several partitions feed the ranking.
    rows = [(f"k{i:03d}", float(i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    order = (F.desc("v"), F.asc("k"))
    ranked = global_rank(df, order).orderBy("rank").collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r.k, r.v) for r in ranked] == want
    assert [r["rank"] for r in ranked] == list(range(1, 301))
    top = top_n(df, order, 10).orderBy("rank").collect()
    assert [(r.k, r.v) for r in top] == want[:10]
    assert [r.k for r in preview(df, order, 5).collect()] == [w[0] for w in want[:5]]
