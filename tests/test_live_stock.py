"""The streamed stock against a day-by-day recursion, in one run and across a restart with late lines and copies."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stockpulse.operators.sales import normalise_lines
from stockpulse.operators.stock import latest_stock
from stockpulse.sources import Tables, replace_table
from stockpulse.streaming import live_stock

WAREHOUSE = {"USA": "US", "IT": "DE", "FR": "DE", "ES": "DE", "AU": "DE"}


def by_recursion(spark, base):
    """{(sku, warehouse, day): (sold, arrived, stock)}, one product and day after the other."""
    t = Tables(spark, base)
    sold, arrived, found = {}, {}, {}
    for row in normalise_lines(t.order_lines, t.product_hierarchy).where("date is not null").select(
            "sku", "region", F.date_format("date", "yyyy-MM-dd").alias("day"), "quantity").collect():
        key = row.sku.removeprefix("M-"), WAREHOUSE.get(row.region, row.region), dt.date.fromisoformat(row.day)
        sold[key] = sold.get(key, 0) + row.quantity
    for row in t.arrivals.collect():
        key = row.im_sku, WAREHOUSE.get(row.warehouse_code, row.warehouse_code), row.expected_arrival_date
        arrived[key] = arrived.get(key, 0) + (row.intransit_quantity or 0)
    for row in latest_stock(t.stock_levels).collect():
        stock, day = row.available, live_stock.FIRST
        while day <= live_stock.LAST:
            key = row.sku, row.warehouse_code, day
            out, into = sold.get(key, 0), arrived.get(key, 0.0)
            stock = None if stock is None else max(0.0, stock + into - out)
            found[key] = out, into, stock
            day += dt.timedelta(days=1)
    return found


def same(rows, expected):
    found = {(r.sku, r.warehouse_code, r.date): (r.sold, r.arrived, r.stock) for r in rows}
    assert len(rows) == len(found) == len(expected)
    for key, (sold, arrived, stock) in expected.items():
        assert found[key] == pytest.approx((sold, arrived, stock)) if stock is not None else found[key] == (sold, arrived, None)


def test_stock_equals_the_recursion_across_restarts(spark, sf0001, tmp_path, monkeypatch):
    t, target = Tables(spark, sf0001), f"{tmp_path}/out"
    late = F.unix_seconds("ingested_at") % 2 == 0
    arrived = t.arrivals.coalesce(1)
    t.order_lines.where(late).coalesce(1).write.parquet(f"{tmp_path}/lines/part0")
    arrived.where(F.col("container_ref") > "C").write.parquet(f"{tmp_path}/arrivals/part0")

    def run():
        return live_stock.run_live_stock_stream(spark, f"{tmp_path}/lines/part*", f"{tmp_path}/arrivals/part*",
                                                t.product_hierarchy, latest_stock(t.stock_levels), target)

    def lost(*_):
        raise RuntimeError("lost on purpose")

    with monkeypatch.context() as broken:
        broken.setattr(live_stock.StockKeeper, "project", lambda self, spark, since, old=live_stock.StockKeeper.project:
                       old(self, spark, since) if not os.path.exists(self.sums) else lost())
        with pytest.raises(StreamingQueryException):
            run()
    t.order_lines.where(~F.coalesce(late, F.lit(False))).coalesce(1).write.parquet(f"{tmp_path}/lines/part1")
    t.order_lines.where(late).limit(500).coalesce(1).write.parquet(f"{tmp_path}/lines/part2")  # delivered again
    arrived.write.parquet(f"{tmp_path}/arrivals/part1")
    expected = by_recursion(spark, sf0001)
    assert any(sold for sold, *_ in expected.values()) and any(came for _, came, _ in expected.values())
    same(run().collect(), expected)


def test_a_failed_write_leaves_the_old_table(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sp_replace_test")
    old = replace_table(spark.range(3), "numbers", "sp_replace_test")
    fails = spark.range(5, numPartitions=2).select(F.when(F.col("id") < 4, F.col("id")).otherwise(
        F.raise_error(F.lit("fails on purpose")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="fails on purpose"):
        replace_table(fails, "numbers", "sp_replace_test")
    assert spark.table("sp_replace_test.numbers").count() == 3
    new = replace_table(spark.range(7).selectExpr("id", "'a' as name"), "numbers", "sp_replace_test")
    assert spark.table("sp_replace_test.numbers").columns == ["id", "name"]
    assert (old.count(), new.count(), spark.table("sp_replace_test.numbers").count()) == (3, 7, 7)
    spark.range(1).write.saveAsTable("sp_replace_test.plain")
    with pytest.raises(ValueError, match="plain table"):
        replace_table(spark.range(1), "plain", "sp_replace_test")


def test_a_backlog_of_many_files_is_one_batch(spark, sf0001, tmp_path):
    t, target = Tables(spark, sf0001), f"{tmp_path}/out"
    t.order_lines.repartition(5).write.parquet(f"{tmp_path}/lines")
    t.arrivals.repartition(3).write.parquet(f"{tmp_path}/arrivals")
    found = live_stock.run_live_stock_stream(spark, f"{tmp_path}/lines", f"{tmp_path}/arrivals", t.product_hierarchy,
                                             latest_stock(t.stock_levels), target)
    same(found.collect(), by_recursion(spark, sf0001))
    assert [x for x in os.listdir(f"{target}/checkpoint/commits") if x.isdigit()] == ["0"]
