"""Stock-out scoring against a direct per-key loop, plus hand-made micro tables."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from stockpulse.operators import stockout as SO
from stockpulse.operators.stock import running_stock
from stockpulse.plans import stock as st
from tests.oracle import duckdb_frame
from stockpulse.plans.sales import DAILY_SALES_CTE
from stockpulse.functions import warehouse_of


def run_lengths(q):
    """Each zero day and the sale day before its run get the run length."""
    out = [0] * len(q)
    i = 0
    while i < len(q):
        if q[i] > 0:
            j = i + 1
            while j < len(q) and q[j] == 0:
                j += 1
            for k in range(i, j):
                out[k] = j - i - 1
            i = j
        else:
            i += 1
    return out


def expected_years(length, p):
    if length == 0:
        return 0.0
    with np.errstate(all="ignore"):
        pl = np.float64(p) ** length
        return float((1 - pl) / (pl * (1 - p)) / 365)


def loop_scores(q):
    """The refinement loop written plainly, one key at a time."""
    gaps = run_lengths(q)
    z = sum(1 for v in q if v == 0)
    t = len(q) - 1
    if t == 0:
        return gaps, None, None, [None] * len(q)
    p = z / t
    e = [expected_years(g, p) for g in gaps]
    g_count = sum(1 for v in e if v > 100)
    p1 = 0.0
    while p1 < p:
        if p1 != 0:
            p = p1
        g_count = sum(1 for v in e if v > 100)
        p1 = (z - g_count + 0.0001) / (t - g_count)
        e = [expected_years(g, p1) for g in gaps]
    return gaps, p, g_count, e


def test_running_stock_micro_table(spark):
    rows = [("k", 1, 10.0, 0.0, 4.0), ("k", 2, 10.0, 0.0, 8.0), ("k", 3, 10.0, 5.0, 2.0),
            ("k", 4, 10.0, 0.0, 1.0), ("n", 1, None, 3.0, 1.0)]
    df = spark.createDataFrame(rows, "key string, ds int, s0 double, inq double, d double")
    out = {(r["key"], r["ds"]): r["running_stock"]
           for r in running_stock(df, ["key"], "s0", "inq", "d").collect()}
    assert [out[("k", i)] for i in range(1, 5)] == [6.0, 0.0, 3.0, 2.0]
    assert out[("n", 1)] is None


def test_week_rules_micro_table(spark):
    from stockpulse.functions import closing_monday, closing_sunday, db_week
    days = [dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 1, 8), dt.date(2024, 1, 9)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(db_week("d").alias("a"), closing_monday("d").alias("b"),
                    closing_sunday("d").alias("c")).collect()
    assert [r["a"] for r in got] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8),
                                     dt.date(2024, 1, 8), dt.date(2024, 1, 8)]
    assert [r["b"] for r in got] == [dt.date(2024, 1, 8), dt.date(2024, 1, 8),
                                     dt.date(2024, 1, 8), dt.date(2024, 1, 15)]
    assert [r["c"] for r in got] == [dt.date(2024, 1, 7), dt.date(2024, 1, 7),
                                     dt.date(2024, 1, 14), dt.date(2024, 1, 14)]


def _check_against_loop(got: pd.DataFrame):
    for (sku, wh), part in got.groupby(["sku", "warehouse_code"], dropna=False):
        part = part.sort_values("date")
        q = part["quantity"].tolist()
        gaps, p, g_count, e = loop_scores(q)
        assert part["gaps"].tolist() == gaps, (sku, wh)
        if p is None:
            assert part["sale_prob"].isna().all()
            continue
        assert math.isclose(part["sale_prob"].iloc[0], p, rel_tol=1e-9, abs_tol=1e-12), (sku, wh)
        assert int(part["gap_days"].iloc[0]) == g_count, (sku, wh)
        for got_e, want_e, got_log in zip(part["gap_e"], e, part["gap_e_log10"]):
            if math.isinf(want_e):
                assert pd.isna(got_e) and got_log == 2.0
            else:
                assert math.isclose(got_e, want_e, rel_tol=1e-7, abs_tol=1e-9)
                assert math.isclose(got_log, min(2.0, math.log10(want_e + 1)), rel_tol=1e-9)


def test_scores_match_the_loop(spark, sf001):
    got = st.stockout_scores(spark, sf001).toPandas()
    assert got["out_of_stock"].sum() > 0
    _check_against_loop(got)


def test_scores_match_the_loop_with_injected_gaps(spark, sf001):
    # Supply gaps cut into the lines so that most keys need several passes.
    lines = st.lines_of(st.Tables(spark, sf001))
    month = F.month("date")
    cut = lines.where(~(((F.year("date") == 2022) & month.between(3, 8))
                        | ((F.year("date") == 2023) & (month == 2))))
    got = SO.stockout_scores(cut).toPandas()
    _check_against_loop(got)


def test_scores_cover_every_day_between_first_and_last_sale(spark, sf001):
    got = st.stockout_scores(spark, sf001)
    span = got.groupBy("sku", "warehouse_code").agg(
        F.count("*").alias("n"), F.datediff(F.max("date"), F.min("date")).alias("t"))
    assert span.where(F.col("n") != F.col("t") + 1).count() == 0


def test_without_stockouts_removes_flagged_cells(spark, sf001):
    dws = st.daily_sales_without_stockouts(spark, sf001)
    daily = duckdb_frame(sf001, "WITH " + DAILY_SALES_CTE + " SELECT count(*) AS n FROM daily")
    scores = st.stockout_scores(spark, sf001)
    flagged = scores.where("out_of_stock")
    removed = daily["n"].iloc[0] - dws.count()
    assert removed >= 0
    kept_flagged = dws.join(flagged.select("sku", "warehouse_code", "date"),
                            ["sku", "warehouse_code", "date"])
    assert kept_flagged.count() == 0
    in_daily = (st.daily_of(st.Tables(spark, sf001))
                .withColumn("warehouse_code", warehouse_of("region", "replace"))
                .join(flagged.select("sku", "warehouse_code", "date"),
                      ["sku", "warehouse_code", "date"], "left_semi").count())
    assert removed == in_daily


def test_daily_sales_stay_where_they_are_while_stockouts_are_few(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        plan = st.daily_sales_without_stockouts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_matrix_has_a_column_for_each_chosen_key(spark):
    days = [dt.date(2024, 1, k) for k in (1, 2, 3)]
    rows = [("a", "US", days[0], 0.5), ("a", "DE", days[0], 2.0), ("a", "US", days[1], None), ("b", "US", days[2], 1.0)]
    scores = spark.createDataFrame(rows, "sku string, warehouse_code string, date date, gap_e_log10 double")
    found = SO.stockout_matrix(scores, [("a", "DE"), ("a", "US"), ("none", "US")])
    assert found.columns == ["date", "a - DE", "a - US", "none - US"]
    assert sorted(map(tuple, found.collect())) == [(days[0], 2.0, 0.5, None), (days[1], None, None, None)]
