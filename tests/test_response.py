"""Observed demand curves, list prices, filter counts, assortment and stock transfers."""

import datetime as dt
import random

import numpy as np
import pytest

from stockpulse.operators import assortment, planning, response
from stockpulse.plans import dashboard as dash
from stockpulse.plans import planning as pl
from tests.oracle import duckdb_frame, same_rows


@pytest.mark.parametrize(("query", "sql"), [(pl.list_price_gap, pl.LIST_PRICE_GAP_SQL),
                                            (dash.facet_counts, dash.FACET_COUNTS_SQL)])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    same_rows(query(spark, base), duckdb_frame(base, sql))


def test_curves_equal_the_means_of_all_stretches():
    # The best never-rising value is the least, over starts, of the greatest mean up to any end, read from the right.
    rng = np.random.default_rng(2)
    for n in (1, 2, 3, 8, 15):
        values, weights = rng.integers(0, 9, n).astype(float), rng.integers(1, 5, n)
        mean = lambda a, b: np.average(values[a:b + 1], weights=weights[a:b + 1])
        best = [min(max(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]
        np.testing.assert_allclose(response.never_rising(values, weights), best)


def test_prices_are_what_customers_paid(spark):
    day = dt.date(2024, 1, 5)
    daily = spark.createDataFrame(
        [(day, "a", "DE", 3, 10.0, -1.0), (day, "a", "FR", 1, 3.67, None), (day, "a", "IT", 5, 5.0, None),
         (day, "a", "MX", 5, 5.0, None), (day, "b", "US", 2, None, None), (dt.date(2023, 6, 30), "b", "US", 2, 2.0, None)],
        "date date, sku string, region string, quantity long, revenue double, promotional_rebates double")
    rows = sorted(map(tuple, response.observed_price_response(daily).collect()))
    assert rows == [("a", "DE", 100, 1, 5.0, 5.0), ("a", "DE", 366, 1, 3.0, 3.0), ("a", "DE", 367, 1, 1.0, 1.0)]


def test_active_skus_are_near_the_exact_count(spark):
    rng, start = random.Random(4), dt.date(2023, 1, 1)
    sold = {(rng.choice(["US", None]), start + dt.timedelta(days=rng.choice([0, 1, 5, 40, 41, 300, 400])), f"sku{rng.randrange(300)}")
            for _ in range(3000)}
    sold |= {("US", start, "x"), ("US", start + dt.timedelta(days=400), "x")}
    daily = spark.createDataFrame([(r, d, s) for r, d, s in sold], "region string, date date, sku string")
    rows = assortment.active_skus(assortment.daily_sku_sketches(daily)).collect()
    assert len([r for r in rows if r.region == "US"]) == 401
    for row in rows:
        for n, found in ((7, row.skus_7d), (28, row.skus_28d), (365, row.skus_365d)):
            exact = len({s for r, d, s in sold if r == row.region and 0 <= (row.date - d).days < n})
            assert abs(found - exact) <= 0.05 * exact


def test_spare_stock_covers_shortages(spark):
    day = lambda n: dt.date(2024, 7, n)
    stock = [("a", "US", 10.0, 8.0), ("a", "DE", 6.0, 0.0), ("a", "UK", 30.0, 20.0), ("b", "US", 1.0, 0.0)]
    running = spark.createDataFrame(
        [(s, w, day(1), have - left, left, 0.0) for s, w, have, left in stock] + [("a", "DE", day(2), 7.0, 0.0, 1.0)],
        "sku string, warehouse_code string, ds date, yhat double, running_stock_after_forecast double, intransit_quantity double")
    levels = spark.createDataFrame(
        [(s, w, have, dt.datetime(2024, 6, 30)) for s, w, have, _ in stock]
        + [("a", "CA", 12.0, dt.datetime(2024, 6, 30)), ("a", "XX", None, dt.datetime(2024, 6, 30))],
        "im_sku string, warehouse_code string, available double, upload_date_max timestamp")
    rows = sorted(planning.stock_transfer_plan(running, levels).collect())
    assert [(r.sku, r.from_warehouse, r.to_warehouse, r.spare, r.short) for r in rows] == [
        ("a", "CA", "DE", 12.0, 6.0), ("a", "UK", "DE", 20.0, 6.0), ("a", "US", "DE", 8.0, 6.0)]
    assert [round(r.quantity, 9) for r in rows] == [1.8, 3.0, 1.2]
