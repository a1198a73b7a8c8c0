"""Daily prices against every combination of prices on a grid, and the plan that follows from them."""

import datetime as dt
import itertools

import numpy as np
import pytest

from stockpulse.operators.price_plan import HIGHEST, LOWEST, best_prices, daily_price_plan
from stockpulse.plans.planning import run_daily_price_plan
from stockpulse.plans.stock import price_recommendation_detail


def revenue(prices, demand, inflow, opening, elasticity):
    """Revenue of rows of daily price shares, day by day."""
    left, total = np.full(len(prices), float(opening)), 0.0
    for day in range(len(demand)):
        left = left + inflow[day]
        sold = np.minimum(demand[day] * (1 + elasticity * (prices[:, day] - 1)), left)
        left, total = left - sold, total + sold * prices[:, day]
    return total


@pytest.mark.parametrize("elasticity", [-1.0, -1.7, -3.0, -5.0])
def test_no_combination_of_prices_earns_more(elasticity):
    rng = np.random.default_rng(4)
    grid = np.array(list(itertools.product(np.linspace(LOWEST, HIGHEST, 17), repeat=4)))
    for _ in range(40):
        demand = rng.integers(0, 6, 4).astype(float)
        inflow = rng.integers(0, 8, 4) * (rng.random(4) < 0.5)
        opening = float(rng.integers(0, 15))
        found = best_prices(demand, inflow, opening, elasticity)
        best = revenue(grid, demand, inflow, opening, elasticity).max()
        ours = revenue(found[None], demand, inflow, opening, elasticity)[0]
        # Prices between those of the grid bring a little more, at most 0.05 for each unit of demand.
        assert best - 1e-9 <= ours <= best + 0.05 * demand.sum() + 1e-9
        assert (found[demand == 0] == HIGHEST).all() and ((found >= LOWEST) & (found <= HIGHEST)).all()
        # Of equal choices the highest: no single day's price can rise without a loss.
        for day in np.flatnonzero(found < HIGHEST - 1e-6):
            higher = found.copy()
            higher[day] += 1e-3
            assert revenue(higher[None], demand, inflow, opening, elasticity)[0] < ours


def test_more_stock_never_earns_less():
    rng = np.random.default_rng(5)
    demand, inflow = rng.random(120) * 9, 200.0 * (rng.random(120) < 0.03)
    totals = [revenue(best_prices(demand, inflow, opening, -2.5)[None], demand, inflow, opening, -2.5)[0]
              for opening in range(0, 1500, 50)]
    assert (np.diff(totals) >= -1e-9).all()


def test_plan_saves_stock_until_more_arrives(spark):
    day = lambda n: dt.date(2024, 7, 1) + dt.timedelta(days=n)
    keys = [("a", "US"), ("b", "US"), ("c", "US")]
    stock = spark.createDataFrame([(*k, day(n), 10.0, 30.0 if n == 2 else 0.0, 1.0) for k in keys for n in range(5)],
                                  "sku string, warehouse_code string, ds date, yhat double, intransit_quantity double, "
                                  "running_stock_after_forecast double")
    at = dt.datetime(2024, 6, 30)
    levels = spark.createDataFrame([("a", "US", at, 18.0), ("b", "US", at, None), ("c", "US", at, 5.0)],
                                   "im_sku string, warehouse_code string, upload_date_max timestamp, available double")
    price = spark.createDataFrame([("a", "US", 20.0), ("b", "US", 20.0)], "sku string, warehouse_code string, ref_price double")
    slope = spark.createDataFrame([(*k, -2.0) for k in keys], "sku string, warehouse_code string, price_elasticity double")
    rows = daily_price_plan(stock, levels, price, slope, days=4).orderBy("ds").collect()
    # Two days share 18 units: 0.9 of demand at 1.05 times the reference price.  Then there is plenty.
    assert [(r.sku, r.ds) for r in rows] == [("a", day(n)) for n in range(4)]
    assert np.allclose([r[3:] for r in rows], [(21, 9, 9, 9), (21, 9, 9, 0), (16, 14, 14, 16), (16, 14, 14, 2)])


def test_job_earns_at_least_as_much_as_any_constant_price(spark, odd):
    plan = run_daily_price_plan(spark, odd).toPandas()
    assert len(plan) and not plan.isna().any().any() and not plan.duplicated(["sku", "warehouse_code", "ds"]).any()
    assert (plan.groupby(["sku", "warehouse_code"]).size() == 120).all()
    assert (plan.sold <= plan.demand + 1e-9).all() and (plan.stock >= -1e-9).all()
    constant = price_recommendation_detail(spark, odd)
    days = constant.where("ds < date'2024-10-29'").toPandas().merge(plan, on=["sku", "warehouse_code", "ds"])
    assert len(days)
    for _, rows in days.groupby(["sku", "warehouse_code"]):
        rows = rows.sort_values("ds")
        p0, r = rows.ref_price.iloc[0], rows.price_elasticity.iloc[0]
        # What came in is what was sold and what the stock grew by; the first day's includes the opening stock.
        inflow = (rows.stock.diff().fillna(rows.stock) + rows.sold).to_numpy()
        prices = np.repeat(np.linspace(LOWEST, HIGHEST, 21)[:, None], len(rows), 1)
        most = p0 * revenue(prices, rows.yhat.to_numpy(), inflow, 0, r).max()
        assert (rows.price * rows.sold).sum() >= most - 1e-6 * max(1, most)
