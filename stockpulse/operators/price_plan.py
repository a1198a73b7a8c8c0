"""A price for every single day: the most revenue from the stock at hand and arriving."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from stockpulse.operators.pricing import KEYS, recommendation_input
from stockpulse.operators.response import never_rising
from stockpulse.operators.stock import latest_stock

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

#: Lowest and highest price, as shares of the reference price.
LOWEST, HIGHEST = 0.8, 1.2


def best_prices(demand: np.ndarray, inflow: np.ndarray, opening: float, elasticity: float) -> np.ndarray:
    """Each day's price, as a share of the reference price, that together bring the most revenue.

    ``demand`` is each day's demand at the reference price; at the share x it
    is 1 + elasticity (x - 1) times that, for an elasticity of at most -1.

    A unit is worth more the scarcer it is, so revenue is highest if the same
    part of demand is served every day.  Stock that is yet to arrive can only
    serve later days, so that part may rise over time but never fall: it is the
    never-falling sequence nearest to supply per unit of demand.  Prices
    follow from it, but never go below the one that would be best with
    unlimited stock.  Where no price changes the revenue, the highest is taken.
    """
    prices = np.full(len(demand), HIGHEST)
    days = np.flatnonzero(demand > 0)
    if len(days):
        supply = np.diff((opening + np.cumsum(inflow))[days], prepend=0.0)
        served = -never_rising(-supply / demand[days], demand[days])
        unlimited = np.clip((elasticity - 1) / (2 * elasticity), LOWEST, HIGHEST)
        prices[days] = np.clip(1 + (served - 1) / elasticity, unlimited, HIGHEST)
    return prices


def daily_price_plan(stock: DataFrame, stock_levels: DataFrame, ref_price: DataFrame, elasticity: DataFrame,
                     days: int = 120) -> DataFrame:
    """Price, demand, units sold and stock left per (sku, warehouse) on each of the first ``days`` projected days.

    ``stock`` is the projected running stock, of which demand and arrivals are
    used.  Keys without stock, reference price or elasticity have no plan.
    """
    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ds").head(days)
        p0, r, left = (float(rows[name].iloc[0]) for name in ("p0", "r", "available"))
        inflow = rows["intransit_quantity"].to_numpy(float)
        share = best_prices(rows["yhat"].to_numpy(float), inflow, left, r)
        demand = rows["yhat"].to_numpy(float) * (1 + r * (share - 1))
        sold, after = np.empty(len(rows)), np.empty(len(rows))
        for day in range(len(rows)):
            left += inflow[day]
            sold[day] = min(demand[day], left)
            left -= sold[day]
            after[day] = left
        return rows[[*KEYS, "ds"]].assign(price=p0 * share, demand=demand, sold=sold, stock=after)

    known = latest_stock(stock_levels).where("available is not null")
    rows = recommendation_input(stock.join(known, KEYS), ref_price, elasticity)
    return (rows.select(*KEYS, "ds", "yhat", "intransit_quantity", "available", "p0", "r").groupBy(*KEYS)
            .applyInPandas(plan, "sku string, warehouse_code string, ds date, price double, demand double, sold double, stock double"))
