"""Forecast with a trend that may change its slope.

A straight line hides when demand turned.  Here the trend may bend at 25 evenly
spaced places of a series, and a penalty on the bends keeps all of them at zero
but those that the sales call for.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from stockpulse.config import AS_OF, ForecastConfig

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

#: Where the trend may bend, as a share of the time from a series' first day to its last.
BENDS = 0.032 * np.arange(1, 26)
#: Weight of the bends' absolute sizes, and of the squares of yearly and weekly effects.
PENALTY = 0.01


def _terms(days: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Columns of the model: line, bends, and yearly waves with weekdays."""
    at = (days - first) / (last - first)
    angle = 2 * np.pi * days[:, None] / 365.25 * np.arange(1, 4)
    return (np.stack([np.ones(len(days)), at], axis=1), np.maximum(0, at[:, None] - BENDS),
            np.hstack([np.cos(angle), np.sin(angle), np.eye(7)[(days + 3) % 7]]))


def least_nonnegative(square: np.ndarray, linear: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least x' square x - 2 linear' x, by the active-set method."""
    x, free = np.zeros(len(linear)), np.zeros(len(linear), bool)
    enough = 1e-11 * max(1.0, np.abs(linear).max())
    for _ in range(30 * len(linear)):
        gain = np.where(free, -np.inf, linear - square @ x)
        if gain.max() <= enough:
            break
        free[gain.argmax()] = True
        while True:
            aim = np.zeros(len(x))
            aim[free] = np.linalg.lstsq(square[np.ix_(free, free)], linear[free], rcond=None)[0]
            below = free & (aim <= 0)
            if not below.any():
                x = aim
                break
            # Go towards the aim until the first number reaches zero, and fix that one there.
            share = x[below] / (x[below] - aim[below])
            x = x + share.min() * (aim - x)
            free[np.flatnonzero(below)[share <= share.min()]] = False
            x[~free] = 0.0
    return x


def fit_bending_trend(day: np.ndarray, y: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(forecast, trend) on the days ``at`` of a series with values ``y`` on the days ``day``."""
    mean, spread = y.mean(), y.std()
    if not spread or day.min() == day.max():
        return np.full(len(at), max(mean, 0.0)), np.full(len(at), mean)
    first, last = day.min(), day.max()
    line, bends, effects = _terms(day, first, last)
    free, z = np.hstack([line, effects]), (y - mean) / spread
    own = free.T @ free / len(day) + np.diag([0.0, 0.0] + [PENALTY] * effects.shape[1])
    # For given bends the rest follows by least squares, which leaves a problem in the bends alone.
    rest = np.linalg.solve(own, np.column_stack([free.T @ bends, free.T @ z]) / len(day))
    square = bends.T @ (bends - free @ rest[:, :-1]) / len(day)
    linear = bends.T @ (z - free @ rest[:, -1]) / len(day)
    both = least_nonnegative(np.block([[square, -square], [-square, square]]),
                             np.concatenate([linear, -linear]) - PENALTY / 2)
    size = both[:len(BENDS)] - both[len(BENDS):]
    other = rest[:, -1] - rest[:, :-1] @ size
    line, bends, effects = _terms(at, first, last)
    trend = line @ other[:2] + bends @ size
    return np.maximum(0, mean + spread * (trend + effects @ other[2:])), mean + spread * trend


def day_numbers(dates: pd.Series) -> np.ndarray:
    return pd.to_datetime(dates).to_numpy().astype("datetime64[D]").astype(np.int64)


def days_ahead(as_of: dt.date, n: int) -> np.ndarray:
    return (as_of - dt.date(1970, 1, 1)).days + np.arange(n)


def bending_trend_forecast(series: DataFrame, as_of: dt.date = AS_OF,
                           horizon_days: int = ForecastConfig().horizon_days) -> DataFrame:
    """Daily quantity and its trend per (sku, region), on the series' own days and ``horizon_days`` from ``as_of`` on."""
    ahead = days_ahead(as_of, horizon_days)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        day = day_numbers(rows["date"])
        at = np.union1d(day, ahead)
        quantity, trend = fit_bending_trend(day, rows["y"].to_numpy(float), at)
        return pd.DataFrame({"sku": key[0], "region": key[1], "ds": at.astype("datetime64[D]").astype("datetime64[s]"),
                             "quantity": quantity, "trend": trend})

    return series.groupBy("sku", "region").applyInPandas(
        fit, "sku string, region string, ds date, quantity double, trend double")
