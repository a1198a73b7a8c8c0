"""Forecasts judged on days they have not seen: the best model per series, and honest bounds for sums."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.config import AS_OF, ForecastConfig
from stockpulse.functions import warehouse_of
from stockpulse.operators.forecast import fit_series, holiday_days
from stockpulse.operators.trend import day_numbers, days_ahead, fit_bending_trend

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

#: First Mondays of the held-out weeks, each with the day before which the forecast was fitted.
HELD_OUT_WEEKS = ((dt.date(2023, 7, 10), dt.date(2023, 7, 5)), (dt.date(2024, 1, 8), dt.date(2024, 1, 3)))
#: Held-out weeks after each of those Mondays, and forecast weeks with bounds.
WEEKS = 25
#: Of the 50 held-out weeks, how many lie outside the bounds on either side.
OUTSIDE = 4


def _straight(day, y, at, holidays):
    return fit_series(day, y, at, holidays)["forecast"]


def _changing(day, y, at, holidays):
    return fit_bending_trend(day, y, at)[0]


def _weekday(day, y, at, holidays):
    count = np.bincount((day + 3) % 7, minlength=7)
    mean = np.bincount((day + 3) % 7, y, 7) / np.maximum(count, 1)
    return np.where(count > 0, mean, y.mean())[(at + 3) % 7]


#: Models of daily quantity, in the order in which ties are decided.
MODELS = {"straight": _straight, "changing": _changing, "weekday": _weekday}


def _number(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


def model_errors(series: DataFrame, holidays: DataFrame, cut: dt.date, min_rows: int = 100) -> DataFrame:
    """(sku, region, model, abs_error): each model's summed error from ``cut`` on, fitted on the days before.

    Series with at most ``min_rows`` fitted days or none held out are left out.
    """
    calendar, first = holiday_days(holidays), _number(cut)

    def test(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        day, y = day_numbers(rows["date"]), rows["y"].to_numpy(float)
        known = day < first
        if known.sum() <= min_rows or known.all():
            return pd.DataFrame()
        return pd.DataFrame([(*key, name, np.abs(model(day[known], y[known], day[~known], calendar.get(key[1], ()))
                                                 - y[~known]).sum()) for name, model in MODELS.items()])

    return series.groupBy("sku", "region").applyInPandas(test, "sku string, region string, model string, abs_error double")


def best_model_forecast(series: DataFrame, holidays: DataFrame, errors: DataFrame, as_of: dt.date = AS_OF,
                        horizon_days: int = ForecastConfig().horizon_days) -> DataFrame:
    """The next ``horizon_days`` of every series by the model with the least of its ``errors``.

    Series without errors take the first model and have no heldout_error.
    """
    calendar, ahead = holiday_days(holidays), days_ahead(as_of, horizon_days)
    place = F.array_position(F.array(*map(F.lit, MODELS)), F.col("model"))
    best = errors.groupBy("sku", "region").agg(F.min(F.struct("abs_error", place.alias("place"), "model")).alias("best"))
    rows = series.select("sku", "region", "date", "y").join(best, ["sku", "region"], "left").select(
        "sku", "region", "date", "y", F.coalesce("best.model", F.lit(next(iter(MODELS)))).alias("model"), "best.abs_error")

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        model, error = rows["model"].iloc[0], rows["abs_error"].iloc[0]
        quantity = MODELS[model](day_numbers(rows["date"]), rows["y"].to_numpy(float), ahead, calendar.get(key[1], ()))
        return pd.DataFrame({"sku": key[0], "region": key[1], "ds": ahead.astype("datetime64[D]").astype("datetime64[s]"),
                             "model": model, "quantity": quantity, "heldout_error": error})

    return rows.groupBy("sku", "region").applyInPandas(
        fit, "sku string, region string, ds date, model string, quantity double, heldout_error double")


def forecast_intervals(series: DataFrame, forecast: DataFrame, hierarchy: DataFrame, holidays: DataFrame,
                       as_of: dt.date = AS_OF, min_rows: int = 100) -> DataFrame:
    """Weekly forecast for the total, each warehouse and each category in it, with bounds that hold about 80 %.

    Errors of single series partly cancel out in a sum, so their bounds cannot
    be added up.  The bounds of a level come from that level's own held-out
    weeks: how far its sales were above or below what had been forecast.
    """
    calendar = holiday_days(holidays)
    spans = [(_number(monday), _number(cut)) for monday, cut in HELD_OUT_WEEKS]

    def replay(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        day, y = day_numbers(rows["date"]), rows["y"].to_numpy(float)
        weeks = []
        for monday, cut in spans:
            known, at = day < cut, monday + np.arange(7 * WEEKS)
            if known.sum() > min_rows:
                forecast = _straight(day[known], y[known], at, calendar.get(key[1], ()))
                sold = np.bincount(day[np.isin(day, at)] - monday, y[np.isin(day, at)], len(at))
                weeks += zip([key[0]] * WEEKS, [key[1]] * WEEKS, (monday + 7 * np.arange(WEEKS)).tolist(),
                             forecast.reshape(-1, 7).sum(axis=1).tolist(), sold.reshape(-1, 7).sum(axis=1).tolist(), strict=True)
        return pd.DataFrame(weeks)

    levels = [f"level_{n}" for n in range(1, 5)]
    order = F.struct(*[c for x in levels for c in (F.col(x).isNull().alias(f"no_{x}"), F.col(x))])
    category = hierarchy.groupBy(F.col("im_sku").alias("sku")).agg(F.min(order).alias("path")).select("sku", "path.level_1")

    def by_level(rows: DataFrame, week: str, sums: list) -> DataFrame:
        """``sums`` for every week of the total, the warehouses and their categories."""
        return (rows.withColumn("warehouse_code", warehouse_of("region", "replace")).join(category, "sku", "left")
                .groupingSets([[week], [week, "warehouse_code"], [week, "warehouse_code", "level_1"]],
                              week, "warehouse_code", "level_1").agg(F.grouping_id().alias("level"), *sums))

    replayed = series.groupBy("sku", "region").applyInPandas(
        replay, "sku string, region string, week int, forecast double, sold double")
    share = F.when(F.col("forecast") != 0, F.col("sold") / F.col("forecast"))
    bounds = (by_level(replayed, "week", [F.sum("forecast").alias("forecast"), F.sum("sold").alias("sold")])
              .groupBy("level", "warehouse_code", "level_1").agg(F.array_sort(F.collect_list(share)).alias("shares")))
    last = as_of + dt.timedelta(weeks=WEEKS)
    ahead = by_level(forecast.where((F.col("ds") >= F.lit(as_of)) & (F.col("ds") < F.lit(last)))
                     .withColumn("week", F.date_sub("ds", F.weekday("ds"))), "week", [F.sum("quantity").alias("quantity")])
    same = (F.col("a.level") == F.col("b.level")) & F.col("a.warehouse_code").eqNullSafe(F.col("b.warehouse_code")) & \
        F.col("a.level_1").eqNullSafe(F.col("b.level_1"))
    held = len(spans) * WEEKS
    bound = lambda at: F.when(F.size("shares") == held, F.col("quantity") * F.get("shares", F.lit(at)))
    return ahead.alias("a").join(bounds.alias("b"), same, "left").select(
        "a.warehouse_code", "a.level_1", F.col("week").alias("ds"), "quantity",
        bound(OUTSIDE).alias("q_lower"), bound(held - 1 - OUTSIDE).alias("q_upper"))
