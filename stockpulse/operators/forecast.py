"""Demand and revenue forecasts per series, plus the views built on them.

The model of a series is a least-squares line times seasonal effects of the
weekday, the calendar month and public holidays.  An effect compares what sold
on its days with what the line says, drawn towards none by 30 average days, so
a rare weekday or a series that starts from nothing cannot blow it up.

Series are fitted side by side in Spark, each from one pass over its days.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.config import AS_OF, ForecastConfig
from stockpulse.functions import PERIOD_END, db_week, money_sum, month_end, warehouse_of
from stockpulse.operators.dashboard import with_facets
from stockpulse.operators.ranking import top_n

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

#: Average days that draw a seasonal effect towards none.
PRIOR_DAYS = 30
#: Columns of a fitted measure, after its prefix.
PARTS = ["upper", "lower", "trend", "weekly", "yearly"]


def forecastable_series(dws: DataFrame, top: int = 1000, min_rows: int = 100) -> DataFrame:
    """Daily quantity per (region, sku) of the top skus with enough history."""
    per_sku = dws.groupBy("sku").agg(money_sum("revenue").alias("revenue"))
    best = top_n(per_sku, (F.desc_nulls_last("revenue"), F.asc("sku")), top).select("sku")
    series = (dws.join(best, "sku", "left_semi")
              .where(F.col("region").isNotNull())
              .groupBy("region", "sku", "date")
              .agg(F.sum("quantity").cast("long").alias("y"),
                   money_sum("revenue").alias("revenue")))
    n = F.count(F.lit(1)).over(Window.partitionBy("region", "sku"))
    return series.withColumn("_n", n).where(F.col("_n") > min_rows).drop("_n")


def one_us_region(sales: DataFrame) -> DataFrame:
    """Sales with region 'USA' counted as 'US', so that both form one series."""
    return sales.withColumn("region", F.when(F.col("region") == "USA", "US").otherwise(F.col("region")))


def holiday_days(holidays: DataFrame) -> dict[str, np.ndarray]:
    """Day numbers of the public holidays by region; the calendar is small and fixed."""
    days = holidays.select("region", F.unix_date("ds").alias("day")).distinct().toPandas()
    return {region: part["day"].to_numpy() for region, part in days.groupby("region")}


def fit_series(day: np.ndarray, y: np.ndarray, at: np.ndarray, holidays: np.ndarray = (),
               additive: bool = False, weekly: bool = True) -> dict[str, np.ndarray]:
    """Fit a series (day numbers and values) and evaluate it on the days ``at``.

    Returns trend, weekly, yearly, forecast and rms, the root mean square
    error over the series' own days.  With ``additive`` effects are units to
    add instead of shares of the trend.
    """
    mean, spread = y.mean(), day - day.mean()
    slope = spread @ (y - mean) / (spread @ spread) if spread.any() else 0.0

    def groups(days):
        return ((days + 3) % 7 if weekly else None, days.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12,
                np.isin(days, holidays).astype(int))

    def line(days):
        return np.maximum(mean + slope * (days - day.mean()), 0)

    def effect(of_series, of_days, size):
        sold, expected = (np.bincount(of_series, v, size) for v in (y, line(day)))
        if additive:
            return ((sold - expected) / (np.bincount(of_series, minlength=size) + PRIOR_DAYS))[of_days]
        base = expected + PRIOR_DAYS * mean
        return np.divide(sold + PRIOR_DAYS * mean, base, out=np.ones(size), where=base != 0)[of_days] - 1

    def evaluate(days):
        parts = [np.zeros(len(days)) if own is None else effect(own, new, size)
                 for own, new, size in zip(groups(day), groups(days), (7, 12, 2), strict=True)]
        parts[2] = parts[2] * np.isin(days, holidays)  # only on holidays
        total, trend = sum(parts), line(days)
        return trend, parts, np.maximum(trend + total if additive else trend * (1 + total), 0)

    trend, (by_weekday, by_month, _), forecast = evaluate(at)
    return {"trend": trend, "weekly": by_weekday, "yearly": by_month, "forecast": forecast,
            "rms": np.sqrt(np.mean((y - evaluate(day)[2]) ** 2))}


def _days(dates: pd.Series) -> np.ndarray:
    return pd.to_datetime(dates).to_numpy().astype("datetime64[D]").astype(np.int64)


def _measured(prefix: str, name: str, fit: dict, z: float) -> dict:
    return {name: fit["forecast"], f"{prefix}_upper": fit["forecast"] + z * fit["rms"],
            f"{prefix}_lower": fit["forecast"] - z * fit["rms"],
            **{f"{prefix}_{part}": fit[part] for part in PARTS[2:]}}


def forecast_quantity_revenue(series: DataFrame, holidays: DataFrame, as_of: dt.date = AS_OF,
                              cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Quantity and revenue per (sku, region, day): all days of the series and ``horizon_days`` from ``as_of`` on.

    Upper and lower are the forecast plus and minus an 80 % normal interval of
    the fit's error; weekly and yearly are shares of the trend.
    """
    calendar, z = holiday_days(holidays), cfg.interval_z
    ahead = (as_of - dt.date(1970, 1, 1)).days + np.arange(cfg.horizon_days)
    measures = {"quantity": ("q", "y"), "revenue": ("r", "revenue")}

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sku, region = key
        rows = rows.sort_values("date")
        day = _days(rows["date"])
        at = np.union1d(day, ahead)
        out = {"sku": sku, "region": region, "ds": at.astype("datetime64[D]").astype("datetime64[s]")}
        for name, (prefix, column) in measures.items():
            values = rows[column].fillna(0).to_numpy(float)
            out |= _measured(prefix, name, fit_series(day, values, at, calendar.get(region, ())), z)
        return pd.DataFrame(out)

    columns = [c for name, (prefix, _) in measures.items() for c in (name, *(f"{prefix}_{p}" for p in PARTS))]
    fitted = series.groupBy("sku", "region").applyInPandas(
        fit, "sku string, region string, ds date, " + ", ".join(f"{c} double" for c in columns))
    return fitted.select("sku", "region", warehouse_of("region", "replace").alias("warehouse_code"), "ds", *columns)


def backtest(series: DataFrame, holidays: DataFrame, cut: dt.date, min_rows: int = 100) -> DataFrame:
    """Error of the quantity forecast on each series' days from ``cut`` on, fitted on the days before.

    naive_abs_error is that of the average of the fitted days on the same
    weekday.  Series with at most ``min_rows`` fitted days or none held out
    are left out.
    """
    calendar, first = holiday_days(holidays), (cut - dt.date(1970, 1, 1)).days

    def test(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sku, region = key
        rows = rows.sort_values("date")
        day, y = _days(rows["date"]), rows["y"].to_numpy(float)
        known = day < first
        if known.sum() <= min_rows or known.all():
            return pd.DataFrame()
        forecast = fit_series(day[known], y[known], day[~known], calendar.get(region, ()))["forecast"]
        sold, count = (np.bincount((day[known] + 3) % 7, v, 7) for v in (y[known], None))
        same_weekday = np.where(count > 0, sold / np.maximum(count, 1), y[known].mean())[(day[~known] + 3) % 7]
        return pd.DataFrame([(sku, region, known.sum(), (~known).sum(), int(y[~known].sum()), forecast.sum(),
                              np.abs(forecast - y[~known]).sum(), np.abs(same_weekday - y[~known]).sum())])

    return series.groupBy("sku", "region").applyInPandas(
        test, "sku string, region string, fitted_days long, heldout_days long, quantity long, forecast double, "
              "abs_error double, naive_abs_error double")


def add_holidays(fc: DataFrame, holidays: DataFrame) -> DataFrame:
    """Left join the holiday calendar on (day, region); the calendar is small and fixed."""
    h = holidays.select("ds", "region", "holiday")
    return fc.join(F.broadcast(h), ["ds", "region"], "left")


def holiday_enriched_days(daily: DataFrame, holidays: DataFrame,
                          start: dt.date = dt.date(2024, 7, 1), days: int = 180) -> DataFrame:
    """Every (sku, region) with sales times ``days`` future days, with holiday names."""
    last = start + dt.timedelta(days=days - 1)
    keys = daily.where(F.col("region").isNotNull()).select("sku", "region").distinct()
    grid = keys.select("sku", "region",
                       F.explode(F.sequence(F.lit(start), F.lit(last))).alias("ds"))
    return add_holidays(grid, holidays).select("sku", "region", "ds", "holiday")


def weekly_forecast_rollup(qr: DataFrame) -> DataFrame:
    """Weekly sums of forecast quantity, revenue and their bounds per sku and region."""
    return (qr.groupBy("sku", "region", "warehouse_code", db_week("ds").alias("ds"))
            .agg(*[F.sum(c).alias(c) for c in
                   ("quantity", "q_upper", "q_lower", "revenue", "r_upper", "r_lower")]))


def forecast_window(qr: DataFrame, hierarchy: DataFrame, as_of: dt.date = AS_OF, back: int = 6,
                    ahead: int = 5, measure: str = "quantity", frequency: str = "M",
                    facets: dict[str, str] | None = None) -> DataFrame:
    """Forecast and its parts from ``back`` months before to ``ahead`` after ``as_of``.

    Summed per day, week or month ('D', 'W', 'M') over the planner's choice of
    facets (see ``with_facets``).  Bounds are floored at 0;
    weekly and yearly are units, the seasonal shares times the trend.
    """
    p = "q" if measure == "quantity" else "r"
    rows = qr.where((F.col("ds") >= F.add_months(F.lit(as_of), -back))
                    & (F.col("ds") <= F.add_months(F.lit(as_of), ahead)))
    rows = with_facets(rows, hierarchy, facets)
    return (rows.groupBy(PERIOD_END[frequency]("ds").alias("date"))
            .agg(F.sum(measure).alias("yhat"),
                 F.greatest(F.sum(f"{p}_lower"), F.lit(0.0)).alias("yhat_lower"),
                 F.greatest(F.sum(f"{p}_upper"), F.lit(0.0)).alias("yhat_upper"),
                 F.sum(f"{p}_trend").alias("trend"),
                 *[F.sum(F.col(f"{p}_{part}") * F.col(f"{p}_trend")).alias(part) for part in ("weekly", "yearly")]))


def single_series_forecast(daily: DataFrame, sku: str, frequency: str = "W",
                           additive: bool = True, periods: int = 26, z: float = 1.2816) -> DataFrame:
    """Forecast one sku's quantity per day, week or month, ``periods`` ahead of its last sale.

    Periods without sales count as zero; only daily series have a weekday effect.
    """
    end = PERIOD_END[frequency]
    sold = (daily.where(F.col("sku") == sku).groupBy("sku", end("date").alias("date"))
            .agg(F.sum("quantity").cast("long").alias("y")))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rule = {"D": "D", "W": "W-MON", "M": "ME"}[frequency]
        y = rows.set_index(pd.to_datetime(rows["date"]))["y"].astype(float).sort_index().asfreq(rule, fill_value=0)
        at = y.index.union(pd.date_range(y.index[-1], periods=periods + 1, freq=rule))
        found = fit_series(_days(y.index), y.to_numpy(), _days(at), additive=additive, weekly=frequency == "D")
        return pd.DataFrame({"sku": sku, "ds": at, **_measured("yhat", "yhat", found, z)})

    return sold.groupBy("sku").applyInPandas(
        fit, "sku string, ds date, yhat double, " + ", ".join(f"yhat_{p} double" for p in PARTS)).select(
        "sku", "ds", F.col("yhat_trend").alias("trend"), "yhat", "yhat_lower", "yhat_upper",
        F.col("yhat_weekly").alias("weekly"), F.col("yhat_yearly").alias("yearly"))


def demand_trend(qr: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Is demand rising or falling: slope of the forecast trend from ``as_of`` on, units per day.

    Each region's slope is taken on its own and a warehouse adds up those of its regions.
    """
    slope = F.regr_slope("q_trend", F.unix_date("ds").cast("double"))
    per_region = (qr.where(F.col("ds") >= F.lit(as_of)).groupBy("sku", "region", "warehouse_code")
                  .agg(F.coalesce(slope, F.lit(0.0)).alias("slope"), F.min("ds").alias("first_day"), F.max("ds").alias("last_day")))
    return (per_region.groupBy("sku", "warehouse_code")
            .agg(F.sum("slope").alias("trend_slope"), F.min("first_day").alias("first_day"),
                 F.max("last_day").alias("last_day"))
            .withColumn("direction", F.when(F.col("trend_slope") > 0, F.lit("rising"))
                        .when(F.col("trend_slope") < 0, F.lit("falling"))
                        .otherwise(F.lit("flat"))))


def sales_and_forecast(daily: DataFrame, qr: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly actuals to the last month that is over on ``as_of``, then monthly forecast, per (sku, warehouse).

    avg_price is net revenue per unit, forward- then backward-filled per key.
    """
    keys = ["sku", "warehouse_code"]
    last_full = F.lit(as_of.replace(day=1) - dt.timedelta(days=1))
    actual = (daily.withColumn("warehouse_code", warehouse_of("region", "replace"))
              .where(F.col("date") <= last_full)
              .groupBy(*keys, month_end("date").alias("date"))
              .agg(F.sum("quantity").cast("double").alias("quantity"),
                   F.sum("revenue").alias("_rev"),
                   F.sum(F.coalesce("promotional_rebates", F.lit(0.0))).alias("_reb"))
              .select(*keys, "date", "quantity",
                      F.try_divide(F.col("_rev") - F.col("_reb"), F.col("quantity")).alias("avg_price"),
                      F.lit("actual").alias("kind")))
    fc = (qr.where(F.col("ds") > last_full)
          .groupBy(*keys, month_end("ds").alias("date"))
          .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("_rev"))
          .select(*keys, "date", "quantity",
                  F.try_divide(F.col("_rev"), F.col("quantity")).alias("avg_price"),
                  F.lit("forecast").alias("kind")))
    both = actual.unionByName(fc)
    before = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*keys).orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    filled = F.coalesce(F.last("avg_price", ignorenulls=True).over(before),
                        F.first("avg_price", ignorenulls=True).over(after))
    return both.withColumn("avg_price", filled)
