"""Forecasts: the model by value, on made-up series and on the stored sales."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from stockpulse.operators import forecast as FC
from stockpulse.plans import forecasting as pf
from stockpulse.plans import jobs
from stockpulse.plans import sales as sp
from stockpulse.sources import Tables

DAY0 = dt.date(2023, 1, 2)


def model(series, ds, holidays):
    """The stated formula, day by day: line times (1 + weekday + month + holiday), each effect shrunk by 30 days."""
    days = sorted(series)
    x, y = np.array([d.toordinal() for d in days], float), np.array([series[d] for d in days], float)
    slope, level = np.polyfit(x - x.mean(), y, 1)
    line = lambda d: max(0.0, level + slope * (d.toordinal() - x.mean()))
    m = y.mean()

    def effect(chosen):
        below = sum(line(d) for d in chosen) + 30 * m
        return (sum(series[d] for d in chosen) + 30 * m) / below - 1 if below else 0.0

    total = 1 + effect([d for d in days if d.weekday() == ds.weekday()]) + effect([d for d in days if d.month == ds.month])
    if ds in holidays:
        total += effect([d for d in days if d in holidays])
    return max(0.0, line(ds) * total)


def frame(spark, series):
    rows = [(r, s, d, int(y), float(2 * y)) for (r, s), days in series.items() for d, y in days.items()]
    return spark.createDataFrame(rows, "region string, sku string, date date, y long, revenue double")


@pytest.fixture(scope="module")
def stored(spark):
    """Made-up series: one late and fast-growing, one falling to nothing, one steady, with two holidays."""
    span = [DAY0 + dt.timedelta(days=k) for k in range(500)]
    series = {("FR", "late"): {d: 0 if k < 450 else (k - 449) ** 2 for k, d in enumerate(span)},
              ("FR", "fall"): {d: max(0, 40 - k // 5) for k, d in enumerate(span) if k % 3},
              ("US", "calm"): {d: 10 + 5 * (d.weekday() == 5) for d in span}}
    holidays = [(span[100], "FR", "a"), (span[100], "FR", "b"), (dt.date(2024, 7, 14), "FR", "c"), (span[3], "US", "d")]
    calendar = spark.createDataFrame(holidays, "ds date, region string, holiday string")
    found = FC.forecast_quantity_revenue(frame(spark, series), calendar).collect()
    return series, defaultdict(set, {"FR": {h[0] for h in holidays[:3]}, "US": {span[3]}}), found


def test_forecast_is_the_stated_model(stored):
    series, holidays, found = stored
    rows = {(r.region, r.sku, r.ds): r for r in found}
    ahead = {dt.date(2024, 7, 1) + dt.timedelta(days=k) for k in range(180)}
    assert set(rows) == {(*key, d) for key, days in series.items() for d in days.keys() | ahead} and len(rows) == len(found)
    for (region, sku), days in series.items():
        errors = [y - model(days, d, holidays[region]) for d, y in days.items()]
        rms = np.sqrt(np.mean(np.square(errors)))
        for d in [*sorted(days)[::37], min(days), dt.date(2024, 7, 14), max(ahead)]:
            row, want = rows[region, sku, d], model(days, d, holidays[region])
            assert row.quantity == pytest.approx(want, abs=1e-6) and row.revenue == pytest.approx(2 * want, abs=1e-6)
            assert row.q_upper - row.quantity == pytest.approx(1.2816 * rms) == row.quantity - row.q_lower


def test_forecasts_stay_near_what_was_sold(spark, sf001):
    sold = pf.series_of(Tables(spark, sf001)).groupBy("sku", "region").max("y").withColumnRenamed("max(y)", "most")
    found = pf.forecast_quantity_revenue(spark, sf001)
    assert found.groupBy("sku", "region", "ds").count().where("count > 1").count() == 0
    assert found.where("region = 'USA' or quantity < 0 or quantity is null").count() == 0
    assert found.join(sold, ["sku", "region"]).where("quantity > 3 * most + 10").count() == 0


def test_backtest_beats_the_weekday_average(spark, sf001):
    rows = jobs.run_forecast_backtest(spark, sf001).toPandas()
    assert len(rows) and (rows.fitted_days > 100).all() and (rows.heldout_days > 0).all()
    assert rows.abs_error.sum() < 1.3 * rows.naive_abs_error.sum()


def test_demand_trend_adds_the_slopes_of_regions_with_different_days(spark):
    span = [DAY0 + dt.timedelta(days=k) for k in range(400)]
    series = {("FR", "s"): {d: 100 + k for k, d in enumerate(span) if k % 2},
              ("DE", "s"): {d: 900 - 2 * k for k, d in enumerate(span) if k % 7 == 0}}
    calendar = spark.createDataFrame([], "ds date, region string, holiday string")
    trend = FC.demand_trend(FC.forecast_quantity_revenue(frame(spark, series), calendar)).collect()
    assert [(r.sku, r.warehouse_code, r.direction) for r in trend] == [("s", "DE", "rising" if trend[0].trend_slope > 0 else "falling")]
    late = dt.date(2024, 7, 1).toordinal() - DAY0.toordinal()
    # The falling line reaches zero during the forecast, the rising one goes on.
    assert 900 - 2 * late < 0 and trend[0].trend_slope == pytest.approx(1.0, abs=1e-6)


def test_june_is_an_actual_month(spark, sf001):
    found = pf.sales_and_forecast(spark, sf001).where("date <= '2024-06-30'").groupBy("date", "kind").sum("quantity").collect()
    sold = defaultdict(int)
    for r in sp.daily_sales(spark, sf001).groupBy("date").sum("quantity").collect():
        sold[r.date.year, r.date.month] += r["sum(quantity)"]
    assert {r.kind for r in found} == {"actual"}
    assert {(r.date.year, r.date.month): r["sum(quantity)"] for r in found} == dict(sold)
    assert (2024, 6) in sold


@pytest.mark.parametrize(("frequency", "rows"), [("D", 184 + 151), ("W", 49), ("M", 12)])
def test_window_takes_facets_and_frequency(spark, stored, frequency, rows):
    series, _, found = stored
    qr = spark.createDataFrame(found)
    hierarchy = spark.createDataFrame([("late", "A"), ("fall", "B"), ("fall", "B"), ("calm", "A")], "im_sku string, level_1 string")
    chosen = FC.forecast_window(qr, hierarchy, frequency=frequency, facets={"level_1": "A", "region": "US", "channel": None}).collect()
    want = sum(r.quantity for r in found if r.sku == "calm" and dt.date(2024, 1, 1) <= r.ds <= dt.date(2024, 12, 1))
    assert sum(r.yhat for r in chosen) == pytest.approx(want)
    assert len(chosen) <= rows and min(r.yhat_lower for r in chosen) >= 0


@pytest.mark.parametrize(("frequency", "periods"), [("D", 400), ("W", 59), ("M", 14)])
def test_single_series_by_frequency(spark, frequency, periods):
    days = [(DAY0 + dt.timedelta(days=k), "s", 5) for k in range(400) if k != 50]
    daily = spark.createDataFrame(days, "date date, sku string, quantity long")
    rows = sorted(FC.single_series_forecast(daily, "s", frequency, periods=6).collect(), key=lambda r: r.ds)
    assert len(rows) in (periods + 6, periods + 5) and all(r.yhat >= 0 for r in rows)
    assert rows[-8].yhat == pytest.approx({"D": 5, "W": 35, "M": 150}[frequency], rel=0.2)
