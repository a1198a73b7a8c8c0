"""Bending trends, the choice among models and the bounds of sums, on made-up series."""

import datetime as dt

import numpy as np
import pytest

from stockpulse.operators import heldout
from stockpulse.operators.trend import BENDS, PENALTY, _terms, bending_trend_forecast, fit_bending_trend

DAYS = np.arange(19_000, 19_800)


def penalised_error(day, y, size, other):
    line, bends, effects = _terms(day, day.min(), day.max())
    z = (y - y.mean()) / y.std()
    g = line @ other[:2] + bends @ size + effects @ other[2:]
    return np.mean((z - g) ** 2) + PENALTY * (np.abs(size).sum() + (other[2:] ** 2).sum())


def test_the_fit_is_the_best_there_is():
    # The trend's slopes give its bends back; no small change of any number may lower the penalised error.
    rng = np.random.default_rng(3)
    for seed in range(3):
        day = np.sort(np.append(rng.choice(np.arange(19_001, 20_000), 148, replace=False), [19_000, 20_000]))
        y = np.maximum(0, rng.normal(5, 3, 150) + np.where(day > 19_300, (day - 19_300) / 20 * seed, 0))
        span = day.max() - day.min()
        grid = 19_000 + np.concatenate([[0], np.round(1000 * BENDS), [1000, 1100]]).astype(int)
        trend = (fit_bending_trend(day, y, grid)[1] - y.mean()) / y.std()
        slopes = np.diff(trend) / np.diff((grid - day.min()) / span)
        size = np.diff(slopes)[:len(BENDS)]
        line, bends, effects = _terms(day, day.min(), day.max())
        free, z = np.hstack([line, effects]), (y - y.mean()) / y.std()
        other = np.linalg.solve(free.T @ free / 150 + np.diag([0, 0] + [PENALTY] * 13), free.T @ (z - bends @ size) / 150)
        best = penalised_error(day, y, size, other)
        for i in range(len(BENDS)):
            for step in (1e-3, -1e-3, 0.1, -0.1):
                moved = size.copy()
                moved[i] += step
                assert penalised_error(day, y, moved, other) >= best - 1e-9


def test_a_known_turn_is_found_and_doubling_doubles():
    turn = 19_400
    y = 50 + 0.1 * (DAYS - 19_000) - 0.3 * np.maximum(0, DAYS - turn) + 3 * ((DAYS + 3) % 7 == 5)
    forecast, trend = fit_bending_trend(DAYS, y, DAYS)
    assert abs(int(DAYS[trend.argmax()]) - turn) <= 30
    assert np.abs(forecast - y).mean() < 2
    twice = fit_bending_trend(DAYS, 2 * y, DAYS)
    np.testing.assert_allclose(twice, (2 * forecast, 2 * trend), rtol=1e-6)
    assert (fit_bending_trend(DAYS, np.full(800, 4.0), DAYS[:2])[0] == 4).all()


@pytest.fixture(scope="module")
def series(spark):
    """Sales that turn, that follow the weekday alone, and that begin late."""
    start, rows = dt.date(2022, 7, 1), []
    for n in range(730):
        day = start + dt.timedelta(days=n)
        rows.append(("turning", "US", day, 100 + n if n < 400 else 900 - n))
        rows.append(("weekday", "DE", day, 40 if day.weekday() == 2 else 10))
        if n > 600:
            rows.append(("late", "US", day, 5))
    return spark.createDataFrame(rows, "sku string, region string, date date, y long")


@pytest.fixture(scope="module")
def holidays(spark):
    return spark.createDataFrame([(dt.date(2024, 12, 25), "US", "Feast")], "ds date, region string, holiday string")


def test_the_best_model_on_held_out_days_forecasts(spark, series, holidays):
    errors = heldout.model_errors(series, holidays, dt.date(2024, 1, 3)).persist()
    found = {(r.sku, r.model): r.abs_error for r in errors.collect()}
    assert len(found) == 6 and found["weekday", "weekday"] == 0
    assert found["turning", "changing"] < found["turning", "straight"]
    rows = heldout.best_model_forecast(series, holidays, errors).collect()
    assert len(rows) == 3 * 180 and min(r.ds for r in rows) == dt.date(2024, 7, 1)
    error, model = min((error, model) for (sku, model), error in found.items() if sku == "turning")
    assert {(r.sku, r.model, r.heldout_error) for r in rows} == {
        ("weekday", "weekday", 0.0), ("turning", model, error), ("late", "straight", None)}
    assert {r.quantity for r in rows if r.sku == "weekday"} == {10.0, 40.0}


def test_bounds_come_from_held_out_weeks(spark, series, holidays):
    forecast = bending_trend_forecast(series)
    hierarchy = spark.createDataFrame([("turning", "Tools"), ("weekday", "Home"), ("late", "Home")], "im_sku string, level_1 string")
    for n in range(2, 5):
        hierarchy = hierarchy.selectExpr("*", f"cast(null as string) as level_{n}")
    rows = heldout.forecast_intervals(series, forecast, hierarchy, holidays).collect()
    levels = {(r.warehouse_code, r.level_1) for r in rows}
    assert levels == {(None, None), ("US", None), ("DE", None), ("US", "Tools"), ("US", "Home"), ("DE", "Home")}
    assert len(rows) == 25 * len(levels) and max(r.ds for r in rows) == dt.date(2024, 12, 16)
    for r in rows:
        if (r.warehouse_code, r.level_1) == ("US", "Home"):
            assert r.q_lower is None  # too few days before the held-out weeks
        else:
            assert 0 <= r.q_lower <= r.q_upper
    total = {r.ds: r.quantity for r in rows if r.warehouse_code is None}
    parts = [sum(r.quantity for r in rows if r.ds == ds and r.warehouse_code and not r.level_1) for ds in total]
    np.testing.assert_allclose(parts, list(total.values()))
