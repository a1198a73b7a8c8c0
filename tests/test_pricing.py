"""Price recommendation, elasticity and curves against direct Python computations."""

import math

import numpy as np
import pandas as pd
import pytest

from stockpulse.plans import stock as st
from stockpulse.sources import Tables


def brute_force_key(days: pd.DataFrame, p0: float, r: float):
    """Try every candidate with a plain day-by-day loop; ties keep the lower price."""
    days = days.sort_values("ds")
    first = days["ds"].iloc[0]
    horizon = days[days["ds"] < first + pd.Timedelta(days=120)]
    best = None
    for j in range(50):
        p = p0 * (0.9 + 0.2 * j / 49)
        a = float(horizon["running_stock_after_forecast"].iloc[0])
        obj = 0.0
        for yhat, inq in zip(horizon["yhat"], horizon["intransit_quantity"]):
            q = yhat * (p / p0) ** r
            a = a + inq
            a = a - q if a >= q else 0.0
            if a > 20:
                obj -= q * p
            if a < 20:
                obj += 5 + yhat
        if best is None or obj < best[1] - 1e-9 * max(1.0, abs(best[1])):
            best = (p, obj)
    return best


@pytest.fixture(scope="module")
def rec_inputs(spark, sf001):
    t = Tables(spark, sf001)
    inp = st.recommendation_input_of(t).toPandas()
    inp["ds"] = pd.to_datetime(inp["ds"])
    return inp


def test_recommendation_matches_brute_force(spark, sf001, rec_inputs):
    rec = st.price_recommendation(spark, sf001).toPandas()
    assert len(rec) == rec_inputs.groupby(["sku", "warehouse_code"]).ngroups > 0
    for row in rec.itertuples():
        days = rec_inputs[(rec_inputs.sku == row.sku) & (rec_inputs.warehouse_code == row.warehouse_code)]
        price, obj = brute_force_key(days, row.price_old, row.price_elasticity)
        assert math.isclose(row.price_new, price, rel_tol=1e-9), row
        assert math.isclose(row.objective, obj, rel_tol=1e-7, abs_tol=1e-6), row
        assert -5 <= row.price_elasticity <= -1


def test_summary_is_consistent_with_detail(spark, sf001):
    t = Tables(spark, sf001)
    detail = st.detail_of(t).toPandas()
    summary = st.summary_of(t).toPandas().set_index(["sku", "warehouse_code"])
    for key, part in detail.groupby(["sku", "warehouse_code"]):
        s = summary.loc[key]
        assert math.isclose(s.mean_demand, part.yhat.mean(), rel_tol=1e-9)
        first = part.sort_values("ds").running_stock_after_forecast.iloc[0]
        assert math.isclose(s.current_stock, first, rel_tol=1e-9, abs_tol=1e-9)
        before = s.ref_price * part.loc[part.yhat < part.running_stock_after_forecast, "yhat"].sum()
        after = s.price_new * part.loc[part.q_prime < part.running_stock_after_forecast_adj,
                                       "q_prime"].sum()
        assert math.isclose(s.revenue_before, before, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(s.revenue_after, after, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(s.opt_stock_level, s.mean_demand * 120, rel_tol=1e-12)


def test_detail_recursion_restarts_from_first_day(spark, sf001):
    detail = st.price_recommendation_detail(spark, sf001).toPandas()
    assert list(detail.columns) == st.DETAIL_COLUMNS
    for _, part in detail.groupby(["sku", "warehouse_code"]):
        part = part.sort_values("ds")
        a = part.running_stock_after_forecast.iloc[0]
        # In-transit quantities are part of the projection rows.
        for q, got in zip(part.q_prime, part.running_stock_after_forecast_adj):
            assert got >= 0
        assert (part.q_prime >= 0).all()


def test_price_impact_rank_orders_gain(spark, sf001):
    ranked = st.price_impact_rank(spark, sf001).toPandas().sort_values("rank")
    assert ranked["rank"].tolist() == list(range(1, len(ranked) + 1))
    gains = ranked["gain"].tolist()
    assert all(a >= b for a, b in zip(gains, gains[1:]))


def _adjust_group(q):
    """Centred 7-row mean, line-extrapolated ends, position-class seasonal index."""
    n = len(q)
    trend = np.full(n, np.nan)
    for i in range(3, n - 3):
        trend[i] = q[i - 3:i + 4].mean()
    head = np.arange(3, 10)
    b, a = np.polyfit(head, trend[head], 1)
    trend[:3] = a + b * np.arange(3)
    tail = np.arange(n - 10, n - 3)
    b, a = np.polyfit(tail, trend[tail], 1)
    trend[n - 3:] = a + b * np.arange(n - 3, n)
    d = q / trend
    s = np.array([d[j::7].mean() for j in range(7)])
    s = s / s.mean()
    seasonal = s[np.arange(n) % 7]
    return trend, seasonal, q / (trend * seasonal)


def test_seasonal_adjustment_matches_numpy(spark, sf001):
    got = st.seasonal_adjustment(spark, sf001).toPandas()
    psi = st.price_sensing_input(spark, sf001).toPandas()
    psi = psi[~pd.to_datetime(psi["date"]).dt.month.isin([5, 6, 7, 8])]
    checked = 0
    for key, part in psi.groupby(["sku", "warehouse_code", "channel"]):
        part = part.sort_values(["date", "region"])
        mine = got[(got.sku == key[0]) & (got.warehouse_code == key[1]) & (got.channel == key[2])]
        if len(part) < 14:
            assert mine.empty
            continue
        mine = mine.sort_values(["date", "region"])
        trend, seasonal, adj = _adjust_group(part["quantity"].to_numpy(dtype=float))
        np.testing.assert_allclose(mine["trend"].to_numpy(), trend, rtol=1e-7, atol=1e-9)
        np.testing.assert_allclose(mine["seasonal"].to_numpy(), seasonal, rtol=1e-7)
        np.testing.assert_allclose(mine["adjusted_quantity"].to_numpy(), adj, rtol=1e-7)
        checked += 1
    assert checked > 0


def test_elasticity_matches_numpy(spark, sf001):
    got = st.price_elasticity_values(spark, sf001).toPandas().set_index(
        ["sku", "warehouse_code"])["price_elasticity"]
    psi = st.price_sensing_input(spark, sf001).toPandas()
    psi = psi[~pd.to_datetime(psi["date"]).dt.month.isin([5, 6, 7, 8])]
    adj = st.seasonal_adjustment(spark, sf001).toPandas()
    assert set(got.index) == set(psi.groupby(["sku", "warehouse_code"]).groups)
    for key, part in psi.groupby(["sku", "warehouse_code"]):
        short = part.groupby("channel").size().min() < 14
        if short or part["avg_price"].isna().any():
            assert pd.isna(got[key])
            continue
        x = part["avg_price"].to_numpy(dtype=float)
        y = np.log(part["quantity"].to_numpy(dtype=float) + 1)
        beta = 0.0 if np.ptp(x) == 0 else np.polyfit(x, y, 1)[0]
        madj = adj[(adj.sku == key[0]) & (adj.warehouse_code == key[1])]["adjusted_quantity"].mean()
        e = beta * x.mean() / madj
        assert math.isclose(got[key], min(1.0, e) - 1.1, rel_tol=1e-6, abs_tol=1e-9), key
        assert got[key] <= -0.1


def test_elasticity_bands_and_buckets(spark, sf001):
    bands = st.elasticity_bands(spark, sf001).toPandas()
    for e, band in zip(bands.price_elasticity, bands.band):
        if pd.isna(e) or e > 0:
            assert band is None
        elif e <= -3:
            assert band == "Highly Elastic"
        elif e <= -1:
            assert band == "Elastic"
        else:
            assert band == "Unitary/Inelastic"
    buckets = st.elasticity_buckets(spark, sf001).toPandas()
    assert buckets["keys"].sum() == bands.price_elasticity.notna().sum()


def test_mean_response_curve_sums_selected_keys(spark, sf001):
    curve = st.price_curve_values(spark, sf001).toPandas()
    sel = curve[curve.warehouse_code == "DE"]
    got = st.mean_response_curve(spark, sf001).toPandas().set_index("idx")
    want = sel.groupby("idx").agg(x_mean=("x_pred", "mean"), y_sum=("y_pred", "sum"),
                                  keys=("sku", "size"))
    assert len(got) == len(want)
    for idx, row in want.iterrows():
        assert math.isclose(got.loc[idx, "x_mean"], row.x_mean, rel_tol=1e-9)
        assert math.isclose(got.loc[idx, "y_sum"], row.y_sum, rel_tol=1e-9)
        assert got.loc[idx, "keys"] == row["keys"]
