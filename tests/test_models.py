"""Rate model, forecasts and the SQL-stated rate-frame queries."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockpulse.operators import ratemodel
from stockpulse.operators.ratemodel import network_output, squared_error_slopes
from stockpulse.plans import forecasting as pf
from stockpulse.plans import jobs, planning
from stockpulse.plans import ratemodel as rm
from stockpulse.plans import stock as st
from stockpulse.sources import Tables
from tests.oracle import duckdb_frame, same_rows

CASES = [
    ("training_window", rm.training_window, rm.TRAINING_WINDOW_SQL),
    ("train_test_split", rm.train_test_split, rm.TRAIN_TEST_SPLIT_SQL),
    ("one_hot_registry", rm.one_hot_registry, rm.ONE_HOT_REGISTRY_SQL),
    ("naive_baseline_mse", rm.naive_baseline_mse, rm.NAIVE_BASELINE_MSE_SQL),
    ("holiday_enriched_forecast", pf.holiday_enriched_forecast, pf.HOLIDAY_ENRICHED_FORECAST_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_model_query_matches_sql(spark, sf001, name, query, sql):
    same_rows(query(spark, sf001), duckdb_frame(sf001, sql))


@pytest.mark.parametrize("name,query,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_model_query_on_odd_rows(spark, odd, name, query, sql):
    same_rows(query(spark, odd), duckdb_frame(odd, sql))


def test_baseline_regression_is_exact_least_squares(spark, sf001):
    out = rm.baseline_regression_mse(spark, sf001).first()
    split = rm.train_test_split(spark, sf001).toPandas()
    assert out.rows_train == (split.split == "train").sum()
    assert out.rows_test == (split.split == "test").sum()
    d = rm.training_window(spark, sf001).toPandas().merge(split, on=["date", "content_unit"])
    t = d[d.split == "test"]
    naive = ((t.previous_week_rate - t.click_rate) ** 2).mean()
    assert math.isclose(out.mse_naive_test, naive, rel_tol=1e-9)
    cols = ["campaign", "content_unit", "external_lt_1", "external_lt_2", "internal_lt_1",
            "internal_lt_2"]
    x = pd.get_dummies(d[cols].fillna("nan"), columns=cols).astype(float)
    x.insert(0, "prev", d.previous_week_rate)
    x.insert(0, "one", 1.0)
    train = (d.split == "train").to_numpy()
    beta = np.linalg.lstsq(x[train].to_numpy(), d.click_rate[train].to_numpy(), rcond=None)[0]
    pred = np.clip(x.to_numpy() @ beta, 0, 1)
    err = (pred - d.click_rate.to_numpy()) ** 2
    # Fitted values on the train rows are unique; test rows whose category was
    # never seen in training depend on which least-squares solution is taken.
    assert math.isclose(out.mse_train, err[train].mean(), rel_tol=1e-3)
    seen = np.ones(len(d), dtype=bool)
    for c in cols:
        known = set(d.loc[train, c].fillna("nan"))
        seen &= d[c].fillna("nan").isin(known).to_numpy()
    assert seen[~train].mean() > 0.5
    assert math.isclose(out.mse_test, err[~train].mean(), rel_tol=0.05)


def test_training_job_reports_test_error(spark, sf001):
    out = jobs.run_rate_model_training(spark, sf001).first()
    n = rm.training_window(spark, sf001).count()
    assert out.rows_window == n
    assert abs(out.rows_test - 0.15 * n) <= 0.02 * 0.15 * n
    assert out.mse_test <= 1.05 * out.mse_naive


def test_exact_random_split_sizes(spark, sf001):
    from stockpulse.operators.ratemodel import random_split_exact

    rows = rm.training_window(spark, sf001)
    n = rows.count()
    parts = random_split_exact(rows).groupBy("split").count().toPandas().set_index("split")
    assert parts.loc["train", "count"] == int(0.70 * n)
    assert parts.loc["validation", "count"] == int(0.85 * n) - int(0.70 * n)
    assert parts["count"].sum() == n


def test_scoring_beats_last_weeks_rate(spark, sf001):
    scored = rm.rate_model_scoring(spark, sf001)
    stats = scored.agg(F.min("prediction"), F.max("prediction"), F.count("*")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[2] > 0
    window = rm.training_window(spark, sf001).select("date", "content_unit", "previous_week_rate").distinct()
    error = lambda rate: F.avg(F.pow(F.col(rate) - F.col("click_rate"), 2))
    network, naive = scored.join(window, ["date", "content_unit"]).agg(error("prediction"), error("previous_week_rate")).first()
    assert network < naive


def test_slopes_equal_small_changes():
    rng = np.random.default_rng(1)
    weights, at = rng.normal(size=(9, 3)), rng.integers(0, 5, (7, 2))
    rate, label = rng.random(7), rng.random(7)
    error = lambda w: ((network_output(w, at, rate) - label) ** 2).sum()
    slopes = squared_error_slopes(weights, at, rate, label)
    assert slopes[-1, 1] == pytest.approx(error(weights)) and slopes[-1, 2] == 7
    for place in np.ndindex(9, 3):
        if place not in ((8, 1), (8, 2)):
            step = np.zeros_like(weights)
            step[place] = 1e-6
            assert slopes[place] == pytest.approx((error(weights + step) - error(weights - step)) / 2e-6, abs=1e-5)


def test_forecastable_series_matches_pandas(spark, sf001):
    dws = st.daily_sales_without_stockouts(spark, sf001).toPandas()
    got = pf.forecastable_series(spark, sf001).toPandas()
    rev = dws.groupby("sku")["revenue"].sum().reset_index()
    rev = rev.sort_values(["revenue", "sku"], ascending=[False, True]).head(1000)
    rows = dws[dws.sku.isin(rev.sku) & dws.region.notna()]
    y = rows.groupby(["region", "sku", "date"])["quantity"].sum().reset_index()
    n = y.groupby(["region", "sku"])["date"].transform("size")
    want = y[n > 100]
    assert len(got) == len(want)
    assert got["y"].sum() == want["quantity"].sum()


def test_regressors_are_ranked_by_test_error(spark, sf001):
    rows = jobs.run_rate_model_comparison(spark, sf001).orderBy("rank").collect()
    assert {r.model for r in rows} == {"linear", "ridge", "boosted_trees"} and [r["rank"] for r in rows] == [1, 2, 3]
    assert all(r.mse_test < r.mse_mean_test for r in rows)
    assert [r.mse_test for r in rows] == sorted(r.mse_test for r in rows)
    split = rm.train_test_split(spark, sf001).groupBy("split").count().collect()
    assert {(r.rows_train, r.rows_test) for r in rows} == {tuple(dict(split)[k] for k in ("train", "test"))}


def test_penalties_share_one_set_of_features(spark, sf0001, monkeypatch):
    rows, made, make = rm.training_window(spark, sf0001), [], ratemodel.feature_pipeline
    monkeypatch.setattr(ratemodel, "feature_pipeline", lambda columns: made.append(columns) or make(columns))
    model = ratemodel.fit_rate_change(rows, rows, ["campaign"])
    assert made == [["campaign"]]
    assert ratemodel.predicted_rates(model, rows, ["campaign"]).where("predicted between 0 and 1").count() == rows.count()


@pytest.mark.parametrize("query", [pf.forecast_quantity_revenue, pf.sales_and_forecast], ids=["forecast", "with sales"])
def test_forecasts_read_order_lines_once(spark, sf0001, query):
    # They are read to store the daily sales; what follows reads only those.
    assert not [x for x in query(spark, sf0001).inputFiles() if "order_lines" in x]


def test_demand_plan_reads_order_lines_once(spark, sf0001, monkeypatch):
    monkeypatch.setattr(planning, "replace_table", lambda plan, *_: plan)
    assert not [x for x in planning.run_category_demand_plan(spark, sf0001).inputFiles() if "order_lines" in x]
