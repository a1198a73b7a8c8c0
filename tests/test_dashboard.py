import datetime as dt

import pytest

from stockpulse.operators import dashboard as D
from stockpulse.operators import features as FT
from stockpulse.plans import dashboard as dash
from stockpulse.plans import sales as sp
from stockpulse.plans import stock as st
from tests.oracle import duckdb_frame, same_rows

CASES = [
    ("growth_movers", dash.growth_movers, dash.GROWTH_MOVERS_SQL),
    ("regional_trend", dash.regional_trend, dash.REGIONAL_TREND_SQL),
    ("category_trend", dash.category_trend, dash.CATEGORY_TREND_SQL),
    ("hierarchy_treemap", dash.hierarchy_treemap, dash.HIERARCHY_TREEMAP_SQL),
    ("top_earner_series", dash.top_earner_series, dash.TOP_EARNER_SERIES_SQL),
    ("facet_options", dash.facet_options, dash.FACET_OPTIONS_SQL),
    ("resample_sales", dash.resample_sales, dash.RESAMPLE_SALES_SQL),
    ("price_volume_timeline", dash.price_volume_timeline, dash.PRICE_VOLUME_TIMELINE_SQL),
    ("calendar_features", dash.calendar_features, dash.CALENDAR_FEATURES_SQL),
    ("holiday_distance", dash.holiday_distance, dash.HOLIDAY_DISTANCE_SQL),
    ("lag_features", dash.lag_features, dash.LAG_FEATURES_SQL),
    ("weather_sales", dash.weather_sales, dash.WEATHER_SALES_SQL),
    ("rebate_share", dash.rebate_share, dash.REBATE_SHARE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_dashboard_query_matches_sql(spark, sf001, name, query, sql):
    same_rows(query(spark, sf001), duckdb_frame(sf001, sql))


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_dashboard_query_on_odd_rows(spark, odd, name, query, sql):
    same_rows(query(spark, odd), duckdb_frame(odd, sql))


def test_treemap_nodes_sum_to_parents(spark, sf001):
    t = dash.hierarchy_treemap(spark, sf001).toPandas()
    total = t[t.node_level == 0].revenue.iloc[0]
    assert abs(t[t.node_level == 1].revenue.sum() - total) < 1e-6 * abs(total)
    assert t[t.node_level == 4].quantity.sum() == t[t.node_level == 0].quantity.iloc[0]


@pytest.mark.parametrize("query", [dash.regional_trend, dash.price_volume_timeline, st.stock_diagnostics,
                                   st.price_sensing_input, sp.weekly_sales])
def test_windows_reach_the_scan(spark, sf001, query):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "order_lines" in line]
    assert scans and all("GreaterThanOrEqual(clean_datetime," in line for line in scans)


DAILY = "date date, sku string, region string, channel string, quantity long, revenue double, price double, promotional_rebates double"


def sales_of(spark, rows):
    return spark.createDataFrame([(dt.date.fromisoformat(day), sku, region, "Shop", n, 2.0 * n, 2.0, None)
                                  for day, sku, region, n in rows], DAILY)


def test_series_and_lags_by_day_week_and_month(spark):
    daily = sales_of(spark, [("2024-01-30", "a", "UK", 1), ("2024-01-31", "a", "US", 2), ("2024-02-02", "a", "UK", 4),
                             ("2024-04-01", "a", "UK", 8), ("2024-03-31", "b", "UK", 16)])
    series = {f: [(str(r.date)[5:], r.quantity) for r in D.resample_dense(daily, "a", f).orderBy("date").collect()] for f in "DWM"}
    assert series["M"] == [("01-31", 3), ("02-29", 4), ("03-31", 0), ("04-30", 8)]
    assert series["W"][0] == ("02-05", 7) and series["W"][-1] == ("04-01", 8) and len(series["W"]) == 9
    assert series["D"][:4] == [("01-30", 1), ("01-31", 2), ("02-01", 0), ("02-02", 4)] and len(series["D"]) == 63
    months = FT.lag_features(daily, 2, "M").where("sku = 'a'").orderBy("date").collect()
    assert [tuple(r[2:]) for r in months] == [(3, 0, 0), (4, 3, 0), (0, 4, 3), (8, 0, 4)]
    days = FT.lag_features(daily, 1, "D")
    assert days.columns[-1] == "quantity_prev_1_D" and days.count() == 2 * 63


def test_trends_under_a_choice_of_facets(spark):
    daily = sales_of(spark, [("2024-06-01", "a", "UK", 1), ("2024-06-01", "a", "USA", 2), ("2024-06-01", "b", "UK", 4),
                             ("2024-06-20", "b", "UK", 8)])
    hierarchy = spark.createDataFrame(
        [("a", "Shop", "UK", "Kitchen", "Pans"), ("a", "Shop", "UK", "Garden", None), ("a", "Shop", "USA", "Garden", None),
         ("b", "Shop", "UK", "Kitchen", "Pots")], "im_sku string, channel string, region string, level_1 string, level_2 string")
    quantity = lambda df, name: {r[name]: r.quantity for r in df.collect()}
    trend = lambda **facets: quantity(D.regional_trend(daily, None, hierarchy, facets), "region")
    assert trend() == {"UK": 5, "USA": 2} == trend(region="", level_1=None)
    assert trend(level_1="Garden") == {"UK": 1, "USA": 2}
    assert trend(level_1="Kitchen", warehouse_code="UK", level_2="Pots") == {"UK": 4}
    assert quantity(D.category_trend(daily, hierarchy, None, {"level_1": "Kitchen"}), "level_1") == {"Kitchen": 5}
    assert quantity(D.category_trend(daily, hierarchy, None, {"region": "USA"}), "level_1") == {"Garden": 2}
    nodes = D.hierarchy_treemap(daily, hierarchy, None, {"level_2": "Pans"}).where("node_level = 4").collect()
    assert [(r.sku, r.level_1, r.quantity) for r in nodes] == [("a", "Kitchen", 1)]
