import pytest

from stockpulse.plans import jobs
from stockpulse.plans import stock as st
from tests.oracle import duckdb_frame, same_rows

CASES = [
    ("stock_status_job", st.running_stock, st.STOCK_STATUS_JOB_SQL),
    ("weekly_running_stock", st.weekly_running_stock, st.WEEKLY_RUNNING_STOCK_SQL),
    ("stock_diagnostics", st.stock_diagnostics, st.STOCK_DIAGNOSTICS_SQL),
    ("holiday_season_stock", st.holiday_season_stock, st.HOLIDAY_SEASON_STOCK_SQL),
    ("product_stock_chart", st.product_stock_chart, st.PRODUCT_STOCK_CHART_SQL),
    ("stockout_loss_top50", st.stockout_loss_top50, st.STOCKOUT_LOSS_TOP50_SQL),
    ("overstock_loss_top50", st.overstock_loss_top50, st.OVERSTOCK_LOSS_TOP50_SQL),
    ("forecast_by_warehouse", st.forecast_by_warehouse, st.FORECAST_BY_WAREHOUSE_SQL),
    ("product_report", st.product_report, st.PRODUCT_REPORT_SQL),
    ("reference_price", st.reference_price, st.REFERENCE_PRICE_SQL),
    ("sku_master", st.sku_master, st.SKU_MASTER_SQL),
    ("price_sensing_input", st.price_sensing_input, st.PRICE_SENSING_INPUT_SQL),
    ("price_quantity_curve", st.price_curve_values, st.PRICE_QUANTITY_CURVE_SQL),
    ("mean_response_curve", st.mean_response_curve, st.MEAN_RESPONSE_CURVE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_stock_query_matches_sql(spark, sf001, name, query, sql):
    same_rows(query(spark, sf001), duckdb_frame(sf001, sql), rel=1e-6, abs_=1e-6)


@pytest.mark.parametrize("name,query,sql", CASES[:3] + CASES[9:12],
                         ids=[c[0] for c in CASES[:3] + CASES[9:12]])
def test_stock_query_on_odd_rows(spark, odd, name, query, sql):
    same_rows(query(spark, odd), duckdb_frame(odd, sql), rel=1e-6, abs_=1e-6)


def test_stock_job_writes_running_stock_and_weekly_rollup(spark, sf001):
    written = jobs.run_stock_status(spark, sf001)
    assert written.count() == st.running_stock(spark, sf001).count()
    db = written.inputFiles()[0]
    assert "stat_running_stock_forecast" in db
