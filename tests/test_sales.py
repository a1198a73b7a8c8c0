import pytest

from stockpulse.plans import sales
from tests.oracle import duckdb_frame, same_rows

CASES = [
    ("daily_sales", sales.daily_sales, sales.DAILY_SALES_SQL),
    ("weekly_sales", sales.weekly_sales, sales.WEEKLY_SALES_SQL),
    ("monthly_sales", sales.monthly_sales, sales.MONTHLY_SALES_SQL),
    ("hierarchy_sales", sales.hierarchy_sales, sales.HIERARCHY_SALES_SQL),
    ("sales_slice", sales.sales_slice, sales.SALES_SLICE_SQL),
    ("sku_totals", sales.sku_totals, sales.SKU_TOTALS_SQL),
    ("monthly_sales_by_warehouse", sales.monthly_sales_by_warehouse,
     sales.MONTHLY_SALES_BY_WAREHOUSE_SQL),
    ("top_skus_by_revenue", sales.top_skus_by_revenue, sales.TOP_SKUS_BY_REVENUE_SQL),
    ("sku_revenue_rank_3m", sales.sku_revenue_rank_3m, sales.SKU_REVENUE_RANK_3M_SQL),
    ("top_selling_products", sales.top_selling_products, sales.TOP_SELLING_PRODUCTS_SQL),
    ("order_line_rejects", sales.order_line_rejects, sales.ORDER_LINE_REJECTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_sales_query_matches_sql(spark, sf001, name, query, sql):
    same_rows(query(spark, sf001), duckdb_frame(sf001, sql))


@pytest.mark.parametrize("name,query,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_sales_query_on_odd_rows(spark, odd, name, query, sql):
    same_rows(query(spark, odd), duckdb_frame(odd, sql))


def test_approx_distinct_within_five_percent(spark, sf001):
    got = sales.approx_distinct_skus(spark, sf001).toPandas()
    exact = duckdb_frame(sf001, "WITH " + sales.DAILY_SALES_CTE + """
        SELECT region, CAST(date_trunc('month', date) AS DATE) AS date,
               COUNT(DISTINCT sku) AS n FROM daily GROUP BY 1, 2""")
    assert len(got) == len(exact)
    m = got.merge(exact.assign(date=exact["date"].dt.date), on=["region", "date"], how="outer")
    assert m["n"].notna().all() and m["skus"].notna().all()
    assert ((m["skus"] - m["n"]).abs() <= 0.05 * m["n"]).all()


def test_quantity_law(spark, sf001):
    daily = sales.daily_sales(spark, sf001)
    lines = sales.normalised_sales_lines(spark, sf001).where("date is not null")
    assert daily.agg({"quantity": "sum"}).first()[0] == lines.agg({"quantity": "sum"}).first()[0]
