"""Reports and plans over sales, stock, forecast and master data, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import assortment as A
from stockpulse.operators import planning as PL
from stockpulse.operators import pricing as P
from stockpulse.operators import response as R
from stockpulse.operators.price_plan import daily_price_plan
from stockpulse.plans import stock as PS
from stockpulse.plans.forecasting import qr_of
from stockpulse.plans.sales import DAILY_SALES_CTE, daily_of, stored_daily_of
from stockpulse.sources import Tables, replace_table, run_database


def refund_report(spark: SparkSession, base: str) -> DataFrame:
    """Refunds against sales per internal sku, region and month."""
    t = Tables(spark, base)
    return PL.refund_report(t.order_lines, t.product_hierarchy)


def run_replenishment_plan(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Write when and how much to reorder per (sku, warehouse), with elasticity and recommended price."""
    t = Tables(spark, base)
    plan = PL.replenishment_plan(PS.stock_status_of(t), t.lead_times, P.reference_price(t.price_reference),
                                 PS.elasticity_of(t), P.recommend_price(PS.evaluated_of(t)))
    return replace_table(plan, "replenishment_plan", database or run_database(spark))


def run_category_demand_plan(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Write sales and forecast by day, week and month for every warehouse, region and category path."""
    t = Tables(spark, base)
    plan = PL.category_demand_plan(stored_daily_of(t), qr_of(t), t.product_hierarchy)
    return replace_table(plan, "category_demand_plan", database or run_database(spark))


def run_master_data_audit(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Write the master-data faults that drop, double or misplace products in the other jobs."""
    t = Tables(spark, base)
    findings = PL.master_data_audit(t.product_hierarchy, t.price_reference, t.lead_times, t.stock_levels, t.arrivals)
    return replace_table(findings, "master_data_findings", database or run_database(spark))


def run_stock_transfer_plan(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Write which stock to move between warehouses so that spare units cover coming shortages."""
    t = Tables(spark, base)
    return replace_table(PL.stock_transfer_plan(PS.stock_status_of(t), t.stock_levels), "stock_transfer_plan",
                         database or run_database(spark))


def run_daily_price_plan(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Write a price for each of the next 120 days that makes the most of the stock at hand and arriving."""
    t = Tables(spark, base)
    plan = daily_price_plan(PS.stock_status_of(t), t.stock_levels, P.reference_price(t.price_reference), PS.elasticity_of(t))
    return replace_table(plan, "daily_price_plan", database or run_database(spark))


def observed_price_response(spark: SparkSession, base: str) -> DataFrame:
    """How demand really fell with price, per product and warehouse."""
    return R.observed_price_response(daily_of(Tables(spark, base), R.SINCE))


def list_price_gap(spark: SparkSession, base: str) -> DataFrame:
    """Revenue against the list price in force, per product, region and month."""
    t = Tables(spark, base)
    return R.list_price_gap(daily_of(t, R.SINCE), t.price_reference)


def active_assortment(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Skus sold in the last 7, 28 and 365 days per region and day, from the daily summaries that it writes."""
    sketches = replace_table(A.daily_sku_sketches(daily_of(Tables(spark, base))), "daily_sku_sketches",
                             database or run_database(spark))
    return A.active_skus(sketches)


# ------------------------------------------------------------------ SQL

LIST_PRICE_GAP_SQL = "WITH " + DAILY_SALES_CTE + """,
listed AS (SELECT sku, region, date, max(price) AS price FROM price_reference WHERE price IS NOT NULL GROUP BY ALL),
priced AS (
  SELECT d.*, l.price AS list_price
  FROM (SELECT * FROM daily WHERE date >= DATE '2023-07-01' AND region IS NOT NULL AND revenue IS NOT NULL) d
  ASOF LEFT JOIN listed l ON d.sku = l.sku AND d.region = l.region AND d.date >= l.date)
SELECT sku, region, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(coalesce(sum(quantity) FILTER (list_price IS NOT NULL), 0) AS BIGINT) AS quantity,
       sum(revenue) FILTER (list_price IS NOT NULL) AS revenue, sum(quantity * list_price) AS list_revenue,
       sum(quantity * list_price) - sum(revenue) FILTER (list_price IS NOT NULL) AS gap,
       CAST(coalesce(sum(quantity) FILTER (list_price IS NULL), 0) AS BIGINT) AS unpriced_quantity
FROM priced GROUP BY ALL"""

REFUND_REPORT_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (line_id) * FROM order_lines
  WHERE (type = 'Refund' OR (type = 'Order' AND quantity > 0)) AND clean_datetime IS NOT NULL
    AND sales_table IN (SELECT marketplace_sales_table FROM product_hierarchy)),
sums AS (
  SELECT h.im_sku AS sku, l.region, CAST(date_trunc('month', timezone('UTC', l.clean_datetime)) AS DATE) AS month,
         coalesce(sum(l.quantity) FILTER (l.type = 'Order'), 0) AS sold_units,
         coalesce(sum(l.total) FILTER (l.type = 'Order'), 0) AS sold_revenue,
         coalesce(sum(abs(l.quantity)) FILTER (l.type = 'Refund'), 0) AS refunded_units,
         coalesce(sum(abs(l.total)) FILTER (l.type = 'Refund'), 0) AS refunded_revenue
  FROM lines l JOIN product_hierarchy h ON l.sku = h.marketplace_sku
  GROUP BY ALL)
SELECT sku, region, month, CAST(sold_units AS BIGINT) AS sold_units, sold_revenue,
       CAST(refunded_units AS BIGINT) AS refunded_units, refunded_revenue,
       CASE WHEN sold_units > 0 THEN refunded_units / sold_units END AS refund_share
FROM sums"""

MASTER_DATA_AUDIT_SQL = """
WITH products AS (SELECT DISTINCT im_sku AS value FROM product_hierarchy WHERE NOT starts_with(im_sku, 'M-')),
codes AS (
  SELECT warehouse_code AS value, warehouse_code AS mapped FROM stock_levels
  UNION ALL
  SELECT warehouse_code, CASE WHEN warehouse_code IN ('USA', 'US') THEN 'US'
    WHEN warehouse_code IN ('IT', 'DE', 'FR', 'ES', 'AU') THEN 'DE' ELSE warehouse_code END FROM arrivals)
SELECT 'ambiguous_sku' AS issue, marketplace_sku AS value, count(DISTINCT im_sku) AS found
FROM product_hierarchy GROUP BY marketplace_sku HAVING count(DISTINCT im_sku) > 1
UNION ALL
SELECT 'mixed_category', p.value, count(DISTINCT level_1)
FROM products p JOIN product_hierarchy h ON p.value = CASE WHEN starts_with(im_sku, 'M-') THEN substr(im_sku, 3) ELSE im_sku END
GROUP BY p.value HAVING count(DISTINCT level_1) > 1
UNION ALL SELECT 'no_price', value, 0 FROM products
WHERE value NOT IN (SELECT sku FROM price_reference WHERE price IS NOT NULL)
UNION ALL SELECT 'no_lead_time', value, 0 FROM products
WHERE value NOT IN (SELECT sku FROM lead_times WHERE product_lead_time_days IS NOT NULL)
UNION ALL SELECT 'no_stock', value, 0 FROM products
WHERE value NOT IN (SELECT im_sku FROM stock_levels WHERE available IS NOT NULL)
UNION ALL SELECT 'unknown_warehouse', value, count(*) FROM codes
WHERE mapped NOT IN ('US', 'UK', 'CA', 'DE') GROUP BY value"""
