"""Sales queries: each takes (spark, base folder of the input tables).

Next to each query stands the SQL that states the same result over the raw
tables; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.config import AS_OF
from stockpulse.functions import utc_midnight
from stockpulse.operators import sales as S
from stockpulse.session import stored
from stockpulse.sources import Tables


def month_before(day: dt.date, months: int) -> dt.date:
    """The first day of the month ``months`` months before ``day``."""
    years, month = divmod(12 * day.year + day.month - 1 - months, 12)
    return dt.date(years, month + 1, 1)


def lines_of(t: Tables, since: dt.date | None = None) -> DataFrame:
    """Normalised sales lines, all or from the day ``since`` on.

    The day becomes a plain range of event times, by which the scan skips
    older files and row groups; days derived from them could not do that.
    """
    rows = t.order_lines if since is None else t.order_lines.where(F.col("clean_datetime") >= utc_midnight(since))
    return t.shared(f"_lines_{since}", lambda: S.normalise_lines(rows, t.product_hierarchy))


def daily_of(t: Tables, since: dt.date | None = None) -> DataFrame:
    return t.shared(f"_daily_{since}", lambda: S.daily_sales(lines_of(t, since)))


def stored_daily_of(t: Tables) -> DataFrame:
    """All daily sales, made from the order lines once for all branches of a query."""
    return t.shared("_stored_daily", lambda: stored(daily_of(t)))


def normalised_sales_lines(spark: SparkSession, base: str) -> DataFrame:
    return lines_of(Tables(spark, base))


def daily_sales(spark: SparkSession, base: str) -> DataFrame:
    return daily_of(Tables(spark, base))


def weekly_sales(spark: SparkSession, base: str) -> DataFrame:
    return S.weekly_sales(daily_of(Tables(spark, base), month_before(AS_OF, 37)), AS_OF)


def monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    return S.monthly_sales(daily_of(Tables(spark, base), month_before(AS_OF, 36)), AS_OF)


def hierarchy_sales(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.hierarchy_sales(t.product_hierarchy, daily_of(t, month_before(AS_OF, 12)), AS_OF)


def sales_slice(spark: SparkSession, base: str) -> DataFrame:
    return S.sales_slice(daily_of(Tables(spark, base), dt.date(2023, 1, 1)), region="UK", channel="mkt_a",
                         date_from=dt.date(2023, 1, 1), date_to=dt.date(2023, 12, 31))


def sku_totals(spark: SparkSession, base: str) -> DataFrame:
    return S.sku_totals(daily_of(Tables(spark, base)))


def monthly_sales_by_warehouse(spark: SparkSession, base: str) -> DataFrame:
    return S.monthly_by_warehouse(daily_of(Tables(spark, base), month_before(AS_OF, 36)), AS_OF)


def top_skus_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    return S.top_skus_by_revenue(daily_of(Tables(spark, base)), 1000)


def sku_revenue_rank_3m(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.sku_revenue_rank(daily_of(t), t.product_hierarchy, 3)


def top_selling_products(spark: SparkSession, base: str) -> DataFrame:
    return S.top_selling_products(S.monthly_sales(daily_of(Tables(spark, base), month_before(AS_OF, 12)), AS_OF),
                                  AS_OF, 12, 10)


def order_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.order_line_rejects(t.order_lines, t.product_hierarchy)


def approx_distinct_skus(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_distinct_skus(daily_of(Tables(spark, base)))


# ------------------------------------------------------------------ SQL
# DuckDB statements over views named like the input tables.

NORMALISED_LINES_SQL = """
lines AS (
  SELECT DISTINCT ON (line_id) *
  FROM order_lines
  WHERE quantity > 0 AND type = 'Order'
    AND sales_table IN (SELECT marketplace_sales_table FROM product_hierarchy)
),
norm AS (
  SELECT l.line_id, l.clean_datetime AS date, h.im_sku AS sku, h.marketplace,
         l.quantity, l.channel, l.region, l.total AS revenue, l.promotional_rebates
  FROM lines l JOIN product_hierarchy h ON l.sku = h.marketplace_sku
)"""

DAILY_SALES_CTE = NORMALISED_LINES_SQL + """,
daily AS (
  SELECT CAST(timezone('UTC', date) AS DATE) AS date, sku, region, channel,
         (SUM(CAST(round(promotional_rebates * 100) AS BIGINT)) / 100.0) AS promotional_rebates,
         CAST(SUM(quantity) AS BIGINT) AS quantity,
         (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue,
         CASE WHEN SUM(quantity) = 0 THEN NULL ELSE (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) / SUM(quantity) END AS price
  FROM norm WHERE date IS NOT NULL
  GROUP BY 1, 2, 3, 4
)"""

WAREHOUSE_MAP_SQL = """CASE region WHEN 'USA' THEN 'US' WHEN 'US' THEN 'US' WHEN 'UK' THEN 'UK'
  WHEN 'CA' THEN 'CA' WHEN 'IT' THEN 'DE' WHEN 'DE' THEN 'DE' WHEN 'FR' THEN 'DE'
  WHEN 'ES' THEN 'DE' WHEN 'AU' THEN 'DE' END"""

DAILY_SALES_SQL = "WITH " + DAILY_SALES_CTE + "\nSELECT * FROM daily"

WEEKLY_SALES_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT CAST(date_trunc('week', date + 1) AS DATE) AS date, sku, region, channel,
       (SUM(CAST(round(promotional_rebates * 100) AS BIGINT)) / 100.0) AS promotional_rebates,
       CAST(SUM(quantity) AS BIGINT) AS quantity, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue,
       CASE WHEN SUM(quantity) = 0 THEN NULL ELSE (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) / SUM(quantity) END AS price
FROM daily WHERE date >= DATE '2021-07-05'
GROUP BY 1, 2, 3, 4"""

MONTHLY_SALES_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT CAST(date_trunc('month', date) AS DATE) AS date, sku, region, channel,
       (SUM(CAST(round(promotional_rebates * 100) AS BIGINT)) / 100.0) AS promotional_rebates,
       CAST(SUM(quantity) AS BIGINT) AS quantity, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue,
       CASE WHEN SUM(quantity) = 0 THEN NULL ELSE (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) / SUM(quantity) END AS price
FROM daily WHERE date >= DATE '2021-07-01'
GROUP BY 1, 2, 3, 4"""

HIERARCHY_SALES_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT h.im_sku AS sku, h.level_1, h.level_2, h.level_3, h.level_4, h.level_5,
       h.channel, h.region,
       COALESCE(SUM(CASE WHEN d.date >= DATE '2024-04-01' THEN d.revenue END), 0) AS sum_sales_3_months,
       COALESCE(SUM(CASE WHEN d.date >= DATE '2023-07-01' THEN d.revenue END), 0) AS sum_sales_1_year,
       CAST(COALESCE(SUM(CASE WHEN d.date >= DATE '2024-04-01' THEN d.quantity END), 0) AS BIGINT) AS orders_3_months,
       CAST(COALESCE(SUM(CASE WHEN d.date >= DATE '2023-07-01' THEN d.quantity END), 0) AS BIGINT) AS orders_1_year
FROM product_hierarchy h LEFT JOIN daily d ON d.sku = h.im_sku
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8"""

SALES_SLICE_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT * FROM daily
WHERE region = 'UK' AND channel = 'mkt_a'
  AND date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'"""

SKU_TOTALS_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT sku, CAST(SUM(quantity) AS BIGINT) AS quantity, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue
FROM daily GROUP BY sku"""

MONTHLY_SALES_BY_WAREHOUSE_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT sku, wh AS warehouse_code, m AS date, CAST(SUM(quantity) AS BIGINT) AS quantity,
       (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue
FROM (SELECT *, """ + WAREHOUSE_MAP_SQL + """ AS wh, last_day(date) AS m FROM daily
      WHERE date > DATE '2021-07-01') x
WHERE wh IS NOT NULL
GROUP BY sku, wh, m"""

TOP_SKUS_BY_REVENUE_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT sku, revenue, CAST(rank AS INTEGER) AS rank FROM (
  SELECT sku, revenue,
         row_number() OVER (ORDER BY revenue DESC NULLS LAST, sku) AS rank
  FROM (SELECT sku, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue FROM daily GROUP BY sku) s
) r WHERE rank <= 1000"""

SKU_REVENUE_RANK_3M_SQL = "WITH " + DAILY_SALES_CTE + """,
known AS (SELECT * FROM daily WHERE sku IN (SELECT im_sku FROM product_hierarchy)),
win AS (SELECT * FROM known WHERE date >= (SELECT max(date) FROM known) - INTERVAL 3 MONTH)
SELECT sku, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, sku) AS INTEGER) AS rank
FROM (SELECT sku, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue FROM win GROUP BY sku) s"""

TOP_SELLING_PRODUCTS_SQL = "WITH " + DAILY_SALES_CTE + """,
per_sku AS (
  SELECT sku, SUM(quantity) AS quantity, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue
  FROM daily WHERE date >= DATE '2023-07-01' GROUP BY sku
),
ranked AS (
  SELECT 'quantity' AS measure,
         CAST(row_number() OVER (ORDER BY quantity DESC NULLS LAST, sku) AS INTEGER) AS rank,
         sku, CAST(quantity AS DOUBLE) AS value FROM per_sku
  UNION ALL
  SELECT 'revenue', CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, sku) AS INTEGER),
         sku, revenue FROM per_sku
)
SELECT * FROM ranked WHERE rank <= 10"""

ORDER_LINE_REJECTS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
r AS (
  SELECT line_id, sku, sales_table,
    CASE
      WHEN sales_table IS NULL OR sales_table NOT IN (
           SELECT marketplace_sales_table FROM product_hierarchy
           WHERE marketplace_sales_table IS NOT NULL) THEN 'unknown_table'
      WHEN type IS NULL OR type <> 'Order' THEN 'not_order'
      WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
      WHEN NOT EXISTS (SELECT 1 FROM product_hierarchy h WHERE h.marketplace_sku = l.sku)
           THEN 'unknown_sku'
      WHEN clean_datetime IS NULL THEN 'null_date'
    END AS reason
  FROM l
)
SELECT * FROM r WHERE reason IS NOT NULL"""
