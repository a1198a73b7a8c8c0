"""Dashboard and feature queries over daily sales, with their SQL statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.config import AS_OF
from stockpulse.functions import utc_date, warehouse_of
from stockpulse.operators import dashboard as D
from stockpulse.operators import features as FT
from stockpulse.operators.sales import named_tables
from stockpulse.plans.sales import DAILY_SALES_CTE, WAREHOUSE_MAP_SQL, daily_of, month_before
from stockpulse.sources import Tables

RESEARCH_SKU = "KT-00100000-BLK"


def window_of(t: Tables) -> tuple[DataFrame, dt.date | None]:
    """Daily sales that reach back over the dashboard window, and the latest sale day of a mapped region."""
    sold = t.order_lines.where((F.col("quantity") > 0) & (F.col("type") == "Order")
                               & warehouse_of("region", "map").isNotNull())
    known = t.product_hierarchy.select(F.col("marketplace_sku").alias("sku"))
    latest = (sold.join(named_tables(t.product_hierarchy), "sales_table", "left_semi").join(known, "sku", "left_semi")
              .select(F.max(utc_date("clean_datetime"))).first()[0])
    return daily_of(t, month_before(latest, 13) if latest else None), latest


def growth_movers(spark: SparkSession, base: str) -> DataFrame:
    daily, latest = window_of(Tables(spark, base))
    return D.growth_movers(daily, 8, latest)


def regional_trend(spark: SparkSession, base: str) -> DataFrame:
    return D.regional_trend(*window_of(Tables(spark, base)))


def category_trend(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    daily, latest = window_of(t)
    return D.category_trend(daily, t.product_hierarchy, latest)


def hierarchy_treemap(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    daily, latest = window_of(t)
    return D.hierarchy_treemap(daily, t.product_hierarchy, latest)


def top_earner_series(spark: SparkSession, base: str) -> DataFrame:
    daily, latest = window_of(Tables(spark, base))
    return D.top_earner_series(daily, 10, latest)


def facet_options(spark: SparkSession, base: str) -> DataFrame:
    return D.facet_options(Tables(spark, base).product_hierarchy, level_1="Kitchen")


def facet_counts(spark: SparkSession, base: str) -> DataFrame:
    """Products left under every filter value, given a planner's choice of warehouse and category."""
    return D.facet_counts(Tables(spark, base).product_hierarchy, {"warehouse_code": "US", "level_1": "Kitchen"})


def resample_sales(spark: SparkSession, base: str) -> DataFrame:
    return D.resample_dense(daily_of(Tables(spark, base)), RESEARCH_SKU)


def price_volume_timeline(spark: SparkSession, base: str) -> DataFrame:
    return D.price_volume_timeline(daily_of(Tables(spark, base), month_before(AS_OF, 14)), AS_OF, 14)


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return FT.calendar_features(daily_of(t), t.holidays, "UK")


def holiday_distance(spark: SparkSession, base: str) -> DataFrame:
    return FT.holiday_distance(Tables(spark, base).holidays, "UK")


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    return FT.lag_features(daily_of(Tables(spark, base)), 3)


def weather_sales(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return FT.weather_sales(daily_of(t), t.weather)


def rebate_share(spark: SparkSession, base: str) -> DataFrame:
    return FT.with_rebate_share(daily_of(Tables(spark, base)))


# ------------------------------------------------------------------ SQL

WINDOW_CTE = DAILY_SALES_CTE + """,
mapped AS (SELECT *, """ + WAREHOUSE_MAP_SQL + """ AS warehouse_code FROM daily),
kept AS (SELECT * FROM mapped WHERE warehouse_code IS NOT NULL),
e AS (SELECT max(date) - INTERVAL 7 DAY AS e FROM kept),
win AS (SELECT k.* FROM kept k, e
        WHERE k.date > e.e - INTERVAL 12 MONTH AND k.date < e.e)"""

GROWTH_MOVERS_SQL = "WITH " + WINDOW_CTE + """,
per_key AS (
  SELECT sku, warehouse_code,
         CAST(SUM(CASE WHEN date > (SELECT e FROM e) - INTERVAL 1 MONTH THEN quantity END) AS BIGINT) AS m1,
         CAST(SUM(quantity) AS BIGINT) AS y
  FROM win GROUP BY sku, warehouse_code
),
ranked AS (
  SELECT *, (m1 - y) / CAST(y AS DOUBLE) AS change FROM per_key WHERE m1 IS NOT NULL
)
SELECT * FROM (
  SELECT 'winners' AS side,
         CAST(row_number() OVER (ORDER BY change DESC NULLS LAST, sku, warehouse_code) AS INTEGER) AS rank,
         sku, warehouse_code, m1, y, change FROM ranked
) WHERE rank <= 8
UNION ALL
SELECT * FROM (
  SELECT 'losers' AS side,
         CAST(row_number() OVER (ORDER BY change ASC NULLS LAST, sku, warehouse_code) AS INTEGER) AS rank,
         sku, warehouse_code, m1, y, change FROM ranked
) WHERE rank <= 8"""

REGIONAL_TREND_SQL = "WITH " + WINDOW_CTE + """
SELECT region, last_day(date) AS date, CAST(SUM(quantity) AS BIGINT) AS quantity,
       (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue
FROM win GROUP BY region, last_day(date)"""

CATEGORY_JOIN_CTE = WINDOW_CTE + """,
cats AS (SELECT DISTINCT im_sku, channel, region, level_1 FROM product_hierarchy),
joined AS (SELECT w.*, c.level_1 FROM win w
           JOIN cats c ON c.im_sku = w.sku AND c.channel = w.channel AND c.region = w.region)"""

CATEGORY_TREND_SQL = "WITH " + CATEGORY_JOIN_CTE + """
SELECT level_1, last_day(date) AS date, CAST(SUM(quantity) AS BIGINT) AS quantity,
       (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue
FROM joined GROUP BY level_1, last_day(date)"""

HIERARCHY_TREEMAP_SQL = "WITH " + CATEGORY_JOIN_CTE + """
SELECT 0 AS node_level, NULL AS channel, NULL AS region, NULL AS level_1, NULL AS sku,
       (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue, CAST(SUM(quantity) AS BIGINT) AS quantity FROM joined
UNION ALL
SELECT 1, channel, NULL, NULL, NULL, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0), CAST(SUM(quantity) AS BIGINT)
FROM joined GROUP BY channel
UNION ALL
SELECT 2, channel, region, NULL, NULL, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0), CAST(SUM(quantity) AS BIGINT)
FROM joined GROUP BY channel, region
UNION ALL
SELECT 3, channel, region, level_1, NULL, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0), CAST(SUM(quantity) AS BIGINT)
FROM joined GROUP BY channel, region, level_1
UNION ALL
SELECT 4, channel, region, level_1, sku, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0), CAST(SUM(quantity) AS BIGINT)
FROM joined GROUP BY channel, region, level_1, sku"""

TOP_EARNER_SERIES_SQL = "WITH " + WINDOW_CTE + """,
per_key AS (SELECT sku, warehouse_code, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue FROM win
            GROUP BY sku, warehouse_code),
top AS (SELECT * FROM (
          SELECT sku, warehouse_code,
                 CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, sku, warehouse_code) AS INTEGER) AS rank
          FROM per_key) WHERE rank <= 10)
SELECT w.sku, w.warehouse_code, last_day(w.date) AS date, (SUM(CAST(round(w.revenue * 100) AS BIGINT)) / 100.0) AS revenue, t.rank
FROM win w JOIN top t USING (sku, warehouse_code)
GROUP BY w.sku, w.warehouse_code, last_day(w.date), t.rank"""

FACET_OPTIONS_SQL = """
WITH rows AS (
  SELECT *, """ + WAREHOUSE_MAP_SQL + """ AS warehouse_code
  FROM product_hierarchy WHERE level_1 = 'Kitchen'
)
SELECT DISTINCT facet, value FROM (
  SELECT 'channel' AS facet, channel AS value FROM rows
  UNION ALL SELECT 'warehouse_code', warehouse_code FROM rows
  UNION ALL SELECT 'region', region FROM rows
  UNION ALL SELECT 'level_1', level_1 FROM rows
  UNION ALL SELECT 'level_2', level_2 FROM rows
  UNION ALL SELECT 'level_3', level_3 FROM rows
  UNION ALL SELECT 'level_4', level_4 FROM rows
) WHERE value IS NOT NULL"""

RESAMPLE_SALES_SQL = "WITH " + DAILY_SALES_CTE + """,
rows AS (SELECT CAST(date + CAST((7 - isodow(date) + 1) % 7 AS INTEGER) AS DATE) AS wk, *
         FROM daily WHERE sku = 'KT-00100000-BLK'),
weekly AS (SELECT wk, CAST(SUM(quantity) AS BIGINT) AS quantity, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue,
                  AVG(price) AS price FROM rows GROUP BY wk),
weeks AS (SELECT CAST(unnest(generate_series(min(wk), max(wk), INTERVAL 7 DAY)) AS DATE) AS date
          FROM weekly)
SELECT w.date, COALESCE(k.quantity, 0) AS quantity, COALESCE(k.revenue, 0) AS revenue, k.price
FROM weeks w LEFT JOIN weekly k ON k.wk = w.date"""

PRICE_VOLUME_TIMELINE_SQL = "WITH " + DAILY_SALES_CTE + """,
rows AS (SELECT *, """ + WAREHOUSE_MAP_SQL + """ AS warehouse_code,
                CAST(date + CAST((7 - isodow(date) + 1) % 7 AS INTEGER) AS DATE) AS wk
         FROM daily WHERE date >= DATE '2023-05-01'),
weekly AS (SELECT sku, warehouse_code, wk AS date, CAST(SUM(quantity) AS BIGINT) AS quantity,
                  (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue, AVG(price) AS price,
                  AVG(promotional_rebates) AS promotional_rebates
           FROM rows WHERE warehouse_code IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN COUNT(*) OVER w = 4 THEN AVG(quantity) OVER w END AS trend_4w
FROM weekly
WINDOW w AS (PARTITION BY sku, warehouse_code ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""

CALENDAR_FEATURES_SQL = "WITH " + DAILY_SALES_CTE + """,
days AS (SELECT DISTINCT date FROM daily),
hol AS (SELECT DISTINCT ds FROM holidays WHERE region = 'UK')
SELECT d.date,
       CAST(isodow(d.date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(d.date) AS INTEGER) AS month,
       CAST(((month(d.date) % 12 + 3) // 3) - 1 AS INTEGER) AS season,
       CAST(year(d.date) AS INTEGER) AS year,
       CAST(weekofyear(d.date) AS INTEGER) AS week,
       CAST(CASE WHEN h.ds IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday,
       CAST(CASE WHEN isodow(d.date) - 1 IN (1, 5, 6) THEN 0 ELSE 1 END AS INTEGER) AS is_work_day
FROM days d LEFT JOIN hol h ON h.ds = d.date"""

HOLIDAY_DISTANCE_SQL = """
WITH hol AS (SELECT DISTINCT ds FROM holidays WHERE region = 'UK'),
days AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS date
         FROM hol)
SELECT d.date,
       CAST((SELECT min(ds) FROM hol WHERE ds >= d.date) - d.date AS INTEGER) AS before_next_holiday,
       CAST(d.date - (SELECT max(ds) FROM hol WHERE ds <= d.date) AS INTEGER) AS after_previous_holiday
FROM days d"""

LAG_FEATURES_SQL = "WITH " + DAILY_SALES_CTE + """,
weekly AS (SELECT sku, CAST(date + CAST(7 - isodow(date) AS INTEGER) AS DATE) AS date,
                  SUM(quantity) AS quantity FROM daily GROUP BY 1, 2),
weeks AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 7 DAY)) AS DATE) AS date
          FROM weekly),
grid AS (SELECT s.sku, w.date FROM (SELECT DISTINCT sku FROM weekly) s, weeks w),
dense AS (SELECT g.sku, g.date, CAST(COALESCE(k.quantity, 0) AS BIGINT) AS quantity
          FROM grid g LEFT JOIN weekly k USING (sku, date))
SELECT sku, date, quantity,
       CAST(COALESCE(lag(quantity, 1) OVER w, 0) AS BIGINT) AS quantity_prev_1_W,
       CAST(COALESCE(lag(quantity, 2) OVER w, 0) AS BIGINT) AS quantity_prev_2_W,
       CAST(COALESCE(lag(quantity, 3) OVER w, 0) AS BIGINT) AS quantity_prev_3_W
FROM dense WINDOW w AS (PARTITION BY sku ORDER BY date)"""

WEATHER_SALES_SQL = "WITH " + DAILY_SALES_CTE + """,
per_day AS (SELECT sku, date, CAST(SUM(quantity) AS BIGINT) AS quantity, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue
            FROM daily GROUP BY sku, date)
SELECT p.sku, p.date, p.quantity, p.revenue, w.temp_max, w.temp_min, w.precip_mm
FROM per_day p JOIN weather w ON w.datetime = p.date"""

REBATE_SHARE_SQL = "WITH " + DAILY_SALES_CTE + """,
r AS (SELECT date, sku, region, channel, COALESCE(promotional_rebates, 0) AS rb, revenue FROM daily),
v AS (SELECT *, CASE WHEN revenue + rb = 0 THEN
                  CASE WHEN rb > 0 THEN 'inf'::DOUBLE WHEN rb < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END
                ELSE rb / (revenue + rb) * 100 END AS pc FROM r)
SELECT date, sku, region, channel,
       CASE WHEN pc IS NULL OR isnan(pc) OR pc = 'inf'::DOUBLE THEN 0 ELSE pc END AS percent_change
FROM v"""


def correlation_embedding(spark: SparkSession, base: str) -> DataFrame:
    from stockpulse.operators.similarity import correlation_embedding as embed

    return embed(daily_of(Tables(spark, base)), 20)


def dtw_embedding(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates of skus whose distances approximate the time-warping distances of their daily sales."""
    from stockpulse.operators.warping import warping_embedding

    return warping_embedding(daily_of(Tables(spark, base)), 20)


FACET_COUNTS_SQL = """
WITH h AS (SELECT im_sku, channel, """ + WAREHOUSE_MAP_SQL + """ AS warehouse_code, region,
                  level_1, level_2, level_3, level_4 FROM product_hierarchy),
o AS (""" + " UNION ALL ".join(
    f"SELECT '{facet}' AS facet, {facet} AS value, im_sku, {others} AS counts FROM h" for facet, others in (
        ("channel", "warehouse_code = 'US' AND level_1 = 'Kitchen'"), ("warehouse_code", "level_1 = 'Kitchen'"),
        ("region", "warehouse_code = 'US' AND level_1 = 'Kitchen'"), ("level_1", "warehouse_code = 'US'"),
        ("level_2", "warehouse_code = 'US' AND level_1 = 'Kitchen'"), ("level_3", "warehouse_code = 'US' AND level_1 = 'Kitchen'"),
        ("level_4", "warehouse_code = 'US' AND level_1 = 'Kitchen'"))) + """)
SELECT facet, value, count(DISTINCT im_sku) FILTER (counts) AS products,
       (facet, value) IN (('warehouse_code', 'US'), ('level_1', 'Kitchen')) AS is_chosen
FROM o WHERE value IS NOT NULL GROUP BY facet, value"""
