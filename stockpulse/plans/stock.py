"""Stock, stock-out and price queries over the input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.config import AS_OF, REGION_TO_WAREHOUSE
from stockpulse.operators import pricing as P
from stockpulse.operators import sales as S
from stockpulse.operators import stock as ST
from stockpulse.operators import stockout as SO
from stockpulse.plans.sales import (
    DAILY_SALES_CTE,
    NORMALISED_LINES_SQL,
    WAREHOUSE_MAP_SQL,
    daily_of,
    lines_of,
    month_before,
    stored_daily_of,
)
from stockpulse.session import reliable_checkpoint, stored
from stockpulse.sources import Tables

CHART_SKU = "KT-00100000-BLK"
CHART_WAREHOUSE = "US"


# ----------------------------------------------------------------- stock


def stock_status_of(t: Tables) -> DataFrame:
    return t.shared("_stock_status", lambda: ST.stock_status(
        ST.warehouse_demand(lines_of(t, ST.DEMAND_FROM)), t.stock_levels, t.arrivals))


def running_stock(spark: SparkSession, base: str) -> DataFrame:
    return stock_status_of(Tables(spark, base))


def forecast_by_warehouse(spark: SparkSession, base: str) -> DataFrame:
    return ST.forecast_by_warehouse(ST.regional_demand(daily_of(Tables(spark, base), ST.DEMAND_FROM)), 1.25)


def weekly_running_stock(spark: SparkSession, base: str) -> DataFrame:
    return ST.weekly_running_stock(stock_status_of(Tables(spark, base)))


def stock_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    return ST.stock_diagnostics(stock_status_of(Tables(spark, base)))


def holiday_season_stock(spark: SparkSession, base: str) -> DataFrame:
    return ST.holiday_season_stock(stock_status_of(Tables(spark, base)))


def product_stock_chart(spark: SparkSession, base: str) -> DataFrame:
    return ST.product_stock_chart(stock_status_of(Tables(spark, base)), CHART_SKU,
                                  CHART_WAREHOUSE)


def stockout_loss_top50(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ST.stockout_loss(stock_status_of(t), P.reference_price(t.price_reference), 50)


def overstock_loss_top50(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ST.overstock_loss(stock_status_of(t), P.reference_price(t.price_reference), 50, 180)


def product_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    monthly = S.monthly_sales(daily_of(t, month_before(AS_OF, 36)), AS_OF)
    return ST.product_report(monthly, stock_status_of(t), dt.date(2023, 7, 1),
                             dt.date(2025, 1, 1))


# ------------------------------------------------------------- stock-outs


def stockout_scores_of(t: Tables) -> DataFrame:
    return t.shared("_stockouts", lambda: SO.stockout_scores(lines_of(t, month_before(AS_OF, 36)), AS_OF))


def stockout_scores(spark: SparkSession, base: str) -> DataFrame:
    return stockout_scores_of(Tables(spark, base))


def without_stockouts_of(t: Tables) -> DataFrame:
    def build() -> DataFrame:
        daily = stored_daily_of(t)
        # Stock-outs are found from sales per day, so the daily sums serve as lines at midnight UTC.
        sums = daily.select("sku", "region", "quantity", F.timestamp_seconds(F.unix_date("date").cast("long") * 86400).alias("date"))
        # Stock-outs are few: written first, their size is known, and while they are small the join needn't move the daily sales.
        return SO.without_stockouts(daily, stored(SO.out_of_stock_sale_days(sums, AS_OF)))

    return t.shared("_dws", build)


def daily_sales_without_stockouts(spark: SparkSession, base: str) -> DataFrame:
    return without_stockouts_of(Tables(spark, base))


def stockout_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Stock-out heat map of one product in every warehouse."""
    keys = [(CHART_SKU, warehouse) for warehouse in sorted(set(REGION_TO_WAREHOUSE.values()))]
    return SO.stockout_matrix(stockout_scores_of(Tables(spark, base)), keys)


# ---------------------------------------------------------------- prices


def reference_price(spark: SparkSession, base: str) -> DataFrame:
    return P.reference_price(Tables(spark, base).price_reference)


def sku_master(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.sku_master(P.reference_price(t.price_reference), t.product_hierarchy,
                        t.lead_times, 90)


def psi_of(t: Tables) -> DataFrame:
    return t.shared("_psi", lambda: P.price_sensing_input(daily_of(t, month_before(AS_OF, 12)), t.price_reference,
                                                         AS_OF, 1000))


def price_sensing_input(spark: SparkSession, base: str) -> DataFrame:
    return psi_of(Tables(spark, base))


def seasonal_adjustment(spark: SparkSession, base: str) -> DataFrame:
    return P.seasonal_adjustment(psi_of(Tables(spark, base)))


def elasticity_of(t: Tables) -> DataFrame:
    def build() -> DataFrame:
        # The input (last year's sales of the top skus) feeds three branches;
        # it is bounded by that selection, so it is materialised once.
        psi = reliable_checkpoint(psi_of(t))
        return P.price_elasticity(psi, P.seasonal_adjustment(psi))

    return t.shared("_elasticity", build)


def price_elasticity_values(spark: SparkSession, base: str) -> DataFrame:
    return elasticity_of(Tables(spark, base))


def curve_of(t: Tables) -> DataFrame:
    return P.price_curve(psi_of(t))


def price_curve_values(spark: SparkSession, base: str) -> DataFrame:
    return curve_of(Tables(spark, base))


def mean_response_curve(spark: SparkSession, base: str) -> DataFrame:
    curve = curve_of(Tables(spark, base))
    chosen = curve.where(F.col("warehouse_code") == "DE").select("sku", "warehouse_code")
    return P.mean_response_curve(curve, chosen)


def elasticity_bands(spark: SparkSession, base: str) -> DataFrame:
    return P.elasticity_bands(elasticity_of(Tables(spark, base)))


def elasticity_buckets(spark: SparkSession, base: str) -> DataFrame:
    return P.elasticity_buckets(elasticity_of(Tables(spark, base)))


def recommendation_input_of(t: Tables) -> DataFrame:
    return P.recommendation_input(stock_status_of(t), P.reference_price(t.price_reference),
                                  elasticity_of(t))


def evaluated_of(t: Tables) -> DataFrame:
    return P.evaluate_candidates(recommendation_input_of(t))


def price_recommendation(spark: SparkSession, base: str) -> DataFrame:
    return P.recommend_price(evaluated_of(Tables(spark, base)))


DETAIL_COLUMNS = ["sku", "warehouse_code", "ds", "yhat", "running_stock_after_forecast",
                  "ref_price", "price_elasticity", "q_prime",
                  "running_stock_after_forecast_adj", "y_hat_adj", "q_prime_adj"]


def detail_of(t: Tables) -> DataFrame:
    return P.recommendation_detail(evaluated_of(t))


def price_recommendation_detail(spark: SparkSession, base: str) -> DataFrame:
    return detail_of(Tables(spark, base)).select(*DETAIL_COLUMNS)


def summary_of(t: Tables) -> DataFrame:
    return P.recommendation_summary(detail_of(t), 120)


def recommendation_summary_values(spark: SparkSession, base: str) -> DataFrame:
    return summary_of(Tables(spark, base))


def price_impact_rank(spark: SparkSession, base: str) -> DataFrame:
    return P.price_impact_rank(summary_of(Tables(spark, base)))


def optimal_vs_current_stock(spark: SparkSession, base: str) -> DataFrame:
    return P.optimal_vs_current(summary_of(Tables(spark, base)))


# ------------------------------------------------------------------ SQL
# DuckDB statements over views named like the input tables.  The running
# stock is a recursive CTE that walks the days one by one, independent of the
# closed form the Spark job uses.

REPLACE_MAP_SQL = """CASE {c} WHEN 'USA' THEN 'US' WHEN 'US' THEN 'US' WHEN 'UK' THEN 'UK'
  WHEN 'CA' THEN 'CA' WHEN 'IT' THEN 'DE' WHEN 'DE' THEN 'DE' WHEN 'FR' THEN 'DE'
  WHEN 'ES' THEN 'DE' WHEN 'AU' THEN 'DE' ELSE {c} END"""

STOCK_STATUS_CTE = NORMALISED_LINES_SQL + """,
sales AS (
  SELECT regexp_replace(sku, '^M-', '') AS sku,
         """ + REPLACE_MAP_SQL.format(c="region") + """ AS warehouse_code,
         CAST(timezone('UTC', date) AS DATE) AS d, quantity
  FROM norm WHERE date IS NOT NULL
),
win AS (SELECT * FROM sales WHERE d BETWEEN DATE '2024-05-06' AND DATE '2024-06-30'),
prof AS (SELECT sku, warehouse_code, isodow(d) - 1 AS wd, SUM(quantity) / 8.0 AS yw
         FROM win GROUP BY 1, 2, 3),
keys AS (SELECT DISTINCT sku, warehouse_code FROM win),
days AS (SELECT k.sku, k.warehouse_code, CAST(g.generate_series AS DATE) AS ds
         FROM keys k, generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2024-12-27', INTERVAL 1 DAY) g),
dem AS (SELECT d.sku, d.warehouse_code, d.ds, COALESCE(p.yw, 0.0) AS yhat
        FROM days d LEFT JOIN prof p ON p.sku = d.sku
             AND p.warehouse_code IS NOT DISTINCT FROM d.warehouse_code
             AND p.wd = isodow(d.ds) - 1),
st AS (SELECT max(upload_date_max) AS s FROM stock_levels),
stock AS (SELECT im_sku, warehouse_code, available FROM (
            SELECT *, row_number() OVER (PARTITION BY im_sku, warehouse_code
                   ORDER BY upload_date_max DESC, available DESC NULLS LAST) AS rn
            FROM stock_levels) WHERE rn = 1),
arr AS (SELECT im_sku, """ + REPLACE_MAP_SQL.format(c="warehouse_code") + """ AS wh,
               expected_arrival_date AS ds, SUM(COALESCE(intransit_quantity, 0)) AS q
        FROM arrivals
        WHERE expected_arrival_date > CAST(timezone('UTC', (SELECT s FROM st)) AS DATE)
        GROUP BY 1, 2, 3),
base AS (SELECT m.sku, m.warehouse_code, m.ds, m.yhat, COALESCE(a.q, 0.0) AS inq, s.available
         FROM dem m
         LEFT JOIN stock s ON s.im_sku = m.sku AND s.warehouse_code = m.warehouse_code
         LEFT JOIN arr a ON a.im_sku = m.sku AND a.wh = m.warehouse_code AND a.ds = m.ds),
rec AS (
  SELECT sku, warehouse_code, ds, yhat, inq,
         CASE WHEN available IS NULL THEN NULL
              WHEN available + inq - yhat > 0 THEN available + inq - yhat ELSE 0.0 END AS s
  FROM base WHERE ds = DATE '2024-07-01'
  UNION ALL
  SELECT b.sku, b.warehouse_code, b.ds, b.yhat, b.inq,
         CASE WHEN r.s IS NULL THEN NULL
              WHEN r.s + b.inq - b.yhat > 0 THEN r.s + b.inq - b.yhat ELSE 0.0 END
  FROM rec r JOIN base b ON b.sku = r.sku
       AND b.warehouse_code IS NOT DISTINCT FROM r.warehouse_code AND b.ds = r.ds + 1
),
rs AS (
  SELECT sku, warehouse_code, ds, yhat, inq AS intransit_quantity,
         s AS running_stock_after_forecast,
         COALESCE(s < yhat, false) AS is_understock,
         COALESCE(s > AVG(yhat) OVER (PARTITION BY sku, warehouse_code) * 180, false) AS is_overstock,
         (SELECT s FROM st) AS status_date
  FROM rec
)"""

STOCK_STATUS_JOB_SQL = "WITH RECURSIVE " + STOCK_STATUS_CTE + "\nSELECT * FROM rs"

WEEKLY_RUNNING_STOCK_SQL = "WITH RECURSIVE " + STOCK_STATUS_CTE + """
SELECT sku, warehouse_code, CAST(date_trunc('week', ds + 1) AS DATE) AS ds,
       SUM(yhat) AS yhat, MIN(running_stock_after_forecast) AS running_stock_after_forecast,
       CASE WHEN MAX(CASE WHEN intransit_quantity > 0 THEN 1 END) = 1
            THEN CAST(date_trunc('week', ds + 1) AS DATE) END AS expected_arrival_week,
       SUM(intransit_quantity) AS intransit_quantity, MIN(status_date) AS status_date
FROM rs GROUP BY sku, warehouse_code, CAST(date_trunc('week', ds + 1) AS DATE)"""

STOCK_DIAGNOSTICS_SQL = "WITH RECURSIVE " + STOCK_STATUS_CTE + """
SELECT ds, COUNT(*) AS keys, COUNT(*) FILTER (WHERE is_understock) AS understocked,
       COUNT(*) FILTER (WHERE is_overstock) AS overstocked, SUM(yhat) AS yhat_sum,
       AVG(running_stock_after_forecast) AS stock_avg
FROM rs GROUP BY ds"""

HOLIDAY_SEASON_STOCK_SQL = "WITH RECURSIVE " + STOCK_STATUS_CTE + """
SELECT sku, warehouse_code, MIN(running_stock_after_forecast) AS min_stock,
       AVG(running_stock_after_forecast) AS avg_stock,
       COUNT(*) FILTER (WHERE is_understock) AS understock_days
FROM rs WHERE month(ds) IN (10, 11, 12, 1) GROUP BY sku, warehouse_code"""

PRODUCT_STOCK_CHART_SQL = "WITH RECURSIVE " + STOCK_STATUS_CTE + """
SELECT ds, running_stock_after_forecast, yhat, intransit_quantity,
       MAX(running_stock_after_forecast) OVER () AS max_stock, MAX(yhat) OVER () AS max_yhat
FROM rs WHERE sku = 'KT-00100000-BLK' AND warehouse_code = 'US'"""

REFERENCE_PRICE_CTE = """
refp AS (
  SELECT sku, wh AS warehouse_code, AVG(p) AS ref_price FROM (
    SELECT sku, region, """ + REPLACE_MAP_SQL.format(c="region") + """ AS wh, AVG(price) AS p
    FROM price_reference GROUP BY sku, region) GROUP BY sku, wh
)"""

REFERENCE_PRICE_SQL = "WITH " + REFERENCE_PRICE_CTE + "\nSELECT * FROM refp"

STOCKOUT_LOSS_TOP50_SQL = "WITH RECURSIVE " + STOCK_STATUS_CTE + "," + REFERENCE_PRICE_CTE + """,
per_key AS (
  SELECT r.sku, r.warehouse_code, SUM(r.yhat * p.ref_price) AS loss
  FROM rs r JOIN refp p ON p.sku = r.sku AND p.warehouse_code = r.warehouse_code
  WHERE r.is_understock GROUP BY 1, 2 HAVING SUM(r.yhat * p.ref_price) > 0
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY loss DESC, sku, warehouse_code) AS INTEGER) AS rank,
         sku, warehouse_code, sku || ' - ' || warehouse_code AS label, loss,
         SUM(loss) OVER () AS total
  FROM per_key) WHERE rank <= 50"""

OVERSTOCK_LOSS_TOP50_SQL = "WITH RECURSIVE " + STOCK_STATUS_CTE + "," + REFERENCE_PRICE_CTE + """,
m AS (SELECT sku, warehouse_code, AVG(yhat) AS my FROM rs GROUP BY 1, 2),
last AS (SELECT sku, warehouse_code, MAX(ds) AS ds FROM rs WHERE is_overstock GROUP BY 1, 2),
v AS (
  SELECT l.sku, l.warehouse_code, l.ds, r.running_stock_after_forecast - m.my * 180 AS excess,
         (r.running_stock_after_forecast - m.my * 180) * p.ref_price AS value
  FROM last l
  JOIN rs r ON r.sku = l.sku AND r.warehouse_code IS NOT DISTINCT FROM l.warehouse_code AND r.ds = l.ds
  JOIN m ON m.sku = l.sku AND m.warehouse_code IS NOT DISTINCT FROM l.warehouse_code
  LEFT JOIN refp p ON p.sku = l.sku AND p.warehouse_code = l.warehouse_code
),
kept AS (SELECT * FROM v WHERE value IS NOT NULL AND isfinite(value) AND value > 0)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY value DESC, sku, warehouse_code) AS INTEGER) AS rank,
         sku, warehouse_code, sku || ' ' || warehouse_code AS label, ds, excess, value,
         SUM(value) OVER () AS total
  FROM kept) WHERE rank <= 50"""

FORECAST_BY_WAREHOUSE_SQL = "WITH " + DAILY_SALES_CTE + """,
s AS (SELECT regexp_replace(sku, '^M-', '') AS sku, region, date, quantity FROM daily
      WHERE region IS NOT NULL AND date BETWEEN DATE '2024-05-06' AND DATE '2024-06-30'),
prof AS (SELECT sku, region, isodow(date) - 1 AS wd, SUM(quantity) / 8.0 AS yw FROM s GROUP BY 1, 2, 3),
keys AS (SELECT DISTINCT sku, region FROM s),
days AS (SELECT k.sku, k.region, CAST(g.generate_series AS DATE) AS ds
         FROM keys k, generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2024-12-27', INTERVAL 1 DAY) g),
reg AS (SELECT d.sku, d.region, d.ds, COALESCE(p.yw, 0.0) AS yhat FROM days d
        LEFT JOIN prof p ON p.sku = d.sku AND p.region = d.region AND p.wd = isodow(d.ds) - 1)
SELECT sku, """ + REPLACE_MAP_SQL.format(c="region") + """ AS warehouse_code, ds,
       1.25 * SUM(yhat) AS yhat
FROM reg GROUP BY 1, 2, 3"""

PRODUCT_REPORT_SQL = "WITH RECURSIVE " + STOCK_STATUS_CTE + """,
daily AS (
  SELECT CAST(timezone('UTC', date) AS DATE) AS date, sku, region, channel,
         SUM(quantity) AS quantity, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue
  FROM norm WHERE date IS NOT NULL GROUP BY 1, 2, 3, 4
),
monthly AS (SELECT CAST(date_trunc('month', date) AS DATE) AS m, sku, region,
                   SUM(quantity) AS quantity, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue
            FROM daily WHERE date >= DATE '2021-07-01' GROUP BY 1, 2, 3),
past AS (SELECT regexp_replace(sku, '^M-', '') AS sku, """ + WAREHOUSE_MAP_SQL + """ AS warehouse_code,
                SUM(quantity) AS quantity_12m, (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) AS revenue_12m
         FROM monthly WHERE m >= DATE '2023-07-01' AND """ + WAREHOUSE_MAP_SQL + """ IS NOT NULL
         GROUP BY 1, 2),
fut AS (SELECT sku, warehouse_code, COUNT(*) FILTER (WHERE is_understock) AS understock_days,
               COUNT(*) FILTER (WHERE is_overstock) AS overstock_days, SUM(yhat) AS expected_demand
        FROM rs WHERE ds < DATE '2025-01-01' GROUP BY 1, 2)
SELECT COALESCE(p.sku, f.sku) AS sku, COALESCE(p.warehouse_code, f.warehouse_code) AS warehouse_code,
       CAST(COALESCE(p.quantity_12m, 0) AS BIGINT) AS quantity_12m,
       COALESCE(p.revenue_12m, 0.0) AS revenue_12m,
       CAST(COALESCE(f.understock_days, 0) AS BIGINT) AS understock_days,
       CAST(COALESCE(f.overstock_days, 0) AS BIGINT) AS overstock_days,
       COALESCE(f.expected_demand, 0.0) AS expected_demand
FROM past p FULL OUTER JOIN fut f ON p.sku = f.sku AND p.warehouse_code = f.warehouse_code"""

SKU_MASTER_SQL = "WITH " + REFERENCE_PRICE_CTE + """,
lv AS (SELECT im_sku, level_1, level_2, level_3 FROM (
         SELECT im_sku, level_1, level_2, level_3,
                row_number() OVER (PARTITION BY im_sku ORDER BY level_1 COLLATE "C" NULLS LAST,
                                   level_2 COLLATE "C" NULLS LAST, level_3 COLLATE "C" NULLS LAST) AS rn
         FROM product_hierarchy) WHERE rn = 1),
lt AS (SELECT sku, MAX(product_lead_time_days) AS d FROM lead_times GROUP BY sku)
SELECT r.sku, r.warehouse_code, r.ref_price, lv.level_1, lv.level_2, lv.level_3,
       CAST(COALESCE(lt.d, 90) AS INTEGER) AS lead_time_days
FROM refp r LEFT JOIN lv ON lv.im_sku = r.sku LEFT JOIN lt ON lt.sku = r.sku"""

PRICE_SENSING_INPUT_CTE = DAILY_SALES_CTE + """,
recent AS (SELECT * FROM daily WHERE date > DATE '2023-07-01'),
top AS (SELECT sku FROM (SELECT sku, row_number() OVER (ORDER BY (SUM(CAST(round(revenue * 100) AS BIGINT)) / 100.0) DESC NULLS LAST, sku) AS rn
                         FROM recent GROUP BY sku) WHERE rn <= 1000),
refus AS (
  SELECT sku, wh, AVG(p) AS ref_price FROM (
    SELECT sku, CASE WHEN region = 'USA' THEN 'US' ELSE region END AS wh, AVG(price) AS p
    FROM price_reference GROUP BY sku, region) GROUP BY sku, wh
),
psi AS (
  SELECT r.date, r.sku, r.region, r.channel, r.warehouse_code, r.quantity, r.revenue, r.price,
         r.price - COALESCE(r.promotional_rebates, 0) / r.quantity AS avg_price, f.ref_price
  FROM (SELECT *, """ + WAREHOUSE_MAP_SQL + """ AS warehouse_code FROM recent
        WHERE sku IN (SELECT sku FROM top)) r
  LEFT JOIN refus f ON f.sku = r.sku AND f.wh = r.warehouse_code
  WHERE r.warehouse_code IS NOT NULL
)"""

PRICE_SENSING_INPUT_SQL = "WITH " + PRICE_SENSING_INPUT_CTE + "\nSELECT * FROM psi"

PRICE_QUANTITY_CURVE_SQL = "WITH " + PRICE_SENSING_INPUT_CTE + """,
rows AS (SELECT * FROM psi WHERE quantity IS NOT NULL AND avg_price IS NOT NULL),
st AS (SELECT sku, warehouse_code, AVG(ref_price) AS mr, STDDEV_SAMP(avg_price) AS sp,
              AVG(quantity) AS mq, STDDEV_SAMP(quantity) AS sq FROM rows GROUP BY 1, 2),
ok AS (SELECT * FROM st WHERE mr IS NOT NULL AND sp IS NOT NULL AND NOT isnan(sp)
                        AND mq IS NOT NULL AND sq IS NOT NULL AND NOT isnan(sq)),
grid AS (
  SELECT sku, warehouse_code, j,
         greatest(mr + 2 * sp, 0) + ((mr - 2 * sp) - greatest(mr + 2 * sp, 0)) * j / 99.0 AS x,
         ln(CASE WHEN (mq - sq) + (greatest(mq + sq, 0) - (mq - sq)) * j / 99.0 > 0
                 THEN (mq - sq) + (greatest(mq + sq, 0) - (mq - sq)) * j / 99.0 ELSE 1e-10 END) AS y,
         least(greatest(mr + 2 * sp, 0), mr - 2 * sp) AS xmin,
         greatest(greatest(mr + 2 * sp, 0), mr - 2 * sp) AS xmax
  FROM ok, range(0, 100) t(j)
),
fit AS (SELECT sku, warehouse_code,
               CASE WHEN var_pop(x) = 0 OR regr_slope(y, x) IS NULL OR isnan(regr_slope(y, x))
                    THEN 0 ELSE regr_slope(y, x) END AS b,
               AVG(y) AS my, AVG(x) AS mx FROM grid GROUP BY 1, 2)
SELECT CAST(g.j AS INTEGER) AS idx, g.sku, g.warehouse_code,
       g.xmin + (g.xmax - g.xmin) * g.j / 99.0 AS x_pred,
       exp(CASE WHEN (f.my - f.b * f.mx) + f.b * (g.xmin + (g.xmax - g.xmin) * g.j / 99.0) > 0
                THEN (f.my - f.b * f.mx) + f.b * (g.xmin + (g.xmax - g.xmin) * g.j / 99.0)
                ELSE 1e-10 END) AS y_pred,
       'quantity' AS measure_sense, 'avg_price' AS type_sense,
       (SELECT MAX(date) FROM rows) AS last_data_seen
FROM grid g JOIN fit f USING (sku, warehouse_code)"""

MEAN_RESPONSE_CURVE_SQL = """
SELECT CAST(idx AS INTEGER) AS idx, AVG(x_pred) AS x_mean, SUM(y_pred) AS y_sum,
       COUNT(*) AS keys
FROM (""" + PRICE_QUANTITY_CURVE_SQL + """) curve
WHERE warehouse_code = 'DE'
GROUP BY idx"""
