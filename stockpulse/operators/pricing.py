"""Price sensing (elasticity, response curves) and price recommendation.

* Elasticity: a semi-log least-squares slope per key with ``regr_slope``; the
  denominator is quantity adjusted for trend and weekday pattern (a
  multiplicative decomposition done with ordered windows).
* Curves: four statistics per key, then a 100-point grid generated with
  ``sequence`` and a line fitted with window ``regr_slope``/``regr_intercept``.
* Recommendation: instead of a sequential random search per key, every key is
  evaluated on a fixed grid of candidate prices in one pass.  Rows are
  partitioned by key once; the candidate explode, the stock recursion (closed
  form, two windows) and the per-candidate objective all reuse that
  partitioning, so there is no further shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.config import AS_OF, RecommenderConfig
from stockpulse.functions import (
    clip,
    elasticity_band,
    elasticity_bucket,
    money_sum,
    net_price,
    sku_label,
    warehouse_of,
)
from stockpulse.operators.ranking import global_rank, top_n
from stockpulse.session import spread_by_key

KEYS = ["sku", "warehouse_code"]


# ------------------------------------------------------------ reference price


def reference_price(prices: DataFrame, mode: str = "replace") -> DataFrame:
    """Mean listed price per (sku, region), then the mean of those per warehouse.

    Each region weighs once in its warehouse's mean.  ``mode`` is the region
    mapping (see ``warehouse_of``).
    """
    regional = (prices.groupBy("sku", "region").agg(F.avg("price").alias("_p"))
                .withColumn("warehouse_code", warehouse_of("region", mode)))
    return regional.groupBy("sku", "warehouse_code").agg(F.avg("_p").alias("ref_price"))


def sku_master(ref: DataFrame, hierarchy: DataFrame, lead_times: DataFrame,
               default_lead_days: int = 90) -> DataFrame:
    """One master row per (sku, warehouse): category levels, lead time, ref price."""
    levels = (hierarchy.groupBy(F.col("im_sku").alias("sku"))
              .agg(F.min(F.struct(
                  F.col("level_1").isNull().alias("_n1"), "level_1",
                  F.col("level_2").isNull().alias("_n2"), "level_2",
                  F.col("level_3").isNull().alias("_n3"), "level_3")).alias("_lv")))
    lead = lead_times.groupBy("sku").agg(F.max("product_lead_time_days").alias("_lt"))
    return (ref.join(levels, "sku", "left").join(lead, "sku", "left")
            .select("sku", "warehouse_code", "ref_price",
                    F.col("_lv.level_1").alias("level_1"),
                    F.col("_lv.level_2").alias("level_2"),
                    F.col("_lv.level_3").alias("level_3"),
                    F.coalesce("_lt", F.lit(default_lead_days)).cast("int")
                    .alias("lead_time_days")))


# ------------------------------------------------------------- price sensing


def price_sensing_input(daily: DataFrame, prices: DataFrame, as_of: dt.date = AS_OF,
                        top: int = 1000, years: int = 1) -> DataFrame:
    """Last year's daily sales of the top skus, with net price and reference price."""
    recent = daily.where(F.col("date") > F.add_months(F.lit(as_of), -12 * years))
    per_sku = recent.groupBy("sku").agg(money_sum("revenue").alias("revenue"))
    best = top_n(per_sku, (F.desc_nulls_last("revenue"), F.asc("sku")), top).select("sku")
    ref = reference_price(prices, "us_only")
    return (recent.join(best, "sku", "left_semi")
            .withColumn("warehouse_code", warehouse_of("region", "map"))
            .where(F.col("warehouse_code").isNotNull())
            .withColumn("avg_price", net_price("price", "promotional_rebates", "quantity"))
            .join(ref, KEYS, "left")
            .select("date", "sku", "region", "channel", "warehouse_code", "quantity",
                    "revenue", "price", "avg_price", "ref_price"))


def outside_months(df: DataFrame, months=(5, 6, 7, 8)) -> DataFrame:
    return df.where(~F.month("date").isin(list(months)))


def seasonal_adjustment(psi: DataFrame, period: int = 7, min_rows: int = 14) -> DataFrame:
    """Trend- and position-adjusted quantity per (sku, warehouse, channel).

    Rows are ordered by date then region, positions i = 0..n-1.  trend is the
    centred ``period``-row mean; the first and last half-periods take the
    least-squares line through the nearest ``period`` trend points; the
    seasonal index of position class i mod period is the mean of q/trend,
    normalised so the classes average 1.
    """
    g = ["sku", "warehouse_code", "channel"]
    h = period // 2
    rows = outside_months(psi).select(*g, "date", "region", "quantity")
    grp = Window.partitionBy(*g)
    ordered = grp.orderBy("date", "region")
    rows = (rows.withColumn("_n", F.count(F.lit(1)).over(grp))
            .where(F.col("_n") >= min_rows)
            .withColumns({"_i": F.row_number().over(ordered) - 1,
                          "_ma": F.avg("quantity").over(ordered.rowsBetween(-h, h))}))
    i, n = F.col("_i"), F.col("_n")
    centre = (i >= h) & (i <= n - h - 1)
    rows = rows.withColumns({"_t": F.when(centre, F.col("_ma")), "_j": i % period})
    head = (i >= h) & (i <= h + period - 1)
    tail = (i >= n - h - period) & (i <= n - h - 1)
    t_head, i_head = F.when(head, F.col("_t")), F.when(head, i)
    t_tail, i_tail = F.when(tail, F.col("_t")), F.when(tail, i)
    rows = rows.withColumns({
        "_hs": F.regr_slope(t_head, i_head).over(grp),
        "_hi": F.regr_intercept(t_head, i_head).over(grp),
        "_ts": F.regr_slope(t_tail, i_tail).over(grp),
        "_ti": F.regr_intercept(t_tail, i_tail).over(grp)})
    trend = (F.when(i < h, F.col("_hi") + F.col("_hs") * i)
             .when(i > n - h - 1, F.col("_ti") + F.col("_ts") * i)
             .otherwise(F.col("_t")))
    rows = (rows.withColumn("trend", trend)
            .withColumn("_d", F.try_divide(F.col("quantity").cast("double"), F.col("trend"))))
    cls = Window.partitionBy(*g, "_j")
    rows = rows.withColumns({"_s": F.avg("_d").over(cls), "_nj": F.count(F.lit(1)).over(cls)})
    # Mean of the class indices: every row adds s_j / n_j, so each class adds s_j once.
    rows = rows.withColumn("_sbar", F.sum(F.col("_s") / F.col("_nj")).over(grp) / F.lit(period))
    seasonal = F.try_divide(F.col("_s"), F.col("_sbar"))
    return (rows.withColumn("seasonal", seasonal)
            .select(*g, "date", "region", "quantity", "trend", "seasonal",
                    F.try_divide(F.col("quantity").cast("double"),
                                 F.col("trend") * F.col("seasonal")).alias("adjusted_quantity")))


def price_elasticity(psi: DataFrame, adjusted: DataFrame, min_rows: int = 14) -> DataFrame:
    """Semi-log elasticity per (sku, warehouse): min(1, beta*mean(p)/mean(adj q)) - 1.1.

    beta is the least-squares slope of ln(quantity + 1) on net price over all
    rows of the key outside May-August; keys with a short channel series or a
    missing price get NULL.
    """
    rows = outside_months(psi)
    per_channel = (rows.groupBy(*KEYS, "channel").agg(F.count(F.lit(1)).alias("_n"))
                   .groupBy(*KEYS).agg(F.min("_n").alias("_min_n")))
    stats = (rows.groupBy(*KEYS)
             .agg(F.regr_slope(F.log(F.col("quantity") + 1), F.col("avg_price")).alias("_beta"),
                  F.avg("avg_price").alias("_mp"),
                  F.count_if(F.col("avg_price").isNull()).alias("_nulls")))
    adj = adjusted.groupBy(*KEYS).agg(F.avg("adjusted_quantity").alias("_ma"))
    e = F.try_divide(F.coalesce(F.col("_beta"), F.lit(0.0)) * F.col("_mp"), F.col("_ma"))
    ok = (F.col("_min_n") >= min_rows) & (F.col("_nulls") == 0)
    return (stats.join(per_channel, KEYS).join(adj, KEYS, "left")
            .select(*KEYS, F.when(ok & e.isNotNull(), F.least(F.lit(1.0), e) - F.lit(1.1))
                    .alias("price_elasticity")))


def price_curve(psi: DataFrame, points: int = 100, x_span: float = 2.0,
                y_span: float = 1.0, floor: float = 1e-10) -> DataFrame:
    """A ``points``-point price -> quantity response curve per (sku, warehouse)."""
    rows = psi.where(F.col("quantity").isNotNull() & F.col("avg_price").isNotNull())
    last_seen = rows.select(F.max("date")).scalar()
    stats = (rows.groupBy(*KEYS)
             .agg(F.avg("ref_price").alias("mr"), F.stddev_samp("avg_price").alias("sp"),
                  F.avg("quantity").alias("mq"), F.stddev_samp("quantity").alias("sq"))
             .where(F.col("mr").isNotNull() & F.col("sp").isNotNull() & ~F.isnan("sp")
                    & F.col("mq").isNotNull() & F.col("sq").isNotNull() & ~F.isnan("sq")))
    m = points - 1
    x_hi = F.greatest(F.col("mr") + x_span * F.col("sp"), F.lit(0.0))
    x_lo = F.col("mr") - x_span * F.col("sp")
    y_lo = F.col("mq") - y_span * F.col("sq")
    y_hi = F.greatest(F.col("mq") + y_span * F.col("sq"), F.lit(0.0))
    j = F.col("idx")
    y_eps = F.lit(1e-9) * F.greatest(F.abs("mq"), F.abs("sq"))
    grid = (stats.select(*KEYS, x_hi.alias("_xh"), x_lo.alias("_xl"), y_lo.alias("_yl"),
                         y_hi.alias("_yh"), y_eps.alias("_yeps"),
                         F.explode(F.sequence(F.lit(0), F.lit(m))).alias("idx"))
            .withColumn("_x", F.col("_xh") + (F.col("_xl") - F.col("_xh")) * j / F.lit(m))
            .withColumn("_y0", F.col("_yl") + (F.col("_yh") - F.col("_yl")) * j / F.lit(m))
            # Grid values that are zero up to rounding of the statistics (e.g.
            # mean - std of [1, 1, 1, 5]) count as zero, whatever the
            # summation order of the partial aggregates was.
            .withColumn("_y", F.log(F.when(F.col("_y0") > F.col("_yeps"), F.col("_y0"))
                                    .otherwise(F.lit(floor)))))
    key = Window.partitionBy(*KEYS)
    fitted = (grid
              .withColumn("_b", F.coalesce(F.regr_slope("_y", "_x").over(key), F.lit(0.0)))
              .withColumn("_a", F.coalesce(F.regr_intercept("_y", "_x").over(key),
                                           F.avg("_y").over(key)))
              .withColumn("_xmin", F.least("_xh", "_xl"))
              .withColumn("_xmax", F.greatest("_xh", "_xl"))
              .withColumn("x_pred", F.col("_xmin") + (F.col("_xmax") - F.col("_xmin")) * j / F.lit(m))
              .withColumn("_v", F.col("_a") + F.col("_b") * F.col("x_pred")))
    return fitted.select(
        F.col("idx").cast("int").alias("idx"), *KEYS, "x_pred",
        F.exp(F.when(F.col("_v") > 0, F.col("_v")).otherwise(F.lit(floor))).alias("y_pred"),
        F.lit("quantity").alias("measure_sense"), F.lit("avg_price").alias("type_sense"),
        last_seen.alias("last_data_seen"))


def mean_response_curve(curve: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Mean price and total quantity per curve point over a selection of keys."""
    rows = curve if keys is None else curve.join(keys.select(*KEYS).distinct(), KEYS, "left_semi")
    return (rows.groupBy("idx")
            .agg(F.avg("x_pred").alias("x_mean"), F.sum("y_pred").alias("y_sum"),
                 F.count(F.lit(1)).alias("keys")))


def elasticity_bands(elasticity: DataFrame) -> DataFrame:
    e = F.round("price_elasticity", 4)
    return elasticity.select(*KEYS, sku_label("sku", "warehouse_code", " - ").alias("label"),
                             e.alias("price_elasticity"), elasticity_band(e).alias("band"))


def elasticity_buckets(elasticity: DataFrame) -> DataFrame:
    rows = elasticity.where(F.col("price_elasticity").isNotNull())
    return (rows.groupBy(elasticity_bucket("price_elasticity").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.avg("price_elasticity").alias("mean_elasticity")))


# -------------------------------------------------------- recommendation


def recommendation_input(rs: DataFrame, ref: DataFrame, elasticity: DataFrame,
                         cfg: RecommenderConfig = RecommenderConfig()) -> DataFrame:
    """Stock rows of keys with a reference price p0 and an elasticity r (clipped)."""
    lo, hi = cfg.elasticity_clip
    params = (ref.join(elasticity, KEYS, "inner")
              .select(*KEYS, F.col("ref_price").alias("p0"),
                      clip("price_elasticity", lo, hi).alias("r"))
              .where(F.col("p0").isNotNull() & F.col("r").isNotNull()))
    rows = (rs.where(F.col("running_stock_after_forecast").isNotNull())
            .join(params, KEYS, "inner"))
    return spread_by_key(rows, *KEYS)


def candidate_search(cfg: RecommenderConfig):
    """The per-key candidate evaluation, as a self-contained function for the workers.

    Rows are one key's days in date order.  For every candidate price p the
    adjusted stock a_t = max(0, a_{t-1} + in_t - q'_t), a_{-1} = first day's
    stock, with q' = yhat * (p / p0) ** r, is simulated for all candidates at
    once (a vector per day); the objective sums the first ``horizon_days``.
    Among equal objectives the first, i.e. the lowest price, is kept.  Only
    plain numbers are captured, so executors need nothing but numpy and pandas.
    """
    n = cfg.candidates
    lower, upper = cfg.lower_bound, cfg.upper_bound
    horizon_days = cfg.horizon_days
    min_stock = cfg.min_stock
    penalty = cfg.stockout_day_penalty

    def search(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("ds").reset_index(drop=True)
        yhat = pdf["yhat"].to_numpy(dtype=float)
        inq = pdf["intransit_quantity"].to_numpy(dtype=float)
        p0 = float(pdf["p0"].iloc[0])
        r = float(pdf["r"].iloc[0])
        prices = p0 * (lower + (upper - lower) * np.arange(n) / (n - 1))
        q = np.outer((prices / p0) ** r, yhat)
        a = np.empty_like(q)
        level = np.full(n, float(pdf["running_stock_after_forecast"].iloc[0]))
        for t in range(len(yhat)):
            level = np.maximum(level + inq[t] - q[:, t], 0.0)
            a[:, t] = level
        ds = pd.to_datetime(pdf["ds"])
        horizon = ((ds - ds.iloc[0]).dt.days < horizon_days).to_numpy()
        above = (a > min_stock) & horizon
        below = (a < min_stock) & horizon
        objective = (-(q * prices[:, None] * above).sum(axis=1)
                     + penalty * below.sum(axis=1)
                     + (yhat[None, :] * below).sum(axis=1))
        # Objectives equal up to floating-point rounding (e.g. r = -1 makes
        # q' * p the same for every price) are ties.
        least = objective.min()
        best = int(np.argmax(objective <= least + 1e-9 * max(1.0, abs(least))))
        out = pdf.copy()
        out["price_new"] = prices[best]
        out["q_prime"] = q[best]
        out["running_stock_after_forecast_adj"] = a[best]
        out["objective"] = float(objective[best])
        return out

    return search


def evaluate_candidates(inp: DataFrame, cfg: RecommenderConfig = RecommenderConfig()) -> DataFrame:
    """Every key's projected days under its best candidate price.

    The candidate search is a grouped map per key: one key's days times the
    candidate prices form a small dense matrix, evaluated with numpy inside
    the task.  Spark partitions the keys (``inp`` is already partitioned by
    key, so grouping adds no shuffle); nothing is multiplied into rows.
    """
    schema = T.StructType(list(inp.schema.fields))
    for name in ("price_new", "q_prime", "running_stock_after_forecast_adj", "objective"):
        schema = schema.add(name, "double")
    return inp.groupBy(*KEYS).applyInPandas(candidate_search(cfg), schema)


def recommend_price(evaluated: DataFrame) -> DataFrame:
    """One row per key: reference price, chosen price, elasticity and objective."""
    return (evaluated.groupBy(*KEYS)
            .agg(F.first("p0").alias("price_old"), F.first("price_new").alias("price_new"),
                 F.first("r").alias("price_elasticity"),
                 F.first("objective").alias("objective")))


def recommendation_detail(evaluated: DataFrame) -> DataFrame:
    """Every projected day of each recommended key under old and new price."""
    s = F.col("running_stock_after_forecast")
    a = F.col("running_stock_after_forecast_adj")
    return evaluated.select(
        *KEYS, "ds", "yhat", "running_stock_after_forecast",
        F.col("p0").alias("ref_price"), F.col("r").alias("price_elasticity"), "q_prime",
        "running_stock_after_forecast_adj",
        F.when(F.col("yhat") < s, F.col("yhat")).otherwise(F.lit(0.0)).alias("y_hat_adj"),
        F.when(F.col("q_prime") < a, F.col("q_prime")).otherwise(F.lit(0.0)).alias("q_prime_adj"),
        "price_new", "is_understock", "is_overstock")


def recommendation_summary(detail: DataFrame, horizon_days: int = 120) -> DataFrame:
    """Per key: demand, stock, risk days, elasticity, revenue before/after, optimal stock."""
    first = F.min_by("running_stock_after_forecast", "ds")
    return (detail.groupBy(*KEYS)
            .agg(F.first("ref_price").alias("ref_price"),
                 F.avg("yhat").alias("mean_demand"),
                 first.alias("current_stock"),
                 F.count_if("is_understock").alias("understock_days"),
                 F.count_if("is_overstock").alias("overstock_days"),
                 F.first("price_elasticity").alias("price_elasticity"),
                 (F.first("ref_price") * F.sum("y_hat_adj")).alias("revenue_before"),
                 (F.first("price_new") * F.sum("q_prime_adj")).alias("revenue_after"),
                 F.first("price_new").alias("price_new"))
            .withColumn("price_old", F.col("ref_price"))
            .withColumn("opt_stock_level", F.col("mean_demand") * F.lit(float(horizon_days))))


def price_impact_rank(summary: DataFrame) -> DataFrame:
    gain = summary.select(*KEYS, (F.col("revenue_after") - F.col("revenue_before")).alias("gain"),
                          "price_old", "price_new")
    return global_rank(gain, (F.desc_nulls_last("gain"), F.asc("sku"), F.asc("warehouse_code")))


def optimal_vs_current(summary: DataFrame) -> DataFrame:
    return summary.select(*KEYS, "current_stock", "opt_stock_level",
                          (F.col("current_stock") - F.col("opt_stock_level")).alias("difference"))
