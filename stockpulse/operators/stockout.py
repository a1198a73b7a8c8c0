"""Past stock-out detection from runs of zero-sale days.

Per (sku, warehouse) the daily series is densified between its first and last
sale day.  A run of L zero days (and the sale day just before it) gets
``gaps = L``: gaps-and-islands with two windows, where an island is one sale
day plus the zero days after it.

The zero-sale probability p is then refined by a fixpoint: with
E(L; p) = (1 - p^L) / (p^L (1 - p)) / 365 the expected years to wait for a
run of L, days whose E exceeds 100 years (G of them) are taken as stock-outs
and p1 = (Z - G + 0.0001) / (T - G) is recomputed until it stops falling.
The loop runs per key on a tiny histogram {run length -> days} with the SQL
higher-order function ``aggregate`` (JVM side, no Python), then the final p
is joined back to the days.  Each key's histogram is bounded by its number of
distinct run lengths.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.config import AS_OF, StockoutConfig
from stockpulse.functions import strip_merchant_prefix, utc_date, warehouse_of
from stockpulse.session import spread_by_key

INF = float("inf")
KEYS = ["sku", "warehouse_code"]


def _expected_years(length, p):
    """E(L; p) in years; 0 for L = 0, +inf when p^L underflows or p is 0."""
    pl = F.pow(p, length)
    e = F.try_divide(F.lit(1.0) - pl, pl * (F.lit(1.0) - p)) / F.lit(365.0)
    return (F.when(length == 0, F.lit(0.0))
            .when(p.isNull(), F.lit(None))
            .when(pl == 0, F.lit(INF))
            .otherwise(e))


def daily_key_sales(lines: DataFrame, as_of: dt.date, years: int) -> DataFrame:
    """Quantity per (sku without 'M-', warehouse, UTC day) in [as_of - years, as_of)."""
    start = F.add_months(F.lit(as_of), -12 * years)
    return (lines.where(F.col("date").isNotNull())
            .select(strip_merchant_prefix("sku").alias("sku"),
                    warehouse_of("region", "replace").alias("warehouse_code"),
                    utc_date("date").alias("date"), "quantity")
            .where((F.col("date") >= start) & (F.col("date") < F.lit(as_of)))
            .groupBy(*KEYS, "date").agg(F.sum("quantity").alias("quantity")))


def _scored_sale_days(lines: DataFrame, as_of: dt.date, cfg: StockoutConfig) -> DataFrame:
    """Sale days per key with their run length ``gaps``, span T and the fixpoint state.

    The zero-day run after a sale day has length ``lead(date) - date - 1``,
    which is also the ``gaps`` of that sale day and of every day of the run.
    Z, T and the run-length histogram are sums over sale days; the fixpoint
    runs on one aggregated row per key.  The sales are shuffled by key once
    and every later step keeps that partitioning.
    """
    sales = spread_by_key(daily_key_sales(lines, as_of, cfg.history_years), *KEYS)
    ordered = Window.partitionBy(*KEYS).orderBy("date")
    runs = sales.withColumn(
        "gaps", F.coalesce(F.datediff(F.lead("date").over(ordered), "date") - 1,
                           F.lit(0)).cast("int"))
    per_len = (runs.groupBy(*KEYS, "gaps")
               .agg(F.count(F.lit(1)).alias("_c"), F.min("date").alias("_lo"),
                    F.max("date").alias("_hi")))
    # A run of L zero days covers L + 1 days with gaps = L (the sale day too).
    per_key = (per_len.groupBy(*KEYS)
               .agg(F.collect_list(F.when(F.col("gaps") > 0, F.struct(
                        F.col("gaps").alias("L"),
                        (F.col("_c") * (F.col("gaps") + 1)).alias("n")))).alias("h"),
                    F.sum(F.col("_c") * F.col("gaps")).alias("Z"),
                    F.datediff(F.max("_hi"), F.min("_lo")).alias("T")))
    fixed = per_key.select(*KEYS, F.lit(None).cast("date").alias("date"),
                           F.lit(None).cast("long").alias("quantity"),
                           F.lit(None).cast("int").alias("gaps"), "T",
                           _fixpoint(cfg).alias("_fix"))
    # One summary row per key joins the key's sale days through a window
    # (both sides are partitioned by key, so nothing is shuffled again).
    key = Window.partitionBy(*KEYS)
    return (runs.select(*KEYS, "date", F.col("quantity").cast("long").alias("quantity"), "gaps",
                        F.lit(None).cast("int").alias("T"),
                        F.lit(None).cast(fixed.schema["_fix"].dataType).alias("_fix"))
            .unionByName(fixed)
            .withColumn("T", F.max("T").over(key))
            .withColumn("_fix", F.first("_fix", ignorenulls=True).over(key))
            .where(F.col("date").isNotNull()))


def _score_columns(rows: DataFrame) -> DataFrame:
    p = F.col("_fix.p")
    p1 = F.col("_fix.p1")
    e = _expected_years(F.col("gaps"), p1)
    t_ok = F.col("T") > 0
    log10 = F.when(e == F.lit(INF), F.lit(2.0)).otherwise(F.least(F.lit(2.0), F.log10(e + 1)))
    log10 = F.when(t_ok & e.isNotNull(), log10)
    return rows.select(
        *KEYS, "date", "quantity", "gaps",
        F.when(t_ok, F.col("_fix.G")).cast("int").alias("gap_days"),
        F.when(t_ok & (e != F.lit(INF)), e).alias("gap_e"),
        F.when(t_ok, p).alias("sale_prob"),
        log10.alias("gap_e_log10"),
        (log10 >= 2).alias("out_of_stock"))


def stockout_scores(lines: DataFrame, as_of: dt.date = AS_OF,
                    cfg: StockoutConfig = StockoutConfig()) -> DataFrame:
    """Score every (sku, warehouse) day; ``out_of_stock`` when the score reaches 2.

    Works on sale days (see ``_scored_sale_days``); the dense day rows are
    generated with ``sequence`` only at the end, each sale day expanding into
    itself and the zero days of the run after it.
    """
    spread = _scored_sale_days(lines, as_of, cfg)
    step = F.explode(F.sequence(F.lit(0), F.col("gaps"))).alias("_k")
    rows = (spread.select("*", step)
            .withColumn("quantity", F.when(F.col("_k") == 0, F.col("quantity"))
                        .otherwise(F.lit(0).cast("long")))
            .withColumn("date", F.date_add("date", F.col("_k"))))
    return _score_columns(rows)


def out_of_stock_sale_days(lines: DataFrame, as_of: dt.date = AS_OF,
                           cfg: StockoutConfig = StockoutConfig()) -> DataFrame:
    """The sale days flagged out of stock (the day before a long zero-sale run).

    Daily sales rows are sale days, so removing out-of-stock days from them
    needs only these rows; zero days are never expanded.
    """
    return (_score_columns(_scored_sale_days(lines, as_of, cfg))
            .where(F.col("out_of_stock")).select(*KEYS, "date"))


def _bind(value, body):
    """Evaluate ``value`` once and pass it to ``body`` (a one-element transform)."""
    return F.transform(F.array(value), body)[0]


def _fixpoint(cfg: StockoutConfig):
    """The refinement loop as one ``aggregate`` over as many passes as it can take.

    State (p, p1, G, done): each pass sets p to the last p1 (except the
    first), counts G = days with E(L; p) > limit over the run-length
    histogram, recomputes p1, and stops once p1 >= p.  Each intermediate is
    bound once per pass, so the histogram is walked once per pass.
    """
    limit = cfg.expected_wait_years
    z = F.col("Z").cast("double")
    t = F.col("T").cast("double")
    p0 = F.try_divide(z, t)

    def over(p):
        return F.aggregate(
            F.col("h"), F.lit(0).cast("long"),
            lambda acc, b: acc + F.when(_expected_years(b["L"], p) > limit, b["n"]).otherwise(0))

    # When the loop does not run (Z = 0), every run length is 0 and G is 0.
    init = F.struct(p0.alias("p"), F.lit(0.0).alias("p1"), F.lit(0).cast("long").alias("G"),
                    (p0.isNull() | ~(F.lit(0.0) < p0)).alias("done"))

    def step(s, _):
        def with_p(pn):
            def with_g(g):
                gd = g.cast("double")
                p1 = F.coalesce(F.try_divide(z - gd + F.lit(0.0001), t - gd), F.lit(INF))
                return _bind(p1, lambda q: F.struct(pn.alias("p"), q.alias("p1"), g.alias("G"),
                                                    (~(q < pn)).alias("done")))
            return _bind(over(pn), with_g)
        moved = _bind(F.when(s["p1"] != 0, s["p1"]).otherwise(s["p"]), with_p)
        return F.when(s["done"], s).otherwise(moved)

    # G can only grow as p falls and takes at most one value per run length, so
    # the loop settles within (distinct run lengths + 2) passes.
    return F.aggregate(F.sequence(F.lit(1), F.size("h") + 2), init, step)


def without_stockouts(daily: DataFrame, flagged: DataFrame) -> DataFrame:
    """Daily sales minus the (sku, warehouse, day) cells flagged out of stock.

    ``flagged`` holds flagged cells: scores filtered on ``out_of_stock`` or
    the output of ``out_of_stock_sale_days``.
    """
    out = flagged.select("sku", "warehouse_code", "date").distinct()
    rows = daily.withColumn("warehouse_code", warehouse_of("region", "replace"))
    return (rows.join(out, ["sku", "warehouse_code", "date"], "left_anti")
            .select("date", "sku", "region", "channel", "warehouse_code",
                    "promotional_rebates", "quantity", "revenue", "price"))


def stockout_matrix(scores: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Heat map of past stock-out scores: one row per date, one column per chosen (sku, warehouse).

    The planner chooses the ``keys``, so the number of columns does not grow
    with the catalogue.  Dates on which none of them has a score are left out.
    """
    cells = {f"{sku} - {warehouse}": (F.col("sku") == sku) & (F.col("warehouse_code") == warehouse)
             for sku, warehouse in keys}
    return (scores.where(functools.reduce(operator.or_, cells.values())).groupBy("date")
            .agg(*[F.max(F.when(cell, F.col("gap_e_log10"))).alias(name) for name, cell in cells.items()]))
