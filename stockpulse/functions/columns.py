"""Scalar Column expressions used across the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpulse.config import REGION_TO_WAREHOUSE

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- regions


def warehouse_of(region, mode: str = "replace") -> Column:
    """Map a region code to its warehouse.

    ``replace``: unmapped codes are kept as they are; ``map``: unmapped codes
    become NULL; ``us_only``: only 'USA' is renamed to 'US', the rest is kept.
    The map is a literal CASE expression, so no join is needed.
    """
    r = _col(region)
    if mode == "us_only":
        return F.when(r == "USA", F.lit("US")).otherwise(r)
    expr = None
    for code, wh in REGION_TO_WAREHOUSE.items():
        expr = (F.when(r == code, F.lit(wh)) if expr is None
                else expr.when(r == code, F.lit(wh)))
    if mode == "replace":
        return expr.otherwise(r)
    if mode == "map":
        return expr.otherwise(F.lit(None).cast("string"))
    raise ValueError(f"unknown warehouse mapping mode {mode!r}")


def strip_merchant_prefix(sku) -> Column:
    """Merchant-fulfilled variants carry a leading 'M-'; drop it."""
    return F.regexp_replace(_col(sku), r"^M-", "")


def sku_label(sku, warehouse, sep: str = " - ") -> Column:
    return F.concat(_col(sku), F.lit(sep), _col(warehouse))


# ------------------------------------------------------------------ dates


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_midnight(day: dt.date) -> Column:
    """Timestamp literal of 00:00 UTC on ``day``, independent of the session zone."""
    epoch = int(dt.datetime(day.year, day.month, day.day,
                            tzinfo=dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(epoch))


def db_week(d) -> Column:
    """Week key of the reporting database: the Monday on or before (d + 1 day).

    Monday..Saturday map to their own week's Monday, Sunday to the next Monday.
    """
    nxt = F.date_add(_col(d), 1)
    return F.date_sub(nxt, F.weekday(nxt))


def closing_monday(d) -> Column:
    """First Monday on or after ``d`` (a Monday labels itself)."""
    c = _col(d)
    return F.date_add(c, (F.lit(7) - F.weekday(c)) % 7)


def closing_sunday(d) -> Column:
    """The Sunday on or after ``d`` (weeks that end on Sunday)."""
    c = _col(d)
    return F.date_add(c, F.lit(6) - F.weekday(c))


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def month_end(d) -> Column:
    return F.last_day(_col(d))


#: Last day of the period that a day belongs to, by frequency: day, week ending on Monday, month.
PERIOD_END = {"D": _col, "W": closing_monday, "M": month_end}
_STEP = {"D": "INTERVAL 1 DAY", "W": "INTERVAL 7 DAYS", "M": "INTERVAL 1 MONTH"}


def period_days(first, last, frequency: str) -> Column:
    """A day of every period between two period ends; in months not always the last, as 30 May follows 30 April."""
    return F.sequence(_col(first), _col(last), F.expr(_STEP[frequency]))


def season(month) -> Column:
    """0 winter, 1 spring, 2 summer, 3 autumn."""
    m = _col(month)
    return (F.floor((m % 12 + 3) / 3) - 1).cast("int")


# ---------------------------------------------------------------- numbers


def unit_price(revenue, quantity) -> Column:
    """revenue / quantity, NULL when the quantity is 0 or anything is NULL."""
    return F.try_divide(_col(revenue), _col(quantity).cast("double"))


def net_price(price, rebates, quantity) -> Column:
    """Price net of promotional rebates spread over the units sold."""
    return _col(price) - F.try_divide(F.coalesce(_col(rebates), F.lit(0.0)),
                                      _col(quantity).cast("double"))


def clip(c, lo=None, hi=None) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (Spark's greatest/least skip NULLs)."""
    x = _col(c)
    out = x
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNull(), F.lit(None)).otherwise(out)


def rebate_share(revenue, rebates) -> Column:
    """Rebates as percent of gross sales; NULL, NaN and +inf become 0."""
    r = F.coalesce(_col(rebates), F.lit(0.0))
    gross = _col(revenue) + r
    pct = F.try_divide(r, gross) * F.lit(100.0)
    # Division by an exact zero: x/0 is +/-inf (or NaN for 0/0) in IEEE terms.
    by_zero = F.when(gross == 0, F.when(r > 0, F.lit(INF))
                     .when(r < 0, F.lit(-INF)).otherwise(F.lit(float("nan"))))
    v = F.when(gross == 0, by_zero).otherwise(pct)
    return F.when(v.isNull() | F.isnan(v) | (v == F.lit(INF)), F.lit(0.0)).otherwise(v)


# ------------------------------------------------------------- elasticity


def elasticity_band(e) -> Column:
    """Dashboard bands, right-closed: (-inf,-3], (-3,-1], (-1,0]; positive -> NULL."""
    x = _col(e)
    return (F.when(x <= -3, F.lit("Highly Elastic"))
            .when(x <= -1, F.lit("Elastic"))
            .when(x <= 0, F.lit("Unitary/Inelastic")))


def elasticity_bucket(e) -> Column:
    """Business buckets: elastic < -1, unit = -1, inelastic in (-1, 0), positive >= 0."""
    x = _col(e)
    return (F.when(x < -1, F.lit("elastic"))
            .when(x == -1, F.lit("unit"))
            .when(x < 0, F.lit("inelastic"))
            .when(x >= 0, F.lit("positive")))


def money_sum(c) -> Column:
    """Exact sum of amounts with two decimals.

    Amounts are summed as whole cents in 64-bit integers, so totals do not
    depend on the order in which partitions are combined (equal revenues rank
    as ties, reruns give identical figures).  NULL when all inputs are NULL.
    """
    cents = F.round(_col(c) * F.lit(100)).cast("long")
    return F.sum(cents) / F.lit(100.0)
