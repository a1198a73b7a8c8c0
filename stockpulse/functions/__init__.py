"""Column-level building blocks (region mapping, week rules, prices, bands)."""

from stockpulse.functions.columns import (
    PERIOD_END,
    clip,
    closing_monday,
    closing_sunday,
    db_week,
    elasticity_band,
    elasticity_bucket,
    month_end,
    money_sum,
    month_start,
    net_price,
    period_days,
    rebate_share,
    season,
    sku_label,
    strip_merchant_prefix,
    unit_price,
    utc_date,
    utc_midnight,
    warehouse_of,
)

__all__ = [
    "PERIOD_END", "clip", "closing_monday", "closing_sunday", "db_week", "elasticity_band",
    "elasticity_bucket", "money_sum", "month_end", "month_start",
    "net_price", "period_days", "rebate_share", "season", "sku_label", "strip_merchant_prefix",
    "unit_price", "utc_date", "utc_midnight", "warehouse_of",
]
