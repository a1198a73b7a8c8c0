"""Calendar, holiday, lag, weather and rebate features for the analytic base table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions import PERIOD_END, closing_sunday, money_sum, period_days, rebate_share, season


def holiday_dates(holidays: DataFrame, region: str = "UK") -> DataFrame:
    return (holidays.where(F.col("region") == region)
            .select(F.col("ds").alias("date")).distinct())


def calendar_features(days: DataFrame, holidays: DataFrame, region: str = "UK",
                      legacy_work_days: bool = True) -> DataFrame:
    """Weekday (Mon=0), month, season, year, ISO week, holiday and work-day flags.

    ``legacy_work_days`` keeps the historic rule that also counts Tuesday (1)
    as a day off; otherwise only Saturday and Sunday are.
    """
    off = [1, 5, 6] if legacy_work_days else [5, 6]
    hol = holiday_dates(holidays, region).withColumn("is_holiday", F.lit(1))
    dow = F.weekday("date")
    return (days.select("date").distinct()
            .join(F.broadcast(hol), "date", "left")
            .select("date",
                    dow.cast("int").alias("day_of_week"),
                    F.month("date").cast("int").alias("month"),
                    season(F.month("date")).alias("season"),
                    F.year("date").cast("int").alias("year"),
                    F.weekofyear("date").cast("int").alias("week"),
                    F.coalesce("is_holiday", F.lit(0)).cast("int").alias("is_holiday"),
                    F.when(dow.isin(off), F.lit(0)).otherwise(F.lit(1)).cast("int")
                    .alias("is_work_day")))


def holiday_distance(holidays: DataFrame, region: str = "UK") -> DataFrame:
    """Days until the next and since the previous holiday, for every calendar day.

    The calendar is bounded by the holiday range (a few thousand days), so the
    ordered windows over it stay small; nearest dates come from ignore-null
    first/last windows instead of a nested loop over holiday pairs.
    """
    hol = holiday_dates(holidays, region)
    span = hol.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    marked = days.join(F.broadcast(hol.withColumn("h", F.col("date"))), "date", "left")
    after = Window.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.select(
        "date",
        F.datediff(F.first("h", ignorenulls=True).over(after), "date").cast("int")
        .alias("before_next_holiday"),
        F.datediff("date", F.last("h", ignorenulls=True).over(before)).cast("int")
        .alias("after_previous_holiday"))


#: Last day of a feature period, by frequency.  Here weeks end on Sunday.
FEATURE_PERIOD_END = PERIOD_END | {"W": closing_sunday}


def lag_features(daily: DataFrame, lags: int = 3, frequency: str = "W") -> DataFrame:
    """Quantity per sku and day, week or month ('D', 'W', 'M') on a dense grid, plus previous periods.

    The grid is generated per sku with ``sequence`` over the global range of
    periods (scalar subqueries), not by a cross join.
    """
    sold = (daily.groupBy("sku", FEATURE_PERIOD_END[frequency]("date").alias("date"))
            .agg(F.sum("quantity").alias("quantity")))
    lo = sold.select(F.min("date")).scalar()
    hi = sold.select(F.max("date")).scalar()
    grid = (sold.select("sku").distinct()
            .select("sku", F.explode(period_days(lo, hi, frequency)).alias("date"))
            .withColumn("date", FEATURE_PERIOD_END[frequency]("date")))
    dense = (grid.join(sold, ["sku", "date"], "left")
             .withColumn("quantity", F.coalesce("quantity", F.lit(0)).cast("long")))
    w = Window.partitionBy("sku").orderBy("date")
    for i in range(1, lags + 1):
        dense = dense.withColumn(f"quantity_prev_{i}_{frequency}",
                                 F.coalesce(F.lag("quantity", i).over(w), F.lit(0)).cast("long"))
    return dense


def weather_sales(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Per (sku, day) sales joined to that day's weather rows (inner)."""
    per_day = (daily.groupBy("sku", "date")
               .agg(F.sum("quantity").cast("long").alias("quantity"),
                    money_sum("revenue").alias("revenue")))
    # The weather table has one row per day of a fixed location: a few
    # thousand rows, bounded by the calendar, so it is broadcast.
    w = weather.select(F.col("datetime").alias("date"), "temp_max", "temp_min", "precip_mm")
    return per_day.join(F.broadcast(w), "date", "inner").select(
        "sku", "date", "quantity", "revenue", "temp_max", "temp_min", "precip_mm")


def with_rebate_share(daily: DataFrame) -> DataFrame:
    return daily.select("date", "sku", "region", "channel",
                        rebate_share("revenue", "promotional_rebates").alias("percent_change"))
