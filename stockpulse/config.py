"""Defaults shared by the jobs and queries.

Every relative-date operator takes an explicit ``as_of`` date instead of the
current date, so two runs over the same tables give the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Region code -> warehouse code of the seller's fulfilment network.
REGION_TO_WAREHOUSE = {
    "USA": "US",
    "US": "US",
    "UK": "UK",
    "CA": "CA",
    "IT": "DE",
    "DE": "DE",
    "FR": "DE",
    "ES": "DE",
    "AU": "DE",
}

AS_OF = dt.date(2024, 7, 1)


@dataclass(frozen=True)
class ForecastConfig:
    top_n_skus: int = 1000
    min_rows_per_sku: int = 100
    horizon_days: int = 180
    interval_z: float = 1.2816  # 80 % two-sided normal interval


@dataclass(frozen=True)
class PriceSensingConfig:
    top_n_skus: int = 1000
    history_years: int = 1
    curve_points: int = 100
    price_std_span: float = 2.0
    quantity_std_span: float = 1.0
    min_rows_per_group: int = 14
    excluded_months: tuple = (5, 6, 7, 8)


@dataclass(frozen=True)
class StockStatusConfig:
    other_channels_factor: float = 1.25
    overstock_cover_days: int = 180
    demand_weeks: int = 8
    horizon_days: int = 180


@dataclass(frozen=True)
class RecommenderConfig:
    lower_bound: float = 0.9
    upper_bound: float = 1.1
    candidates: int = 50
    horizon_days: int = 120
    min_stock: float = 20.0
    stockout_day_penalty: float = 5.0
    elasticity_clip: tuple = (-5.0, -1.0)


@dataclass(frozen=True)
class StockoutConfig:
    history_years: int = 3
    expected_wait_years: float = 100.0


@dataclass(frozen=True)
class RateModelConfig:
    past_days: int = 120
    test_fraction: float = 0.3
    validation_fraction: float = 0.15
    category_columns: tuple = field(
        default=(
            "campaign",
            "content_unit",
            "external_lt_1",
            "external_lt_2",
            "internal_lt_1",
            "internal_lt_2",
        )
    )
