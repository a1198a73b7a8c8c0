"""Reading the seller's input tables.

Each table is one Parquet dataset under a base folder, ``<base>/<name>.parquet``.
Only the columns a query uses are read: Spark prunes the scan and pushes the
query's filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each input must carry (the rest of a table is ignored).
REQUIRED_COLUMNS = {
    "order_lines": ("line_id", "clean_datetime", "sku", "quantity", "channel",
                    "region", "total", "promotional_rebates", "type",
                    "sales_table", "ingested_at"),
    "product_hierarchy": ("marketplace_sku", "im_sku", "marketplace",
                          "marketplace_sales_table", "level_1", "level_2",
                          "level_3", "level_4", "level_5", "channel", "region"),
    "stock_levels": ("im_sku", "warehouse_code", "available", "upload_date_max"),
    "arrivals": ("container_ref", "im_sku", "warehouse_code",
                 "expected_arrival_date", "intransit_quantity"),
    "price_reference": ("sku", "region", "date", "price"),
    "lead_times": ("sku", "product_lead_time_days"),
    "holidays": ("ds", "region", "holiday"),
    "weather": ("datetime",),
    "rate_frame": ("date", "campaign", "content_unit", "previous_week_rate",
                   "click_rate"),
    "report_files": ("path", "content"),
}


# Declared schemas of the input tables.  Reading with a declared schema skips
# Spark's schema-inference pass over the Parquet footers.
TABLE_SCHEMAS = {
    "order_lines": "line_id BIGINT, clean_datetime TIMESTAMP, sku STRING, quantity INT, "
                   "channel STRING, region STRING, total DOUBLE, promotional_rebates DOUBLE, "
                   "type STRING, sales_table STRING, order_ref STRING, description STRING, "
                   "ingested_at TIMESTAMP",
    "product_hierarchy": "marketplace_sku STRING, im_sku STRING, marketplace STRING, "
                         "marketplace_sales_table STRING, level_1 STRING, level_2 STRING, "
                         "level_3 STRING, level_4 STRING, level_5 STRING, channel STRING, "
                         "region STRING",
    "stock_levels": "im_sku STRING, warehouse_code STRING, available DOUBLE, "
                    "upload_date_max TIMESTAMP",
    "arrivals": "container_ref STRING, im_sku STRING, warehouse_code STRING, "
                "expected_arrival_date DATE, intransit_quantity DOUBLE",
    "price_reference": "sku STRING, region STRING, date DATE, price DOUBLE",
    "lead_times": "sku STRING, product_lead_time_days INT",
    "holidays": "ds DATE, region STRING, holiday STRING",
    "weather": "datetime DATE, temp_max DOUBLE, temp_min DOUBLE, precip_mm DOUBLE, "
               "humidity DOUBLE, wind_kmh DOUBLE",
    "rate_frame": "date TIMESTAMP, campaign STRING, content_unit STRING, "
                  "previous_week_rate DOUBLE, external_lt_1 STRING, external_lt_2 STRING, "
                  "internal_lt_1 STRING, internal_lt_2 STRING, click_rate DOUBLE",
    "report_files": "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY",
}


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Raise a ValueError naming the missing columns, else return ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` under folder ``base`` and check its columns."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return require_columns(df, REQUIRED_COLUMNS.get(name, ()), name)


class Tables:
    """Lazy accessor: ``Tables(spark, base).order_lines`` is a DataFrame.

    Each table is loaded once per instance, and ``shared(name, build)`` keeps
    one DataFrame for an intermediate several branches of a query use, so the
    plan refers to a single relation and identical shuffles can be reused.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.shared(name, lambda: load(self.spark, self.base, name))

    def shared(self, name: str, build) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = build()
        return self._frames[name]


WEATHER_SCHEMA = ("datetime DATE, temp_max DOUBLE, temp_min DOUBLE, precip_mm DOUBLE, "
                  "humidity DOUBLE, wind_kmh DOUBLE")


def read_weather(spark: SparkSession, path: str, columns=("temp_max", "temp_min", "precip_mm"),
                 schema: str = WEATHER_SCHEMA) -> DataFrame:
    """Daily weather from CSV files with a header line, keeping the chosen measures."""
    df = spark.read.option("header", True).schema(schema).csv(path)
    return df.select("datetime", *columns)
