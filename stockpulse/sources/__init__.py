"""Sources (Parquet tables, raw report files) and sinks (tables, CSV)."""

from stockpulse.sources.sinks import export_csv, replace_table, run_database
from stockpulse.sources.tables import Tables, load, read_weather, require_columns

__all__ = ["Tables", "load", "read_weather", "require_columns", "replace_table", "run_database",
           "export_csv"]
