"""Writing results.

``replace_table`` is the replace-write of a result table.  Every write makes a
new version, a table of its own, and then one catalog change points the
result's name at it.  Readers see the old result or the new one, never a mix,
and a write that fails leaves the old one in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_DATABASES: dict = {}


def run_database(spark: SparkSession) -> str:
    """A database of this session's run, stored under the shared checkpoint folder.

    Jobs called without a target database write their tables here: a fresh
    location per run, so no earlier output is ever replaced or removed.
    """
    from stockpulse.session import scratch_root

    key = spark.sparkContext.applicationId
    if key not in _RUN_DATABASES:
        run = uuid.uuid4().hex[:12]
        name = f"stockpulse_run_{run}"
        location = f"{scratch_root(spark)}/{run}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
        _RUN_DATABASES[key] = name
    return _RUN_DATABASES[key]


def replace_table(df: DataFrame, name: str, database: str | None = None,
                  partition_by=None) -> DataFrame:
    """Write ``df`` as the new version of the result ``name`` and return the written rows.

    ``name`` becomes a view of the version ``<name>__<run>``.  Earlier versions
    stay until their owner drops them; a plain table of that name, which cannot
    be replaced by a view in one step, is refused before anything is written.
    """
    spark = df.sparkSession
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    full = f"{database}.{name}" if database else name
    if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType != "VIEW":
        raise ValueError(f"{full} is a plain table; rename it first")
    version = f"{full}__{uuid.uuid4().hex[:12]}"
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * FROM {version}")
    return spark.table(version)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV export with a header line, as the planners download it."""
    df.write.mode("errorifexists").option("header", True).csv(path)
