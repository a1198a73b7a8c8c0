"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stockpulse",
                  warehouse_dir: str | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the library is tuned for.

    AQE re-plans joins and partition counts at run time (skewed sku keys are
    split by the skew-join rule); the session zone is pinned to UTC.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.driver.memory", driver_memory))
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    return (builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            # Small shuffles feed generators that multiply rows (candidate
            # prices, horizon days); keep at least this much parallelism.
            .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used by ``DataFrame.checkpoint``.

    Taken from the context, else from ``spark.checkpoint.dir``.  Only a local
    session may fall back to a fresh folder of its own; a cluster must name a
    shared folder, because executors can be lost and a machine-local folder
    would be lost with them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="stockpulse-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The rows are kept in memory (spilling to disk) while the checkpoint is
    written, so the input is computed once rather than once for the action
    and again for the files; the cached copy is released afterwards.
    """
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def scratch_root(spark: SparkSession) -> str:
    """A folder for tables a job writes when the caller gives none."""
    root = checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "tables")


def stored(df):
    """Write ``df`` in the shared scratch folder and read it back.

    For a costly result that several branches of a query read, each with other
    columns: Spark would compute it for each of them.
    """
    path = os.path.join(scratch_root(df.sparkSession), f"stored-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_by_key(df, *keys):
    """Hash-partition ``df`` by ``keys`` into the session's shuffle partition count.

    Used right before a generator multiplies the rows (candidate prices, the
    days of a horizon, the days of a run): adaptive execution sizes a plain
    ``repartition(keys)`` by the data *before* the generator and may fold it
    into a single task, while a repartition with an explicit count is kept.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)
