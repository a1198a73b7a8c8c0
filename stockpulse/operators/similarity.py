"""Series-similarity embeddings of skus.

The correlation embedding represents each sku by the top singular vectors of
the sku-by-sku correlation matrix of daily quantity series, without ever
forming that matrix or any sku pair: with Z the standardised series (one row
per sku, one column per day), the correlation matrix is Z Z^T / (D - 1), so
its leading eigenvectors are the left singular vectors of Z.  Only the
days-by-days Gramian Z^T Z is assembled (bounded by the calendar, not by the
catalogue); each sku's row of U is formed on the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import reliable_checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package


#: Series that are written out day by day at a time.
BATCH = 1024


def varying_series(daily: DataFrame) -> tuple[DataFrame, int, int]:
    """(sku, day, sold): the sale days of every sku and their quantities, with the first day of all and the number of days.

    Days without sales are not stored; ``standardised`` fills them in.  Series
    that are the same on all days have no correlation and are left out.
    """
    per_day = daily.groupBy("sku", F.unix_date("date").alias("day")).agg(
        F.coalesce(F.sum("quantity").cast("double"), F.lit(0.0)).alias("sold"))
    series = reliable_checkpoint(per_day.groupBy("sku").agg(F.collect_list(F.struct("day", "sold")).alias("_s"))
                                 .select("sku", "_s.day", "_s.sold"))
    first, last = series.select(F.min(F.array_min("day")), F.max(F.array_max("day"))).first()
    if first is None:
        return series, 0, 0
    days, low, high = last - first + 1, F.array_min("sold"), F.array_max("sold")
    return series.where((low < high) | ((F.size("sold") < days) & (high != 0))), first, days


def standardised(batch: pd.DataFrame, first: int, days: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some skus at a time and their quantities on all days, centred and scaled to unit sample deviation."""
    for at in range(0, len(batch), BATCH):
        some = batch.iloc[at:at + BATCH]
        place = np.repeat(np.arange(len(some)) * days - first, some["day"].map(len)) + np.concatenate(some["day"].to_numpy())
        z = np.bincount(place, np.concatenate(some["sold"].to_numpy()), len(some) * days).reshape(-1, days)
        z -= z.mean(axis=1, keepdims=True)
        yield some["sku"].to_numpy(), z / z.std(axis=1, ddof=1, keepdims=True)


def gramian(series: DataFrame, first: int, days: int) -> np.ndarray:
    """Z^T Z of the matrix whose rows are the standardised series.

    Every task adds up its own rows' product; the products are then summed
    matrix row by matrix row, so the driver receives one matrix whatever the
    number of tasks.
    """
    def products(batches):
        total = 0
        for batch in batches:
            for _, z in standardised(batch, first, days):
                total = total + z.T @ z
        if not np.isscalar(total):
            yield pd.DataFrame({"at": range(len(total)), "line": list(total)})

    def added(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": lines["at"][:1], "line": [np.sum(np.stack(lines["line"]), axis=0)]})

    kind = "at int, line array<double>"
    lines = series.mapInPandas(products, kind).groupBy("at").applyInPandas(added, kind).collect()
    return np.array([line for _, line in sorted(map(tuple, lines))])


def correlation_embedding(daily: DataFrame, k: int = 20) -> DataFrame:
    """(sku, component, value, singular_value): each sku's entries of the top-``k``
    left singular vectors of the standardised series matrix Z.

    One distributed pass builds the days-by-days Gramian Z^T Z; its
    eigenvectors V and singular values s are found on the driver (the matrix
    is bounded by the number of days), and every sku's row u = z V / s is
    computed per Arrow batch with V broadcast.  No sku pair is ever formed.
    """
    series, first, days = varying_series(daily)
    spark = daily.sparkSession
    gram = gramian(series, first, days)
    if not len(gram):
        return spark.createDataFrame([], "sku string, component int, value double, singular_value double")
    evals, evecs = np.linalg.eigh(gram)
    order = np.argsort(evals)[::-1]
    keep = [i for i in order[:k] if evals[i] > 1e-9 * max(evals.max(), 1.0)]
    sv = np.sqrt(evals[keep])
    basis = spark.sparkContext.broadcast(evecs[:, keep] / sv)
    singular = [float(v) for v in sv]

    def project(batches):
        for batch in batches:
            for skus, z in standardised(batch, first, days):
                yield pd.DataFrame({"sku": skus, "u": list(z @ basis.value)})

    u = series.mapInPandas(project, "sku string, u array<double>")
    return (u.select("sku", F.posexplode("u").alias("component", "value"))
            .withColumn("singular_value", F.element_at(F.array(*[F.lit(v) for v in singular]),
                                                       F.col("component") + 1))
            .withColumn("component", F.col("component").cast("int")))
