"""Learning from labelled documents: which ones count, and scoring all others."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are kept for measuring; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> tuple[list[str | None], np.ndarray]:
    """Texts and labels (true for 1) of at most ``limit`` documents that are not held out.

    ``labels`` has doc_id and the column ``label``, 0 or 1; null labels are left out.
    Documents are taken in the order of a hash of their id, so the sample is
    spread over the table and the same each time.  A document that occurs in
    several rows counts once for each of its labels, with its smallest text.
    """
    order = F.xxhash64("doc_id")
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", (F.col(label) == 1).alias("is_one"), order.alias("place"))
              .orderBy("place", "doc_id", "is_one").limit(limit))
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "place", "is_one")
            .agg(F.min("text").alias("text")).select("place", "is_one", "text").toPandas()
            .sort_values(["place", "is_one", "text"], kind="stable"))
    return [x or None for x in rows["text"]], rows["is_one"].to_numpy(bool)


def probability(docs: DataFrame, model: tuple, log_odds: Callable[[str | None, tuple], float]) -> Column:
    """A column with the probability that ``model`` gives to each whole ``text``; null counts as empty."""
    # Pickled here, with its class, so that the workers need not have this package.
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = cloudpickle.loads(shared.value)
        for texts in batches:
            odds = np.array([log_odds(text, known) for text in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return scored(docs["text"])
