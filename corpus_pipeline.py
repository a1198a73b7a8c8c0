"""From raw documents to packed training sequences, in stages.

Every stage takes the session, the documents that the one before it left and
the folder of the corpus tables.  ``run`` writes each stage's result as
Parquet below the shared checkpoint folder and reads it again for the next, so
a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import contamination, line_templates, queries, simhash
from stockpulse.llm.components import loose
from stockpulse.session import checkpoint_dir

#: A document must keep one in so many of its characters when recurring lines go.
SCRAP = 5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return docs.where(queries.quality_score(docs, labels) >= queries.GOOD_FROM)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs in earlier ones; n_chars follows the text.

    A document that keeps less than one in SCRAP of its characters was a copy
    of others but for a line or so; it goes as a whole, or that line would stay
    behind as a document of its own.
    """
    before = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name, so not one of them
    cleaned = line_templates.drop_recurring_lines(docs.withColumn(before, F.length("text")))
    changed = F.size("dropped_lines") > 0
    return (cleaned.where(~changed | (SCRAP * F.length("text") >= F.col(before)))
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(
                docs.schema["n_chars"].dataType)).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group.

    Documents without an id belong to no group.  Of rows equal in doc_id and
    text one is kept, even if they differ in other columns; so is one of those
    with the same text and no id.
    """
    found = simhash.near_duplicates(docs, queries.SIMHASH_WORDS, queries.SIMHASH_BITS)
    extra = found.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("extra")).where("extra")
    return docs.join(extra.select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in windows of benchmark items."""
    documents, found = contamination.overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    bad = (documents.select("text_key", "n_words").distinct().join(found, "text_key")
           .where(contamination.contaminated(F.col("n_hit"), F.col("n_words"))).select(F.col("text_key").alias("bad_text")))
    return docs.join(loose(bad), contamination.text_key(F.col("text")) == F.col("bad_text"), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' pieces and their places in training sequences."""
    return queries.pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
