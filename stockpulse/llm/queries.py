"""The corpus operators applied to the corpus tables, with production parameters.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import (
    contamination,
    html_text,
    labelled,
    lattice,
    line_templates,
    packing,
    quality,
    simhash,
    token_files,
    toxicity,
    url_rules,
)
from stockpulse.llm.components import loose
from stockpulse.session import checkpoint_dir

SEQUENCE_LENGTH = 2048
#: The id that ends a document in token files.
END_ID = 2

#: Words in a SimHash shingle, and the bits in which near-duplicates may differ.
SIMHASH_WORDS, SIMHASH_BITS = 4, 4

#: Cosine from which vectors are near-duplicates.
NEAR_COSINE = 0.98

#: Labelled documents that a classifier is fitted on, at most.
LABELLED_SAMPLE = 6000
#: Probability of good quality from which a document is kept, and of toxicity from which it is toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.5

#: Which pages a crawl may use: host (with all hosts below it), start of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The text of the byte-level BPE tokenizer in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into as few 2048-token sequences as best-fit decreasing finds."""
    return pack(_table(spark, sf_dir, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    """One row per piece of a document: its place in a training sequence."""
    pieces = packing.token_pieces(docs, tokenizer_file(), SEQUENCE_LENGTH)
    return packing.best_fit(pieces, SEQUENCE_LENGTH).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the files they were written to."""
    folder = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4()}"
    token_files.write_tokens(_table(spark, sf_dir, "documents"), folder, tokenizer_file(), END_ID)
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, sf_dir, "pages"), rules)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def documents_without_recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(_table(spark, sf_dir, "documents"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document lies in 13-word windows of benchmark items, and of which items."""
    documents, found = contamination.overlaps(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("item_ids", F.array().cast("array<string>"))
    return documents.join(loose(found), "text_key", "left").select(
        "doc_id", "n_words", n_hit.cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        contamination.contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def _judged(docs: DataFrame, score: Column, least: float) -> DataFrame:
    return docs.select("doc_id", labelled.held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Each document's probability of good quality, learned from ``labels.quality``."""
    model = quality.fit(*labelled.labelled_texts(docs, labels, "quality", LABELLED_SAMPLE))
    return labelled.probability(docs, model, quality.log_odds)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = _table(spark, sf_dir, "documents")
    return _judged(docs, quality_score(docs, _table(spark, sf_dir, "labels")), GOOD_FROM)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = _table(spark, sf_dir, "documents")
    model = toxicity.fit(*labelled.labelled_texts(docs, _table(spark, sf_dir, "labels"), "toxic", LABELLED_SAMPLE))
    return _judged(docs, labelled.probability(docs, model, toxicity.log_odds), TOXIC_FROM)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return html_text.main_text(_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the first of each group is kept."""
    found = lattice.near_vectors(_table(spark, sf_dir, "embeddings"), NEAR_COSINE)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
