"""Removal of lines whose template recurs across documents.

Lines are parsed by a log-template tree of fixed depth: token count, leading
tokens, then the remaining tokens in a fixed number of stretches.  A leaf
leaves one stretch open, so a field that varies between otherwise equal lines
is generalised; numbers are generalised everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.columns import using
from stockpulse.llm.components import loose
from stockpulse.session import reliable_checkpoint

#: Leading tokens on the tree's second level and stretches below it.
LEADING, STRETCHES = 2, 4


def _templates(tokens: Column, least: int) -> Column:
    """(size, template) for each leaf that a line falls into; none for lines under ``least`` tokens."""
    def leaf(n: int) -> Column:
        size = F.size(tokens)
        step = F.ceil((size - LEADING) / STRETCHES).cast("int")
        return F.struct(size.alias("size"), F.xxhash64(
            F.lit(n), size, F.slice(tokens, F.lit(1), LEADING + n * step),
            F.slice(tokens, LEADING + (n + 1) * step + 1, size)).alias("template"))

    return F.when(F.size(tokens) >= least, F.array(*[leaf(n) for n in range(STRETCHES)]))


def drop_recurring_lines(docs: DataFrame, min_tokens: int = 5, min_repeated: int = 60) -> DataFrame:
    """``docs`` (doc_id, text, ...) with recurring lines removed from ``text``.

    A template recurs if at least two documents hold it.  Neighbouring lines
    that recur in the same documents are one passage, however it is wrapped,
    and go if its tokens times those documents reach ``min_repeated``:
    30-token passages from the second document on, 5-token notices from the
    twelfth.  Neighbouring lines that share only their first document count as
    a passage of two documents.  Lines of fewer than ``min_tokens`` tokens
    always stay and end a passage.  The document with the smallest doc_id
    keeps its line, so nothing is lost from the corpus; repeats inside one
    document are left alone.  A line's tokens are split at white space.

    All columns and rows are kept; a column dropped_lines (replacing one of
    that name) holds the removed lines' sorted numbers, from 0, and is empty
    where nothing changed.  A null text stays null, a text without any line
    left becomes empty.  Rows with equal doc_id count as one document, rows
    without one never keep a recurring line of another document.
    """
    docs = docs.drop("dropped_lines")
    words = F.array_remove(F.split(F.regexp_replace("line", r"\d+", "0"), r"\s+"), "")
    leaves = reliable_checkpoint(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                    F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .select("doc_id", "text_hash", "number", F.inline(using(words, lambda t: _templates(t, min_tokens)))))
    recurring = (leaves.groupBy("template", "doc_id").agg(F.max("size").alias("size")).groupBy("template")
                 .agg(F.count("doc_id").alias("documents"), F.min("doc_id").alias("keeper"),
                      F.bit_xor(F.xxhash64("doc_id")).alias("holders"))
                 .where("documents > 1"))
    text = ["doc_id", "text_hash"]
    lines = (leaves.join(loose(recurring), "template").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy(*text, "number", "keeper")
             .agg(F.first("size").alias("size"), F.max(F.struct("documents", "holders")).alias("held")))

    def passage(*same: str) -> Column:
        """Equal for neighbouring lines of a text that are alike in ``same``."""
        return F.col("number") - F.row_number().over(Window.partitionBy(*text, *same).orderBy("number"))

    def tokens(*same: str) -> Column:
        return F.sum("size").over(Window.partitionBy(*text, *same))

    dropped = (lines.withColumn("shared", passage("keeper")).withColumn("alike", passage("keeper", "held"))
               .withColumn("repeated", F.greatest(
                   2 * tokens("keeper", "shared"), F.col("held.documents") * tokens("keeper", "held", "alike")))
               .where(F.col("repeated") >= min_repeated).groupBy(*text)
               .agg(F.sort_array(F.collect_set("number")).alias("dropped_lines"))
               .select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), "dropped_lines"))
    kept = using(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped_lines")),
        lambda number: F.get(lines, number)), "\n"))
    joined = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("of_id"))
                       & (F.xxhash64("text") == F.col("of_hash")), "left")
    return (joined.withColumn("text", F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(kept))
            .select(*docs.columns, F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines")))
