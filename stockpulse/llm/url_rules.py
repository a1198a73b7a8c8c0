"""Allow and block rules for URLs, by host and path prefix.

A sort-merge range join.  A rule's canonical key is its host with the labels
reversed, a slash and its path (``com.example//en/``), so everything below the
rule is one interval of the sorted keys, and intervals of rules either nest or
do not meet.  URLs and rules are sorted together once; a sweep then carries
the stack of nested rules that the last rule opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.columns import ascii_lower


def url_part(url: Column, part: int) -> Column:
    """The host (1) or path (2) of ``url``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    # No host holds a slash, so one host's keys cannot start another's.
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Per distinct rule, its key and the rules open there: itself last, after all that enclose it."""
    own = (rules.select(ascii_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
           .where("host is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
           .withColumn("key", _key(_labels(F.col("host")), F.col("path"))))
    entry = F.struct(F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"),
                     "verdict", "key").alias("entry")
    starts = own.select(F.col("key").alias("inner"), F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")),
        lambda n: _key(_labels(F.col("host")), F.substring(F.col("path"), F.lit(1), n)))).alias("key"))
    return (starts.join(own.select("key", entry), "key").groupBy("inner")
            .agg(F.sort_array(F.collect_list("entry")).alias("stack")).withColumnRenamed("inner", "key"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", lanes: int | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict.  A rule fits its host and all hosts
    below it if the URL's path starts with the rule's; of those that fit, the
    one with most characters in host and path wins.  Of equal rules with
    different verdicts the alphabetically last one holds, so block beats
    allow.  Without a fitting rule, rule is null and the verdict ``default``.
    A null URL or one without ``://`` has an empty host and path.  Repeated
    rows are judged and returned as often as they occur.

    URLs are dealt by hash into ``lanes`` (default: four per shuffle
    partition), each swept on its own with a copy of the rules, so one host
    with most of the URLs is no hot spot and no rule set has to fit in memory.
    """
    spark = pages.sparkSession
    lanes = lanes or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    urls = (pages.select("page_id", ascii_lower(url_part(F.col("url"), 1)).alias("host"),
                         url_part(F.col("url"), 2).alias("path"))
            .withColumn("lane", F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(lanes)).cast("int"))
            .withColumn("labels", _labels(F.col("host")))
            # A URL is below its own host and each shorter one that a rule could name.
            .withColumn("level", F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(depth)))))
            .withColumn("key", _key(F.slice("labels", F.lit(1), F.col("level")), F.col("path"))).drop("labels"))
    opened = rule_stacks(rules).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    sweep = Window.partitionBy("lane").orderBy("key", F.col("level").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    fitting = F.filter(F.last("stack", ignorenulls=True).over(sweep), lambda r: F.col("key").startswith(r["key"]))
    judged = (urls.unionByName(opened, allowMissingColumns=True).withColumn("stack", fitting)
              .where("level is not null")
              .withColumn("best", F.try_element_at("stack", F.lit(-1)))
              # Rows of one page lie in one lane, so this needs no further shuffle.
              .groupBy("lane", "page_id", "host", "path")
              .agg(F.max(F.struct("best.size", "best.rule", "best.verdict")).alias("best"),
                   F.sum((F.col("level") == 1).cast("int")).alias("copies")))
    return (judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
