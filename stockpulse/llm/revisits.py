"""Not-modified captures of a web crawl, completed from earlier full responses.

A crawler that is told "304 Not Modified" stores a revisit record without a
body.  Each is joined as of its time to the latest earlier full response of
its URL; if the validators agree, it gets that response's body and headers,
updated as HTTP caches update them (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.columns import ascii_lower, using
from stockpulse.llm.components import loose

#: Header fields of a 304 response that never replace the stored ones: they describe its connection or its missing body.
NOT_MERGED = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
              "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer",
              "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """``url`` as captures of one resource share it.

    Scheme, fragment, user, default port and a final dot of the host are
    dropped, the host is in lower case and an empty path is a slash.
    """
    part = lambda n: F.regexp_extract(url, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)", n)
    host = F.regexp_replace(ascii_lower(part(1)), r"\.?(:80|:443|:)?$", "")
    return F.concat(host, F.when(part(2).startswith("/"), part(2)).otherwise(F.concat(F.lit("/"), part(2))))


def header_fields(block: Column) -> Column:
    """The fields of a raw header block as (name, value), names in lower case; null has none."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda line: F.instr(line, ":") > 1)
    return F.transform(lines, lambda line: F.struct(
        ascii_lower(F.trim(F.substring_index(line, ":", 1))).alias("name"),
        F.trim(F.regexp_replace(line, r"^[^:]*:", "")).alias("value")))


def _field(fields: Column, name: str) -> Column:
    return F.get(F.filter(fields, lambda f: f["name"] == name), 0)["value"]


def _agree(new: Column, stored: Column) -> Column:
    """True if the validator that a 304 response names, its entity tag before its date, is the stored one's.

    A weak tag equals the strong one of the same text.  Without a validator it fits only a response without one.
    """
    tag = lambda fields: F.regexp_replace(_field(fields, "etag"), "^W/", "")
    date = lambda fields: _field(fields, "last-modified")
    return F.coalesce(F.when(tag(new).isNotNull(), tag(new) == tag(stored))
                      .when(date(new).isNotNull(), date(new) == date(stored))
                      .otherwise(tag(stored).isNull() & date(stored).isNull()), F.lit(False))


def merged_fields(stored: Column, new: Column) -> Column:
    """``stored`` with every field that ``new`` may replace or add taken from there."""
    return using(F.filter(new, lambda f: ~f["name"].isin(*NOT_MERGED)), lambda given: F.concat(
        F.filter(stored, lambda f: ~F.array_contains(given["name"], f["name"])), given))


def resolve_revisits(captures: DataFrame, span: str = "day") -> DataFrame:
    """Every not-modified capture with the response that it stands for.

    ``captures`` has record_id, url, captured_at, status, headers (the raw
    block) and body.  Rows with status 304 are revisits, rows with status 200
    and a body are full responses, others are ignored.  A revisit belongs to
    the latest response of its canonical URL that was captured before it (of
    several at one time, the one with the largest record_id).

    Returns record_id, url, captured_at, outcome, source_id, headers (name
    and value of each field) and body, one row per revisit.  outcome is
    resolved, changed (the validators differ) or missing (no earlier response,
    or no URL or time); only resolved ones have a body, the others keep their
    own headers.  Repeated revisits are resolved each, a repeated response
    counts once.

    The search runs on keys and times alone and by ``span`` of time, each of
    which hands on its last response, so a URL with most of the captures is
    spread over as many tasks as it has days.
    """
    rows = captures.select("record_id", "url", "captured_at", "status", "headers", "body").withColumn(
        "page", canonical_url(F.col("url"))).withColumn("part", F.date_trunc(span, "captured_at"))
    dated = "page is not null and captured_at is not null"
    revisits = rows.where("status = 304")
    full = (rows.where("status = 200 and body is not null").where(dated).groupBy("page", "captured_at", "record_id")
            .agg(F.max(F.struct("headers", "body")).alias("stored"), F.first("part").alias("part")))
    # One row for each time at which a page was captured, with the response of that time if there is one.
    times = (full.select("page", "part", "captured_at", F.struct("captured_at", "record_id").alias("source"))
             .unionByName(revisits.where(dated).select("page", "part", "captured_at"), allowMissingColumns=True)
             .groupBy("page", "part", "captured_at").agg(F.max("source").alias("source")))
    earlier = lambda keys, order: F.last("source", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    handed_on = (times.groupBy("page", "part").agg(F.max("source").alias("source"))
                 .select("page", "part", earlier(["page"], "part").alias("handed_on")))
    sources = (times.withColumn("within", earlier(["page", "part"], "captured_at"))
               .join(loose(handed_on), ["page", "part"])
               .select("page", "captured_at", F.coalesce("within", "handed_on").alias("source"))
               .where("source is not null"))
    stored = full.select(F.col("page").alias("of_page"), F.struct("captured_at", "record_id").alias("of"),
                         F.col("stored.body").alias("stored_body"), header_fields(F.col("stored.headers")).alias("stored"))
    joined = (revisits.drop("body", "part").join(loose(sources), ["page", "captured_at"], "left")
              .join(loose(stored), (F.col("page") == F.col("of_page"))
                    & (F.col("source.captured_at") == F.col("of.captured_at"))
                    & F.col("source.record_id").eqNullSafe(F.col("of.record_id")), "left")
              .withColumn("own", header_fields(F.col("headers"))))
    outcome = (F.when(F.col("source").isNull(), "missing").when(_agree(F.col("own"), F.col("stored")), "resolved")
               .otherwise("changed"))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", F.col("source.record_id").alias("source_id"),
        F.when(resolved, merged_fields(F.col("stored"), F.col("own"))).otherwise(F.col("own")).alias("headers"),
        F.when(resolved, F.col("stored_body")).alias("body"))
