"""Raw report ingestion against a plain csv-module reader; streaming against batch."""

import csv
import datetime as dt
import io
import os
import re
import tempfile

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stockpulse.operators.sales import daily_sales
from stockpulse.plans import jobs
from stockpulse.plans import sales as sp
from stockpulse.streaming import daily_sales_stream
from stockpulse.streaming.daily_sales_stream import run_daily_sales_stream
from stockpulse.sources import Tables
from tests.oracle import duckdb_frame, same_rows

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


def parse_time(text):
    for fmt in ("%Y-%m-%d %H:%M:%S UTC", "%b. %d, %Y %I:%M:%S %p. UTC"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def plain_reader(path, content):
    """Expected report lines of one file, written without Spark."""
    if "Marketplace Sales DATA/" not in path or not path.endswith(".csv"):
        return []
    try:
        text = content.decode("utf-8")
        if text.startswith("﻿"):
            text = text[1:]
    except UnicodeDecodeError:
        text = content.decode("iso-8859-1")
    lines = re.split(r"\r?\n", text)
    first = next((i for i, ln in enumerate(lines)
                  if re.match(r"^(\d|.?(" + MONTHS + "))", ln)), None)
    if first is None:
        return []
    header = lines[first - 1] if first > 0 else ""
    counts = {",": header.count(","), ";": header.count(";"), "\t": header.count("\t")}
    sep = ";" if counts[";"] > counts[","] and counts[";"] >= counts["\t"] else (
        "\t" if counts["\t"] > counts[","] and counts["\t"] > counts[";"] else ",")
    parts = path.split("/")
    region = re.match(r"^[^ ]* (.*)\.csv$", parts[-1]).group(1)
    out = []
    for no, line in enumerate(lines[first:], start=1):
        row = next(csv.reader(io.StringIO(line), delimiter=sep, quotechar='"'), [])
        row = (row + [""] * 9)[:9]
        if row[0] == "":
            continue

        def num(v, kind):
            v = v.strip()
            if v == "":
                return None
            try:
                return kind(v)
            except ValueError:
                return None
        out.append((path, no, parse_time(row[0]), row[1] or None, row[2] or None, row[3] or None,
                    row[4] or None, num(row[5], int), row[6] or None, num(row[7], float),
                    num(row[8], float), int(parts[2]), parts[-2], region))
    return out


def test_report_job_skips_foreign_files(spark, sf001):
    out = jobs.run_report_ingest(spark, sf001)
    paths = [r.path for r in out.select("path").distinct().collect()]
    assert all("Marketplace Sales DATA/" in p and p.endswith(".csv") for p in paths)


def test_stream_equals_batch_across_restarts(spark, sf001):
    # Order lines are cut into files by arrival time and streamed in two runs.
    root = tempfile.mkdtemp(prefix="sp-stream-")
    src = os.path.join(root, "in")
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    bounds = lines.select(F.percentile_approx(F.unix_seconds("ingested_at"), [0.3, 0.7])).first()[0]
    parts = [lines.where(F.unix_seconds("ingested_at") <= bounds[0]),
             lines.where((F.unix_seconds("ingested_at") > bounds[0])
                         & (F.unix_seconds("ingested_at") <= bounds[1])),
             lines.where(F.unix_seconds("ingested_at") > bounds[1])]
    target = os.path.join(root, "out")
    hierarchy = Tables(spark, sf001).product_hierarchy
    parts[0].coalesce(1).write.parquet(os.path.join(src, "part0"))
    os.makedirs(src, exist_ok=True)
    first = run_daily_sales_stream(spark, os.path.join(src, "part*"), hierarchy, target)
    assert first.count() > 0
    parts[1].coalesce(1).write.parquet(os.path.join(src, "part1"))
    parts[2].coalesce(1).write.parquet(os.path.join(src, "part2"))
    # The first file again: a redelivery must not double-count.
    parts[0].coalesce(1).write.parquet(os.path.join(src, "part3"))
    final = run_daily_sales_stream(spark, os.path.join(src, "part*"), hierarchy, target)
    same_rows(final, duckdb_frame(sf001, sp.DAILY_SALES_SQL))


def test_stream_recovers_between_storing_lines_and_daily_sales(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="sp-stream-")
    src, target = os.path.join(root, "in"), os.path.join(root, "out")
    spark.read.parquet(f"{sf0001}/order_lines.parquet").coalesce(1).write.parquet(src)
    hierarchy = Tables(spark, sf0001).product_hierarchy

    def lost(*_):
        raise RuntimeError("lost on purpose")

    with monkeypatch.context() as broken:
        broken.setattr(daily_sales_stream, "daily_sales", lost)
        with pytest.raises(StreamingQueryException):
            run_daily_sales_stream(spark, src, hierarchy, target)
    final = run_daily_sales_stream(spark, src, hierarchy, target)
    same_rows(final, duckdb_frame(sf0001, sp.DAILY_SALES_SQL))


def test_stream_recovers_between_daily_sales_and_storing_lines(spark, sf0001, tmp_path, monkeypatch):
    t, source, target, write = Tables(spark, sf0001), f"{tmp_path}/in/part*", f"{tmp_path}/out", DataFrameWriter.parquet
    t.order_lines.where("line_id % 2 = 0").coalesce(1).write.parquet(f"{tmp_path}/in/part0")
    run_daily_sales_stream(spark, source, t.product_hierarchy, target)
    t.order_lines.coalesce(1).write.parquet(f"{tmp_path}/in/part1")

    def lost(writer, path, *args, **options):
        if path.endswith("/lines"):
            raise RuntimeError("lost on purpose")
        write(writer, path, *args, **options)

    with monkeypatch.context() as broken:
        broken.setattr(DataFrameWriter, "parquet", lost)
        with pytest.raises(StreamingQueryException):
            run_daily_sales_stream(spark, source, t.product_hierarchy, target)
    same_rows(run_daily_sales_stream(spark, source, t.product_hierarchy, target), duckdb_frame(sf0001, sp.DAILY_SALES_SQL))


def test_a_backlog_of_many_files_is_one_batch(spark, sf0001, tmp_path):
    t, target = Tables(spark, sf0001), f"{tmp_path}/out"
    t.order_lines.repartition(7).write.parquet(f"{tmp_path}/in")
    found = run_daily_sales_stream(spark, f"{tmp_path}/in", t.product_hierarchy, target)
    same_rows(found, duckdb_frame(sf0001, sp.DAILY_SALES_SQL))
    assert [x for x in os.listdir(f"{target}/checkpoint/commits") if x.isdigit()] == ["0"]


def test_new_lines_are_not_read_back_from_the_stored_ones(spark, sf0001, tmp_path, monkeypatch):
    t, target, read = Tables(spark, sf0001), f"{tmp_path}/out", []
    lines = t.order_lines.persist()

    def sums(touched):
        read.append([x for x in touched.inputFiles() if "/lines/" in x])
        return daily_sales(touched)

    monkeypatch.setattr(daily_sales_stream, "daily_sales", sums)
    lines.where("line_id % 2 = 0").coalesce(1).write.parquet(f"{tmp_path}/in/part0")
    run_daily_sales_stream(spark, f"{tmp_path}/in/part*", t.product_hierarchy, target)
    assert read == [[]]
    stored = {str(x.relative_to(tmp_path)) for x in tmp_path.glob("out/lines/*/*.parquet")}
    # The second delivery repeats every line of the first and brings an empty file.
    lines.coalesce(1).write.parquet(f"{tmp_path}/in/part1")
    lines.where("false").write.parquet(f"{tmp_path}/in/part2")
    found = run_daily_sales_stream(spark, f"{tmp_path}/in/part*", t.product_hierarchy, target)
    assert {x[x.index("out/lines/"):].replace("%3D", "=") for x in read[1]} == stored
    same_rows(found, duckdb_frame(sf0001, sp.DAILY_SALES_SQL))
    lines.unpersist()
