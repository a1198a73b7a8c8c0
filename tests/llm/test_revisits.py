"""Revisits: canonical URLs, validators, merged headers and the as-of join."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stockpulse.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id string, url string, captured_at timestamp, status int, headers string, body string, page int, part int"
START = datetime(2024, 3, 1)


def resolve(spark, rows):
    found = resolve_revisits(spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)).collect()
    return {r.record_id: r for r in found}, found


def at(hours):
    return START + timedelta(hours=hours)


def test_canonical_urls(spark):
    same = ["http://Example.com", "https://example.com:443/", "http://u:p@EXAMPLE.com.:80/#top", "//example.com/"]
    other = ["http://example.com/A", "http://example.com/?q", "http://example.com:81/", None]
    frame = spark.createDataFrame([(u,) for u in same + other], "url string")
    found = [r[0] for r in frame.select(canonical_url(F.col("url"))).collect()]
    assert found == ["example.com/"] * 4 + ["example.com/A", "example.com/?q", "example.com:81/", None]


def test_validators_and_merged_headers(spark):
    stored = 'Content-Type: text/html\r\nETag: "a"\r\nSet-Cookie: x=1\r\nSet-Cookie: y=2\r\nServer: one\r\nbroken line'
    rows = [
        ("r1", "http://a.b/", at(0), 200, stored, "body"),
        ("ok", "https://A.b/#x", at(30), 304, 'etag: W/"a"\nserver: two:2\nContent-Length: 0\nDate: now', None),
        ("other", "http://a.b/", at(31), 304, 'ETag: "b"', None),
        ("none", "http://a.b/", at(32), 304, None, None),
        ("r2", "http://c.d/", at(0), 200, "Last-Modified: Monday", "second"),
        ("date", "http://c.d/", at(1), 304, "Last-Modified: Monday", None),
        ("r3", "http://e.f/", at(5), 200, None, "third"),
        ("bare", "http://e.f/", at(6), 304, None, None), ("early", "http://e.f/", at(5), 304, None, None),
        ("nowhere", None, at(6), 304, None, None), ("never", "http://e.f/", None, 304, None, None),
        ("r4", "http://e.f/", at(5.5), 200, None, None), ("r5", "http://e.f/", at(5.5), 404, None, "gone"),
    ]
    found, _ = resolve(spark, rows)
    assert {k: (r.outcome, r.source_id, r.body) for k, r in found.items()} == {
        "ok": ("resolved", "r1", "body"), "other": ("changed", "r1", None), "none": ("changed", "r1", None),
        "date": ("resolved", "r2", "second"), "bare": ("resolved", "r3", "third"), "early": ("missing", None, None),
        "nowhere": ("missing", None, None), "never": ("missing", None, None)}
    assert [tuple(f) for f in found["ok"].headers] == [
        ("content-type", "text/html"), ("set-cookie", "x=1"), ("set-cookie", "y=2"), ("etag", 'W/"a"'),
        ("server", "two:2"), ("date", "now")]


def test_latest_earlier_response_wins(spark):
    rng = random.Random(6)
    rows = [(f"{kind}{n:03}", f"http://h{rng.choice('aaaab')}.org/", at(rng.randrange(200)), status, None, body)
            for kind, status, body in (("full", 200, "b"), ("seen", 304, None)) for n in range(150)]
    rows += [rows[0], rows[-1], rows[-1]]
    _, found = resolve(spark, rows)
    expected = []
    for record, url, when, status, _, _ in rows:
        if status == 304:
            before = [(t, r) for r, u, t, s, _, _ in rows if s == 200 and u == url and t < when]
            expected.append((record, max(before)[1] if before else None))
    assert sorted((r.record_id, r.source_id) for r in found) == sorted(expected)
    assert all((r.body == "b") == (r.source_id is not None) for r in found)


def test_empty_table(spark):
    assert resolve(spark, [])[1] == []
