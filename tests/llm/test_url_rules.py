"""URL rules against a direct comparison of every URL with every rule."""

import random

from stockpulse.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"), ("Example.ORG", "", "block"),
         ("example.org", "/a", "allow"), ("example.org", "/a/b/", "block"), ("a.b.example.org", "/a", "block"),
         ("net", "/fr/", "allow"), (None, "/x", "block")]


def expected(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [(len(h) + len(p), h.lower() + p, v) for h, p, v in RULES if h
            and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_rules_fit_hosts_below_and_longest_wins(spark):
    rng = random.Random(3)
    hosts = ["com", "example.com", "www.example.com", "WWW.Example.com", "notexample.com", "x.net", "net",
             "example.org", "a.b.example.org", "c.a.b.example.org", "É.org", "", "example.com.", "a..b"]
    paths = ["", "/", "/en", "/en/", "/en/1?x=/fr/", "/es/é", "/fr/#top", "/a", "/ab", "/a/b/c", "?q=://", "#/en/"]
    urls = [s + h + p for s in ("http://", "https://") for h in hosts for p in paths]
    urls += [None, "", "no scheme", "://", "a\nb://example.com/en/", "http://x.com/" + "y" * 50_000,
             "http://" + "a." * 2000 + "example.com/en/"]
    rows = [(i, u, "clash") for i, u in enumerate(urls)] + [(0, urls[0], "clash")] * 2 + [(None, urls[1], "clash")]
    rng.shuffle(rows)
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules).collect()
    key = repr
    assert sorted(map(tuple, found), key=key) == sorted(((i, *expected(u)) for i, u, _ in rows), key=key)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0), default="block").collect()] == [
        (1, "a.b", "/c", None, "block")]
