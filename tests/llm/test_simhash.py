"""SimHash: fingerprints against a bit-by-bit version, groups against all pairs."""

import random
import re

import xxhash

from stockpulse.llm.components import connected_components
from stockpulse.llm.simhash import near_duplicates, near_links


def fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest_reachable(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_groups_match_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    words = ["Alpha", "beta", "É", "x y", "gamma", "d", "eps", "zeta"]
    base = [" ".join(rng.choice(words) for _ in range(300)) for _ in range(4)]
    texts = [None, "", " \t\n", "one", "One", "two words", "a b c\x0bd e", "long " * 40_000]
    for text in base:
        for _ in range(12):  # near copies: a few words changed
            parts = text.split(" ")
            for _ in range(rng.randrange(3)):
                parts[rng.randrange(len(parts))] = "new"
            texts.append(" ".join(parts))
    rows = [(i, t, 1) for i, t in enumerate(texts, 5)] + [(5, None, 1), (9, texts[4], 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = near_duplicates(docs, 4, 4).collect()
    assert len(found) == len(rows)
    prints = {i: fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r.doc_id: r.component_id for r in found} == lowest_reachable(prints, linked)


def test_links_connect_everything_within_the_radius(spark):
    rng = random.Random(2)
    near = [sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(500)]
    values = list({x ^ c for c in (0, 2**64 - 1, rng.getrandbits(64)) for x in near} |
                  {rng.getrandbits(64) for _ in range(500)})
    signed = [(x - 2**64 if x >= 2**63 else x,) for x in values]
    links = near_links(spark.createDataFrame(signed, "fingerprint long"), 4, tile_size=50)
    found = [(r.a % 2**64, r.b % 2**64) for r in links.collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in found)
    every = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
    assert len(found) < len(every) / 3
    assert lowest_reachable(values, found) == lowest_reachable(values, every)


def test_components_of_odd_graphs(spark):
    chain = [(i, i + 1) for i in range(100, 170)]
    star = [(500, i) for i in range(501, 560)]
    pairs = [*chain, *star, (7, 3), (3, 7), (3, 7), (9, 9), (None, 1), (1, None)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    want = {n: 100 for n in range(100, 171)} | {n: 500 for n in range(500, 560)} | {3: 3, 7: 3}
    assert len(found) == len(want) and dict(found) == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 4, 4).collect() == []
