"""Benchmark overlap against a direct search for every window."""

import random
import re

import pytest

from stockpulse.llm.contamination import contaminated, overlaps, text_key


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, length):
    ws, hit, names = words(text), set(), set()
    for item_id, item in items:
        iw = words(item)
        size = min(length, len(iw))
        for k in range(len(iw) - size + 1 if iw else 0):
            for at in range(len(ws) - size + 1):
                if ws[at:at + size] == iw[k:k + size]:
                    hit.update(range(at, at + size))
                    names |= {str(item_id)} - {"None"}
    return len(ws), len(hit), sorted(names)


@pytest.mark.parametrize("length", [13, 3])
def test_hits_match_direct_search(spark, length):
    rng = random.Random(length)
    vocabulary = ["a", "b", "The", "É", "é", "x1", "rare", "日本"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([20, 13, 12, 40, 1, 2, 3, 4, 5, 30])]
    items += [(3, items[3][1]), (None, items[0][1]), (77, None), (78, "-- !"), (12, items[1][1])]
    texts = [None, "", "...", "a", "rare", say(500)]
    for _ in range(25):
        source = words(rng.choice(items[:10])[1])
        cut = rng.randrange(len(source) + 1)
        texts.append(say(rng.randrange(20)) + "; " + ", ".join(source[:cut]).upper() + "!" + " ".join(source[cut:]))
    items = [x for x in items if length == 3 or len(words(x[1])) != 1] + [(90, "unheard of words only")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[9], 0)],
                                 "doc_id long, text string, n_words int")
    result = overlaps(docs, spark.createDataFrame(items, "item_id int, text string"), length)
    found = {r.text_key: r for r in result.found.collect()}
    rows = result.documents.collect()
    keys = dict(docs.select("doc_id", text_key(docs.text)).where("doc_id > 0").collect())
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts[1:], 1):
        n_words, n_hit, names = expected(text, items, length)
        row = found.get(keys[i])
        assert [r.n_words for r in rows if r.doc_id == i] == [n_words]
        assert (row.n_hit if row else 0, row.item_ids if row else []) == (n_hit, names), text


def test_greek_abbreviations_match_whatever_surrounds_them(spark):
    text = "Η Δ.Σ. ΤΗΣ ΟΔΟΥ Σ'ΑΥΤΟ and Some more"
    docs = spark.createDataFrame([(1, text), (2, f"Before {text}, after")], "doc_id long, text string")
    items = spark.createDataFrame([("i", text)], "item_id string, text string")
    assert sorted(r.n_hit for r in overlaps(docs, items).found.collect()) == [len(words(text))] * 2


def test_share_and_empty_tables(spark):
    rows = spark.createDataFrame([(0, 0), (1, 20), (1, 21)], "hit long, words long")
    assert [r[0] for r in rows.select(contaminated(rows.hit, rows.words)).collect()] == [False, True, False]
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a b")], "item_id string, text string")
    assert overlaps(docs, items.limit(0)).found.collect() == []
    assert overlaps(docs.limit(0), items).documents.collect() == []
    assert overlaps(docs, items).found.first().item_ids == ["i"]
