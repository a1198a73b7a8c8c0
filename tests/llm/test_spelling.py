"""Spelling variants against a comparison of every word with every other."""

import random
from collections import Counter

import pytest

from stockpulse.llm import spelling


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_comparison(counts):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if one_letter_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        found[word] = (form, n, len(near), form and counts[form])
    roots = {}
    for word in counts:
        roots[word] = word
        while found[roots[word]][0]:
            roots[word] = found[roots[word]][0]
    return {word: (form, roots[word], *rest) for word, (form, *rest) in found.items()}


def rows_of(frame):
    rows = frame.select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len({row.word for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def test_variants_equal_those_found_by_comparison(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abnoéß") for _ in range(rng.randint(1, 7))) for _ in range(900)] + ["ab" * 300, "ab" * 299 + "a"]
    text = [rng.choice(words[:rng.randint(1, len(words))]) for _ in range(20_000)] + words[-2:] * 3
    counts = {w: n for w, n in Counter(text).items() if len(w) >= 3 and n >= 2}
    docs = spark.createDataFrame([(" ".join(text[i::40]).upper().replace("É", "é"), 1) for i in range(40)], "text string, word int")
    expected = by_comparison(counts | {})
    # Upper case turned the sharp s into two letters, so count those words as they now stand.
    assert any("ß" in w for w in counts)
    counts = {w: n for w, n in Counter("".join(w.replace("ß", "ss") + " " for w in text).split()).items()
              if len(w) >= 3 and n >= 2}
    expected = by_comparison(counts)
    assert sum(form is not None for form, *_ in expected.values()) > 100
    assert rows_of(spelling.spelling_variants(docs, 3, 2)) == expected


def test_small_tiles_give_the_same_pairs(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choice("amnz") for _ in range(rng.randint(3, 6))): rng.randint(1, 9) for _ in range(600)}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    whole = sorted(spelling.near_words(vocabulary).collect())
    assert whole == sorted(spelling.near_words(vocabulary, tile_size=8).collect())
    assert {r.word: r.n_near for r in whole} == {
        w: k for w in counts if (k := sum(one_letter_apart(w, x) for x in counts))}


def test_chains_of_forms_lead_to_the_last(spark):
    words = {"abcdef": 1, "abcdeg": 2, "abcdhg": 4, "abcihg": 8, "abjihg": 16, "akjihg": 32}
    docs = spark.createDataFrame([((w + "-") * n,) for w, n in words.items()], "text string")
    found = rows_of(spelling.spelling_variants(docs, 5, 1))
    assert {root for _, root, *_ in found.values()} == {"akjihg"}


def test_words_are_counted_without_holding_many_texts(spark, capsys):
    docs = spark.createDataFrame([("Émile émile EMILE emile",), ("ab-abc1abcd_ABCDE÷fghij",), (None,), ("語abc語",)], "text string")
    counts = spelling.word_counts(docs, 3, 1)
    assert {r.word: r.n for r in counts.collect()} == {
        "Émile": 1, "émile": 1, "emile": 2, "abc": 2, "abcd": 1, "abcde÷fghij": 1}
    counts.explain()
    plan = capsys.readouterr().out
    # A Python worker would get thousands of texts at once.
    assert "Aggregate" in plan and "Python" not in plan and "MapIn" not in plan


def test_odd_texts_and_tables(spark):
    docs = spark.createDataFrame([(None,), ("",), ("123 ąąąąą",), ("Hello hello HELLO",)], "text string")
    assert rows_of(spelling.spelling_variants(docs)) == {"hello": (None, "hello", 3, 0, None)}
    assert rows_of(spelling.spelling_variants(docs.limit(0))) == {}
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, times=1)
