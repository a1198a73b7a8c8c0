"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np

from stockpulse.llm.repeats import collapse_repeats, periodic_runs


def has_period(words, period):
    return all(a == b for a, b in zip(words, words[period:], strict=False))


def by_trial(words):
    found = set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            run = words[start:end]
            if len(run) >= max(24, 3 * period) and not any(has_period(run, p) for p in range(1, period)):
                found.add((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found)


def made_up_words(rng):
    """Random words in which some stretches go round, alone, next to each other and one in the other."""
    letters = rng.choice([2, 3, 50])
    words = []
    for _ in range(rng.randint(1, 5)):
        part = [rng.randrange(letters) for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.7:
            part = (part * 9)[:rng.randint(0, 300)]
        words += part
    return words * rng.choice([1, 1, 1, 3])


def test_runs_equal_those_found_by_trial():
    rng, some = random.Random(3), 0
    for _ in range(400):
        words = made_up_words(rng)
        expected = by_trial(words)
        some += len(expected)
        assert periodic_runs(np.array([w * 2654435761 for w in words], np.int64)) == expected, words
    assert some > 400


def test_long_periods_are_found():
    rng = np.random.default_rng(1)
    for period in (9, 1000, 3333):
        passage = rng.integers(0, 2**62, period)
        around = rng.integers(0, 2**62, (2, 500))
        words = np.concatenate([around[0], np.tile(passage, 4)[:3 * period], around[1]])
        assert periodic_runs(words) == [(500, 3 * period, period)]


def collapsed(spark, *texts):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    rows = sorted(collapse_repeats(docs).collect())
    assert len(rows) == len(texts)
    return [([tuple(run) for run in row.runs], row.text) for row in rows]


def test_repeated_words_go_and_odd_texts_stay(spark):
    loop = " ".join(["a b\n\tc"] * 10)
    found = collapsed(spark, None, "", " \n ", "one two  three", f"x {loop} a y", f"x {loop} a y", "no " * 23, "no " * 24)
    assert found[:4] == [([], ""), ([], ""), ([], ""), ([], "one two three")]
    assert found[4] == found[5] == ([(1, 31, 3)], "x a b c y")
    assert found[6] == ([], " ".join(["no"] * 23)) and found[7] == ([(0, 24, 1)], "no")


def test_an_empty_table_stays_empty(spark):
    assert collapsed(spark) == []
