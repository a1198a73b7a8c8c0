"""Recurring lines: what goes, what stays, and odd rows."""

import pytest

from stockpulse.llm.line_templates import drop_recurring_lines

SCHEMA = "doc_id long, text string, dropped_lines string, template int, size int"


def cleaned(spark, texts, **options):
    rows = texts if isinstance(texts[0], tuple) else list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "clash", 1, 2) for i, t in rows], SCHEMA).repartition(5)
    found = drop_recurring_lines(docs, **options)
    assert found.columns == ["doc_id", "text", "template", "size", "dropped_lines"]
    return sorted(map(tuple, found.select("doc_id", "text", "dropped_lines").collect()), key=repr)


def test_passage_goes_from_all_but_the_first_document(spark):
    passage = " ".join(f"word{chr(97 + i % 26)}{'x' * (i // 26)}" for i in range(55))
    own = [f"Document {name} has a sentence of its own about {name * 2}." for name in ("ant", "bee", "cow")]
    texts = [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}\n{passage}", own[2]]
    assert cleaned(spark, texts) == [(0, texts[0], []), (1, own[1], [0, 2]), (2, own[2], [])]


@pytest.mark.parametrize("width", [20, 13, 6])
def test_wrapped_passage_goes_as_a_whole(spark, width):
    words = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}word" for i in range(60)]
    lines = [" ".join(words[i:i + width]) for i in range(0, 60, width)]
    passage = "\n".join(lines)
    texts = [f"First document\n{passage}", f"{passage}\nSecond document", f"Third\n{lines[1]}"]
    found = cleaned(spark, texts)
    assert found[0] == (0, texts[0], [])
    assert found[1] == (1, "Second document", list(range(len(lines))))


def test_variable_fields_and_numbers_are_generalised(spark):
    names = "anna bert cleo dora emil fred gina hans ines jane kurt lena mona".split()
    notice = [f"Posted on day {i} by the member {name} of this forum" for i, name in enumerate(names)]
    texts = [f"{line}\nshort line {name}" for line, name in zip(notice, names)]
    found = cleaned(spark, texts)
    assert found[0] == (0, texts[0], [])
    assert {i: text for i, text, _ in found[1:]} == {i: f"short line {n}" for i, n in enumerate(names) if i}


def test_rare_short_and_repeated_lines_stay(spark):
    texts = ["All rights reserved.\nYes.", "All rights reserved.\nYes.", "one two three four five six",
             "one two three four five six", "\n".join(["the same line again and again and again"] * 50)]
    assert cleaned(spark, texts) == [(i, t, []) for i, t in enumerate(texts)]


def test_odd_rows(spark):
    line = "a line of more than a few words that comes again " * 3
    rows = [(1, None), (2, ""), (3, line), (3, line), (4, line), (None, line), (None, None), (5, "\n\n" + line),
            (6, "w " * 60_000), (7, line * 4000)]
    assert cleaned(spark, rows) == sorted([
        (1, None, []), (2, "", []), (3, line, []), (3, line, []), (4, "", [0]), (None, "", [0]), (None, None, []),
        (5, "\n", [2]), (6, "w " * 60_000, []), (7, line * 4000, [])], key=repr)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_recurring_lines(empty).collect() == []
