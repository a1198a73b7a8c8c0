"""Packing: pieces against the tokenizer itself, places against one-by-one best fit."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockpulse.llm import packing, queries

#: Made-up texts: empty, odd white space, several scripts, the string of a special token, one long word.
TEXTS = [None, "", " ", "It's  a\n\n test 123!", "日本語 текст é́  x y", "<|endoftext|>", "a  <|endoftext|> \n<|endoftext|><|endoftext", "a" * 5000,
         "word " * 700, "\t\r\n \x00 \U0001f600'll we'Ve", "१२३ ½ ²", "the end"]


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_hold_the_tokenizers_ids(spark):
    rng = random.Random(5)
    mixed = ["".join(rng.choice("ab C1,.'\n\té日  ßs") for _ in range(60)) for _ in range(200)]
    texts = TEXTS + mixed
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = defaultdict(list)
    for row in packing.token_pieces(docs, queries.tokenizer_file(), 100).collect():
        pieces[row.doc_id].append(row)
    encode = tokenizer()
    for doc_id, text in enumerate(texts):
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for n, row in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
            assert (row.piece, row.start) == (n, at) and (row.length == 100 or n == 0)
            at += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start:at].tobytes())
        assert at == len(ids)


def one_by_one(lengths, capacity):
    """Sequences' remaining capacities after plain best-fit decreasing."""
    left = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(left) if room >= length]
        if fits:
            left[min(fits, key=lambda i: left[i])] -= length
        else:
            left.append(capacity - length)
    return sorted(left)


@pytest.mark.parametrize("seed", range(25))
def test_plan_is_best_fit_decreasing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 16, 50, 100])
    lengths = [min(capacity, 1 + int(rng.expovariate(3 / capacity))) for _ in range(rng.randrange(400))]
    used, counts = defaultdict(int), Counter(lengths)
    plan = packing.plan_best_fit(counts, capacity)
    for length in counts:
        assert sum(last - first + 1 for n, first, last, *_ in plan if n == length) == counts[length]
    for length, first, last, per, sequence, _ in plan:
        for k in range(last - first + 1):
            used[sequence + k // per] += length
    assert sorted(capacity - n for n in used.values()) == one_by_one(lengths, capacity)


def test_places_are_gapless_and_complete(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame(
        [(i, "word " * rng.randrange(300), "clash") for i in range(300)] + [(7, "again", "clash")] * 3,
        "doc_id long, text string, sequence_id string").repartition(7)
    placed = queries.pack(docs).collect()
    sequences = defaultdict(list)
    for row in placed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= queries.SEQUENCE_LENGTH
    assert len(sequences) == len(one_by_one([r.length for r in placed], queries.SEQUENCE_LENGTH))
    assert len({r.doc_id for r in placed}) == 300


def test_empty_table_and_bad_lengths(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert queries.pack(nothing).collect() == []
    pieces = spark.createDataFrame([(5, 0, 0), (None, 0, 0)], "length long, block int, nth long")
    assert {r.length: r.offset for r in packing.best_fit(pieces, 5).collect()} == {5: 0, None: None}
    with pytest.raises(ValueError, match="lengths"):
        packing.best_fit(pieces, 4)
