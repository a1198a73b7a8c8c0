"""Packing of tokenized documents into fixed-length training sequences.

``token_pieces`` turns texts into pieces of at most one sequence length and
``best_fit`` places pieces, so that no sequence overflows and few are needed.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.tokens import byte_level_ranks, text_encoder
from stockpulse.session import reliable_checkpoint

PIECE_SCHEMA = ("doc_id {doc_type}, piece int, start long, length long, ids_crc32 long, "
                "block int, nth long")


def token_pieces(docs: DataFrame, tokenizer_json: str, max_length: int, end_id: int = 0) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``max_length``.

    ``docs`` has doc_id and text; a null text counts as empty.  A document is
    its text's ids (the string of an added token, such as <|endoftext|>, gives
    that token's id) and then ``end_id``, so even an empty one has a piece.  A longer document gives
    full pieces, of which only the first may be shorter.  Repeated rows give
    repeated pieces.

    Returns doc_id, piece (from 0), start (ids before it), length, ids_crc32
    (of its little-endian unsigned 32-bit ids), and block and nth: the task
    that made the piece and how many pieces of its length that task had made
    before, which ``best_fit`` uses to number pieces without sorting them.

    ``tokenizer_json`` is the text of a byte-level BPE tokenizer file; it is
    sent to the workers, which need no file of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(byte_level_ranks(tokenizer_json))

    def cut(batches):
        import zlib

        import numpy as np

        encode = text_encoder(*shared.value)
        block, made = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(text), end_id).astype("<u4")
                ends = range(len(ids) - (len(ids) - 1) // max_length * max_length, len(ids) + 1, max_length)
                start = 0
                for piece, end in enumerate(ends):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:end].tobytes()),
                                 block, made[length]))
                    made[length] += 1
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "block", "nth"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, PIECE_SCHEMA.format(doc_type=kind))


class Capacities:
    """Segment tree over remaining capacities: which have an open sequence."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        i = self.leaves + capacity
        self.open[i] = is_open
        while i > 1:
            i //= 2
            self.open[i] = self.open[2 * i] or self.open[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``."""
        i = self.leaves + length
        if not self.open[i]:
            while i > 1 and (i % 2 or not self.open[i + 1]):
                i //= 2
            if i <= 1:
                return None
            i += 1
        while i < self.leaves:
            i = 2 * i if self.open[2 * i] else 2 * i + 1
        return i - self.leaves


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over all pieces, given how many there are of each length.

    Pieces of one length are alike, so a run of them is placed at once where
    placing them one by one would put them.  Returns rows (length, first,
    last, per_sequence, first_sequence, offset): pieces first..last of that
    length fill sequences from first_sequence on, per_sequence in each, side
    by side from offset.  The number of rows depends on the capacity alone
    (a sequence's remainder at least halves each time it is used).
    """
    tree, runs, plan, opened = Capacities(capacity), defaultdict(list), [], 0

    def keep(left: int, first: int, n: int) -> None:
        if left and n:
            runs[left].append((first, n))
            tree.mark(left, True)

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            left = tree.tightest(length)
            if left is None:
                left, first, n = capacity, opened, -(-(total - placed) // (capacity // length))
                opened += n
            else:
                first, n = runs[left].pop()
                if not runs[left]:
                    tree.mark(left, False)
            per = left // length
            full = min(n, (total - placed) // per)
            if full:
                plan.append((length, placed, placed + full * per - 1, per, first, capacity - left))
                placed += full * per
                keep(left - per * length, first, full)
            if full < n and placed < total:
                rest = total - placed
                plan.append((length, placed, total - 1, rest, first + full, capacity - left))
                placed = total
                keep(left - rest * length, first + full, 1)
                full += 1
            keep(left, first + full, n - full)
    return plan


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces into sequences of ``capacity`` tokens by best-fit decreasing.

    ``pieces`` has length, block and nth as ``token_pieces`` makes them, and
    any other columns but sequence_id and offset, which are added (replacing
    such columns).  The pieces of a sequence lie side by side from offset 0.
    A piece of null length gets no place; lengths outside 1..capacity raise
    ValueError.  An empty table stays empty.

    Only the number of pieces of each length reaches the driver, at most
    ``capacity`` rows; each piece then looks up its own place by its rank
    among the pieces of its length.
    """
    spark = pieces.sparkSession
    pieces = reliable_checkpoint(pieces.drop("sequence_id", "offset"))
    by_block = pieces.where("length is not null").groupBy("length", "block").agg(F.count("*").alias("n"))
    totals = dict(by_block.groupBy("length").agg(F.sum("n")).limit(capacity + 1).collect())
    if any(not 1 <= length <= capacity for length in totals):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan = spark.createDataFrame(
        plan_best_fit(totals, capacity),
        "of_length long, first long, last long, per long, first_sequence long, at long")
    before = by_block.select("length", "block", (F.sum("n").over(
        Window.partitionBy("length").orderBy("block")) - F.col("n")).alias("before"))
    rank, slot = F.col("before") + F.col("nth"), F.col("rank") - F.col("first")
    return (pieces.join(before, ["length", "block"], "left").withColumn("rank", rank)
            .join(F.broadcast(plan), (F.col("length") == F.col("of_length"))
                  & F.col("rank").between(F.col("first"), F.col("last")), "left")
            .select(*pieces.columns,
                    (F.col("first_sequence") + F.floor(slot / F.col("per"))).alias("sequence_id"),
                    (F.col("at") + slot % F.col("per") * F.col("length")).alias("offset")))
