"""Spelling variants: words one letter apart, grouped under their common form.

The vocabulary is held in tiles of words of equal length.  For every position
and letter of a tile there is a bit set of the words that have it there.  A
word looked up in the tile walks through its own letters and keeps two sets: the
words that agree so far and those with one error so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.columns import ascii_lower
from stockpulse.llm.components import loose
from stockpulse.session import reliable_checkpoint

LETTERS = "A-Za-zÀ-ÿ"
#: Words in a tile, and letters as a multiple of them.
TILE, USUAL_LENGTH = 8192, 32
#: Words that are looked up at a time.
STRIP = 256
#: What a look-up returns.
FOUND = pa.schema({"word": pa.string(), "n_near": pa.int64(), "best_n": pa.int64(), "best": pa.string()})

#: Letters are told apart by where they stand in the alphabet: up to e, up to n, and all others.
GROUPS = ("a-e", "f-n")
#: What one wrong letter can do to (length, letters of the first group, of the second).
STEPS = [(0, 0, 0), (0, 1, 0), (0, -1, 0), (0, 0, 1), (0, 0, -1), (0, 1, -1), (0, -1, 1),
         (1, 0, 0), (1, 1, 0), (1, 0, 1), (-1, 0, 0), (-1, -1, 0), (-1, 0, -1)]


def word_counts(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """(word, n): how often each run of letters (a to z, and U+00C0 to U+00FF) occurs in ``docs`` (text)."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{max(1, least_letters)},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("run")).groupBy(ascii_lower(F.col("run")).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def position_index(words: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Bit sets (position, letter, 64 words a number) of the ``words``, an array (word, position) of code points."""
    padded = np.zeros((-len(words) % 64 + len(words), words.shape[1]), words.dtype)
    padded[:len(words)] = words
    return np.stack([np.packbits(column == letters[:, None], axis=1, bitorder="little").view("<u8")
                     for column in padded.T])


def one_error(index: np.ndarray, known: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """For each row of ``asked`` (letter numbers) the bit set of indexed words exactly one letter from it.

    The index holds words as long as the asked ones, or one letter longer or
    shorter; ``known`` is the bit set of all of them.
    """
    longer = len(index) - asked.shape[1]
    exact = np.repeat(known[None], len(asked), axis=0)
    one = np.zeros_like(exact)
    for at, letter in enumerate(asked.T):
        agreed = exact & index[at, letter] if at < len(index) else np.zeros_like(exact)
        if longer == 0:  # another letter
            one &= index[at, letter]
            one |= exact ^ agreed
        elif longer == 1:  # the indexed word has a letter more, before this one
            one |= exact
            one &= index[at + 1, letter]
        else:  # the indexed word lacks this letter
            if at:
                one &= index[at - 1, letter]
            one |= exact
        exact = agreed
    return one | exact if longer == 1 else one


def _code_points(words: list[str]) -> np.ndarray:
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _looked_up(asked: list[str], words: list[str], counts: list[int]) -> pa.RecordBatch:
    """How many of ``words`` are near each of ``asked``, and the most frequent of them."""
    order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))  # so the first bit set is the best
    letters, numbers = np.unique(_code_points(asked), return_inverse=True)
    numbers = numbers.reshape(len(asked), -1)
    index = position_index(_code_points([words[i] for i in order]), letters)
    known = np.packbits(np.arange(64 * index.shape[2]) < len(words), bitorder="little").view("<u8")
    rows = []
    for at in range(0, len(asked), STRIP):
        near = one_error(index, known, numbers[at:at + STRIP])
        some = np.flatnonzero(near.any(axis=1))
        near = near[some]
        block = (near != 0).argmax(axis=1)
        bits = near[np.arange(len(some)), block]
        first = 64 * block + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
        for i, n, best in zip(some.tolist(), np.bitwise_count(near).sum(axis=1, dtype=np.int64).tolist(),
                              first.tolist(), strict=True):
            rows.append((asked[at + i], n, counts[order[best]], words[order[best]]))
    columns = zip(*rows, strict=True) if rows else [()] * len(FOUND)
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, FOUND.types, strict=True)], FOUND)


def near_words(vocabulary: DataFrame, tile_size: int = TILE) -> DataFrame:
    """(word, n_near, best_n, best) for the words of ``vocabulary`` (word, n) that have a near one.

    Two words are near if one inserted, deleted or replaced letter makes one
    of the other.  ``best`` is the near word with the largest n, the first in
    code-point order among equals.

    Tiles hold words of one length and of equal numbers of letters of each
    group.  An error changes these by one at most, so each tile is compared
    with few others.
    """
    kinds = ("length", "first", "second")
    of_group = [F.length(F.regexp_replace("word", f"[^{letters}]", "")) for letters in GROUPS]
    shape = F.struct(*[x.alias(kind) for x, kind in zip((F.length("word"), *of_group), kinds, strict=True)])
    shaped = vocabulary.select("word", "n", shape.alias("shape"))
    share = F.greatest(F.lit(1.0), F.col("shape.length") / USUAL_LENGTH) / (0.8 * tile_size)
    room = shaped.groupBy("shape").agg(F.count("*").alias("words")).select(
        "shape", F.ceil(F.col("words") * share).cast("int").alias("parts"))
    tiles = reliable_checkpoint(
        shaped.join(loose(room), "shape").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
        .groupBy("shape", "part").agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts")))
    # Tiles are paired by their numbers; the pairs are dealt out evenly before each fetches its words.
    numbers = tiles.select("shape", "part")
    reached = F.explode(F.array(*[F.struct(*[(F.col(f"shape.{kind}") + change).alias(kind) for kind, change in zip(
        kinds, step, strict=True)]) for step in STEPS])).alias("shape")
    pairs = (numbers.select(F.struct("shape", "part").alias("asked_tile"), reached).join(numbers, "shape")
             .select("asked_tile", F.struct("shape", "part").alias("tile")))
    asked = tiles.select(F.struct("shape", "part").alias("asked_tile"), F.col("words").alias("asked"))
    held = tiles.select(F.struct("shape", "part").alias("tile"), "words", "counts")
    parts = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def look_up(batches):
        # A batch can hold thousands of tiles, so only one pair at a time is turned into Python's strings.
        for batch in batches:
            for pair in zip(*batch.columns, strict=True):
                yield _looked_up(*[column.as_py() for column in pair])

    found = (loose(pairs).join(asked, "asked_tile").join(held, "tile").repartition(parts, "asked_tile", "tile")
             .select("asked", "words", "counts")
             .mapInArrow(look_up, "word string, n_near long, best_n long, best string"))
    best = F.min(F.struct((-F.col("best_n")).alias("rank"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("first")).select(
        "word", "n_near", (-F.col("first.rank")).alias("best_n"), F.col("first.word").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from each word ends.

    Every step joins the table with itself, so chains shorten to half.  Forms
    must not lead in a circle.
    """
    reached = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reliable_checkpoint(loose(reached).join(loose(further), "root", "left"))
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The words of ``docs`` (text) with the common form that each is a variant of.

    Words are runs of letters as ``word_counts`` finds them, with at least
    ``least_letters`` letters and ``least_count`` occurrences (n).  A word's
    form is its most frequent near word if that is at least ``times`` as
    frequent, which must be more than 1; root is where the forms end.  Returns
    word, form (or null), root (the word itself if it has no form), n, n_near
    (its near words) and form_n.  Null and letterless texts count for nothing.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    vocabulary = reliable_checkpoint(word_counts(docs, least_letters, least_count))
    is_form = F.col("best_n") >= times * F.col("n")
    joined = reliable_checkpoint(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best_n")).alias("form_n")))
    roots = last_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
