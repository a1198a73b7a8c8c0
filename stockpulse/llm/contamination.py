"""Benchmark items that occur in documents, found by a prefix-filtered set join.

An item's window occurs in a document only if all of its shingles do, so it is
enough to look where its rarest shingle occurs.  Documents are read once, to
note where they hold any shingle of any item with the words around it; each
window is then joined by its rarest shingle alone, placed by the shingle's
offset, bounded by the document's length and compared word by word.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.columns import ascii_lower, using
from stockpulse.llm.components import loose
from stockpulse.session import reliable_checkpoint

#: Words are runs of digits, letters A-Z and a-z and anything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE = 4
#: Bits of the first test for shingles of items.  More items let more shingles pass it, never fewer.
FILTER_BITS = 1 << 22


class Overlap(NamedTuple):
    #: doc_id, text_key, n_words of every document
    documents: DataFrame
    #: text_key, n_hit, spans, item_ids of every text that holds a window
    found: DataFrame


def text_key(text: Column) -> Column:
    """Identifies a text; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def words(text: Column) -> Column:
    return _split(ascii_lower(F.coalesce(text, F.lit(""))))


def _positions(ws: Column, length: Column) -> Column:
    """Where runs of ``length`` words start in ``ws``."""
    return F.when(F.size(ws) >= length, F.sequence(F.lit(0), F.size(ws) - length)).otherwise(
        F.array().cast("array<int>"))


def _word_hashes(ws: Column) -> Column:
    # In full lower case: what is equal with A-Z in lower case stays equal, the rest is told apart later.
    # Only word by word, as the lower case of a capital sigma depends on the letters around it.
    return F.transform(ws, lambda w: F.xxhash64(F.lower(w)))


def _shingle(hashes: Column, at: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(hashes, at + k) for k in range(length)])


def _windows(items: DataFrame, length: int) -> DataFrame:
    """(window, item_ids): distinct runs of ``length`` words of the items; a shorter item is one run."""
    runs = using(words(F.col("text")), lambda ws: F.when(F.size(ws) > 0, F.transform(
        _positions(ws, F.least(F.size(ws), F.lit(length))), lambda at: F.slice(ws, at + 1, F.lit(length)))))
    return (items.select(F.col("item_id").cast("string").alias("item_id"), F.explode(runs).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))


def _slot(value: Column) -> tuple[Column, Column]:
    """The 64-bit word and the bit in it that stand for a hash."""
    slot = value.bitwiseAND(F.lit(FILTER_BITS - 1))
    return F.shiftrightunsigned(slot, 6).cast("int"), slot.bitwiseAND(F.lit(63)).cast("int")


def _bit_filter(hashes: DataFrame, name: str) -> Column:
    """A constant array of FILTER_BITS / 64 words in which the bit of every hash is set."""
    word, bit = _slot(F.col(name))
    rows = (hashes.select(word.alias("word"), bit.alias("bit")).groupBy("word")
            .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).collect())
    bits = ["0"] * (FILTER_BITS // 64)
    for row in rows:
        bits[row.word] = str(row.bits)
    return F.split(F.lit(",".join(bits)), ",").cast("array<bigint>")


def _in_filter(bits: Column, value: Column) -> Column:
    word, bit = _slot(value)
    return F.getbit(F.get(bits, word), bit) == 1


def overlaps(docs: DataFrame, items: DataFrame, window: int = 13) -> Overlap:
    """Where windows of ``items`` (item_id, text) occur in ``docs`` (doc_id, text).

    A window is ``window`` consecutive words of an item; an item with fewer
    words, but not none, is one window.  n_hit counts the document's words
    that lie in an occurrence of any window, spans are these occurrences as
    (start, end) in words, and item_ids are the sorted ids, as strings, of the
    items they come from.  Null and empty texts have no words.  Repeated items
    count once, items without an id count as hits but are not listed, copies
    of a document are searched once.
    """
    windows = reliable_checkpoint(_windows(items, window))
    length, offset, hashes = F.least(F.size("window"), F.lit(SHINGLE)), F.col("offset"), F.col("hashes")
    parts = reliable_checkpoint(
        windows.select("window", length.alias("length"), _word_hashes(F.col("window")).alias("hashes"),
                       F.explode(_positions(F.col("window"), length)).alias("offset"))
        .select("window", "length", "offset", F.get(hashes, offset).alias("first"), F.coalesce(*[
            F.when(F.col("length") == n, _shingle(hashes, offset, n)) for n in range(1, SHINGLE + 1)]).alias("hash")))
    lengths = sorted(r[0] for r in parts.select("length").distinct().collect())  # at most SHINGLE numbers
    firsts, bits = _bit_filter(parts, "first"), _bit_filter(parts, "hash")
    none = F.array().cast("array<struct<at:int,hash:bigint>>")

    def shingles(hashes: Column, length: int) -> Column:
        at = F.filter(_positions(hashes, F.lit(length)), lambda at: _in_filter(firsts, F.get(hashes, at))
                      & _in_filter(bits, _shingle(hashes, at, length)))
        return F.transform(at, lambda at: F.struct(at.alias("at"), _shingle(hashes, at, length).alias("hash")))

    def surrounded(found: Column) -> Column:
        """The words around each shingle; only texts that have one are split with their own letters."""
        back = F.lit(window)
        near = using(words(F.col("text")), lambda ws: F.transform(found["notes"], lambda note: F.struct(
            note["at"].alias("at"), note["hash"].alias("hash"), F.greatest(note["at"] - back, F.lit(0)).alias("from"),
            F.slice(ws, F.greatest(note["at"] - back, F.lit(0)) + 1, 2 * back).alias("near"))))
        return F.struct(found["n_words"].alias("n_words"), F.when(F.size(found["notes"]) > 0, near).alias("notes"))

    lowered = _word_hashes(_split(F.coalesce("text", F.lit(""))))
    scan = using(using(lowered, lambda hashes: F.struct(
        F.size(hashes).cast("long").alias("n_words"),
        F.concat(none, *[shingles(hashes, n) for n in lengths]).alias("notes"))), surrounded)
    scanned = reliable_checkpoint(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), scan.alias("scan")))
    notes = (scanned.where("scan.notes is not null").groupBy("text_key").agg(F.first("scan").alias("scan"))
             .select("text_key", "scan.n_words", F.inline("scan.notes")))
    seen = notes.groupBy("hash").agg(F.count("*").alias("n"))
    rarest = (parts.join(seen, "hash", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "hash")).alias("rare"))
              .where("rare.n > 0").select("window", "rare.offset", "rare.hash"))
    start, size = F.col("at") - F.col("offset"), F.size("window")
    matches = (notes.join(loose(rarest), "hash").where((start >= 0) & (start + size <= F.col("n_words")))
               .where(F.slice("near", start - F.col("from") + 1, size) == F.col("window"))
               .select("text_key", "window", F.struct(start.alias("start"), (start + size).alias("end")).alias("span")))
    matches = reliable_checkpoint(matches)
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, span: F.struct(
        (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))).alias("n"),
        F.greatest(done["end"], span["end"]).alias("end")))["n"]
    spans = matches.groupBy("text_key").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    named = (matches.select("text_key", "window").distinct().join(windows, "window")
             .select("text_key", F.explode("item_ids").alias("item_id"))
             .groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    found = (spans.withColumn("n_hit", covered.cast("long")).join(named, "text_key", "left")
             .select("text_key", "n_hit", "spans",
                     F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
    return Overlap(scanned.select("doc_id", "text_key", "scan.n_words"), found)


def contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """True if at least one word in ``share`` is hit."""
    return (n_hit > 0) & (share * n_hit >= n_words)
