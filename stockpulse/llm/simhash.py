"""SimHash near-duplicates: fingerprints, exact search in tiles, groups."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.components import connected_components, loose
from stockpulse.session import reliable_checkpoint, spread_by_key

#: Fingerprints in a tile.  Two tiles are compared at a time, in strips.
TILE = 65536


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, fingerprint long).

    Words are runs of anything but space and the control characters 9 to 13;
    A-Z count as lower case.  A shingle is ``shingle`` consecutive words
    joined by a space (a shorter text is one shingle) and is hashed by XXH64
    with seed 42.  A bit is set if it is set in over half of the hashes,
    repeats included.  Null, empty and blank texts have fingerprint 0.
    """
    def mark(batches):
        import numpy as np
        import xxhash

        def of(text):
            words = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space count
            if not words:
                return 0
            joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
            last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
            first = np.concatenate([[0], ends[:len(last) - 1] + 1])
            hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42)
                                  for a, b in zip(first.tolist(), last.tolist(), strict=True)), "<u8", len(last))
            ones = np.zeros(64, np.int64)
            for at in range(0, len(hashes), 65536):
                ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1,
                                      bitorder="little").sum(0, dtype=np.int64)
            return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])

        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [of(x) for x in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(mark, f"doc_id {kind}, fingerprint long")


def _halves() -> tuple[Column, Column]:
    value = F.col("fingerprint")
    return (F.bit_count(F.shiftrightunsigned(value, 32)).alias("high"),
            F.bit_count(value.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))


def _tiles(distinct: DataFrame, size: int) -> DataFrame:
    """Rows (high, low, tile, members): fingerprints of equal population counts, at most ``size`` together."""
    counted = distinct.select("fingerprint", *_halves())
    room = (counted.groupBy("high", "low").agg(F.count("*").alias("n"))
            .select("high", "low", F.ceil(F.col("n") / (0.8 * size)).cast("int").alias("parts")))
    # At most 33 x 33 rows, whatever the input.
    return (counted.join(F.broadcast(room), ["high", "low"])
            .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
            .groupBy("high", "low", "tile").agg(F.collect_list("fingerprint").alias("members")))


def _tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """(members, others) of every two tiles whose population counts allow fingerprints within ``radius``.

    Most fingerprints have about as many bits set as not, so most pairs belong
    to few population counts.  The pairs are therefore named first and dealt
    out evenly; each then fetches the members of its two tiles.
    """
    steps = [(h, w) for h in range(radius + 1) for w in range(-radius, radius + 1)
             if h + abs(w) <= radius and (h, w) >= (0, 0)]
    named = tiles.select("high", "low", F.struct("high", "low", "tile").alias("one"))
    ahead = (named.withColumnRenamed("one", "two")
             .withColumn("step", F.explode(F.array(*[F.struct(F.lit(h).alias("h"), F.lit(w).alias("w")) for h, w in steps])))
             .select((F.col("high") + F.col("step.h")).alias("high"), (F.col("low") + F.col("step.w")).alias("low"), "two"))
    same_counts = (F.col("one.high") == F.col("two.high")) & (F.col("one.low") == F.col("two.low"))
    pairs = named.join(ahead, ["high", "low"]).where(~same_counts | (F.col("two.tile") <= F.col("one.tile"))).select("one", "two")

    def fetched(side: str, name: str) -> DataFrame:
        held = tiles.select(F.struct("high", "low", "tile").alias(side), F.col("members").alias(name))
        return spread_by_key(pairs.join(loose(held), side).select("one", "two", name), "one", "two")

    return fetched("one", "members").join(fetched("two", "others"), ["one", "two"]).select("members", "others")


def near_links(distinct: DataFrame, radius: int, tile_size: int = TILE) -> DataFrame:
    """Links (a, b) that connect all of ``distinct`` (fingerprint) within ``radius`` bits of each other.

    Every pair of fingerprints is compared by exclusive-or and bit count,
    unless the population counts of their tiles, taken over the upper and the
    lower 32 bits, already differ by more than ``radius`` in sum.  Of the
    pairs found in two tiles only enough to connect them are returned, so a
    large group gives about as many links as it has members.
    """
    tiles = reliable_checkpoint(_tiles(distinct, tile_size))
    def compare(batches):
        import numpy as np

        def root(parent, i):
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        for batch in batches:
            for members, others in zip(batch["members"], batch["others"], strict=True):
                left, right = (np.asarray(x, np.int64).view(np.uint64) for x in (members, others))
                both = np.concatenate([left, right])
                group, links = np.arange(len(both)), []
                strip = max(1, 2_000_000 // len(right))
                for at in range(0, len(left), strip):
                    near = np.bitwise_count(left[at:at + strip, None] ^ right[None]) <= radius
                    i, j = np.nonzero(near)
                    i, j = i + at, j + len(left)
                    new = (group[i] != group[j]) & (both[i] != both[j])
                    if not new.any():
                        continue
                    i, j = i[new], j[new]
                    _, one = np.unique(group[i] * len(both) + group[j], return_index=True)
                    parent = {}
                    for a, b in zip(i[one].tolist(), j[one].tolist(), strict=True):
                        x, y = int(group[a]), int(group[b])
                        x, y = root(parent, parent.setdefault(x, x)), root(parent, parent.setdefault(y, y))
                        if x != y:
                            parent[max(x, y)] = min(x, y)
                            links.append((both[a], both[b]))
                    names = np.arange(len(both))
                    for x in parent:
                        names[x] = root(parent, x)
                    group = names[group]
                found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
                yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return _tile_pairs(tiles, radius).mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """(doc_id, fingerprint long, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    component_id is the smallest doc_id that links reach, the document itself
    included.  Rows with the same fingerprint are always together, so repeated
    rows and copies are compared once.  A null doc_id never names a component
    unless all of its rows have none.
    """
    marked = reliable_checkpoint(fingerprints(docs, shingle))
    distinct = reliable_checkpoint(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    grouped = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    member = distinct.join(grouped, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = loose(member.join(loose(lowest), "root").select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
