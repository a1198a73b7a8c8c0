"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected at random into eight dimensions and rounded to the
nearest point of the E8 lattice, in several tables.  Vectors meet in a table
if one's cell is the other's cell or one of the neighbouring cells it probes;
vectors that meet are compared exactly.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.components import connected_components, loose
from stockpulse.session import reliable_checkpoint

#: Tables, neighbouring cells probed in each, and lattice steps per unit of projected length.
TABLES, PROBES, SCALE = 4, 2, 5.0
#: Vectors of a cell that are compared with as many others at a time.
BLOCK = 2048
#: Cosines held at a time while a block is compared.
STRIP = 4_000_000


def shortest_vectors() -> np.ndarray:
    """The 240 lattice vectors next to the origin: two entries of +-1, or all +-1/2 with an even number of minus signs."""
    pairs = [(i, j, a, b) for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs, strict=True):
        row[i], row[j] = a, b
    halves = np.array([s for s in itertools.product((0.5, -0.5), repeat=8) if np.prod(np.sign(s)) > 0])
    return np.concatenate([whole, halves])


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point to each row: the better of the integer and the half-integer one."""
    def even_sum(y: np.ndarray) -> np.ndarray:
        rounded = np.rint(y)
        rest, row = y - rounded, np.arange(len(y))
        worst = np.abs(rest).argmax(1)
        rounded[row, worst] += (rounded.sum(1) % 2 != 0) * np.where(rest[row, worst] >= 0, 1, -1)
        return rounded

    whole, half = even_sum(x), even_sum(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


def cells(vectors: np.ndarray, seed: int = 1) -> np.ndarray:
    """Cell codes of unit vectors, shape (vectors, TABLES, 1 + PROBES): own cell, then probed neighbours."""
    width = vectors.shape[1]
    mix = np.array([3 ** (5 * k) for k in range(8)], np.int64)
    around, found = shortest_vectors(), []
    for table in range(TABLES):
        rng = np.random.default_rng((seed, table, width))
        axes = np.linalg.qr(rng.normal(size=(width, 8)))[0] if width >= 8 else rng.normal(size=(width, 8))
        at = vectors @ axes * SCALE
        own = nearest_point(at)
        near = (((at - own)[:, None] - around) ** 2).sum(2).argsort(1, kind="stable")[:, :PROBES]
        points = np.concatenate([own[:, None], own[:, None] + around[near]], 1)
        found.append((2 * points).astype(np.int64) @ mix)
    return np.stack(found, 1)


def _valid(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _placed(classes: DataFrame) -> DataFrame:
    """``classes`` with all their cell codes, flat: TABLES times 1 + PROBES."""
    def place(batches):
        for batch in batches:
            codes = pd.Series([None] * len(batch), index=batch.index, dtype=object)
            for _, same in batch.groupby(batch["vector"].map(len)):
                x = np.stack(same["vector"].to_numpy()).astype(float)
                x /= np.abs(x).max(1, keepdims=True)  # keeps very large and very small vectors in range
                codes[same.index] = list(cells(x / np.linalg.norm(x, axis=1, keepdims=True)).reshape(len(x), -1))
            yield batch.assign(codes=codes)

    return classes.mapInPandas(place, "key string, label string, vector array<double>, copies long, codes array<long>")


def _links(placed: DataFrame, least: float) -> DataFrame:
    """(a, b, key, linked): a tree edge a-b of linked vectors, and part of how many vectors ``key`` links to."""
    per = 1 + PROBES
    visits = (placed.select("*", F.posexplode("codes").alias("place", "cell"))
              .withColumn("table", F.floor(F.col("place") / per).cast("int"))
              .withColumn("home", F.col("place") % per == 0))
    where = ["label", "width", "table", "cell"]
    visits = visits.withColumn("width", F.size("vector"))
    counts = visits.groupBy(*where).agg(F.count("*").alias("n"), F.max("home").alias("lived_in")).where("n > 1 and lived_in")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    # A crowded cell is cut into parts, and each pair of parts is compared on its own.
    dealt = (visits.join(loose(counts.select(*where, parts.alias("parts"))), where)
             .withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    groups = (dealt.groupBy(*where, "low", "high")
              .agg(F.collect_list(F.struct("key", "copies", "vector", "codes", "home", "part")).alias("members"))
              .where("size(members) > 1").select("table", "cell", "low", "high", "members"))

    def joined(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """``group``, the lowest member that each is known to reach, after linking every ``i`` to its ``j``."""
        while (group[i] != group[j]).any():
            one, two = group[i], group[j]
            np.minimum.at(group, np.maximum(one, two), np.minimum(one, two))
            while (group != group[group]).any():
                group = group[group]
        return group

    def compare(batches):
        for batch in batches:
            for table, cell, low, high, members in zip(*(batch[c] for c in batch), strict=True):
                key = np.array([m["key"] for m in members], object)
                x = np.stack([m["vector"] for m in members]).astype(float)
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                home, part, copies = (np.array([m[k] for m in members]) for k in ("home", "part", "copies"))
                codes = np.stack([m["codes"] for m in members]).reshape(len(members), TABLES, per)
                linked, group = np.zeros(len(members)), np.arange(len(members))
                rows = max(1, STRIP // len(members))
                for at in range(0, len(members), rows):
                    i, j = np.nonzero(np.triu(x[at:at + rows] @ x.T >= least, at + 1))
                    i += at
                    use = (home[i] | home[j]) & ((part[i] != part[j]) | (low == high)) & (key[i] != key[j])
                    i, j = i[use], j[use]
                    # A pair counts only where it meets first: in the first table, and there in the home of the smaller key.
                    swap = key[i] > key[j]
                    i, j = np.where(swap, j, i), np.where(swap, i, j)
                    at_i = (codes[j] == codes[i, :, :1]).any(2)
                    at_j = (codes[i] == codes[j, :, :1]).any(2)
                    first = (at_i | at_j).argmax(1)
                    row = np.arange(len(i))
                    place = np.where(at_i[row, first], codes[i, first, 0], codes[j, first, 0])
                    here = (first == table) & (place == cell)
                    i, j = i[here], j[here]
                    linked += np.bincount(i, copies[j], len(members)) + np.bincount(j, copies[i], len(members))
                    group = joined(group, i, j)
                found = np.flatnonzero(linked)
                if len(found):
                    yield pd.DataFrame({"a": key[group[found]], "b": key[found], "linked": linked[found].astype(np.int64)})

    return groups.mapInPandas(compare, "a string, b string, linked long")


def near_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding, label).

    Rows are linked if their labels are equal and their vectors' cosine, in
    double precision, is at least ``least``.  n_links counts the other rows
    linked to a row, component_id is the smallest vec_id that links reach,
    its own included.  Rows without label and vectors that are null, empty,
    zero or hold null or non-finite components link with nothing.  Vectors of
    different length are never linked.  Equal rows are compared once and are
    linked to each other.

    Links found are exact; with the default tables about one in a thousand
    pairs at a cosine of 0.98 never meets and is missed.
    """
    hashed = [F.hex(F.xxhash64(F.lit(n), "label", "embedding")) for n in (1, 2)]
    marked = vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding").withColumn(
        "key", F.when(F.col("label").isNotNull() & _valid(F.col("embedding")), F.concat_ws("-", *hashed)))
    marked = reliable_checkpoint(marked)
    classes = (marked.where("key is not null").groupBy("key")
               .agg(F.first("label").alias("label"), F.first("embedding").cast("array<double>").alias("vector"),
                    F.count("*").alias("copies"), F.min("vec_id").alias("first_id")))
    links = reliable_checkpoint(_links(reliable_checkpoint(_placed(classes.drop("first_id"))), least))
    grouped = connected_components(links.select("a", "b")).withColumnRenamed("node", "key")
    linked = links.groupBy(F.col("b").alias("key")).agg(F.sum("linked").alias("linked"))
    member = (classes.select("key", "copies", "first_id").join(grouped, "key", "left").join(linked, "key", "left")
              .withColumn("root", F.coalesce("root", "key")))
    lowest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(loose(lowest), "root").select(
        "key", "component_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    return marked.join(loose(named), "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
