"""Lattice hashing: the lattice itself, and links against all pairs."""

import os

import numpy as np

from stockpulse.llm import lattice
from stockpulse.llm.lattice import near_vectors, nearest_point, shortest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, key int, copies int"


def all_pairs(rows, least=0.98):
    """(links, lowest reachable id) of each row by comparing every pair of valid rows."""
    good = [k for k, (_, v, y) in enumerate(rows) if y is not None and v and None not in v
            and np.isfinite(v).all() and np.any(np.float32(v))]
    group, count = {k: k for k in range(len(rows))}, [0] * len(rows)
    x = {k: np.float32(rows[k][1]).astype(float) / np.linalg.norm(np.float32(rows[k][1]).astype(float)) for k in good}
    pairs = [(a, b) for a in good for b in good if a < b and rows[a][2] == rows[b][2] and len(x[a]) == len(x[b])
             and x[a] @ x[b] >= least]
    for a, b in pairs:
        count[a], count[b] = count[a] + 1, count[b] + 1
        old, new = group[b], group[a]
        group = {k: new if g == old else g for k, g in group.items()}
    ids = {g: min(rows[k][0] for k in group if group[k] == g) for g in set(group.values())}
    return sorted((rows[k][0], count[k], ids[group[k]]) for k in group), len(pairs)


def check(found, rows):
    """No link too many, at most one in a thousand missing, and so the same groups."""
    expected, pairs = all_pairs(rows)
    found = sorted(map(tuple, found))
    assert [(i, low) for i, _, low in found] == [(i, low) for i, _, low in expected]
    assert all(n <= most for (_, n, _), (_, most, _) in zip(found, expected, strict=True))
    assert sum(n for _, n, _ in found) >= 0.999 * 2 * pairs


def test_lattice_points():
    around = shortest_vectors()
    assert len(around) == 240 and np.allclose((around ** 2).sum(1), 2)
    x = np.random.default_rng(1).normal(size=(500, 8))
    own = nearest_point(x)
    assert (((x - own) ** 2).sum(1) <= ((x[:, None] - own[:, None] - around) ** 2).sum(2).min(1) + 1e-9).all()
    assert np.allclose(own.sum(1) % 2, 0) and np.allclose((2 * own) % 1, 0)


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 32))
    rows = []
    for n, centre in enumerate(centres):
        for _ in range(rng.integers(1, 12)):
            v = centre / np.linalg.norm(centre) + rng.normal(size=32) * 0.1 / np.sqrt(32)
            rows.append((len(rows), (v * rng.uniform(0.1, 50)).tolist(), int(n % 3)))
    rows += [(len(rows) + k, rows[0][1], 0) for k in range(600)]  # many copies of one vector
    base = len(rows)
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0], [2.0], rows[3][1]]
    rows += [(base + k, v, 1) for k, v in enumerate(odd)] + [(base + 20, rows[0][1], None)] * 2
    found = near_vectors(spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA), 0.98).collect()
    check(found, rows)


def test_crowded_cells_are_cut_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK", 512)
    monkeypatch.setattr(lattice, "STRIP", 50_000)
    rng = np.random.default_rng(5)
    centre = np.ones(16) / 4
    rows = [(k, (centre + rng.normal(size=16) * 0.02).tolist(), 1) for k in range(1300)]
    found = near_vectors(spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA), 0.98).collect()
    check(found, rows)


def test_recall_on_stored_embeddings(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, list(r.embedding), r.label) for r in table.collect()]
    _, pairs = all_pairs(rows)
    found = sum(r.n_links for r in near_vectors(table, 0.98).collect()) / 2
    assert 0.99 * pairs <= found <= pairs


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA), 0.98).collect() == []
