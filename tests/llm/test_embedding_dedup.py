"""Embedding links against all pairs compared in numpy, over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tripmart.llm.embedding_dedup import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string"


def _expected(rows, cosine):
    """Other rows linked with each row, and the smallest id reachable."""
    usable = [r[0] is not None and r[2] is not None and bool(r[1]) and None not in r[1] and np.isfinite(r[1]).all() and any(r[1]) for r in rows]
    near = np.eye(len(rows), dtype=bool)
    for i, a in enumerate(rows):
        for j in range(i):
            b = rows[j]
            if usable[i] and usable[j] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], np.float32).astype(float), np.array(b[1], np.float32).astype(float)
                near[i, j] = near[j, i] = x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine
    reach = near.copy()
    while (wider := reach @ reach).sum() > reach.sum():
        reach = wider
    smallest = [min((rows[j][0] for j in np.flatnonzero(r) if rows[j][0] is not None), default=None) for r in reach]
    return sorted((str(r[0]), int(n) - 1, str(c)) for r, n, c in zip(rows, near.sum(axis=1), smallest))


def _vectors():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 8))
    near = [c * rng.uniform(0.1, 9) + rng.standard_normal(8) * s for c in centres for s in (0.05, 0.2, 0.4, 0.6, 0.8)]
    tight = list(centres[0] + rng.standard_normal((150, 8)) * 0.02)
    wide = list(centres[1] + rng.standard_normal((150, 8)) * 0.3)
    rows = [(i, v.tolist(), int(i % 7 == 0), "clash") for i, v in enumerate(near + tight + wide)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0], [2.0]]
    rows += [(1000 + i, v, 0, None) for i, v in enumerate(odd)]
    rows += [(2000, rows[0][1], None, None), (None, rows[1][1], 0, None)]
    # Repeated rows, equal vectors under other ids, and one id with two vectors.
    return rows + [rows[3], rows[3]] + [(3000 + i, rows[5][1], 0, None) for i in range(20)] + [(8, rows[40][1], 0, None)]


@pytest.mark.parametrize("cell", [16, 100, 4096])
def test_links_equal_all_pairs(spark, cell):
    rows = _vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = similar_vectors(table, 0.93, cell=cell).collect()
    assert sorted((str(r.vec_id), r.n_links, str(r.component_id)) for r in found) == _expected(rows, 0.93)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
