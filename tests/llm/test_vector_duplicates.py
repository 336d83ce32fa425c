"""Near-duplicate vectors against all pairs."""

import math

import numpy as np
import pytest

from regflow.llm import vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, digest string, home int"


def by_pairs(ids, vectors, labels, threshold):
    """Expected id -> (links, component) from all pairs of equal labels."""
    one = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = (one @ one.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    component = ids.copy()
    while True:
        lower = np.minimum(component, np.where(near, component, ids.max() + 1).min(axis=1))
        if (lower == component).all():
            return {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), component, strict=True)}
        component = lower


@pytest.fixture(scope="module")
def groups():
    """Loose and tight groups of near copies, chains, exact copies, and scattered vectors."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    made = centres[rng.integers(0, 40, 1500)] + rng.choice([0.02, 0.2, 0.35], 1500)[:, None] * rng.standard_normal((1500, 16))
    made[200:500] = made[200]
    made[500:700] = 3 * made[200] + 0.05 * rng.standard_normal((200, 16))
    return made.astype(np.float32), rng.integers(0, 2, 1500)


@pytest.mark.parametrize(("per_cell", "block"), [(100_000, 64), (20, 4096), (20, 16)])
def test_finds_the_links(spark, monkeypatch, groups, per_cell, block):
    monkeypatch.setattr(vector_duplicates, "ROWS_PER_CELL", per_cell)
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_duplicates, "VISITOR_BLOCK_ROWS", 2 * block)
    monkeypatch.setattr(vector_duplicates, "_VISITORS_AT_ONCE", 50)
    vectors, labels = groups
    odd = [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [None] * 16, 1), (5003, [math.nan] * 16, 1),
           (5004, vectors[200].tolist(), None), (5005, [], 1), (5006, [1.0], 1)]
    rows = [(i, v.tolist(), int(lab)) for i, (v, lab) in enumerate(zip(vectors, labels, strict=True))] + odd
    rows.append((None, vectors[200].tolist(), 1))
    table = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA).repartition(3)
    found = vector_duplicates.near_duplicate_vectors(table, "vec_id", "embedding", "label").collect()
    assert len(found) == len(rows)
    assert [tuple(r)[1:] for r in found if r.id is None] == [(0, None, False)]
    result = {r.id: (r.n_links, r.component_id) for r in found if r.id is not None}
    assert all(r.kept == (r.id == r.component_id) for r in found if r.id is not None)
    assert all(result.pop(i) == (0, i) for i, *_ in odd)
    expected = by_pairs(np.arange(1500), vectors, labels, 0.93)
    if per_cell > 1500:
        assert result == expected
    # No link is made up, both ends count it, and nearly all are found.
    assert all(result[i][0] <= n for i, (n, _) in expected.items())
    assert sum(n for n, _ in result.values()) >= 0.995 * sum(n for n, _ in expected.values())
    assert sum(n for n, _ in result.values()) % 2 == 0
    assert sum(result[i][1] == c for i, (_, c) in expected.items()) >= 0.99 * len(expected)


def test_scattered_vectors_visit_few_cells():
    sample = np.random.default_rng(1).standard_normal((4000, 64))
    index = vector_duplicates.fit_index(sample, 16, 0.93, 0.99, 0)
    assert np.mean([len(v) for v in index.visits(vector_duplicates.unit(sample))]) < 0.1 * 16 * 16


def test_nothing_to_compare(spark):
    table = spark.createDataFrame([(1, [1.0], None, "", 0), (2, None, 1, "", 0)], SCHEMA)
    for rows in (table, table.where("false")):
        found = vector_duplicates.near_duplicate_vectors(rows, "vec_id", "embedding", "label")
        assert sorted(map(tuple, found.collect())) == [(r.vec_id, 0, r.vec_id, True) for r in rows.orderBy("vec_id").collect()]
