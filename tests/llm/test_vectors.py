"""Vector searches against all pairs."""

import numpy as np
import pytest

from regflow.llm import ann, exact_topk, vector_tiles

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors():
    """Random directions, one vector that many rows share, and a zero vector."""
    made = np.random.default_rng(4).standard_normal((700, 24)).astype(np.float32)
    made[100:300] = made[100]
    made[7] = 0
    return made


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None, ""), (None, vectors[1].tolist(), ""), (901, [], ""), (902, [float("nan")] * 24, ""), (903, [float("inf")] * 24, ""),
           (904, [None] * 24, ""), (905, [1.0, 2.0], ""), (920, [1.0, 1.0], ""), (3, vectors[3].tolist(), "")]
    return spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(3)


def by_pairs(rows, k, zero):
    """Expected (query, rank, row, score) for queries whose id is divisible by 20."""
    out = set()
    ids = np.array([i for i, v in enumerate(rows) if zero or v.any()])
    for q in ids[ids % 20 == 0]:
        scores = rows[ids] @ rows[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out |= {(int(q), r, int(ids[i]), round(float(scores[i]), 9)) for r, i in enumerate(order, 1)}
    return out


@pytest.mark.parametrize("block", [8192, 100])
def test_exact_search(monkeypatch, table, vectors, block):
    monkeypatch.setattr(vector_tiles, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(vector_tiles, "QUERIES_PER_BLOCK", block // 10)
    rows = vector_tiles.usable_vectors(table, "vec_id", "embedding")
    rows = rows.withColumn("vector", exact_topk.quantise(rows.vector, 64))
    found = {tuple(r) for r in exact_topk.top_k(rows.where("id % 20 = 0"), rows, 5).collect()}
    assert found == by_pairs(np.floor(vectors.astype(float) * 64), 5, True) | {(920, 1, 905, 64 * 64 * 3)}


def test_coded_search_finds_nearly_all(table, vectors):
    index = ann.build_index(table, "vec_id", "embedding")
    assert index.count() == 701
    found = {(r[0], r[1], r[2], round(r[3], 9)) for r in ann.nearest(index, index.where("id % 20 = 0"), 5).collect()}
    expected = by_pairs(vectors.astype(float), 5, False) | {(920, 1, 905, 3.0)}
    assert len(found) == len(expected) and len(found & expected) >= 0.97 * len(expected)


def test_codes_leave_few_rows_to_score_exactly():
    rows = np.random.default_rng(7).standard_normal((8000, 64))
    queries = rows[:100]
    near, error = ann.estimate((queries @ ann.rotation(64, 0)).astype(np.float32), *ann.encode(rows, 0))
    exact = queries @ rows.T
    np.fill_diagonal(exact, -np.inf)
    kth = np.sort(exact, axis=1)[:, -20:][:, :1]
    reranked = near + np.linalg.norm(queries, axis=1)[:, None] * error >= kth
    assert reranked.mean() < 0.05 and reranked[exact >= kth].mean() > 0.95


def test_large_components_stay_exact(spark):
    big = 2.0 ** 30
    rows = spark.createDataFrame([(0, [big, 1.0]), (1, [big, 1.0]), (2, [big, 2.0])], "id long, vector array<double>")
    found = [tuple(r) for r in exact_topk.top_k(rows.where("id = 0"), rows, 5).collect()]
    assert sorted(found) == [(0, 1, 2, 2 ** 60 + 2), (0, 2, 1, 2 ** 60 + 1)]


def test_empty_table(table):
    none = table.where("false")
    index = ann.build_index(none, "vec_id", "embedding")
    assert ann.nearest(index, index, 5).count() == 0
