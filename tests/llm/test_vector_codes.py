"""Vector codes against plain Lloyd rounds over all pairs of parts and entries."""

import hashlib
import math

import numpy as np
import pytest

from regflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def by_pairs(rows, parts, entries, rounds, scale):
    """Expected (id, code, error, label error, hash) for (id, vector, label) rows."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    whole = [[math.floor(scale * float(x)) for x in r[1]] for r in rows]
    width = len(whole[0]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for v in whole] for p in range(parts)]
    books = [side[:entries] for side in cut]

    def nearest(part, book):
        away = [sum((a - b) ** 2 for a, b in zip(part, e, strict=True)) for e in book]
        return away.index(min(away)), min(away)

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for part in cut[p]:
                groups.setdefault(nearest(part, books[p])[0], []).append(part)
            books[p] = [tuple(sum(c) // len(c) for c in zip(*groups[e], strict=True)) if e in groups else old
                        for e, old in enumerate(books[p])]
    final = [[nearest(cut[p][i], books[p]) for p in range(parts)] for i in range(len(rows))]
    errors = [sum(d for _, d in f) for f in final]
    labels = {}
    for row, error in zip(rows, errors, strict=True):
        labels[row[2]] = labels.get(row[2], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted(((r[0], "".join(f"{e:02x}" for e, _ in f), err, labels[r[2]], digest)
                   for r, f, err in zip(rows, final, errors, strict=True)), key=str)


@pytest.mark.parametrize("spread", [1.0, 0.02])
def test_codes_equal_plain_rounds(spark, monkeypatch, spread):
    """Scattered and tightly clustered vectors, with copies, ties, null labels and null ids."""
    monkeypatch.setattr(vector_codes, "TREE_ROWS", 100)
    rng = np.random.default_rng(3)
    near = rng.standard_normal((6, 8))[rng.integers(0, 6, 500)] + spread * rng.standard_normal((500, 8))
    near[100:200] = near[100]
    rows = [(i, v.astype(np.float32).tolist(), i % 3 or None) for i, v in enumerate(near)]
    rows += [(7, rows[9][1], 1), (None, rows[3][1], 2), (None, rows[4][1], None)]
    odd = [(1000, None, 1), (1001, [None] * 8, 1), (1002, [math.inf] * 8, 1), (1003, [math.nan] * 8, 1), (1004, [], 1),
           (1005, [1.0, 2.0], 1)]
    table = spark.createDataFrame([(*r, "") for r in rows + odd], SCHEMA).repartition(3)
    found = vector_codes.compress(table, "vec_id", "embedding", "label", parts=2, entries=16, rounds=3, scale=4096)
    assert sorted((tuple(r) for r in found.collect()), key=str) == by_pairs(rows, 2, 16, 3, 4096)


def test_whole_subtrees_are_assigned_at_once():
    rng = np.random.default_rng(0)
    centres = rng.integers(-4000, 4000, (5, 6))
    points = centres[rng.integers(0, 5, 900)] + rng.integers(-20, 20, (900, 6))
    start, stop, entry = vector_codes.assign(vector_codes.build_tree(points), centres)
    assert len(entry) < 30 and (stop - start).sum() == 900


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(3, [0.5] * 8, None, ""), (1, [0.25] * 8, 1, "")], SCHEMA)
    found = vector_codes.compress(table, "vec_id", "embedding", "label").collect()
    assert {(r.id, r.code, r.error) for r in found} == {(1, "00" * 8, 0), (3, "01" * 8, 0)}
    empty = vector_codes.compress(table.where("false"), "vec_id", "embedding", "label")
    assert empty.columns == ["id", "code", "error", "label_error", "codebooks_sha256"] and empty.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(table, "vec_id", "embedding", "label", parts=3)
