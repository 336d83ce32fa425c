"""Compressing vectors to a few bytes by product quantisation.

Vectors are cut into equal parts, and each part is replaced by the number of
its nearest codebook entry.  Codebooks are fitted by Lloyd's rounds: assign
every part to its nearest entry, then move each entry to the mean of its
parts.  All arithmetic is on whole numbers, so results don't depend on how
rows are spread over tasks.

Each task keeps its rows in cover trees, one per part, built once and stored.
A node knows how far its farthest descendant lies, and running sums over the
tree's order give the sum of any subtree.  If by the triangle inequality one
entry is nearest for all of a subtree, the subtree is assigned as a whole;
only ambiguous nodes are opened, down to exact comparisons.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.staging import stage

# Vectors in one set of trees: building a tree compares all of them with each other.
TREE_ROWS = 1024
# A tree is not refined beyond one node for this many vectors on average.
_LEAF_ROWS = 4


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``a`` to every row of ``b``, for whole numbers below 2**28."""
    largest = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    kind = np.float64 if 4 * a.shape[1] * float(largest) ** 2 < 2 ** 53 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


@dataclass
class Level:
    """Nodes of one level in tree order: their own point, first and past-last descendant, and farthest distance."""

    centre: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray


@dataclass
class CoverTree:
    """Points in tree order, their row numbers, running sums, and the levels from the root down."""

    points: np.ndarray
    rows: np.ndarray
    sums: np.ndarray
    levels: list[Level]


def build_tree(points: np.ndarray) -> CoverTree:
    """A cover tree: each level's centres lie farther apart than its reach, and reach every point; the reach halves."""
    apart = np.sqrt(squared_distances(points, points).astype(np.float64))
    nets = [np.zeros(1, dtype=np.int64)]
    reach = apart[0].max() / 2
    while reach >= 1 and len(nets[-1]) * _LEAF_ROWS < len(points):
        centres = nets[-1].tolist()
        covered = (apart[centres] <= reach).any(axis=0)
        while not covered.all():
            centres.append(int(np.argmin(covered)))
            covered |= apart[centres[-1]] <= reach
        if len(centres) > len(nets[-1]):
            nets.append(np.array(centres))
        reach /= 2
    # Every point belongs to its nearest centre of the last level, every centre to its nearest one a level above.
    member = nets[-1][apart[:, nets[-1]].argmin(axis=1)]
    path = [member]
    for net in nets[-2::-1]:
        member = net[apart[:, net].argmin(axis=1)][member]
        path.append(member)
    order = np.lexsort(path)
    place = np.empty(len(points), dtype=np.int64)
    place[order] = np.arange(len(points))
    levels = []
    for member in path[::-1]:
        inside = member[order]
        start = np.concatenate([[0], np.flatnonzero(np.diff(inside)) + 1])
        centre = inside[start]
        levels.append(Level(place[centre], start, np.append(start[1:], len(points)),
                            np.maximum.reduceat(apart[inside, order], start)))
    sums = np.concatenate([np.zeros((1, points.shape[1]), dtype=np.int64), np.cumsum(points[order], axis=0)])
    return CoverTree(points[order], order, sums, levels)


def _ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All whole numbers of the given ranges, one range after the other."""
    size = stop - start
    return np.arange(size.sum()) + np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size)


def assign(tree: CoverTree, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point, as ranges of the tree's order: first point, past-last point, entry.

    Equal distances go to the lower entry.
    """
    nodes = np.zeros(1, dtype=np.int64)
    possible = np.ones((1, len(codebook)), dtype=bool)
    found = []
    for depth, level in enumerate(tree.levels):
        away = np.sqrt(squared_distances(tree.points[level.centre[nodes]], codebook).astype(np.float64))
        away[~possible] = np.inf
        # A tiny allowance keeps entries that tie, whatever the roots' rounding.
        limit = away.min(axis=1) + 2 * level.radius[nodes]
        possible = away <= (limit * (1 + 1e-9) + 1e-6)[:, None]
        sure = possible.sum(axis=1) == 1
        found.append((level.start[nodes[sure]], level.stop[nodes[sure]], possible[sure].argmax(axis=1)))
        nodes, possible = nodes[~sure], possible[~sure]
        if depth + 1 < len(tree.levels):
            below = tree.levels[depth + 1].start
            first, last = (np.searchsorted(below, edge[nodes]) for edge in (level.start, level.stop))
            nodes, possible = _ranges(first, last), np.repeat(possible, last - first, axis=0)
    loose = _ranges(tree.levels[-1].start[nodes], tree.levels[-1].stop[nodes])
    found.append((loose, loose + 1, squared_distances(tree.points[loose], codebook).argmin(axis=1)))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _trees(vectors: DataFrame, parts: int) -> DataFrame:
    """The rows in sets of up to :data:`TREE_ROWS`: their ids, their labels and one tree per part."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TREE_ROWS):
                some = batch.iloc[at:at + TREE_ROWS]
                whole = np.stack(some["vector"].to_numpy())
                trees = [build_tree(part) for part in np.split(whole, parts, axis=1)]
                yield pd.DataFrame({"ids": [some["id"].tolist()], "labels": [some["label"].tolist()],
                                    "trees": [pickle.dumps(trees)]})

    return stage(vectors.select(F.col("id").cast("string"), "label", "vector")
                 .mapInPandas(build, "ids array<string>, labels array<string>, trees binary"), "cover-trees")


def _next_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the floored mean of its parts; unused ones stay."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], dtype=np.int64)
        for batch in batches:
            for part, tree in ((p, t) for data in batch["trees"] for p, t in enumerate(pickle.loads(data))):
                start, stop, entry = assign(tree, codebooks[part])
                np.add.at(sums[part], entry, tree.sums[stop] - tree.sums[start])
                np.add.at(counts[part], entry, stop - start)
        part, entry = np.nonzero(counts)
        for position in range(codebooks.shape[2]):
            yield pd.DataFrame({"part": part, "entry": entry, "position": position,
                                "total": sums[part, entry, position], "n": counts[part, entry]})

    moved = codebooks.copy()
    # As many rows as the codebooks have numbers.
    for row in trees.select("trees").mapInPandas(add_up, "part int, entry int, position int, total long, n long") \
            .groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[row.part, row.entry, row.position] = row.total // row.n
    return moved


def _codes(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` and ``error`` of every row."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, labels, data in zip(batch["ids"], batch["labels"], batch["trees"], strict=True):
                codes, error = np.empty((len(ids), len(codebooks)), dtype=np.uint8), np.zeros(len(ids), dtype=np.int64)
                for part, tree in enumerate(pickle.loads(data)):
                    start, stop, entry = assign(tree, codebooks[part])
                    nearest = np.empty(len(ids), dtype=np.int64)
                    nearest[_ranges(start, stop)] = np.repeat(entry, stop - start)
                    codes[tree.rows, part] = nearest
                    error[tree.rows] += ((tree.points - codebooks[part][nearest]) ** 2).sum(axis=1)
                yield pd.DataFrame({"id": ids, "label": labels, "code": [c.tobytes().hex() for c in codes], "error": error})

    return trees.mapInPandas(encode, "id string, label string, code string, error long")


def compress(table: DataFrame, id_col: str, vector_col: str, label_col: str, parts: int = 8, entries: int = 16,
             rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Code of every usable vector: ``id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    Components become ``floor(scale * x)``.  The codebooks start as the
    vectors with the ``entries`` (up to 256) smallest ids.  ``code`` spells the
    parts' entry numbers with two hex digits each, ``error`` is the squared
    distance between a vector and what its code stands for, and
    ``label_error`` its sum over all rows with the same label, null being one.
    ``codebooks_sha256`` identifies the codebooks.

    Left out are null vectors, those with a null, NaN or infinite component,
    and those that differ in length from the vector with the smallest id.
    Rows with equal ids are coded one by one; ids that are null come last.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = (table.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
                         F.col(vector_col).cast("array<double>").alias("vector"))
            .where((F.size("vector") > 0) & finite)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))))
    by_id = [F.asc_nulls_last("id"), "vector"]
    first = kept.orderBy(*by_id).limit(1).collect()
    width = len(first[0].vector) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == width)
    start = [row.vector for row in kept.orderBy(*by_id).limit(entries).collect()]
    codebooks = np.array(start, dtype=np.int64).reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    trees = _trees(kept, parts)
    for _ in range(rounds if start else 0):
        codebooks = _next_codebooks(trees, codebooks)
    coded = stage(_codes(trees, codebooks), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").cast(table.schema[id_col].dataType).alias("id"), "code", "error", "label_error",
        F.lit(hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()).alias("codebooks_sha256"))
