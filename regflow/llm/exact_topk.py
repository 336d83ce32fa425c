"""Exact top-k by inner product of integer vectors, with block-at-a-time pruning.

Rows are held in blocks of neighbouring rows.  A block keeps the smallest and
largest value of every component (its term maxima, one for either sign of a
query's weight).  For a query, the sum of weight times maximum bounds the
score of every row in the block.  Blocks are scored through their own rows in
the order of their bounds, until the next bound is below the k-th score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.llm.vector_tiles import Best, Search, search_tiles

BLOCK_ROWS = 64
# Blocks scored between two looks at the bounds.
_BLOCKS_AT_ONCE = 8


def quantise(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def _exact_type(vectors: np.ndarray, asked: np.ndarray) -> type:
    """The fastest number type in which every partial sum of an inner product is a whole number held exactly."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(asked).max(initial=0)) * asked.shape[1]
    return np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64


def neighbour_order(vectors: np.ndarray) -> np.ndarray:
    """An order that puts similar rows side by side: by the signs of the most varied components."""
    varied = np.argsort(-vectors.var(axis=0), kind="stable")[:16]
    above = vectors[:, varied] > np.median(vectors[:, varied], axis=0)
    return np.lexsort(above.T[::-1])


def top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query, all if there are fewer.

    Both tables have ``id`` and ``vector``, whose components are whole
    numbers.  A row with the query's own id is no candidate.  Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score`` (long); ties go to the
    smaller id.
    """
    def searcher(query_ids: np.ndarray, asked: np.ndarray, best: Best) -> Search:
        def offer(ids: np.ndarray, vectors: np.ndarray, part: pd.DataFrame) -> None:
            kind = _exact_type(vectors, asked)
            order = neighbour_order(vectors)
            ids, vectors, weights = ids[order], vectors[order].astype(kind), asked.astype(kind)
            starts = np.arange(0, len(ids), BLOCK_ROWS)
            highest = np.maximum.reduceat(vectors, starts, axis=0)
            lowest = np.minimum.reduceat(vectors, starts, axis=0)
            bounds = np.maximum(weights, 0) @ highest.T + np.minimum(weights, 0) @ lowest.T
            visits = np.argsort(-bounds, axis=1, kind="stable")
            within = np.arange(BLOCK_ROWS)
            for q, own_id in enumerate(query_ids):
                for at in range(0, len(starts), _BLOCKS_AT_ONCE):
                    blocks = visits[q, at:at + _BLOCKS_AT_ONCE]
                    least = best.scores[q, -1]
                    blocks = blocks[bounds[q, blocks] >= least]
                    if not len(blocks):
                        break
                    at_rows = (starts[blocks][:, None] + within).ravel()
                    at_rows = at_rows[at_rows < len(ids)]
                    scores = (vectors[at_rows] @ weights[q]).astype(np.int64)
                    good = (scores >= least) & (ids[at_rows] != own_id)
                    best.offer(q, ids[at_rows[good]], scores[good])

        return offer

    return search_tiles(queries, rows, k, "long", searcher)
