"""Approximate nearest neighbours by randomly rotated one-bit codes.

Every vector is turned by several random orthogonal matrices and reduced to the
signs of the turned components, one bit each, with two correction scalars: its
norm and the inner product of its direction with its own code.  From these, a
query's inner product with a row is estimated without bias, with a known error
bound, which halves with every fourfold number of turns.  Only rows whose upper
bound reaches the query's current k-th score are scored exactly on their
original vectors: a few in a hundred.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.staging import stage
from regflow.llm.vector_tiles import Best, Search, search_tiles, usable_vectors

# Width of the error bound in standard deviations of the estimate: one true neighbour in about fifty lies beyond it.
ERROR_WIDTH = 2.0
TURNS = 4
# Sizes of one estimate matrix, and pairs scored exactly at once: together they bound a task's memory.
_ROWS_AT_ONCE = 1024
_QUERIES_AT_ONCE = 512
_PAIRS_AT_ONCE = 1 << 15


def rotation(dimension: int, seed: int) -> np.ndarray:
    """:data:`TURNS` random orthogonal matrices side by side, scaled to keep lengths, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((TURNS, dimension, dimension)))
    return np.hstack(q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]) / np.sqrt(TURNS)


def encode(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, norm, and inner product of direction and code, for each row."""
    turned = vectors @ rotation(vectors.shape[1], seed)
    norm = np.linalg.norm(vectors, axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        fit = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / norm
    return np.packbits(turned > 0, axis=1), norm, fit


def estimate(turned: np.ndarray, codes: np.ndarray, norm: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner product of every turned query with every coded row, and each row's error for a query of length 1."""
    bits = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    scale = (norm / fit / np.sqrt(bits)).astype(np.float32)
    error = ERROR_WIDTH * norm * np.sqrt(np.maximum(1 - fit ** 2, 0)) / fit / np.sqrt(max(bits - 1, 1))
    return turned @ signs.T * scale, error.astype(np.float32)


def build_index(table: DataFrame, id_col: str, vector_col: str, seed: int = 0) -> DataFrame:
    """Every usable row with its code: ``id``, ``vector``, ``code``, ``norm``, ``fit``.

    Zero vectors have no direction and are left out, beside the rows that
    :func:`usable_vectors` leaves out.
    """
    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                bits, norm, fit = encode(np.stack(part["vector"].to_numpy()), seed)
                yield part.assign(code=[b.tobytes() for b in bits], norm=norm, fit=fit)

    usable = usable_vectors(table, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    return stage(usable.mapInPandas(codes, "id long, vector array<double>, code binary, norm double, fit double"),
                 "vector-codes")


def nearest(index: DataFrame, queries: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """The ``k`` rows of ``index`` with the largest inner product found for each query.

    ``queries`` has ``id`` and ``vector``; a row with the query's own id is no
    candidate.  ``seed`` is the index's.  Returns ``query_id``, ``rank`` from
    1, ``id`` and ``score``, the exact inner product in double precision; ties
    go to the smaller id.
    """
    def searcher(query_ids: np.ndarray, asked: np.ndarray, best: Best) -> Search:
        turned = (asked @ rotation(asked.shape[1], seed)).astype(np.float32)
        norms = np.linalg.norm(asked, axis=1)

        def offer(ids: np.ndarray, vectors: np.ndarray, part: pd.DataFrame) -> None:
            codes = np.frombuffer(b"".join(part["code"]), dtype=np.uint8).reshape(len(part), -1)
            norm, fit = part["norm"].to_numpy(), part["fit"].to_numpy()
            for a in range(0, len(ids), _ROWS_AT_ONCE):
                rows = slice(a, a + _ROWS_AT_ONCE)
                for b in range(0, len(asked), _QUERIES_AT_ONCE):
                    some = slice(b, b + _QUERIES_AT_ONCE)
                    near, error = estimate(turned[some], codes[rows], norm[rows], fit[rows])
                    bound = norms[some, None].astype(np.float32) * error
                    near[query_ids[some, None] == ids[None, rows]] = -np.inf
                    least = best.threshold()[some]
                    if near.shape[1] > k:
                        # The k-th largest lower bound within the batch is a floor as well.
                        floor = np.partition(near - bound, -k, axis=1)[:, -k]
                        least = np.maximum(least, floor)
                    query, row = np.nonzero((near + bound >= least[:, None]) & (near > -np.inf))
                    query, row = query + b, row + a
                    exact = np.concatenate([np.empty(0)] + [
                        np.einsum("ij,ij->i", asked[query[c:c + _PAIRS_AT_ONCE]], vectors[row[c:c + _PAIRS_AT_ONCE]])
                        for c in range(0, len(query), _PAIRS_AT_ONCE)])
                    enters = exact >= best.threshold()[query]
                    best.add(query[enters], ids[row[enters]], exact[enters])

        return offer

    return search_tiles(queries, index, k, "double", searcher)
