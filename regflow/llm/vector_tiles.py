"""Searching every query vector against every row, tile by tile.

Queries are dealt into blocks and so are the other rows; a tile holds one block of
either.  A task reads a tile's queries first and then streams its rows, so
its memory depends on the block sizes alone.  Each tile gives its best rows
per query, and the best of these are the answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 8192
ROWS_PER_BLOCK = 8192

# Called for each batch of rows with (row ids, row vectors, other columns); returns nothing.
Search = Callable[[np.ndarray, np.ndarray, pd.DataFrame], None]


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows that can take part in a search.

    Left out are rows whose id or vector is null, vectors without components,
    and those with a null, NaN or infinite component.  Of rows with equal ids
    only one stays, the first in vector order.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")) \
        .where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


class Best:
    """The ``k`` best rows of each query so far: highest score first, ties to the smaller id."""

    def __init__(self, queries: int, k: int, dtype: type) -> None:
        self.k = k
        self.lowest = np.iinfo(dtype).min if np.issubdtype(dtype, np.integer) else -np.inf
        self.scores = np.full((queries, k), self.lowest, dtype=dtype)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max, dtype=np.int64)

    def threshold(self) -> np.ndarray:
        """Score of every query's last kept row; nothing below it can enter."""
        return self.scores[:, -1]

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer rows: parallel arrays of query number, row id and exact score."""
        touched = np.unique(query)
        query = np.concatenate([np.repeat(touched, self.k), query])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        order = np.lexsort((ids, -scores if scores.dtype.kind == "f" else ~scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.scores[query[kept], place[kept]] = scores[kept]
        self.ids[query[kept], place[kept]] = ids[kept]

    def offer(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer rows to one query."""
        if len(ids):
            ids, scores = np.append(self.ids[query], ids), np.append(self.scores[query], scores)
            if len(scores) > 4 * self.k:
                last = np.partition(scores, -self.k)[-self.k]
                ids, scores = ids[scores >= last], scores[scores >= last]
            kept = np.lexsort((ids, ~scores if scores.dtype.kind == "i" else -scores))[:self.k]
            self.ids[query], self.scores[query] = ids[kept], scores[kept]

    def rows(self, query_ids: np.ndarray) -> pd.DataFrame:
        """All kept rows as a table."""
        query, place = np.nonzero(self.ids != np.iinfo(np.int64).max)
        return pd.DataFrame({"query_id": query_ids[query], "id": self.ids[query, place],
                             "score": self.scores[query, place]})


def search_tiles(queries: DataFrame, rows: DataFrame, k: int, score_type: str,
                 searcher: Callable[[np.ndarray, np.ndarray, Best], Search]) -> DataFrame:
    """The ``k`` best ``rows`` for each of ``queries``: ``query_id``, ``rank`` from 1, ``id``, ``score``.

    Both tables have ``id`` and ``vector``; ``rows`` may have more columns,
    which reach the search.  Only vectors of one dimension meet.
    ``searcher(query ids, query vectors, best)`` prepares a tile and returns
    the function that takes its rows; a row is never offered to a query with
    the same id.
    """
    extra = [c for c in rows.columns if c not in ("id", "vector")]
    query_blocks = queries.count() // QUERIES_PER_BLOCK + 1
    row_blocks = rows.count() // ROWS_PER_BLOCK + 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    empty = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in extra]
    dealt = (queries.select("id", "vector", *empty, F.lit(True).alias("is_query"), block(query_blocks).alias("query_block"),
                            every(row_blocks).alias("row_block"))
             .unionByName(rows.select("id", "vector", *extra, F.lit(False).alias("is_query"),
                                      block(row_blocks).alias("row_block"), every(query_blocks).alias("query_block")))
             .withColumn("dimension", F.size("vector")))
    tile = ["dimension", "query_block", "row_block"]
    dtype = {"long": np.int64, "double": np.float64}[score_type]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, asked, best, offer = None, [], None, None
        query_ids = np.empty(0, dtype=np.int64)
        for batch in batches:
            for now, part in batch.groupby(tile, sort=False):
                if now != key:
                    if best is not None:
                        yield best.rows(query_ids)
                    key, asked, best, offer = now, [], None, None
                if part["is_query"].any():
                    asked.append(part[part["is_query"]])
                    part = part[~part["is_query"]]
                if asked and len(part):
                    if best is None:
                        both = pd.concat(asked)
                        query_ids = both["id"].to_numpy(dtype=np.int64)
                        best = Best(len(both), k, dtype)
                        offer = searcher(query_ids, np.stack(both["vector"].to_numpy()), best)
                    offer(part["id"].to_numpy(dtype=np.int64), np.stack(part["vector"].to_numpy()), part)
        if best is not None:
            yield best.rows(query_ids)

    found = (dealt.repartition(*tile).sortWithinPartitions(*tile, F.desc("is_query"))
             .mapInPandas(search, f"query_id long, id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")
