"""Near duplicates among vectors, found through an inverted multi-index.

Each half of a vector has its own codebook, and a pair of entries is a cell of
their product grid.  Every vector lives in the cell of its two nearest
entries.  To find its near duplicates it visits cells in the order of their
summed excess distance (how much farther an entry is than the nearest one),
up to a limit that is measured on simulated pairs so that the wanted share of
them is found.  Whoever lives in a visited cell is compared exactly.

Equal vectors are compared once and counted as often as they occur.  Cells
with very many vectors are split into blocks.  A task reports for each vector
how many links it found and one link to the group it belongs to, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.llm.components import connected_components
from regflow.llm.staging import bounded_sample, stage

# Vectors that the codebooks are fitted on; every vector is indexed.
SAMPLE_ROWS = 10_000
# The grid is chosen so that a cell holds about this many vectors, within limits.
ROWS_PER_CELL = 1024
MOST_ENTRIES = 256
# Fuller cells are split into blocks of residents and of visitors, so that no task has more to compare.
BLOCK_ROWS = 4096
VISITOR_BLOCK_ROWS = 16384
_VISITORS_AT_ONCE = 512
MAX_BROADCAST_ROWS = 100_000


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors' directions, in double precision."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_codebook(points: np.ndarray, entries: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Entries of a codebook by Lloyd's rounds, started from random points; unused ones stay."""
    book = points[rng.permutation(len(points))[:entries]]
    for _ in range(rounds):
        nearest = excess(points, book).argmin(axis=1)
        book = np.stack([points[nearest == e].mean(axis=0) if (nearest == e).any() else book[e] for e in range(len(book))])
    return book


def excess(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """How much farther (squared) each entry is from each point than the point's nearest entry."""
    away = (book * book).sum(axis=1) - 2 * points @ book.T
    return away - away.min(axis=1, keepdims=True)


@dataclass
class MultiIndex:
    """Codebooks of the two halves, and the summed excess up to which cells are visited."""

    books: tuple[np.ndarray, np.ndarray]
    limit: float = 0.0

    def sides(self, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Excess of every entry, per half."""
        half = directions.shape[1] // 2
        return excess(directions[:, :half], self.books[0]), excess(directions[:, half:], self.books[1])

    def home(self, directions: np.ndarray) -> np.ndarray:
        """Number of the cell that each vector lives in."""
        first, second = self.sides(directions)
        return first.argmin(axis=1) * len(self.books[1]) + second.argmin(axis=1)

    def visits(self, directions: np.ndarray) -> list[np.ndarray]:
        """Cells that each vector visits: entries of both halves are walked outwards until their sum passes the limit."""
        first, second = self.sides(directions)
        order = [np.argsort(side, axis=1, kind="stable") for side in (first, second)]
        first, second = (np.take_along_axis(s, o, axis=1) for s, o in zip((first, second), order, strict=True))
        vector, cell = [], []
        for step in range(first.shape[1]):
            going = np.flatnonzero(first[:, step] <= self.limit)
            if not len(going):
                break
            at, other = np.nonzero(second[going] + first[going, step, None] <= self.limit)
            vector.append(going[at])
            cell.append(order[0][going[at], step] * len(self.books[1]) + order[1][going[at], other])
        vector, cell = np.concatenate(vector), np.concatenate(cell)
        by_vector = np.argsort(vector, kind="stable")
        return np.split(cell[by_vector], np.cumsum(np.bincount(vector, minlength=len(directions)))[:-1])


def fit_index(sample: np.ndarray, entries: int, threshold: float, target_recall: float, seed: int) -> MultiIndex:
    """Codebooks from sample vectors, and a limit at which ``target_recall`` of pairs at the threshold meet.

    A pair meets if either vector visits the other's cell.  The pairs are the
    sample's vectors, each with one turned by the threshold's angle in a
    random direction.
    """
    rng = np.random.default_rng(seed)
    one = unit(sample)
    half = one.shape[1] // 2
    index = MultiIndex((fit_codebook(one[:, :half], entries, rng), fit_codebook(one[:, half:], entries, rng)))
    aside = rng.standard_normal(one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    other = threshold * one + np.sqrt(1 - threshold ** 2) * aside
    needed = []
    for visitor, resident in ((one, other), (other, one)):
        homes, rows = index.home(resident), np.arange(len(one))
        first, second = index.sides(visitor)
        needed.append(first[rows, homes // len(index.books[1])] + second[rows, homes % len(index.books[1])])
    index.limit = float(np.quantile(np.minimum(*needed), target_recall, method="higher"))
    return index


def _groups(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id connected to each row and column of a table of links; every row and column has a link."""
    far = np.iinfo(np.int64).max
    while True:
        new_columns = np.minimum(columns, np.where(linked, rows[:, None], far).min(axis=0))
        new_rows = np.minimum(rows, np.where(linked, new_columns, far).min(axis=1))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _compare(visitors: pd.DataFrame, residents: pd.DataFrame, threshold: float) -> Iterator[pd.DataFrame]:
    """Links between a cell's visitors and residents: ``id``, ``links`` found, and the smallest id of its group here."""
    there = unit(np.stack(residents["vector"].to_numpy()).astype(np.float64))
    there_id, there_copies = residents["id"].to_numpy(), residents["copies"].to_numpy()
    for at in range(0, len(visitors), _VISITORS_AT_ONCE):
        some = visitors.iloc[at:at + _VISITORS_AT_ONCE]
        here_id = some["id"].to_numpy()
        linked = unit(np.stack(some["vector"].to_numpy()).astype(np.float64)) @ there.T >= threshold
        linked &= here_id[:, None] != there_id
        row, column = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if not len(row):
            continue
        linked = linked[np.ix_(row, column)]
        here_id, here_copies, home = here_id[row], some["copies"].to_numpy()[row], some["home"].to_numpy()[row]
        # A resident that visits its visitor's own cell finds the link there; otherwise it is counted here.
        unseen = np.zeros(len(column), dtype=np.int64)
        visits = residents["visits"].to_numpy()[column]
        for cell in np.unique(home):
            away = np.array([cell not in v for v in visits])
            unseen += np.where(away, here_copies[home == cell] @ linked[home == cell], 0)
        row_group, column_group = _groups(linked, here_id, there_id[column])
        yield pd.DataFrame({"id": np.concatenate([here_id, there_id[column]]),
                            "links": np.concatenate([linked @ there_copies[column], unseen]),
                            "group": np.concatenate([row_group, column_group])})


def find_links(vectors: DataFrame, index: MultiIndex, threshold: float) -> DataFrame:
    """Links of distinct vectors (``id``, ``label``, ``vector``, ``copies``), summed up per cell they were found in."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                directions = unit(np.stack(batch["vector"].to_numpy()).astype(np.float64))
                yield batch.assign(home=index.home(directions), visits=index.visits(directions))

    kind = vectors.schema["vector"].dataType.simpleString()
    label = vectors.schema["label"].dataType.simpleString()
    columns = f"id long, label {label}, vector {kind}, copies long"
    placed = stage(vectors.mapInPandas(place, f"{columns}, home int, visits array<int>"), "multi-index")
    sizes = placed.select("label", F.explode("visits").alias("cell"), "home").groupBy("label", "cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / BLOCK_ROWS).cast("int").alias("blocks"),
        F.ceil(F.count("*") / VISITOR_BLOCK_ROWS).cast("int").alias("visitor_blocks"))
    full = stage(sizes.where("blocks > 1 or visitor_blocks > 1"), "full-cells")
    if full.count() <= MAX_BROADCAST_ROWS:
        full = F.broadcast(full)

    def dealt(rows: DataFrame, cell: Column, visitor: bool) -> DataFrame:
        """Rows with their own block of a cell, and one copy for each block of the other side."""
        own, other = ("visitor_blocks", "blocks")[::1 if visitor else -1]
        rows = rows.withColumn("cell", cell).join(full, ["label", "cell"], "left").withColumns({
            own: F.pmod(F.xxhash64("id"), F.greatest(own, F.lit(1))).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.greatest(other, F.lit(1)) - 1))})
        return rows.select(*tile, F.lit(visitor).alias("visitor"), "id", "vector", "copies", "home",
                           F.array().cast("array<int>").alias("visits") if visitor else "visits")

    tile = ["label", "cell", "blocks", "visitor_blocks"]
    both = dealt(placed, F.col("home"), False).unionByName(dealt(placed, F.explode("visits"), True))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, residents = None, []
        for batch in batches:
            for now, part in batch.groupby(tile, sort=False):
                if now != key:
                    key, residents = now, []
                if not part["visitor"].all():
                    residents.append(part[~part["visitor"]])
                    part = part[part["visitor"]]
                if residents and len(part):
                    residents = [pd.concat(residents)] if len(residents) > 1 else residents
                    yield from _compare(part, residents[0], threshold)

    return both.repartition(*tile).sortWithinPartitions(*tile, "visitor") \
        .mapInPandas(search, "id long, links long, group long")


def near_duplicate_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str, threshold: float = 0.93,
                           target_recall: float = 0.995, seed: int = 0) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of at least ``threshold``, one row per row of ``table``.

    Returns ``id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, its own included) and
    ``kept``, which is true for one vector of each group.  ``target_recall`` is the share of
    links found among pairs right at the threshold; closer pairs are missed less.

    Rows with a null label, and vectors that are null, empty, zero, hold a
    null, NaN or infinite component or differ in length from the vector with the smallest id,
    link with nothing.  A null id has no links, no component and isn't kept.  Ids should be
    unique: rows that share one also share the links found for it.
    """
    vector = F.col(vector_col)
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    first = rows.where(usable & F.col("id").isNotNull()).orderBy("id").select(F.size("vector")).first()
    takes_part = usable & F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") == (first[0] if first else 0))
    digest = F.when(takes_part, F.sha2(F.col("vector").cast("string").cast("binary"), 256))
    rows = rows.withColumn("digest", digest)
    members = stage(rows.select("id", "label", "digest"), "vector-digests")
    distinct = stage(rows.where(F.col("digest").isNotNull()).groupBy("label", "digest")
                     .agg(F.min(F.struct("id", "vector")).alias("_first"), F.count("*").alias("copies"))
                     .select("label", "digest", "_first.id", "_first.vector", "copies"), "distinct-vectors")
    sample = [row.vector for row in bounded_sample(distinct.select("id", "vector"), "id", SAMPLE_ROWS).collect()]
    if not sample:
        return members.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                              F.col("id").isNotNull().alias("kept"))
    entries = min(int(np.ceil(np.sqrt(distinct.count() / ROWS_PER_CELL))), MOST_ENTRIES)
    index = fit_index(np.array(sample, dtype=np.float64), entries, threshold, target_recall, seed)
    links = stage(find_links(distinct.drop("digest"), index, threshold), "vector-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("group").alias("b")))
    found = (distinct.select("label", "digest", F.col("id").alias("node"), "copies")
             .join(links.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
             .join(components, "node", "left").where("copies > 1 or links > 0"))
    component = F.coalesce("component", "node", "id")
    return members.join(found, ["label", "digest"], "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
