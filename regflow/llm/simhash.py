"""Near-duplicate texts by SimHash fingerprints and a Gray-order index.

A text's 64-bit fingerprint holds, per bit, the majority over the hashes of
its word shingles.  Fingerprints link when they differ in at most
``max_distance`` bits, and linked texts form groups.

The index finds all links without comparing all pairs.  Its root level factors
out shared masked bit patterns: cut into ``max_distance + 2`` blocks, two
linked fingerprints agree on at least two blocks, so every pair of blocks gives
one table whose nodes are the patterns seen on these blocks, and Spark deals
the nodes out.  Below a node, fingerprints are sorted by Gray rank, which puts
similar ones side by side, and cut into leaves that keep the bits their
members share; two leaves whose shared bits already differ too often are
skipped whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.llm.components import connected_components
from regflow.llm.staging import stage

HASH_SEED = 42
LEAF = 64
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a whole text; 0 for a null text or one without words.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  Every shingle counts, repeats included; a text of fewer
    words is one shingle.  A bit is set if more than half of the hashes set it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    count = max(len(words) - shingle_words + 1, 1)
    starts = [0, *(ends[:count - 1] + 1).tolist()]
    stops = ends[-count:].tolist()
    hashed, set_bits = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, count, _HASHES_AT_ONCE):
        hashes = np.array([hashed(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + _HASHES_AT_ONCE], stops[at:at + _HASHES_AT_ONCE], strict=True)],
                          dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") \
            .sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > count, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """:func:`fingerprint` as a signed 64-bit column."""
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return compute(text)


def gray_rank(bits: Column) -> Column:
    """Position of a 64-bit pattern in Gray order: neighbours differ in few bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def block_masks(max_distance: int) -> list[int]:
    """One mask per pair of blocks, as signed 64-bit numbers."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _roots(parent: np.ndarray, at: slice | int) -> np.ndarray:
    found = parent[at]
    while not np.array_equal(above := parent[found], found):
        found = above
    return found


def leaf_links(ranked: np.ndarray, max_distance: int) -> np.ndarray:
    """For each of a node's fingerprints, in Gray order, the position of its group's first member.

    Leaves are compared only where the bits they share leave room for a link,
    and only while their members are not yet all in one group.
    """
    parent = np.arange(len(ranked))
    firsts = np.arange(0, len(ranked), LEAF)
    all_and = np.bitwise_and.reduceat(ranked, firsts)
    shared = ~(all_and ^ np.bitwise_or.reduceat(ranked, firsts))
    for i, first in enumerate(firsts):
        own = slice(first, first + LEAF)
        apart = np.bitwise_count((all_and[i:] ^ all_and[i]) & shared[i:] & shared[i])
        for j in np.flatnonzero(apart <= max_distance) + i:
            other = slice(firsts[j], firsts[j] + LEAF)
            left, right = _roots(parent, own), _roots(parent, other)
            if (left == left[0]).all() and (right == left[0]).all():
                continue
            near = np.bitwise_count(ranked[own, None] ^ ranked[None, other]) <= max_distance
            a, b = np.nonzero(near & (left[:, None] != right[None, :]))
            for x, y in set(zip(left[a].tolist(), right[b].tolist(), strict=True)):
                x, y = int(_roots(parent, x)), int(_roots(parent, y))
                parent[max(x, y)] = min(x, y)
    return _roots(parent, slice(None))


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all ``fingerprints`` within ``max_distance`` bits of each other.

    ``fingerprints`` has one distinct value per row in column ``fingerprint``.
    Within a node of the index each linked value is joined to its group's
    first member, so links grow with the values, never with their pairs.
    """
    masks = block_masks(max_distance)
    tables = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])) \
        .alias("table", "pattern")
    nodes = fingerprints.select("fingerprint", tables)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []  # the node that may go on in the next batch

        def flush(parts: list[np.ndarray]) -> list[np.ndarray]:
            node = np.concatenate(parts).view(np.uint64)
            group = leaf_links(node, max_distance)
            linked = group != np.arange(len(node))
            return [node[linked].view(np.int64), node[group[linked]].view(np.int64)]

        last = None
        for batch in batches:
            table, pattern = batch["table"].to_numpy(), batch["pattern"].to_numpy()
            values = batch["fingerprint"].to_numpy()
            cuts = np.flatnonzero((np.diff(table) != 0) | (np.diff(pattern) != 0)) + 1
            bounds = [0, *cuts.tolist(), len(values)]
            found = []
            for a, b in zip(bounds, bounds[1:], strict=False):
                key = (table[a], pattern[a]) if b > a else last
                if key != last:
                    if sum(map(len, held)) > 1:
                        found.append(flush(held))
                    held, last = [], key
                held.append(values[a:b])
            if found:
                yield pd.DataFrame({"a": np.concatenate([f[0] for f in found]),
                                    "b": np.concatenate([f[1] for f in found])})
        if sum(map(len, held)) > 1:
            a, b = flush(held)
            yield pd.DataFrame({"a": a, "b": b})

    return (nodes.repartition("table", "pattern")
            .sortWithinPartitions("table", "pattern", gray_rank(F.col("fingerprint")))
            .mapInPandas(link, "a long, b long").distinct())


def near_duplicate_groups(documents: DataFrame, id_col: str, text_col: str, shingle_words: int = 3,
                          max_distance: int = 2) -> DataFrame:
    """Group of near copies of every document.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``,
    the smallest id reachable over links, the document's own included.  A
    null or wordless text has fingerprint 0 and is linked like any other.  A
    repeated row is returned as often as it occurs; a null id takes part but
    is never the smallest unless its whole group has none.
    """
    marked = stage(documents.select(F.col(id_col).alias("doc_id"),
                                    fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint")),
                   "fingerprints")
    # Exact copies share a fingerprint: links are sought between distinct ones.
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(fingerprint_links(distinct, max_distance)) \
        .withColumnsRenamed({"node": "fingerprint"})
    rooted = distinct.join(members, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = stage(rooted.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
