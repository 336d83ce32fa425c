"""Packing token sequences by minimum bin slack.

Texts are tokenised, ended with a separator and, only if longer than a
sequence, cut into pieces.  Pieces are packed into sequences one after the
other: a subset-sum search over the lengths still available finds the fullest
possible sequence, which is then taken out.  Only lengths matter to that
search, so it runs on the table of piece counts per length, which has at most
as many rows as a sequence has tokens, and takes each found pattern as many
times as the counts allow.  The pieces are numbered per length in parallel and
look up their place in the plan.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regflow.llm.staging import stage

# Split pattern that belongs to the byte-level vocabulary's rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Markers that are one token wherever they stand in a text; their ids follow the last rank.
MARKERS = ("<|endoftext|>",)
# Pieces of one length are numbered in this many groups at once, so a length that many texts share is no bottleneck.
NUMBERING_GROUPS = 512
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def read_vocabulary(path: str) -> tuple[dict[bytes, int], str]:
    """Token ranks of a ``.tiktoken`` file and the text of the ``.json`` file with the same vocabulary beside it."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return ranks, Path(path).with_suffix(".json").read_text(encoding="utf-8")


def token_ids(ranks: dict[bytes, int], tokenizer_json: str) -> Callable[[str], list[int]]:
    """A function that gives a text's token ids, :data:`MARKERS` included.

    Reading the ranks is several times faster, but its split pattern gives up
    on about a million white-space characters in a row; such texts take the
    other reading of the same vocabulary.
    """
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={m: len(ranks) + i for i, m in enumerate(MARKERS)})
    patient: list[Tokenizer] = []

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            if not patient:
                patient.append(Tokenizer.from_str(tokenizer_json))
            return patient[0].encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(texts: DataFrame, id_col: str, text_col: str, vocabulary_path: str, max_tokens: int,
                 separator: int = 0) -> DataFrame:
    """Pieces of every whole text: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A text is its token ids, :data:`MARKERS` included, then ``separator``.  One longer than
    ``max_tokens`` is cut so that all pieces but the first are full.  A null
    text is an empty one: a single separator.  ``ids_crc32`` is the CRC-32 of
    the piece's ids as little-endian unsigned 32-bit numbers.
    """
    vocabulary = texts.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_ids(*vocabulary.value)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "")
                ids.append(separator)
                data = np.array(ids, dtype="<u4").tobytes()
                first = (len(ids) - 1) % max_tokens + 1
                edges = [0, *range(first, len(ids) + 1, max_tokens)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    out.append((doc_id, piece, a, b - a, zlib.crc32(data[4 * a:4 * b])))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return texts.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInPandas(cut, PIECE_SCHEMA)


def fullest_pattern(counts: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """The multiset of available lengths with the largest sum up to ``capacity``, as (length, times).

    Dynamic programming over reachable sums, held as the bits of one integer.
    The longest available length always takes part (it is the hardest to
    place later); the others are tried from long to short until the sequence
    is exactly full or no length is left.
    """
    lengths = np.flatnonzero(counts)[::-1].tolist()
    longest = lengths[0]
    room = capacity - longest
    within = (1 << (room + 1)) - 1
    reachable, steps = 1, []
    for length in lengths:
        if length > room:
            continue
        times, left = 1, min(int(counts[length]) - (length == longest), room // length)
        while left > 0:  # groups of 1, 2, 4, ... copies reach every number of copies
            take = min(times, left)
            grown = reachable | (reachable << (take * length)) & within
            if grown != reachable:
                steps.append((length, take, reachable))
                reachable = grown
            left -= take
            times *= 2
        if reachable >> room:
            break
    total = reachable.bit_length() - 1
    used = {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= take * length
    return sorted(used.items(), reverse=True)


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    One row per pattern and length: pieces number ``first_rank`` up to
    ``last_rank`` of ``length`` fill the sequences from ``first_sequence`` on,
    ``times`` in each, from ``first_offset`` on.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    used = np.zeros(capacity + 1, dtype=np.int64)
    rows, sequences = [], 0
    while left.any():
        pattern = fullest_pattern(left, capacity)
        repeats = min(int(left[length]) // times for length, times in pattern)
        offset = 0
        for length, times in pattern:
            taken = repeats * times
            rows.append((length, int(used[length]), int(used[length]) + taken - 1, times, sequences, offset))
            left[length] -= taken
            used[length] += taken
            offset += length * times
        sequences += repeats
    return pd.DataFrame(rows, columns=["length", "first_rank", "last_rank", "times", "first_sequence", "first_offset"])


def pack(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``max_tokens``.

    ``pieces`` is read several times, so it should be a stored table.  Every
    row is placed, sequences have no gaps, and equal rows are placed apart.
    """
    spark = pieces.sparkSession
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS)).cast("int")
    grouped = pieces.withColumn("_group", group)
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    counts = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, max_tokens)
    if plan.empty:
        return pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    # Plan rows of a length, in rank order; a piece takes the last one that starts at or before its rank.
    places = plan.sort_values(["length", "first_rank"]).groupby("length").agg(list).reset_index()
    table = spark.createDataFrame(
        [(int(r.length), [tuple(map(int, x)) for x in
                          zip(r.first_rank, r.times, r.first_sequence, r.first_offset, strict=True)])
         for r in places.itertuples()],
        "length long, _places array<struct<first_rank:long,times:long,first_sequence:long,first_offset:long>>")
    numbered = grouped.withColumn("_local", F.row_number().over(
        Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "start")) - 1)
    ranked = numbered.join(starts, ["length", "_group"]).withColumn("_rank", F.col("_local") + F.col("_before"))
    placed = ranked.join(F.broadcast(table), "length").withColumn(
        "_place", F.element_at(F.filter("_places", lambda p: p["first_rank"] <= F.col("_rank")), -1))
    inside = F.col("_rank") - F.col("_place.first_rank")
    return placed.select(
        *[pieces[c] for c in pieces.columns],
        (F.col("_place.first_sequence") + F.floor(inside / F.col("_place.times"))).alias("sequence_id"),
        (F.col("_place.first_offset") + inside % F.col("_place.times") * F.col("length")).alias("offset"))


def pack_texts(texts: DataFrame, id_col: str, text_col: str, vocabulary_path: str, max_tokens: int = 2048,
               separator: int = 0) -> DataFrame:
    """Tokenise whole texts and pack them into as few sequences of ``max_tokens`` as the search finds.

    ``vocabulary_path`` names a ``.tiktoken`` file with a ``.json`` file of the same vocabulary beside it.
    Returns the columns of :func:`token_pieces` with ``sequence_id`` and ``offset``.
    """
    pieces = token_pieces(texts, id_col, text_col, vocabulary_path, max_tokens, separator)
    return pack(stage(pieces, "token-pieces"), max_tokens)
