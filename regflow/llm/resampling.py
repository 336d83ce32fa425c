"""Choosing documents that resemble a target collection, by importance resampling.

A text is seen as a bag of word runs, hashed by CRC-32 into a fixed number of
buckets.  A bucket gains where the target uses it more than the documents do;
a document's weight is the sum of its buckets' gains.  Seeded Gumbel noise on
the weights turns "take the highest" into a random draw without replacement
in which a document's chance follows its likeness to the target.

Hashing dominates the work, so it runs on whole batches: distinct word runs
are grouped by length into matrices of bytes, and one step per column brings
the checksums of a whole matrix forward.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.llm.staging import stage

# Bytes of a text as they are compared: A-Z in lower case, digits, a-z and all non-ASCII bytes kept, the rest a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))
# Longer word runs seldom share a length, so they are hashed one by one.
_MATRIX_BYTES = 64
_BLOCK_BYTES = 1 << 20  # text whose words are held at once
_ROW_BITS = 33  # bits of monotonically_increasing_id that number the rows of one partition


def _checksum_steps() -> np.ndarray:
    """What each low byte does to a CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _checksum_steps()


def crc32_all(features: Sequence[bytes]) -> np.ndarray:
    """CRC-32 of every feature, computed for all features of one length at once."""
    out = np.empty(len(features), dtype=np.uint32)
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
        size = int(lengths[same[0]])
        if size > _MATRIX_BYTES:
            out[same] = [zlib.crc32(features[i]) for i in same]
            continue
        matrix = np.frombuffer(b"".join([features[i] for i in same]), dtype=np.uint8).reshape(len(same), size)
        checksums = np.full(len(same), 0xFFFFFFFF, dtype=np.uint32)
        for column in matrix.T:
            checksums = _STEPS[(checksums ^ column) & 0xFF] ^ (checksums >> 8)
        out[same] = ~checksums
    return out


def word_blocks(text: bytes | None) -> Iterator[list[bytes]]:
    """A text's words in order, a limited number at a time.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case.
    """
    folded, at = (text or b"").translate(_WORD_BYTES), 0
    while at < len(folded):
        stop = folded.find(b" ", at + _BLOCK_BYTES)
        stop = len(folded) if stop < 0 else stop
        yield folded[at:stop].split()
        at = stop


def word_runs(before: list[bytes], found: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words that end in ``found``, repeats included."""
    both = before + found
    return found + [b" ".join(both[i:i + n]) for n in range(2, longest + 1)
                    for i in range(max(len(before) - n + 1, 0), len(both) - n + 1)]


def hash_batch(texts: Sequence[bytes | None], buckets: int, longest: int) -> tuple[list[int], list[np.ndarray]]:
    """Number of words of each text, and the buckets of all its word runs.

    Word runs are hashed whenever the texts at hand reach a fixed size, so memory
    depends neither on the number of texts nor on their length.
    """
    n_words, found = [0] * len(texts), [[np.empty(0, np.int32)] for _ in texts]
    waiting: list[tuple[int, list[bytes]]] = []
    size = 0

    def flush() -> None:
        distinct = list(dict.fromkeys(chain.from_iterable(runs for _, runs in waiting)))
        bucket = dict(zip(distinct, (crc32_all(distinct) % buckets).tolist(), strict=True))
        for row, runs in waiting:
            found[row].append(np.fromiter(map(bucket.__getitem__, runs), np.int32, len(runs)))
        waiting.clear()

    for row, text in enumerate(texts):
        before: list[bytes] = []
        for words in word_blocks(text):
            n_words[row] += len(words)
            waiting.append((row, word_runs(before, words, longest)))
            before = (before + words)[-(longest - 1):] if longest > 1 else []
            size += min(len(text), _BLOCK_BYTES)
            if size >= _BLOCK_BYTES:
                flush()
                size = 0
    flush()
    return n_words, [np.concatenate(parts) for parts in found]


def hash_texts(texts: DataFrame, id_col: Column, text_col: str, buckets: int, longest: int) -> DataFrame:
    """``id``, ``n_words`` and the bucket of every word run (``buckets``) of each whole text; a null text has none."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_words, found = hash_batch(batch["text"].tolist(), buckets, longest)
            yield pd.DataFrame({"id": batch["id"], "n_words": n_words, "buckets": found})

    rows = texts.select(id_col.cast("string").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return rows.mapInPandas(hashed, "id string, n_words long, buckets array<int>")


def _counts(hashed: DataFrame) -> dict[int, int]:
    """Word runs per bucket: as many numbers as there are buckets, however large the table."""
    rows = hashed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect()
    return {row["bucket"]: row["count"] for row in rows}


def bucket_gains(source: dict[int, int], target: dict[int, int], buckets: int) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the source, smoothed by one."""
    all_source, all_target = sum(source.values()) + buckets, sum(target.values()) + buckets
    return np.array([math.floor(1000 * math.log((target.get(b, 0) + 1) * all_source / ((source.get(b, 0) + 1) * all_target)))
                     for b in range(buckets)], dtype=np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw, the same for a key on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key, F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample(documents: DataFrame, id_col: str, text_col: str, target: DataFrame, target_col: str, percent: int = 10,
             longest: int = 1, buckets: int = 10000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, the likelier the more they resemble ``target``.

    Returns every document's ``id`` (in its own type), ``n_features``,
    ``weight``, ``score`` and ``rank``: 1, 2, 3 ... for the drawn ones from the
    highest score down, ties to the smaller id, and null for all others.
    Null and empty texts have no features and weigh 0; rows with equal ids
    are scored and ranked one by one.
    """
    source = stage(hash_texts(documents, F.col(id_col), text_col, buckets, longest), "hashed-texts")
    gains = bucket_gains(_counts(source), _counts(hash_texts(target, F.lit(None), target_col, buckets, longest)), buckets)

    @F.pandas_udf("long")
    def weigh(found: pd.Series) -> pd.Series:
        return pd.Series([gains[b].sum() for b in found], dtype="int64")

    # One ordering of all documents, those that may be drawn first, gives the ranks: a row's place in its sorted
    # part plus the sizes of the parts before it.
    ordered = (source.select(F.col("id").cast(documents.schema[id_col].dataType).alias("id"),
                             F.size("buckets").cast("long").alias("n_features"), weigh("buckets").alias("weight"),
                             gumbel_noise(F.col("id"), seed).alias("_noise"),
                             (F.col("n_words") >= least_words).alias("_eligible"))
               .withColumn("score", F.col("weight") + F.col("_noise"))
               .orderBy(F.desc("_eligible"), F.desc("score"), "id").withColumn("_at", F.monotonically_increasing_id()))
    ordered = stage(ordered, "ranked-documents").withColumn("_part", F.shiftright("_at", _ROW_BITS))
    before = Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(F.count("*").alias("_n")) \
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    drawn = ordered.where("_eligible").count() * percent // 100
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return ordered.join(F.broadcast(parts), "_part").select(
        "id", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank"))
