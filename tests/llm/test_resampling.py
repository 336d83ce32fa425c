"""Importance resampling against a plain count of words."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from regflow.llm import resampling


def bag(text, longest):
    """All word runs of a text, and its number of words."""
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(found[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(found) - n + 1)], len(found)


def plainly(documents, target, percent, longest, buckets, least, seed):
    bags = [(i, *bag(t, longest)) for i, t in documents]
    source, wanted = (Counter(zlib.crc32(f) % buckets for b in bs for f in b)
                      for bs in ([b for _, b, _ in bags], [bag(t, longest)[0] for t in target]))
    both = (sum(wanted.values()) + buckets), (sum(source.values()) + buckets)

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * both[1] / ((source[b] + 1) * both[0])))

    rows = []
    for i, features, words in bags:
        weight = sum(gain(zlib.crc32(f) % buckets) for f in features)
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, words])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize(("longest", "block"), [(1, 1 << 20), (3, 1 << 20), (3, 50)])
def test_equals_plain_counts(spark, documents, monkeypatch, longest, block):
    monkeypatch.setattr(resampling, "_BLOCK_BYTES", block)
    target = ["The ship, the WATER and the night.", None, "", "ÄRGER house 12 house"]
    table = spark.createDataFrame([(t, 1) for t in target], "text string, rank int")
    found = resampling.resample(documents, "doc_id", "text", table, "text", percent=30, longest=longest, buckets=500)
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plainly(rows, target, 30, longest, 500, 20, 2024)


def test_checksums_equal_zlib():
    features = [b"", b"a", b"b", b"ab", "übermäßig".encode(), b"x" * 64, b"y" * 65, b"z" * 70_000, b"a"]
    assert resampling.crc32_all(features).tolist() == [zlib.crc32(f) for f in features]
    assert resampling.crc32_all([]).tolist() == []


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_blocks_do_not_change_the_word_runs(monkeypatch, longest):
    text = " ".join(f"w{i % 7}" * (1 + i % 3) for i in range(200)).encode()
    whole = resampling.hash_batch([None, text, b"", b"one"], 1000, longest)
    monkeypatch.setattr(resampling, "_BLOCK_BYTES", 9)
    cut = resampling.hash_batch([None, text, b"", b"one"], 1000, longest)
    assert whole[0] == cut[0] == [0, 200, 0, 1]
    assert [sorted(b) for b in whole[1]] == [sorted(b) for b in cut[1]]
    assert [len(b) for b in whole[1]] == [0, sum(200 - n for n in range(longest)), 0, 1]


def test_empty_tables(spark, documents):
    none = documents.where("false")
    assert resampling.resample(none, "doc_id", "text", none, "text").count() == 0
    alone = resampling.resample(documents, "doc_id", "text", none, "text")
    assert alone.count() == documents.count() and alone.where("rank is not null").count() == 200 * 10 // 100
