"""Packed sequences: every token once, no gaps, and few sequences."""

import os
import struct
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from regflow.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 6), min_size=1))
def test_the_fullest_pattern_is_the_fullest_with_the_longest_piece(counts):
    have = np.zeros(41, dtype=np.int64)
    for length, n in counts.items():
        have[length] = n
    pattern = packing.fullest_pattern(have, 40)
    longest = max(counts)
    reachable = {longest}
    for length, n in counts.items():
        for _ in range(n - (length == longest)):
            reachable |= {r + length for r in reachable if r + length <= 40}
    assert sum(length * times for length, times in pattern) == max(reachable)
    assert all(times <= counts[length] for length, times in pattern)


def first_fit_decreasing(lengths, capacity):
    """Number of sequences of the common packing rule, for comparison."""
    room = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, r in enumerate(room) if r >= length), None)
        if at is None:
            room.append(capacity - length)
        else:
            room[at] -= length
    return len(room)


def test_every_token_has_one_place(spark, documents):
    odd = [(300, "one<|endoftext|> two <|endoftext|>"), (301, "a" + " " * 1_100_000 + "b"), (302, "\n" * 1_100_000 + "<|endoftext|>")]
    documents = documents.unionByName(spark.createDataFrame([(*r, "en", "s0", 1) for r in odd], documents.schema))
    rows = packing.pack_texts(documents, "doc_id", "text", f"{FOLDER}/byte_bpe_50k.tiktoken", 256).collect()
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    expected = []
    for doc in documents.collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % 256 + 1
        edges = [0, *range(first, len(ids) + 1, 256)]
        expected += [(doc.doc_id, i, a, b - a, zlib.crc32(struct.pack(f"<{b - a}I", *ids[a:b])))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.01 * first_fit_decreasing([r.length for r in rows], 256)


def test_empty_table(spark, documents):
    found = packing.pack_texts(documents.where("false"), "doc_id", "text", f"{FOLDER}/byte_bpe_50k.tiktoken")
    assert found.count() == 0 and found.columns[-2:] == ["sequence_id", "offset"]
