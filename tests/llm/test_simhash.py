"""SimHash groups against fingerprints and links computed pair by pair."""

import random
import re

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regflow.llm import simhash
from regflow.llm.components import connected_components


def groups_by_pairs(values, distance):
    """Smallest position reachable from each value over links of at most ``distance`` bits."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@given(st.text(alphabet=" \t\n abABÉ .", max_size=60))
def test_fingerprint_of_any_text(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@settings(deadline=None, max_examples=30)
@given(st.lists(st.tuples(st.integers(0, 3), st.sets(st.integers(0, 63), max_size=5)), min_size=1, max_size=150), st.integers(0, 3))
def test_leaves_link_what_pairs_link(made, distance):
    centres = [random.Random(c).getrandbits(64) for c in range(4)]
    values = sorted({centres[c] ^ sum(1 << b for b in bits) for c, bits in made})
    found = simhash.leaf_links(np.array(values, dtype=np.uint64), distance)
    assert found.tolist() == groups_by_pairs(values, distance)


def test_index_finds_every_group(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(12)}
    values = sorted(values | {centres[0] ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)} | {0, 2 ** 64 - 1})
    signed = [v - 2 ** 64 if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2)
    component = {r.node: r.component for r in connected_components(links).collect()}
    found = [component.get(v, v) for v in signed]
    expected = groups_by_pairs(values, 2)
    assert len(set(zip(found, expected, strict=True))) == len(set(found)) == len(set(expected))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(200, 200), (300, 301), (301, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 130)}, 300: 300, 301: 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_copies_share_their_smallest_id(spark, documents):
    copies = documents.where("doc_id < 3").withColumn("doc_id", F.col("doc_id") + 1000)
    rows = simhash.near_duplicate_groups(documents.unionByName(copies), "doc_id", "text").collect()
    component = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == documents.count() + 3
    assert [component[i] for i in (1000, 1001, 1002)] == [component[i] for i in (0, 1, 2)]
    assert component[201] == component[200] == 200
    assert simhash.near_duplicate_groups(documents.where("false"), "doc_id", "text").count() == 0
