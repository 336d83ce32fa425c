"""A store of read positions that several consumer groups write to at once."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

from regflow.sources.offset_store import STORE_SCHEMA, OffsetStore
from regflow.sources.storage import create_file, next_number
from regflow.sources.topics import read_archive_stream
from regflow.streaming.consumer import ConsumerOutputs, run_consumer
from tests.test_streaming import BATCHES, _land


def positions(spark, store):
    return {tuple(r)[:3]: r.until_offset for r in store.read(spark).collect()}


def test_the_latest_commit_of_a_key_counts(spark, monkeypatch):
    monkeypatch.setattr(OffsetStore, "FOLD", 3)
    store = OffsetStore(tempfile.mkdtemp())
    assert positions(spark, store) == {}
    store.seed(spark.createDataFrame([("g", "t", 0, 5), ("G", "t", 0, 6), ("g", "t", 1, None)], STORE_SCHEMA))
    store.seed(spark.createDataFrame([("g", "t", 0, 99)], STORE_SCHEMA))
    for until in (7, 9, 8):
        store.commit(spark, [("g", "t", 0, until)])
    expected = {("g", "t", 0): 8, ("G", "t", 0): 6, ("g", "t", 1): None}
    assert positions(spark, store) == expected and os.path.exists(f"{store.path}/whole/3/_SUCCESS")
    store.commit(spark, [("g", 't"\n', 2, 1)])
    assert positions(spark, store) == expected | {("g", 't"\n', 2): 1}


def test_no_commit_of_many_writers_is_lost(spark, monkeypatch):
    monkeypatch.setattr(OffsetStore, "FOLD", 25)
    store = OffsetStore(tempfile.mkdtemp())
    with ThreadPoolExecutor(8) as pool:
        numbers = list(pool.map(lambda n: store.commit(spark, [(f"g{n % 8}", "t", n, n)]), range(80)))
    assert sorted(numbers) == list(range(80))
    assert positions(spark, store) == {(f"g{n % 8}", "t", n): n for n in range(80)}


def test_one_of_several_writers_creates_a_file(spark):
    path = f"{tempfile.mkdtemp()}/3"
    with ThreadPoolExecutor(8) as pool:
        assert sum(pool.map(lambda n: create_file(spark, path, f"{n}" * 1000), range(16))) == 1
    assert os.path.getsize(path) >= 1000 and not [f for f in os.listdir(os.path.dirname(path)) if f.startswith("3.")]


def test_next_number():
    assert [next_number(lambda k, n=n: k < n) for n in range(20)] == list(range(20))


def test_two_groups_that_run_at_once_keep_their_commits(spark):
    folder, shared = tempfile.mkdtemp(), OffsetStore(tempfile.mkdtemp())
    shared.seed(spark.createDataFrame([("idle", "register_topic", 0, 3)], STORE_SCHEMA))
    _land(spark, folder, BATCHES)

    def consume(groupid):
        run_consumer(read_archive_stream(spark, folder, max_files_per_trigger=1), ConsumerOutputs(tempfile.mkdtemp()), groupid,
                     available_now=True, store=shared)

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(consume, ["a", "b"]))
    assert shared.commits(spark) == 6
    assert positions(spark, shared) == {("idle", "register_topic", 0): 3} | {(g, "register_topic", p): 4 for g in "ab" for p in (0, 1)}
