"""Topics copied to a new cluster, and the places at which consumers go on."""

import datetime as dt
import tempfile

import pytest

from regflow.operators import migration
from regflow.sources.offset_store import STORE_SCHEMA, OffsetStore
from regflow.sources.storage import path_exists
from regflow.sources.topics import MESSAGE_SCHEMA

AT = dt.datetime(2026, 3, 2)


def topic(spark, *offsets):
    rows = [("t", 0, n, AT, 0, None, bytearray(f"m{n}", "utf-8")) for n in offsets]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_each_group_reads_on_where_it_stopped(spark):
    path = tempfile.mkdtemp()
    places = {"early": 0, "first": 5, "gap": 8, "middle": 9, "end": 13, "beyond": 2**62 + 9, "none": None, "negative": -4}
    store = spark.createDataFrame([(g, "t", 0, n) for g, n in places.items()] + [("x", "unknown", 0, 3)], STORE_SCHEMA)
    messages = topic(spark, 5, 6, 6, 7, 9, 12)  # a gap, and one message archived twice
    migration.migrate_topics(messages, store, path)
    copied = {r.offset: bytes(r.value).decode() for r in migration.read_copy(spark, f"{path}/topics").collect()}
    assert copied == {0: "m5", 1: "m6", 2: "m7", 3: "m9", 4: "m12"}
    moved = {r.groupid: r for r in migration.migrated_positions(store, path).collect()}
    assert moved.keys() == places.keys()
    for group, old in places.items():
        new = moved[group]
        if old is None:
            assert (new.new_offset, new.unread) == (None, None)
            continue
        left = [f"m{n}" for n in (5, 6, 7, 9, 12) if n >= old]
        assert [text for n, text in sorted(copied.items()) if n >= new.new_offset] == left
        assert new.unread == len(left)


def test_a_rerun_copies_only_later_messages_and_keeps_the_store(spark):
    path = tempfile.mkdtemp()
    store = spark.createDataFrame([("g", "t", 0, 6)], STORE_SCHEMA)
    migration.migrate_topics(topic(spark, 5, 6), store, path)
    OffsetStore(f"{path}/offset_store").commit(spark, [("g", "t", 0, 2)])
    for _ in range(2):
        migration.migrate_topics(topic(spark, 5, 6, 8), store, path)
    copied = migration.read_copy(spark, f"{path}/topics").select("offset", "source_offset").collect()
    assert sorted(map(tuple, copied)) == [(0, 5), (1, 6), (2, 8)]
    assert OffsetStore(f"{path}/offset_store").read(spark).first().until_offset == 2


def test_no_position_is_written_for_an_incomplete_copy(spark, monkeypatch):
    path = tempfile.mkdtemp()
    store = spark.createDataFrame([("g", "t", 0, 6)], STORE_SCHEMA)
    copy = migration.copy_topics
    monkeypatch.setattr(migration, "copy_topics", lambda messages, to: copy(messages.where("offset <> 6"), to))
    with pytest.raises(migration.IncompleteCopy, match="t-0"):
        migration.migrate_topics(topic(spark, 5, 6, 7), store, path)
    assert not path_exists(spark, f"{path}/offset_store")


def test_changed_and_repeated_messages_are_found(spark):
    path = tempfile.mkdtemp()
    messages = topic(spark, 5, 6)
    migration.copy_topics(messages, path)
    copied = migration.read_copy(spark, path)
    assert migration.differing_partitions(messages, copied).count() == 0
    assert migration.differing_partitions(messages, copied.withColumn("key", copied.value)).count() == 1
    assert migration.differing_partitions(messages, copied.unionByName(copied)).count() == 1
    assert migration.differing_partitions(messages, copied.where("offset = 0")).count() == 1
