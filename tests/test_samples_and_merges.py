"""Small worked examples: a labelled batch, round-robin order and repeated merges."""

from __future__ import annotations

import datetime as dt

from regflow.operators import counts, offsets, publishing, records


def test_eight_labelled_records_count_per_channel(spark):
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up registration lines whose codes give PC, PC, APP, Other, APP, Other, PC, APP.
    codes = ["1", "1", "2", "7", "2", "", "1", "2"]
    rows = [("register_topic", 0, i, ts, None, bytearray(f"u{i}\t{c}\tt".encode())) for i, c in enumerate(codes)]
    msgs = spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    regs = records.registrations(msgs, ["channel"], keep=["timestamp"])
    got = {r.channel: r.registrations for r in counts.batch_counts(regs).collect()}
    assert got == {"PC": 3, "APP": 3, "Other": 2}


def test_round_robin_five_targets_from_two(spark):
    lines = spark.createDataFrame([("f", i, "x") for i in range(1, 11)], "log_file string, line_no long, line string")
    got = [r.partition for r in sorted(publishing.round_robin_assign(lines, 5, 2).collect(), key=lambda r: r.line_no)]
    assert got == [2, 3, 4, 0, 1, 2, 3, 4, 0, 1]


def test_offset_merge_is_repeatable_and_last_write_wins(spark):
    store = spark.createDataFrame(
        [("g", "t", 0, 10), ("g", "t", 1, 20), ("h", "t", 0, 5)],
        "groupid string, topic string, partition int, until_offset long")
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    commits = spark.createDataFrame(
        [(1, "g", "t", 0, 15, ts), (2, "g", "t", 0, 12, ts), (2, "g", "t", 0, 12, ts), (3, "g", "t", 2, 7, ts),
         (4, "G", "t", 0, 99, ts)],
        "commit_id long, groupid string, topic string, partition int, until_offset long, committed_at timestamp")
    once = offsets.offset_upsert(store, commits)
    twice = offsets.offset_upsert(once, commits)
    as_map = {(r.groupid, r.topic, r.partition): r.until_offset for r in once.collect()}
    assert as_map == {("g", "t", 0): 12, ("g", "t", 1): 20, ("h", "t", 0): 5, ("g", "t", 2): 7, ("G", "t", 0): 99}
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    rewinds = offsets.offset_rewinds(commits).collect()
    assert [(r.commit_id, r.previous_offset, r.until_offset) for r in rewinds] == [(2, 15, 12)]
