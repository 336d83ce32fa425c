"""The streaming consumer: many micro-batches, restarts, late data, previews."""

from __future__ import annotations

import datetime as dt
import tempfile
import threading
import time
from pathlib import Path

from regflow.operators import counts, records
from regflow.sources.storage import CountTable
from regflow.sources.topics import MESSAGE_SCHEMA, read_archive_stream, write_file_topic
from regflow.streaming.board import read_channel_board, start_channel_board
from regflow.streaming.consumer import ConsumerOutputs, run_consumer, start_consumer

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
GROUP = "g1"


def _batch(spark, rows):
    """rows: (partition, offset, seconds after EPOCH, value text); made-up messages."""
    data = [("register_topic", p, o, EPOCH + dt.timedelta(seconds=s), 0, None,
             bytearray(v.encode()) if v is not None else None) for p, o, s, v in rows]
    return spark.createDataFrame(data, MESSAGE_SCHEMA).coalesce(1)


def _land(spark, folder, batches):
    for rows in batches:
        write_file_topic(_batch(spark, rows), folder)


def _run(spark, folder, work, **kw):
    stream = read_archive_stream(spark, folder, max_files_per_trigger=1)
    out = ConsumerOutputs(work)
    run_consumer(stream, out, GROUP, available_now=True, **kw)
    return out


def _totals(out, spark):
    return {r.channel: r.total for r in out.final_totals(spark).collect()}


BATCHES = [
    [(0, 0, 1, "u1\t1\tt"), (1, 0, 2, "u2\t2\tt"), (0, 1, 4, "u3\t1\t")],
    [(0, 2, 8, "u4\t3\tt"), (1, 1, 9, None), (1, 2, 9, "u5\t2\tt\t")],
    [(0, 2, 8, "u4\t3\tt"), (0, 3, 70, "u1\t1\tt"), (1, 3, 3, "u6\t1\tt")],
]


def test_stream_equals_batch(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(spark, folder, BATCHES)
    out = _run(spark, folder, work)
    assert len(out.totals.batches(spark)) >= 3
    msgs = spark.read.parquet(folder)
    regs = records.registrations(msgs, ["channel"], keep=["timestamp"])
    want_totals = {r.channel: r["count"] for r in regs.groupBy("channel").count().collect()}
    assert _totals(out, spark) == want_totals == {"PC": 3, "APP": 2, "Other": 1}
    want_windows = {(r.window_start, r.channel): r.registrations
                    for r in counts.sliding_counts(regs).collect()}
    got_windows = {(r.window_start, r.channel): r.registrations for r in out.final_windows(spark).collect()}
    assert got_windows == want_windows
    store = {(r.topic, r.partition): r.until_offset for r in out.offsets.read(spark).collect()}
    assert store == {("register_topic", 0): 4, ("register_topic", 1): 4}


def test_restart_continues_totals_and_offsets(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(spark, folder, BATCHES[:2])
    first = _run(spark, folder, work)
    assert _totals(first, spark) == {"PC": 1, "APP": 2, "Other": 1}
    _land(spark, folder, BATCHES[2:])
    second = _run(spark, folder, work)
    assert _totals(second, spark) == {"PC": 3, "APP": 2, "Other": 1}
    store = {(r.topic, r.partition): r.until_offset for r in second.offsets.read(spark).collect()}
    assert store == {("register_topic", 0): 4, ("register_topic", 1): 4}


def test_offsets_replace_only_the_group_rows(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(spark, folder, BATCHES[:1])
    initial = spark.createDataFrame(
        [(GROUP, "register_topic", 0, 99), (GROUP, "register_topic", 7, 5), ("g2", "register_topic", 0, 5),
         (GROUP.upper(), "register_topic", 1, 1)],
        "groupid string, topic string, partition int, until_offset long")
    out = ConsumerOutputs(work)
    run_consumer(read_archive_stream(spark, folder), out, GROUP, initial_store=initial, available_now=True)
    got = {(r.groupid, r.partition): r.until_offset for r in out.offsets.read(spark).collect()}
    assert got == {(GROUP, 0): 2, (GROUP, 1): 1, (GROUP, 7): 5, ("g2", 0): 5, (GROUP.upper(), 1): 1}


def test_watermark_drops_late_records_totals_keep_them(spark):
    folder = tempfile.mkdtemp()
    _land(spark, folder, [[(0, 0, 0, "a\t1\tt")], [(0, 1, 300, "b\t1\tt")], [(0, 2, 301, "c\t1\tt")],
                          [(0, 3, 1, "d\t2\tt")]])
    late = _run(spark, folder, tempfile.mkdtemp(), totals=False, event_watermark="0 seconds")
    channels = {r.channel for r in late.final_windows(spark).collect()}
    assert channels == {"PC"}
    kept = _run(spark, folder, tempfile.mkdtemp())
    assert _totals(kept, spark) == {"PC": 3, "APP": 1}
    assert len([r for r in kept.final_windows(spark).collect() if r.channel == "APP"]) == 10


def test_preview_prints_rows_of_the_batch(spark, capsys):
    folder = tempfile.mkdtemp()
    _land(spark, folder, [[(0, i, 7 * i, f"u{i}\t{i % 3}\tt") for i in range(12)]])
    out = _run(spark, folder, tempfile.mkdtemp(), totals=False, preview_rows=10)
    shown = out.preview.latest(spark).collect()
    assert len(shown) == 10
    full = {tuple(r) for r in out.final_windows(spark).collect()}
    assert {tuple(r) for r in shown} <= full
    assert "Batch: 0" in capsys.readouterr().out


def test_console_sink_runs_batches(spark):
    from regflow.streaming.consumer import start_console

    folder = tempfile.mkdtemp()
    _land(spark, folder, BATCHES[:1])
    q = start_console(read_archive_stream(spark, folder), tempfile.mkdtemp(), rows=10, trigger="1 second")
    try:
        q.processAllAvailable()
        seen = sum(p["numInputRows"] for p in q.recentProgress)
    finally:
        q.stop()
    # The console sink prints from the JVM; its output is not captured here.
    assert seen == 3


def test_arrival_time_windows_count_every_record(spark):
    folder = tempfile.mkdtemp()
    _land(spark, folder, BATCHES)
    out = _run(spark, folder, tempfile.mkdtemp(), window_time="arrival")
    windows = out.final_windows(spark).collect()
    # Every valid record lands in ten windows of the time it was consumed.
    assert sum(r.registrations for r in windows) == 10 * 6
    assert _totals(out, spark) == {"PC": 3, "APP": 2, "Other": 1}


def test_stream_quarantine_keeps_invalid_messages(spark):
    folder = tempfile.mkdtemp()
    _land(spark, folder, BATCHES)
    out = _run(spark, folder, tempfile.mkdtemp(), quarantine=True, windows=False)
    spark_rows = spark.read.parquet(out.quarantine.path).collect()
    got = sorted((r.partition, r.offset, r.reason, r.field_count) for r in spark_rows)
    assert got == [(0, 1, "field_count", 2), (1, 1, "null_value", None)]


def test_a_copy_that_arrives_after_a_restart_counts_once(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(spark, folder, BATCHES[:2])
    _run(spark, folder, work)
    before = sorted(map(tuple, ConsumerOutputs(work).final_windows(spark).collect()))
    _land(spark, folder, [BATCHES[0]])
    out = _run(spark, folder, work)
    assert _totals(out, spark) == {"PC": 1, "APP": 2, "Other": 1}
    assert sorted(map(tuple, out.final_windows(spark).collect())) == before


def test_a_reset_of_an_idle_partition_survives_the_next_batch(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(spark, folder, BATCHES[:1])
    out = _run(spark, folder, work)
    out.offsets.commit(spark, [(GROUP, "register_topic", 1, 0)])
    _land(spark, folder, [[(0, 2, 8, "u4\t3\tt")]])
    _run(spark, folder, work)
    assert {r.partition: r.until_offset for r in out.offsets.read(spark).collect()} == {0: 3, 1: 0}


def test_a_live_run_goes_on_until_a_query_is_stopped(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(spark, folder, BATCHES[:1])
    _run(spark, folder, tempfile.mkdtemp())  # an earlier stream that has ended
    out = ConsumerOutputs(work)
    live = threading.Thread(target=run_consumer, args=(read_archive_stream(spark, folder), out, GROUP),
                            kwargs={"trigger": "1 second"})
    live.start()

    def wait_for(totals):
        end = time.monotonic() + 60
        while time.monotonic() < end:
            if out.totals.batches(spark) and out.windows.batches(spark) and _totals(out, spark) == totals:
                return live.is_alive()
            time.sleep(0.5)
        return False

    try:
        assert wait_for({"PC": 1, "APP": 1})
        _land(spark, folder, BATCHES[1:2])
        assert wait_for({"PC": 1, "APP": 2, "Other": 1})
    finally:
        for query in spark.streams.active[:1]:
            query.stop()
        live.join(60)
    assert not live.is_alive() and not spark.streams.active


def test_one_read_of_each_batch_feeds_all_outputs(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(spark, folder, BATCHES)
    out = ConsumerOutputs(work)
    query = start_consumer(read_archive_stream(spark, folder, max_files_per_trigger=1), out, GROUP, {"availableNow": True},
                           quarantine=True)
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [len(b) for b in BATCHES]
    assert out.totals.batches(spark) == out.panes.batches(spark) == range(3) and out.offsets.commits(spark) == 3


def test_folded_counts_equal_all_batches(spark, monkeypatch):
    monkeypatch.setattr(CountTable, "FOLD", 2)
    table = CountTable(tempfile.mkdtemp(), "channel string")
    assert table.read(spark).count() == 0
    for n in range(5):
        for _ in range(2):  # a retried batch adds nothing
            table.add(spark.createDataFrame([("PC", n), ("APP", 1)], "channel string, n long"), n)
    assert {tuple(r) for r in table.read(spark).collect()} == {("PC", 10), ("APP", 5)}
    assert {tuple(r) for r in table.read(spark, before=3).collect()} == {("PC", 3), ("APP", 3)}


def test_a_gapless_million_messages_take_little_state(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    messages = spark.range(1_000_000).selectExpr(
        "'register_topic' as topic", "int(id % 4) as partition", "id div 4 as offset",
        "timestamp'2026-03-02' as timestamp", "0 as timestamp_type", "cast(null as binary) as key", "cast('u\t1\tt' as binary) as value")
    messages.write.mode("append").parquet(folder)
    _run(spark, folder, work, windows=False)
    state = sum(f.stat().st_size for f in Path(work, "checkpoints/consumer/state").rglob("*") if f.is_file())
    assert state < 1_000_000
    messages.where("id % 1000 = 7").write.mode("append").parquet(folder)
    assert _totals(_run(spark, folder, work, windows=False), spark) == {"PC": 1_000_000}


def test_board_continues_after_a_stop(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    for rows in BATCHES:  # the last batch repeats an earlier message and holds a late one
        _land(spark, folder, [rows])
        query = start_channel_board(read_archive_stream(spark, folder), work, trigger="1 second")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    board = {r.channel: (r.as_of - EPOCH.replace(tzinfo=None), r.last_minute, r.total)
             for r in read_channel_board(spark, work).collect()}
    as_of = dt.timedelta(seconds=72)
    assert board == {"PC": (as_of, 1, 3), "APP": (as_of, 0, 2), "Other": (as_of, 0, 1)}
