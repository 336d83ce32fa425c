"""Windows, batches, running totals and two-stage counts on hand-made records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regflow.operators import counts

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _regs(spark, records):
    """records: (seconds after EPOCH, channel, code, registrant)."""
    rows = [("t", 0, i, EPOCH + dt.timedelta(seconds=s), ch, code, reg)
            for i, (s, ch, code, reg) in enumerate(records)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, channel string, code string, "
              "field_0 string")


def _secs(ts):
    # Collected timestamps are naive local times; timestamp() reads them as such.
    return round(ts.timestamp() - EPOCH.timestamp())


HAND = [(0, "PC", "1", "a"), (5, "PC", "1", "b"), (59, "PC", "1", "a"), (6, "APP", "2", "c"),
        (60, "Other", "x", "")]


def test_sliding_windows_hand_case(spark):
    rows = counts.sliding_counts(_regs(spark, HAND)).collect()
    got = {(_secs(r.window_end), r.channel): r.registrations for r in rows}
    assert len(rows) == 39 and sum(got.values()) == 50
    assert got[(6, "PC")] == 2 and (6, "APP") not in got
    assert got[(12, "APP")] == 1 and got[(60, "PC")] == 3 and got[(66, "Other")] == 1
    assert got[(66, "PC")] == 1 and got[(120, "Other")] == 1 and (120, "PC") not in got
    assert all(_secs(r.window_end) - _secs(r.window_start) == 60 for r in rows)


def test_running_totals_hand_case(spark):
    rows = counts.running_totals(_regs(spark, HAND)).collect()
    got = {(_secs(r.batch_end), r.channel): r.total for r in rows}
    assert got[(3, "PC")] == 1 and got[(6, "PC")] == 2 and got[(9, "APP")] == 1
    assert got[(57, "APP")] == 1 and got[(60, "PC")] == 3 and got[(63, "Other")] == 1
    assert (60, "Other") not in got and (6, "APP") not in got
    ends = sorted({k[0] for k in got})
    assert ends == list(range(3, 64, 3))
    assert len(rows) == 21 + 19 + 1


def test_running_totals_span_several_chunks(spark):
    recs = [(s, "PC" if s % 2 else "APP", "1", "u") for s in range(0, 400, 7)]
    regs = _regs(spark, recs)
    small = {(_secs(r.batch_end), r.channel): r.total
             for r in counts.running_totals(regs, chunk_seconds=30).collect()}
    whole = {(_secs(r.batch_end), r.channel): r.total
             for r in counts.running_totals(regs, chunk_seconds=3000).collect()}
    assert small == whole
    for ch in ("PC", "APP"):
        series = [v for (e, c), v in sorted(small.items()) if c == ch]
        assert series == sorted(series)


@pytest.mark.parametrize("salts", [1, 2, 3, 7])
def test_salted_equals_plain(spark, salts):
    recs = [(s % 30, "PC", "1" if s % 5 else "a_b", "u") for s in range(200)] + [(2, "Other", "", "")]
    regs = _regs(spark, recs)
    salted = {(r.batch_end, r.code): r.registrations for r in counts.salted_counts(regs, salts=salts).collect()}
    plain = {(r.batch_end, r.code): r.registrations
             for r in counts.batch_counts(regs, key="code").collect()}
    assert salted == plain and ("a_b" in {k[1] for k in plain}) and ("" in {k[1] for k in plain})


def test_peak_window_takes_earliest_on_ties(spark):
    recs = [(3600, "PC", "1", "u"), (7200, "PC", "1", "u"), (60, "APP", "2", "v"), (61, "APP", "2", "w")]
    windows = counts.sliding_counts(_regs(spark, recs))
    peak = {r.channel: r for r in counts.peak_windows_per_day(windows).collect()}
    assert peak["PC"].peak == 1 and _secs(peak["PC"].peak_start) == 3546
    assert peak["APP"].peak == 2 and _secs(peak["APP"].peak_start) == 6


def test_approx_distinct_close_to_exact(spark, data_root):
    import os

    from regflow.plans import reports

    base = os.path.join(data_root, "sf0.01")
    regs = reports._registrations(spark, base, ["field_0", "channel"])
    approx = counts.approx_distinct_in_windows(regs)
    exact = (regs.withColumn("w", F.window("timestamp", "60 seconds", "6 seconds"))
             .groupBy(F.col("w.start").alias("window_start"), "channel")
             .agg(F.count_distinct(F.when(F.col("field_0") != "", F.col("field_0"))).alias("exact")))
    joined = approx.join(exact, ["window_start", "channel"], "full_outer")
    bad = joined.where(
        F.col("exact").isNull() | F.col("registrants_estimate").isNull()
        | ((F.col("exact") < 20) & (F.abs(F.col("registrants_estimate") - F.col("exact")) > 1))
        | ((F.col("exact") >= 20) & (F.abs(F.col("registrants_estimate") - F.col("exact")) > 0.05 * F.col("exact"))))
    assert bad.count() == 0


def test_top_ids_rank_ties_by_id(spark):
    recs = [(1, "PC", "1", x) for x in ["b", "a", "b", "a", "c", "", "", ""]]
    top = counts.top_ids(_regs(spark, recs), 2).collect()
    assert [(r.rank, r.registrant, r.registrations) for r in top] == [(1, "a", 2), (2, "b", 2)]
    assert top[0].share == pytest.approx(2 / 8)


def test_stream_distinct_estimates_close_to_exact(spark, data_root):
    import os

    from regflow.plans import reports, streams

    base = os.path.join(data_root, "sf0.01")
    approx = streams.approx_distinct_registrants_stream(spark, base)
    regs = reports._registrations(spark, base, ["field_0", "channel"])
    exact = (regs.withColumn("w", F.window("timestamp", "60 seconds", "6 seconds"))
             .groupBy(F.col("w.start").alias("window_start"), "channel")
             .agg(F.count_distinct(F.when(F.col("field_0") != "", F.col("field_0"))).alias("exact")))
    joined = approx.join(exact, ["window_start", "channel"], "full_outer")
    bad = joined.where(
        F.col("exact").isNull() | F.col("registrants_estimate").isNull()
        | ((F.col("exact") < 20) & (F.abs(F.col("registrants_estimate") - F.col("exact")) > 1))
        | ((F.col("exact") >= 20) & (F.abs(F.col("registrants_estimate") - F.col("exact")) > 0.05 * F.col("exact"))))
    assert bad.count() == 0
