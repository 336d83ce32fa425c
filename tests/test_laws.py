"""Laws the reports must keep on the real tables, whatever the exact values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from regflow.operators import offsets as offset_ops
from regflow.plans import reports, streams
from regflow.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def _distinct_messages(spark, base, topic=None):
    msgs = read_table(spark, base, "topic_records")
    if topic:
        msgs = msgs.where(F.col("topic") == topic)
    return msgs.select("topic", "partition", "offset").distinct().count()


def test_valid_plus_quarantine_is_every_message(spark, base):
    valid = reports.valid_records(spark, base)
    bad = reports.malformed_quarantine(spark, base)
    assert valid.count() + bad.count() == _distinct_messages(spark, base)
    assert valid.join(bad, ["topic", "partition", "offset"]).count() == 0


def test_windows_hold_every_record_ten_times(spark, base):
    total = reports.sliding_counts(spark, base).agg(F.sum("registrations")).first()[0]
    records = reports.batch_counts(spark, base).agg(F.sum("registrations")).first()[0]
    assert total == 10 * records


def test_running_totals_never_decrease_and_end_at_the_count(spark, base):
    totals = reports.running_totals(spark, base)
    w = Window.partitionBy("channel").orderBy("batch_end")
    drops = totals.withColumn("prev", F.lag("total").over(w)).where(F.col("total") < F.col("prev"))
    assert drops.count() == 0
    last = {r.channel: r.total for r in totals.withColumn("r", F.row_number().over(
        w.orderBy(F.col("batch_end").desc()))).where("r = 1").collect()}
    counted = {r.channel: r.s for r in reports.batch_counts(spark, base).groupBy("channel").agg(
        F.sum("registrations").alias("s")).collect()}
    assert last == counted


def test_resume_keeps_plus_skips_every_message(spark, base):
    kept = reports.resume_from_offsets(spark, base)
    assert kept.select("topic", "partition", "offset").distinct().count() == kept.count()
    store = read_table(spark, base, "offset_store")
    msgs = read_table(spark, base, "topic_records").where(F.col("topic") == "register_topic")
    bounds = offset_ops.partition_bounds(msgs)
    stored = offset_ops.offset_lookup(store, "register_group_test", ["register_topic"])
    starts = bounds.join(stored, ["topic", "partition"], "left").select(
        "topic", "partition",
        F.when(F.col("until_offset").between(F.col("first_offset"), F.col("next_offset")),
               F.col("until_offset")).otherwise(F.col("first_offset")).alias("start"))
    skipped = (msgs.select("topic", "partition", "offset").distinct().join(starts, ["topic", "partition"])
               .where(F.col("offset") < F.col("start")).count())
    assert kept.count() + skipped == _distinct_messages(spark, base, "register_topic")


def test_salted_equals_plain_on_the_tables(spark, base):
    salted = {(r.batch_end, r.code): r.registrations for r in reports.salted_counts(spark, base).collect()}
    plain = {(r.batch_end, r.code): r.registrations for r in
             reports._registrations(spark, base, ["code"]).groupBy(
                 F.timestamp_micros(F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(3_000_000))
                                    + 3_000_000).alias("batch_end"), "code").count()
             .withColumnRenamed("count", "registrations").collect()}
    assert salted == plain


def test_round_robin_partition_sizes_differ_by_at_most_one(spark, base):
    sizes = [r["count"] for r in reports.round_robin_assign(spark, base).groupBy("partition").count().collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1


def test_archive_reload_adds_nothing(spark, base):
    archive = streams.topic_archive_upsert(spark, base)
    assert archive.count() == _distinct_messages(spark, base)


def test_stream_totals_equal_batch_totals(spark, base):
    stream = {r.channel: r.total for r in streams.running_totals_stream(spark, base).collect()}
    batch = {r.channel: r.s for r in reports.batch_counts(spark, base).groupBy("channel").agg(
        F.sum("registrations").alias("s")).collect()}
    assert stream == batch
