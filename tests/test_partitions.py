"""Rows that hash tables and sorts take in are spread over all of the session's partitions, however small they are on disk."""

import re

import pytest
from pyspark.sql import functions as F

from regflow import session
from regflow.operators import archive, channel_history, counts, offsets, publishing, quality, registrants
from regflow.operators.ordered import chunked_prior_max
from regflow.sources.storage import BatchTable, unstored
from regflow.sources.topics import distinct_messages


def partitions(df):
    return df.rdd.getNumPartitions()


@pytest.fixture
def large_joins(spark):
    """Join as with tables that are too large to be broadcast unasked."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


def test_chunks_are_not_merged_into_few_tasks(spark):
    rows = spark.range(100).selectExpr("id % 20 as k", "id", "id as v")
    ahead = chunked_prior_max(rows, ["k"], "id", "v", repeats=True)
    assert partitions(ahead) == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_messages_are_not_merged_into_few_tasks(spark):
    rows = spark.range(100).selectExpr("'t' as topic", "0 as partition", "id as offset")
    assert partitions(distinct_messages(rows.union(rows))) == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_partitions_grow_with_the_files_that_are_read(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "some messages")
    spark.range(1000).selectExpr("'t' as topic", "0 as partition", "id as offset").repartition(3).write.parquet(path)
    size = sum(f.stat().st_size for f in (tmp_path / "some messages").glob("*.parquet"))
    monkeypatch.setattr(session, "PARTITION_BYTES", size // 10)
    dealt = distinct_messages(spark.read.parquet(path))
    assert 10 <= partitions(dealt) <= 11
    assert dealt.count() == 1000


REPORTS = {
    "registrant": lambda rows: registrants.count_registrants(rows),
    "_id": lambda rows: counts.daily_distinct(rows),
    "registrant ": lambda rows: counts.top_ids(rows),
    "k": lambda rows: counts.hourly_hot_keys(rows),
    "text": lambda rows: publishing.publish_reconciliation(rows.select(F.col("field_0").alias("line")), rows),
    "value": lambda rows: quality.producer_retry_duplicates(rows),
    "channel": lambda rows: counts.approx_distinct_in_windows(rows),
    "value ": lambda rows: quality.retry_burst_rate(rows),
}


@pytest.mark.parametrize("key", REPORTS)
def test_groups_are_dealt_out_over_partitions_that_grow_with_the_files(spark, tmp_path, monkeypatch, key):
    path = str(tmp_path / "messages")
    spark.range(1000).selectExpr(
        "'register_topic' as topic", "0 as partition", "id as offset", "timestamp_seconds(id) as timestamp",
        "string(id) as field_0", "'1' as code", "'PC' as channel", "binary(string(id)) as value").write.parquet(path)
    size = sum(f.stat().st_size for f in (tmp_path / "messages").glob("*.parquet"))
    monkeypatch.setattr(session, "PARTITION_BYTES", size // 10)
    plan = REPORTS[key](spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(rf"Exchange hashpartitioning\((?:[^()]*, )?{key.strip()}#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    assert dealt and min(int(n) for n in dealt) >= 10


def test_messages_are_not_dealt_out_by_partition_to_find_where_a_group_starts(spark, tmp_path, large_joins):
    path = str(tmp_path / "messages")
    spark.range(100).selectExpr("'t' as topic", "0 as partition", "id as offset", "current_timestamp() as timestamp",
                                "binary('v') as value").write.parquet(path)
    messages = spark.read.parquet(path)
    groups = spark.sql("select 'g' as groupid, array('t') as topics, 'earliest' as starting_offsets, "
                       "10 as max_rate_per_partition, 1 as batch_seconds")
    store = spark.sql("select 'g' as groupid, 't' as topic, 0 as partition, 50L as until_offset")
    for read, rows in ((offsets.group_batches(groups, store, messages), 5),
                       (offsets.resume_from_offsets(messages, store, "g", "t"), 50)):
        assert "BroadcastHashJoin [topic" in read._jdf.queryExecution().executedPlan().toString()
        assert read.count() == rows


@pytest.fixture
def registered(spark, tmp_path, monkeypatch):
    """Made-up registrations in files large enough for ten partitions."""
    spark.range(1000).selectExpr(
        "'t' as topic", "0 as partition", "id as offset", "timestamp_seconds(id) as timestamp", "0 as timestamp_type",
        "binary(null) as key", "binary(concat(id, '\\t1\\tx')) as value").write.parquet(str(tmp_path / "messages"))
    size = sum(f.stat().st_size for f in (tmp_path / "messages").glob("*.parquet"))
    monkeypatch.setattr(session, "PARTITION_BYTES", size // 10)
    return spark.read.parquet(str(tmp_path / "messages"))


def test_repeated_loads_keep_partitions_that_grow_with_the_files(spark, tmp_path, monkeypatch, large_joins, registered):
    tables = [str(tmp_path / name) for name in ("registrations", "quarantine")]
    archive.build_registration_tables(spark, registered, *tables)
    new = []
    monkeypatch.setattr(archive, "merge_append", lambda *load: new.append(unstored(*load)))
    archive.build_registration_tables(spark, registered, *tables)
    assert [rows.count() for rows in new] == [0, 0]
    assert partitions(new[0]) >= 10


def test_repeated_history_loads_do_not_shuffle_new_rows_again(spark, tmp_path, monkeypatch, large_joins, registered):
    dealt = []

    class Watched(BatchTable):
        def write(self, df, *args, **options):
            if self.path.endswith("loads"):
                dealt.append(partitions(df))
            super().write(df, *args, **options)

    monkeypatch.setattr(channel_history, "BatchTable", Watched)
    for portion in (registered.where("offset % 2 = 1"), registered):
        channel_history.load_channel_history(spark, portion, str(tmp_path / "history"))
    assert len(dealt) == 2 and min(dealt) >= 10
    assert channel_history.read_channel_history(spark, str(tmp_path / "history")).count() == 1000
