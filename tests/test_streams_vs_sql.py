"""Streaming and table-writing jobs equal their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from regflow.plans import oracles, streams
from regflow.streaming.republish import LABELLED_TOPIC_SQL
from tests.compare import assert_same, duck_connection

JOBS = [
    "running_totals_stream", "sliding_counts_stream", "offset_commit_per_batch",
    "registration_stream_job", "topic_archive_upsert", "registration_table_build",
    "register_log_publish", "topic_publish", "registrant_table_build", "consumer_groups_run",
    "seeded_running_totals", "silent_partitions",
    "registrant_channel_history", "topic_migration", "rotated_log_publish",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        pytest.skip(f"no {request.param} tables")
    return base, duck_connection(base)


@pytest.mark.parametrize("name,oracle", [("write_quarantine", "malformed_quarantine"),
                                         ("merge_offset_store", "offset_upsert")])
def test_table_writers_match_sql(spark, tables, name, oracle):
    base, con = tables
    assert_same(getattr(streams, name)(spark, base), con, oracles.oracle_sql(oracle))


def test_labelled_topic_matches_sql(spark, tables):
    base, con = tables
    sent = streams.labelled_topic_publish(spark, base)
    assert sent.where("partition not between 0 and 9").count() == 0
    assert sent.where("key is not null").groupBy("key").agg({"partition": "min"}).count() == \
        sent.where("key is not null").select("key", "partition").distinct().count()
    assert_same(sent.drop("partition"), con, oracles.with_shared_ctes(LABELLED_TOPIC_SQL))
