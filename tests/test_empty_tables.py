"""Every report and job runs on tables with no rows and returns no rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from regflow.plans import streams

TABLES = ["topic_records", "register_lines", "offset_store", "offset_commits", "group_subscriptions"]


@pytest.fixture(scope="module")
def empty_dir(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    dst = tempfile.mkdtemp(prefix="empty-tables-")
    for name in TABLES:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).limit(0).write.parquet(
            os.path.join(dst, f"{name}.parquet"))
    return dst


@pytest.mark.parametrize("name", ["running_totals_stream", "sliding_counts_stream", "topic_archive_upsert",
                                  "registration_table_build", "write_quarantine", "topic_publish",
                                  "registrant_table_build", "consumer_groups_run",
                                  "registrant_channel_history", "topic_migration", "rotated_log_publish", "labelled_topic_publish"])
def test_job_on_empty_tables(spark, empty_dir, name):
    assert getattr(streams, name)(spark, empty_dir).count() == 0
