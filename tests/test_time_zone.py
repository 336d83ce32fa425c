"""Daily, hourly and per-minute reports give the same rows in any session time zone."""

from __future__ import annotations

import os

import pytest

from regflow.plans import reports

REPORTS = ["daily_channel_counts", "distinct_registrants", "peak_window_per_day", "hourly_hot_keys",
           "malformed_rate", "commit_progress", "retry_burst_rate", "batch_counts"]


@pytest.mark.parametrize("name", REPORTS)
def test_results_do_not_depend_on_session_time_zone(spark, data_root, name):
    base = os.path.join(data_root, "sf0.001")
    fn = getattr(reports, name)

    def rows():
        df = fn(spark, base)
        cols = [f"cast(`{c}` as string) as `{c}`" if t == "date" else
                (f"unix_micros(`{c}`) as `{c}`" if t == "timestamp" else f"`{c}`") for c, t in df.dtypes]
        return sorted(map(tuple, df.selectExpr(*cols).collect()), key=repr)

    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
