"""Command line: run a report or job over a folder of tables and store the result.

    python -m regflow list
    python -m regflow run sliding_counts --tables /data/registrations --out /out/sliding_counts
    spark-submit -m regflow run consumer_lag --tables s3a://bucket/tables --out s3a://bucket/lag --cluster

Results are written as Parquet (overwrite) so that a rerun replaces them.
"""

from __future__ import annotations

import argparse
import sys

from regflow.plans import reports, streams

# Batch reports and stream jobs that take (spark, folder of tables).
REPORT_NAMES = (
    "approx_distinct_registrants",
    "batch_counts",
    "channel_labels",
    "code_profile",
    "commit_lag",
    "commit_lag_by_hour",
    "commit_progress",
    "consumer_lag",
    "daily_channel_counts",
    "distinct_registrants",
    "double_counted_registrations",
    "hourly_hot_keys",
    "late_records",
    "log_line_validation",
    "malformed_quarantine",
    "malformed_rate",
    "new_registrants_daily",
    "offset_continuity_check",
    "offset_lookup",
    "offset_ranges",
    "offset_rewinds",
    "offset_upsert",
    "offsets_at_time",
    "partition_balance",
    "peak_window_per_day",
    "producer_retry_duplicates",
    "publish_delay",
    "publish_reconciliation",
    "rate_limited_batches",
    "resume_from_offsets",
    "resume_plan",
    "retry_burst_rate",
    "round_robin_assign",
    "running_totals",
    "salted_counts",
    "sliding_counts",
    "top_registrants",
    "topic_read",
    "valid_records",
    "value_decode",
)
JOB_NAMES = (
    "approx_distinct_registrants_stream",
    "archive_compaction",
    "console_preview",
    "consumer_groups_run",
    "labelled_topic_publish",
    "merge_offset_store",
    "offset_commit_per_batch",
    "register_log_publish",
    "registrant_channel_history",
    "registrant_table_build",
    "registration_stream_job",
    "registration_table_build",
    "rotated_log_publish",
    "running_totals_stream",
    "seeded_running_totals",
    "silent_partitions",
    "sliding_counts_stream",
    "sliding_counts_watermarked",
    "topic_archive_upsert",
    "topic_migration",
    "topic_publish",
    "write_quarantine",
)
REPORTS = {**{n: getattr(reports, n) for n in REPORT_NAMES}, **{n: getattr(streams, n) for n in JOB_NAMES}}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="regflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name", choices=sorted(REPORTS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="where to write the result (Parquet)")
    run.add_argument("--cluster", action="store_true", help="use the large-cluster settings")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(REPORTS):
            doc = (REPORTS[name].__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    from regflow.session import build_session

    spark = build_session(cluster=args.cluster)
    REPORTS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
