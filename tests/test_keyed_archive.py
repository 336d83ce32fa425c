"""Reports over the keyed archive skip the duplicate-removing shuffle and agree."""

from __future__ import annotations

import os
import re

from regflow.operators import archive, counts, records
from regflow.session import new_work_dir
from regflow.sources.storage import merge_append, touched_partitions
from regflow.sources.tables import read_table


def _exchanges(df):
    df.write.format("noop").mode("overwrite").save()
    # The adaptive plan prints its final plan first, then the initial one.
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    return len(re.findall(r"Exchange hashpartitioning\(topic#\d+, partition#\d+, offset#\d+L", plan))


def test_unique_archive_gives_same_counts_with_one_shuffle_less(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = read_table(spark, base, "topic_records")
    path = f"{new_work_dir(spark, 'keyed-archive-test')}/archive"
    archive.archive_upsert(spark, raw, path)
    keyed = archive.read_keyed_archive(spark, path, ["register_topic"])
    plain = counts.sliding_counts(records.registrations(
        raw.where("topic = 'register_topic'"), ["channel"], keep=["timestamp"]))
    fast = counts.sliding_counts(records.registrations(keyed, ["channel"], keep=["timestamp"], unique=True))
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, plain.collect()))
    assert _exchanges(plain) == 1 and _exchanges(fast) == 0


def test_a_reload_reads_only_the_stored_partitions_it_touches(spark, capfd):
    path = f"{new_work_dir(spark, 'merge-test')}/table"
    rows = spark.createDataFrame([(i, f"day{i % 5}") for i in range(20)], "id long, day string")
    for _ in range(2):
        merge_append(spark, rows, path, ["id", "day"], ["day"])
    assert spark.read.parquet(path).count() == 20
    some = rows.where("day = 'day2'")
    stored = touched_partitions(some, spark.read.schema(rows.schema).parquet(path), ["day"])
    stored.explain()
    assert "PartitionFilters: [day" in capfd.readouterr().out.replace("isnotnull(", "")
    assert {r.day for r in stored.collect()} == {"day2"}
