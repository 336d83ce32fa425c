"""Log files read back line by line; round-robin publishing laws; idempotent table writes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from regflow.operators import publishing
from regflow.sources.logs import read_log_files
from regflow.sources.storage import BatchTable, VersionedTable, merge_append


def _write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_log_lines_numbered_across_splits(spark):
    root = tempfile.mkdtemp()
    # Made-up log lines, including empty, repeated, CR-terminated and long ones.
    big = [f"{i}\t{i % 3}\t2026-03-02 00:00:{i % 60:02d}" for i in range(3000)]
    big[5] = ""
    big[6] = big[7] = "dup\t1\tt"
    big[8] = "cr\t2\tt\r"
    big[9] = "x" * 9000
    big[-1] = ""
    _write(root, "logs/a.log", big)
    _write(root, "logs/b.log", ["only\t1\tt"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_log_files(spark, root)
        rows = df.collect()
        assert df.rdd.getNumPartitions() > 2
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.log_file, r.line_no): r.value for r in rows}
    want = {("logs/a.log", i + 1): v for i, v in enumerate(big)}
    want[("logs/b.log", 1)] = "only\t1\tt"
    assert got == want


def test_round_robin_laws(spark):
    lines = spark.createDataFrame(
        [(f"f{f}", n, "x") for f in range(3) for n in range(1, 8 + f * 5)],
        "log_file string, line_no long, line string")
    rows = sorted(publishing.round_robin_assign(lines, 4, 2).collect(), key=lambda r: (r.log_file, r.line_no))
    parts = [r.partition for r in rows]
    assert parts[0] == 2
    assert all((b - a) % 4 == 1 for a, b in zip(parts, parts[1:]))
    sizes = [parts.count(p) for p in range(4)]
    assert max(sizes) - min(sizes) <= 1
    with pytest.raises(ValueError):
        publishing.round_robin_assign(lines, 0)


def test_publish_keeps_lines_unchanged(spark):
    # Made-up lines with odd shapes.
    texts = ["a\tb\tc", "", "用户\t2\tt", "x\r", "a\tb\tc"]
    lines = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)],
                                  "log_file string, line_no long, line string")
    msgs = publishing.topic_messages(lines).collect()
    assert sorted(bytes(m.value) for m in msgs) == sorted(t.encode() for t in texts)
    assert all(m.key is None and m.topic == "register_topic" for m in msgs)


def test_merge_append_is_repeatable(spark):
    path = os.path.join(tempfile.mkdtemp(), "t")
    df = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d1"), (3, "c", "d2")], "k long, v string, d string")
    merge_append(spark, df, path, ["d", "k"], ["d"])
    merge_append(spark, df, path, ["d", "k"], ["d"])
    more = spark.createDataFrame([(3, "c", "d2"), (4, "e", "d3")], "k long, v string, d string")
    merge_append(spark, more, path, ["d", "k"], ["d"])
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]


def test_batch_and_versioned_tables(spark):
    root = tempfile.mkdtemp()
    t = BatchTable(os.path.join(root, "b"))
    t.write(spark.createDataFrame([("k", 1)], "key string, v long"), 0)
    t.write(spark.createDataFrame([("k", 2), ("j", 5)], "key string, v long"), 1)
    t.write(spark.createDataFrame([("k", 3)], "key string, v long"), 1)
    assert {r.key: r.v for r in t.latest(spark).collect()} == {"k": 3}
    assert {r.key: r.v for r in t.latest_per_key(spark, ["key"], ["v"]).collect()} == {"k": 3}
    v = VersionedTable(os.path.join(root, "v"))
    v.write(spark.createDataFrame([(1,)], "x long"), 0)
    v.write(spark.createDataFrame([(2,)], "x long"), 3)
    assert v.read(spark).first().x == 2 and v.read(spark, before=3).first().x == 1


def test_kafka_option_helpers():
    from regflow.sources.topics import kafka_read_options, max_offsets_per_trigger, starting_offsets_json

    opts = kafka_read_options("b:9092", ["register_topic", "register_retry"], "earliest", 3000)
    assert opts == {"kafka.bootstrap.servers": "b:9092", "subscribe": "register_topic,register_retry",
                    "startingOffsets": "earliest", "maxOffsetsPerTrigger": "3000"}
    assert "maxOffsetsPerTrigger" not in kafka_read_options("b:9092", ["t"], stream=False,
                                                            max_offsets_per_trigger=5)
    with pytest.raises(ValueError):
        kafka_read_options("b:9092", [])

    assert max_offsets_per_trigger(100, 3, 10) == 3000
    assert starting_offsets_json([("t", 1, 5), ("t", 0, 7), ("u", 0, 2)]) == '{"t": {"0": 7, "1": 5}, "u": {"0": 2}}'
    with pytest.raises(ValueError):
        max_offsets_per_trigger(0, 3, 10)


def test_resume_from_offsets_keeps_unread(spark):
    from regflow.operators.offsets import resume_from_offsets

    msgs = spark.createDataFrame(
        [("t", p, o, None, None) for p in range(3) for o in range(10, 20)] + [("t", 0, 15, None, None)],
        "topic string, partition int, offset long, timestamp timestamp, value binary")
    store = spark.createDataFrame(
        [("g", "t", 0, 15), ("g", "t", 1, 25), ("g", "t", 2, None), ("h", "t", 0, 11)],
        "groupid string, topic string, partition int, until_offset long")
    kept = resume_from_offsets(msgs, store, "g", "t").groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("first")).collect()
    assert {r.partition: (r.n, r.first) for r in kept} == {0: (5, 15), 1: (10, 10), 2: (10, 10)}


def test_group_kafka_options_follow_plan_and_settings(spark, data_root):
    import json

    from regflow.plans import reports, streams
    from regflow.session import new_work_dir

    base = os.path.join(data_root, "sf0.001")
    opts = streams.group_kafka_options(spark, base, "b:9092", "register_group_test",
                                       new_work_dir(spark, "kafka-options"))
    plan = reports.resume_plan(spark, base).where("groupid = 'register_group_test'").collect()
    want = {}
    for r in plan:
        want.setdefault(r.topic, {})[str(r.partition)] = r.start_offset
    assert json.loads(opts["startingOffsets"]) == want
    assert opts["subscribe"] == "register_topic"
    assert opts["maxOffsetsPerTrigger"] == str(100 * 3 * len(plan))
    assert not any(k.startswith("kafka.") and k != "kafka.bootstrap.servers" for k in opts)


def test_storage_checks_work_without_a_jvm_gateway():
    from regflow.sources import storage

    class NoContext:
        @property
        def sparkContext(self):
            raise RuntimeError("no direct context, as under Spark Connect")

    root = tempfile.mkdtemp()
    for name in ["version=0", "version=2", "version=10", "other"]:
        os.makedirs(os.path.join(root, name))
    for name in ["version=0", "version=10"]:
        open(os.path.join(root, name, "_SUCCESS"), "w").close()
    assert storage.committed_children(NoContext(), "file:" + root, "version") == [0, 10]
    assert storage.path_exists(NoContext(), root) and not storage.path_exists(NoContext(), root + "/x")


def test_batch_table_compaction_keeps_latest_values(spark):
    t = BatchTable(os.path.join(tempfile.mkdtemp(), "w"))
    schema = "key string, v long"
    t.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    t.write(spark.createDataFrame([("a", 2)], schema), 1)
    assert t.compact(spark, ["key"], ["v"]) == 1
    t.write(spark.createDataFrame([("b", 3), ("c", 1)], schema), 2)
    got = {r.key: r.v for r in t.latest_per_key(spark, ["key"], ["v"]).collect()}
    assert got == {"a": 2, "b": 3, "c": 1}
    assert {r.key: r.v for r in t.latest_per_key(spark, ["key"], ["v"], upto=1).collect()} == {"a": 2, "b": 1}


def test_offset_store_merge_statements():
    from regflow.sources.offset_store_jdbc import MERGE_SQL

    standard = MERGE_SQL["standard"].format(store="offset_manager", staging="offset_staging")
    assert standard.startswith("MERGE INTO offset_manager t USING offset_staging s")
    assert 't."partition" = s."partition"' in standard and "WHEN NOT MATCHED THEN INSERT" in standard
    mysql = MERGE_SQL["mysql"].format(store="offset_manager", staging="offset_staging")
    assert mysql.startswith("REPLACE INTO offset_manager") and "`partition`" in mysql


def test_file_names_come_back_unchanged(spark, tmp_path):
    folder = tmp_path / "a+b"
    folder.mkdir()
    (folder / "x 1%20+.log").write_text("one\ntwo\n")
    rows = read_log_files(spark, str(tmp_path)).collect()
    assert sorted((r.log_file, r.line_no, r.value) for r in rows) == [("a+b/x 1%20+.log", 1, "one"), ("a+b/x 1%20+.log", 2, "two")]
