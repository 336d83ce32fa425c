"""Jobs that load portions: order and repeats change nothing, new rows continue where the last load ended."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from regflow.operators.publishing import publish_new_lines
from regflow.operators.registrants import load_registrants, read_registrants
from regflow.sources.storage import merge_append


def test_registrants_do_not_depend_on_portions(spark, data_root):
    messages = spark.read.parquet(f"{data_root}/sf0.001/topic_records.parquet").where("topic = 'register_topic'")
    parts = [messages.where(F.col("partition") % 3 == i) for i in range(3)]
    tables = []
    for portions in ([messages], [parts[2], parts[0], parts[2], parts[1]]):
        path = tempfile.mkdtemp()
        for portion in portions:
            load_registrants(spark, portion, path)
        tables.append(sorted(map(str, read_registrants(spark, path).collect())))
    assert tables[0] == tables[1] and tables[0]


def test_published_lines_continue_in_turn(spark):
    """The lines are made up for the test."""
    topic = f"{tempfile.mkdtemp()}/topic"
    first = spark.createDataFrame([("a", i, f"line {i}") for i in range(1, 8)], "log_file string, line_no long, line string")
    more = first.unionByName(spark.createDataFrame([("b", i, "") for i in range(1, 6)], first.schema))
    for lines in (first, first, more, more):
        publish_new_lines(lines, topic, partitions=5)
    rows = spark.read.parquet(topic).orderBy("log_file", "line_no").collect()
    assert [(r.partition, r.offset) for r in rows] == [((2 + i) % 5, i // 5) for i in range(12)]


def test_partitions_are_looked_up_in_the_source(spark, tmp_path):
    path = f"{tmp_path}/table"
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id long, topic string")
    for _ in range(2):
        merge_append(spark, rows, path, ["id"], ["topic"], source=rows.select("topic"))
    merge_append(spark, rows.where("id = 3"), path, ["id"], ["topic"])
    merge_append(spark, rows.where("false"), path, ["id"], ["topic"])
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3]
