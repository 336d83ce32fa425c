"""Publishing registration logs to a topic, and checking what was published.

Log lines are published unchanged and unvalidated as keyless messages.  A
keyless message needs a partition: :func:`round_robin_assign` gives line ``i``
(in ``(log_file, line_no)`` order) partition ``(start + i) mod n``, so
partition sizes differ by at most one.  The global line number is built from
per-file line counts (one row per file) plus each line's rank within its file,
computed in line-number chunks, so no task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.functions.records import decode_utf8
from regflow.operators.grouping import grouped
from regflow.operators.ordered import chunked_rank
from regflow.sources.storage import VersionedTable, next_number, path_exists

DEFAULT_TOPIC = "register_topic"
DEFAULT_PARTITIONS = 10
DEFAULT_START_PARTITION = 2


def line_positions(lines: DataFrame, file_col: str = "log_file", line_col: str = "line_no") -> DataFrame:
    """Adds ``position``: 0-based index of each line in ``(file, line_no)`` order."""
    ranked = chunked_rank(lines, [file_col], line_col, out="_in_file")
    sizes = lines.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    # One row per file: the file list is orders of magnitude smaller than the lines.
    before = F.sum("_n").over(Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(file_col, F.coalesce(before, F.lit(0)).alias("_before"))
    out = ranked.join(offsets, file_col)
    return out.withColumn("position", (F.col("_before") + F.col("_in_file")).cast("long")).drop(
        "_before", "_in_file")


def round_robin_assign(lines: DataFrame, partitions: int = DEFAULT_PARTITIONS,
                       start: int = DEFAULT_START_PARTITION) -> DataFrame:
    """Target partition of every line: ``(start + position) mod partitions``."""
    if partitions <= 0:
        raise ValueError("round-robin assignment needs at least one target partition")
    pos = line_positions(lines)
    part = F.pmod(F.col("position") + F.lit(int(start)), F.lit(int(partitions))).cast("int")
    return pos.withColumn("partition", part).drop("position")


def topic_messages(lines: DataFrame, topic: str = DEFAULT_TOPIC, line_col: str = "line") -> DataFrame:
    """Keyless messages carrying each line's UTF-8 bytes unchanged."""
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                        F.encode(F.col(line_col), "UTF-8").alias("value"))


def publish_plan(lines: DataFrame, topic: str = DEFAULT_TOPIC, partitions: int = DEFAULT_PARTITIONS,
                 start: int = DEFAULT_START_PARTITION, line_col: str = "line") -> DataFrame:
    """Messages with their round-robin partition, traced to the source line."""
    assigned = round_robin_assign(lines, partitions, start)
    return assigned.select("log_file", "line_no", F.lit(topic).alias("topic"), "partition",
                           F.lit(None).cast("binary").alias("key"),
                           F.encode(F.col(line_col), "UTF-8").alias("value"))


def published_marks(spark: SparkSession, topic_dir: str) -> tuple[int, DataFrame]:
    """Number of loads in a file-backed topic, and each log file's last published line and number of published lines.

    The marks are stored after every load, one row per file.  If a run stopped
    before it stored them, they are made up for from its load alone.
    """
    loads = next_number(lambda n: path_exists(spark, f"{topic_dir}/load={n}/_SUCCESS"))
    stored = VersionedTable(f"{topic_dir}_marks")
    known = next_number(lambda n: path_exists(spark, f"{stored.path}/version={n}/_SUCCESS"))
    if not known:
        stored.write(spark.createDataFrame([], "log_file string, last_line long, lines long"), 0)
    for load in range(max(known - 1, 0), loads):
        sent = spark.read.schema("log_file string, line_no long").parquet(f"{topic_dir}/load={load}") \
            .select("log_file", F.col("line_no").alias("last_line"), F.lit(1).cast("long").alias("lines"))
        stored.write(stored.read(spark, before=load + 1).unionByName(sent).groupBy("log_file").agg(
            F.max("last_line").alias("last_line"), F.sum("lines").alias("lines")), load + 1)
    return loads, stored.read(spark, before=loads + 1)


def publish_new_lines(lines: DataFrame, topic_dir: str, topic: str = DEFAULT_TOPIC,
                      partitions: int = DEFAULT_PARTITIONS, start: int = DEFAULT_START_PARTITION,
                      line_col: str = "line") -> None:
    """Append the lines that a file-backed topic does not hold yet, each as one keyless message.

    New are the lines after each file's last published one, so files may grow
    and new files appear; the topic itself is not read.  The turn of partitions
    and their offsets go on where the last run ended.  All of a run's messages
    appear at once, in a folder of their own; a failed run publishes none.
    """
    spark = lines.sparkSession
    load, marks = published_marks(spark, topic_dir)
    sent = marks.agg(F.sum("lines")).first()[0] or 0
    new = lines.join(marks.select("log_file", "last_line"), "log_file", "left") \
        .where("last_line is null or line_no > last_line").drop("last_line")
    turn = F.col("position") + F.lit(sent)
    line_positions(new).select(
        "log_file", "line_no", F.lit(topic).alias("topic"),
        F.pmod(turn + F.lit(start), F.lit(partitions)).cast("int").alias("partition"),
        F.floor(turn / F.lit(partitions)).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"),
        F.lit(None).cast("binary").alias("key"), F.encode(F.col(line_col), "UTF-8").alias("value"),
    ).write.mode("overwrite").parquet(f"{topic_dir}/load={load}")
    published_marks(spark, topic_dir)


def publish_reconciliation(lines: DataFrame, messages: DataFrame, topic: str = DEFAULT_TOPIC,
                           line_col: str = "line", unique: bool = False) -> DataFrame:
    """Texts whose count in the log differs from their count on the topic.

    Both sides are tagged and unioned, so one aggregation by text replaces two
    aggregations and a join.  ``row`` tells the rows of a frequent text apart,
    which are counted in parts.
    """
    from regflow.sources.topics import MESSAGE_KEY, distinct_messages

    log_side = lines.select(F.xxhash64(*lines.columns).alias("row"), F.col(line_col).alias("text"), F.lit(1).alias("l"), F.lit(0).alias("t"))
    msgs = messages.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
    topic_side = distinct_messages(msgs.select(*MESSAGE_KEY, decode_utf8("value").alias("text")),
                                   unique=unique)
    topic_side = topic_side.select(F.xxhash64(*MESSAGE_KEY).alias("row"), "text", F.lit(0).alias("l"), F.lit(1).alias("t"))
    both = grouped(log_side.unionByName(topic_side), ["text"], [F.sum("l").alias("l"), F.sum("t").alias("t")],
                   [F.sum("l").alias("log_count"), F.sum("t").alias("topic_count")])
    return (both.where(F.col("log_count") != F.col("topic_count"))
            .withColumn("difference", F.col("topic_count") - F.col("log_count")))
