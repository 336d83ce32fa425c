"""Loading topic messages into keyed tables that reruns leave unchanged.

Messages are immutable once written, so a merge on ``(topic, partition,
offset)`` reduces to "insert the keys not stored yet".  Tables are
partitioned by date (and topic), and only the stored partitions that the new
rows fall into are read.  The merge key is the one by which repeated messages
were removed, so the new rows stay dealt out as they are, over partitions that
grow with the input.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.functions.timebins import utc_date
from regflow.operators.records import malformed_quarantine, registration_table
from regflow.sources.compaction import ListedTable
from regflow.sources.storage import merge_append
from regflow.sources.topics import MESSAGE_KEY, distinct_messages

ARCHIVE_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]

# Stored layouts, used to read the tables back even before any row was loaded.
ARCHIVE_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, "
                  "key binary, value binary, date date")
REGISTRATIONS_SCHEMA = ("topic string, partition int, offset bigint, event_time timestamp, field_0 string, "
                        "code string, field_2 string, channel string, date date")
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, reason string, field_count int, value binary"


def archive_upsert(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Merge raw messages into the archive at ``path``, partitioned by topic and date."""
    rows = distinct_messages(messages.select(*ARCHIVE_COLUMNS)).withColumn("date", utc_date("timestamp"))
    merge_append(spark, rows, path, MESSAGE_KEY, ["topic", "date"],
                 source=messages.select("topic", utc_date("timestamp").alias("date")))


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by the loads here, read with its stored layout."""
    return spark.read.schema(schema).parquet(path)


def read_keyed_archive(spark: SparkSession, path: str, topics=None) -> DataFrame:
    """Messages of the archive written by :func:`archive_upsert`, one row per message.

    Pass the result to the operators with ``unique=True``: the archive has no
    repeated messages, so they skip the duplicate-removing shuffle, the one
    full shuffle of every registration report.  Filters on ``topic`` and
    ``date`` prune the archive's partitions.
    """
    msgs = read_stored(spark, path, ARCHIVE_SCHEMA)
    if topics is not None:
        msgs = msgs.where(F.col("topic").isin(list(topics)))
    return msgs


def build_registration_tables(spark: SparkSession, messages: DataFrame, registrations_path: str,
                              quarantine_path: str) -> None:
    """Write valid labelled registrations and the quarantine of invalid messages.

    Registrations are partitioned by the date of ``event_time``; the
    quarantine keeps the raw value and the reason.  Both merge on the message
    key, so building again from the same messages adds nothing.
    """
    regs = registration_table(messages).withColumn("date", utc_date("event_time"))
    source = messages.select("topic", utc_date("timestamp").alias("date"))
    merge_append(spark, regs, registrations_path, MESSAGE_KEY, ["date"], source)
    bad = malformed_quarantine(messages)
    merge_append(spark, bad, quarantine_path, MESSAGE_KEY, ["topic"], source)


def small_file_archive(path: str) -> ListedTable:
    """The message archive at ``path`` as a table that short batches append to and whose files can be merged."""
    return ListedTable(path, ARCHIVE_SCHEMA, ["topic", "date"], ["partition", "offset"])


def archive_files(spark: SparkSession, archive: ListedTable) -> DataFrame:
    """Number of data files per ``topic`` and ``date``."""
    rows = []
    for part, loads in archive.files(spark).items():
        topic, date = (unquote(value.partition("=")[2]) for value in part.split("/"))
        rows.append((topic, date, sum(n for n, _ in loads.values())))
    return spark.createDataFrame(rows, "topic string, date string, files long").withColumn("date", F.col("date").cast("date"))
