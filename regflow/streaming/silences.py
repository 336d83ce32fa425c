"""Partitions that receive nothing for a while, noticed while it lasts.

A partition's clock is the latest timestamp among its messages so far, so late
messages don't move it.  A silence is a step of the clock by the time limit or more.
The stream keeps one row per partition, its clock; silences that have ended are
stored batch by batch, and those that last follow from the clocks at any moment.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regflow.operators.ordered import chunked_prior_max
from regflow.sources.storage import BatchTable, VersionedTable, path_exists
from regflow.sources.topics import MESSAGE_KEY
from regflow.streaming.consumer import queries_started

LIMIT_SECONDS = 60
_CLOCKS = "topic string, partition int, last_offset long, clock timestamp"
_SILENCES = "topic string, partition int, silent_from timestamp, silent_to timestamp, resumed_offset long"


def _limit(seconds: int):
    return F.expr(f"interval {int(seconds)} seconds")


def start_silence_watch(messages: DataFrame, work_dir: str, trigger: dict, limit_seconds: int = LIMIT_SECONDS) -> StreamingQuery:
    """Watch a stream that delivers every partition in offset order; see :func:`read_silences`.

    Copies of earlier messages change nothing.  Starting again with the same
    ``work_dir`` continues from the saved clocks.
    """
    spark = messages.sparkSession
    clocks, silences = VersionedTable(f"{work_dir}/clocks"), BatchTable(f"{work_dir}/silences")
    if not clocks.versions(spark):
        clocks.write(spark.createDataFrame([], _CLOCKS), 0)

    def watch(batch: DataFrame, batch_id: int) -> None:
        before = clocks.read(spark, before=batch_id + 1)
        new = batch.join(before, ["topic", "partition"], "left").where("last_offset is null or offset > last_offset")
        ahead = chunked_prior_max(new.select(*MESSAGE_KEY, "timestamp", "clock"), ["topic", "partition"], "offset", "timestamp",
                                  out="ahead", repeats=True)
        silent_from = F.greatest("ahead", "clock")
        ended = ahead.where(F.col("timestamp") >= silent_from + _limit(limit_seconds)).select(
            "topic", "partition", silent_from.alias("silent_from"), F.col("timestamp").alias("silent_to"),
            F.col("offset").alias("resumed_offset"))
        silences.write(ended, batch_id)
        seen = batch.select("topic", "partition", F.col("offset").alias("last_offset"), F.col("timestamp").alias("clock"))
        clocks.write(before.unionByName(seen).groupBy("topic", "partition").agg(
            F.max("last_offset").alias("last_offset"), F.max("clock").alias("clock")), batch_id + 1)

    with queries_started(spark, available_now="availableNow" in trigger):
        return (messages.select(*MESSAGE_KEY, "timestamp").writeStream.foreachBatch(watch)
                .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(**trigger).start())


def read_silences(spark: SparkSession, work_dir: str, as_of: datetime | None = None,
                  limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """All silences: ``silent_from``, ``silent_to`` and ``resumed_offset``, the last two null while it lasts.

    A partition is silent at ``as_of`` (by default the latest timestamp of all
    partitions) once its clock lies the time limit or more behind.
    """
    clocks = VersionedTable(f"{work_dir}/clocks").read(spark)
    # One row per partition.
    now = F.lit(as_of or clocks.agg(F.max("clock")).first()[0]).cast("timestamp")
    lasting = clocks.where(F.col("clock") + _limit(limit_seconds) <= now).select(
        "topic", "partition", F.col("clock").alias("silent_from"), F.lit(None).cast("timestamp").alias("silent_to"),
        F.lit(None).cast("long").alias("resumed_offset"))
    if not path_exists(spark, f"{work_dir}/silences"):  # no message has arrived yet
        return lasting
    return spark.read.schema(_SILENCES).parquet(f"{work_dir}/silences/batch_id=*").unionByName(lasting)
