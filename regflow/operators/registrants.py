"""A table with one row per registrant, kept up to date load by load.

``loads``
    Each load's new registrations, one folder per load: what has been counted.
``registrants``
    One version of the registrant table per load.

A load first stores the registrations it has not seen, then merges them into
the next version of the table.  If it stops in between, the next one catches
up, so every message counts once however often and in whatever order portions
are loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.operators.grouping import grouped
from regflow.operators.records import registrations
from regflow.session import deal_out
from regflow.sources.storage import BatchTable, VersionedTable
from regflow.sources.topics import MESSAGE_KEY

_PLACE = "struct<timestamp:timestamp,partition:int,offset:bigint,channel:string>"
_STORED = f"registrant string, first {_PLACE}, latest {_PLACE}, registrations bigint"


def _merged() -> list[Column]:
    """The figures of a registrant from those of any parts of their registrations."""
    return [F.min("first").alias("first"), F.max("latest").alias("latest"), F.sum("registrations").alias("registrations")]


def count_registrants(regs: DataFrame) -> DataFrame:
    """First and latest registration and their number for each non-empty id (``field_0``) in ``regs``.

    Registrations are ordered by timestamp, then partition, then offset.  All
    three figures are made in parts, so an id with very many records does not
    land in a single task.
    """
    place = F.struct("timestamp", "partition", "offset", "channel")
    return grouped(regs.where("field_0 <> ''").withColumn("registrant", F.col("field_0")), ["registrant"],
                   [F.min(place).alias("first"), F.max(place).alias("latest"), F.count(F.lit(1)).alias("registrations")],
                   _merged())


def load_registrants(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Bring the registrant table at ``path`` up to date with ``messages`` of one topic; a repeated load adds nothing."""
    loads, table = BatchTable(f"{path}/loads"), VersionedTable(f"{path}/registrants")
    new = registrations(messages, ["field_0", "channel"], keep=["timestamp"])
    done = loads.batches(spark)
    if done:
        # Copies of a message share its timestamp: only stored rows in the new rows' time range can match.
        first, last = messages.agg(F.min("timestamp"), F.max("timestamp")).first()
        stored = spark.read.schema(new.schema).parquet(*[f"{loads.path}/batch_id={n}" for n in done]) \
            .where(F.col("timestamp").between(F.lit(first), F.lit(last)))
        new = new.join(stored.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
    loads.write(new, len(done))
    merged = table.versions(spark)
    for n in range(len(merged), len(done) + 1):
        counted = count_registrants(spark.read.schema(new.schema).parquet(f"{loads.path}/batch_id={n}"))
        if n:
            both = deal_out(table.read(spark, before=n).unionByName(counted), "registrant")
            counted = both.groupBy("registrant").agg(*_merged())
        table.write(counted, n)


def read_registrants(spark: SparkSession, path: str) -> DataFrame:
    """The current registrant table at ``path``."""
    table = VersionedTable(f"{path}/registrants")
    rows = table.read(spark) if table.versions(spark) else spark.createDataFrame([], _STORED)
    return rows.select(
        "registrant", F.col("first.timestamp").alias("first_time"), F.col("first.channel").alias("first_channel"),
        F.col("latest.timestamp").alias("latest_time"), F.col("latest.channel").alias("latest_channel"), "registrations")
