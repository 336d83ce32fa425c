"""A history of the channel each registrant used, kept up to date load by load.

A registrant's registrations, ordered by timestamp, then partition, then
offset, fall into periods: longest runs with the same channel.  A late message
may split a period or join two, so periods cannot be appended to.  The folder of a history holds:

``loads``
    Each load's new registrations by day: what has been counted.
``runs``
    Per load and day it touched, the runs of equal channels within each minute.
``history``
    The periods, one version per load that brought new registrations.

A load works out the runs of only the days it touches.  Periods are put
together from runs, of which a busy registrant has few per minute; no task
holds more than a minute of one registrant's registrations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.functions.timebins import utc_date, utc_minute
from regflow.operators.records import registrations
from regflow.sources.storage import BatchTable, VersionedTable, touched_partitions
from regflow.sources.topics import MESSAGE_KEY

_REGISTRATIONS = ("topic string, partition int, offset long, timestamp timestamp, registrant string, channel string, "
                  "batch_id int, day date")
_RUNS = ("registrant string, minute timestamp, run long, channel string, valid_from timestamp, registrations long, "
         "batch_id int, day date")
_PERIODS = ("registrant string, period_no long, channel string, valid_from timestamp, valid_to timestamp, "
            "registrations long")


def channel_runs(regs: DataFrame) -> DataFrame:
    """Runs of registrations with the same channel, numbered from 1 within each registrant and minute.

    ``regs`` has ``registrant``, ``channel``, ``timestamp``, ``partition``, ``offset`` and ``day``.
    """
    minute = ["registrant", "day", "minute"]
    order = Window.partitionBy(*minute).orderBy("timestamp", "partition", "offset")
    starts = ~F.col("channel").eqNullSafe(F.lag("channel").over(order))
    marked = regs.withColumn("minute", utc_minute("timestamp")).withColumn("starts", starts.cast("long"))
    return marked.withColumn("run", F.sum("starts").over(order)).groupBy(*minute, "run", "channel").agg(
        F.min("timestamp").alias("valid_from"), F.count(F.lit(1)).alias("registrations"))


def channel_periods(runs: DataFrame) -> DataFrame:
    """Each registrant's periods, numbered from 1, from the runs of all minutes."""
    minutes = runs.groupBy("registrant", "minute").agg(
        F.min_by("channel", "run").alias("opens"), F.max_by("channel", "run").alias("closes"), F.max("run").alias("runs"))
    order = Window.partitionBy("registrant").orderBy("minute")
    # A minute's first run belongs to the period before it if the channel is still the same.
    continues = F.col("opens").eqNullSafe(F.lag("closes").over(order)).cast("long")
    minutes = minutes.withColumn("continues", continues)
    before = F.sum(F.col("runs") - F.col("continues")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    shift = minutes.select("registrant", "minute", (F.coalesce(before, F.lit(0)) - F.col("continues")).alias("shift"))
    # Most registrants have a single minute, whose runs keep their numbers.
    placed = runs.join(shift.where("shift <> 0"), ["registrant", "minute"], "left") \
        .withColumn("period_no", F.col("run") + F.coalesce("shift", F.lit(0)))
    # Every run also tells the period before its own when that one ended.
    own = F.struct("period_no", "channel", "valid_from", F.lit(None).cast("timestamp").alias("valid_to"), "registrations")
    previous = F.struct((F.col("period_no") - 1).alias("period_no"), F.lit(None).cast("string").alias("channel"),
                        F.lit(None).cast("timestamp").alias("valid_from"), F.col("valid_from").alias("valid_to"),
                        F.lit(0).cast("long").alias("registrations"))
    told = placed.select("registrant", F.inline(F.array(own, previous))).where("period_no > 0")
    return told.groupBy("registrant", "period_no").agg(
        F.max("channel").alias("channel"), F.min("valid_from").alias("valid_from"), F.min("valid_to").alias("valid_to"),
        F.sum("registrations").alias("registrations"))


def load_channel_history(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Bring the history at ``path`` up to date with ``messages`` of one topic.

    Portions may come in any order and again.  A load that stopped half-way is
    made up for by the next one.  Registrations without an id are left out.
    """
    loads, runs, history = BatchTable(f"{path}/loads"), BatchTable(f"{path}/runs"), VersionedTable(f"{path}/history")
    new = registrations(messages, ["field_0", "channel"], keep=["timestamp"]).where("field_0 <> ''") \
        .withColumnRenamed("field_0", "registrant").withColumn("day", utc_date("timestamp"))
    done = len(loads.batches(spark))
    if done:
        stored = touched_partitions(messages.select(utc_date("timestamp").alias("day")),
                                    _batches(spark, loads, _REGISTRATIONS, done), ["day"])
        # By the key that repeats were removed by, so the new rows are not shuffled again.
        new = new.join(stored.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
    loads.write(new, done, partition_by=["day"])
    for n in range(len(runs.batches(spark)), done + 1):
        counted = _batches(spark, loads, _REGISTRATIONS, n + 1)
        days = [r.day for r in counted.where(F.col("batch_id") == n).select("day").distinct().collect()]
        runs.write(channel_runs(counted.where(F.col("day").isin(days))), n, partition_by=["day"])
    merged = history.versions(spark)
    current = _batches(spark, runs, _RUNS, done + 1)
    # The latest load that touched a day has all runs of that day.
    latest = current.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    if latest.where(F.col("batch_id") > (merged[-1] if merged else -1)).count():
        history.write(channel_periods(current.join(latest, ["day", "batch_id"])), done)


def _batches(spark: SparkSession, table: BatchTable, schema: str, before: int) -> DataFrame:
    """Rows of the batches numbered below ``before``."""
    return spark.read.schema(schema).parquet(table.path).where(F.col("batch_id") < before)


def read_channel_history(spark: SparkSession, path: str) -> DataFrame:
    """The current periods: ``registrant``, ``period_no``, ``channel``, ``valid_from``, ``valid_to`` (null: still open), ``registrations``."""
    history = VersionedTable(f"{path}/history")
    return history.read(spark) if history.versions(spark) else spark.createDataFrame([], _PERIODS)
