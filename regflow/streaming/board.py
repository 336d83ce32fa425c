"""A small table that shows each channel's last minute and running total while messages arrive.

The board's state is a count per channel and 6-second pane.  Panes older than
the last minute are folded into one row per channel, so the table stays at a
few dozen rows however long the stream runs.  Every micro-batch with valid
records writes the next version; readers see whole versions only, and a
retried batch writes its own version again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regflow.functions.timebins import bin_end
from regflow.sources.storage import VersionedTable
from regflow.streaming.consumer import TRIGGER, labelled, queries_started, without_redeliveries

PANE_SECONDS = 6
_STATE = "channel string, pane_end timestamp, n bigint"


def _in_last_minute(as_of: Column) -> Column:
    return F.col("pane_end") > as_of - F.expr("interval 60 seconds")


def start_channel_board(messages: DataFrame, work_dir: str, trigger: str = TRIGGER,
                        unique_source: bool = False) -> StreamingQuery:
    """Keep the board under ``work_dir`` current until the returned query is stopped.

    Messages that arrive later are picked up at the next ``trigger``.
    Starting again with the same ``work_dir`` continues from the saved state.
    A failed batch ends the query with its error.
    """
    spark = messages.sparkSession
    board = VersionedTable(f"{work_dir}/board")
    if not board.versions(spark):
        board.write(spark.createDataFrame([], _STATE), 0)
    valid = without_redeliveries(labelled(messages), unique_source=unique_source).where("channel is not null")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy("channel", bin_end("timestamp", PANE_SECONDS).alias("pane_end")) \
            .agg(F.count(F.lit(1)).alias("n")).persist()
        try:
            panes = board.read(spark, before=batch_id + 1).unionByName(counted)
            as_of = panes.agg(F.max("pane_end")).first()[0]
            if not counted.isEmpty():
                kept = F.when(_in_last_minute(F.lit(as_of)), F.col("pane_end"))
                board.write(panes.groupBy("channel", kept.alias("pane_end")).agg(F.sum("n").alias("n")), batch_id + 1)
        finally:
            counted.unpersist()

    with queries_started(spark, available_now=False):
        return (valid.writeStream.foreachBatch(refresh).option("checkpointLocation", f"{work_dir}/checkpoint")
                .trigger(processingTime=trigger).start())


def read_channel_board(spark: SparkSession, work_dir: str) -> DataFrame:
    """The board: ``channel``, ``as_of``, ``last_minute`` (records in the 60 s before ``as_of``) and ``total``."""
    # The board has at most eleven rows per channel, so one window over all of them is cheap.
    panes = VersionedTable(f"{work_dir}/board").read(spark) \
        .withColumn("as_of", F.max("pane_end").over(Window.partitionBy()))
    recent = F.when(_in_last_minute(F.col("as_of")), F.col("n")).otherwise(0)
    return panes.groupBy("channel", "as_of").agg(F.sum(recent).alias("last_minute"), F.sum("n").alias("total"))
