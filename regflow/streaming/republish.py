"""Passing registrations on to other applications as they arrive.

Every valid registration goes to a second topic, labelled with its channel and
keyed by registrant, so that one registrant's messages stay in order in one
partition.  Invalid messages go to a third topic unchanged.

Both topics are folders with one part per micro-batch.  A batch that failed or
was interrupted rewrites its own parts when the query is started again, so no
message is lost or sent twice; a failed write stops the query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regflow.functions.records import FIELD_SEPARATOR, decode_utf8, with_registration
from regflow.sources.storage import BatchTable
from regflow.sources.topics import MESSAGE_KEY
from regflow.streaming.consumer import queries_started, without_redeliveries

TOPIC_PARTITIONS = 10
_SENT = "source_partition int, source_offset long, partition int, key binary, value binary"


def labelled_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``valid`` and the ``key`` and ``value`` to send; those of invalid ones are unchanged.

    A registration is keyed by its registrant (null if empty); its value is
    the registrant, the channel and the time text, separated by tabs.
    """
    parsed = with_registration(messages, decode_utf8("value"), ["valid", "field_0", "channel", "field_2"],
                               keep=[*MESSAGE_KEY, "key", "value"])
    registrant = F.encode(F.nullif("field_0", F.lit("")), "UTF-8")
    line = F.encode(F.concat_ws(FIELD_SEPARATOR, "field_0", "channel", "field_2"), "UTF-8")
    return parsed.select(*MESSAGE_KEY, "valid", F.when(F.col("valid"), registrant).otherwise(F.col("key")).alias("key"),
                         F.when(F.col("valid"), line).otherwise(F.col("value")).alias("value"))


# What the labelled topic holds, apart from the choice of partition, in DuckDB's SQL after the reports' shared steps.
LABELLED_TOPIC_SQL = """
SELECT "partition" AS source_partition, "offset" AS source_offset,
       CASE WHEN field_0 <> '' THEN encode(field_0) END AS "key",
       encode(field_0 || chr(9) || channel || chr(9) || field_2) AS "value"
FROM regs
"""


@dataclass
class Republisher:
    """The labelled topic and the topic of invalid messages under one folder, and the checkpoint between them."""

    path: str
    partitions: int = TOPIC_PARTITIONS

    @property
    def labelled(self) -> BatchTable:
        return BatchTable(f"{self.path}/labelled")

    @property
    def invalid(self) -> BatchTable:
        return BatchTable(f"{self.path}/invalid")

    def send(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to both topics."""
        # Messages without a key take turns by their offset.
        turn = F.coalesce(F.when(F.col("key").isNotNull(), F.xxhash64("key")), F.col("offset"))
        sent = batch.select("valid", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                            F.pmod(turn, F.lit(self.partitions)).cast("int").alias("partition"), "key", "value").persist()
        try:
            self.labelled.write(sent.where("valid").drop("valid"), batch_id)
            self.invalid.write(sent.where("not valid").drop("valid"), batch_id)
        finally:
            sent.unpersist()

    def start(self, messages: DataFrame, trigger: dict, unique_source: bool = False) -> StreamingQuery:
        """Republish a stream of one topic; ``unique_source`` says that it never repeats a message."""
        stream = without_redeliveries(labelled_messages(messages), unique_source=unique_source)
        with queries_started(messages.sparkSession, "availableNow" in trigger):
            return (stream.writeStream.foreachBatch(self.send).option("checkpointLocation", f"{self.path}/checkpoint")
                    .trigger(**trigger).start())

    def read(self, spark: SparkSession, topic: BatchTable) -> DataFrame:
        """All messages sent to :attr:`labelled` or :attr:`invalid`."""
        paths = [f"{topic.path}/batch_id={n}" for n in topic.batches(spark)]
        return spark.read.schema(_SENT).parquet(*paths) if paths else spark.createDataFrame([], _SENT)
