"""Moving topics to a new message cluster without losing any consumer's place.

A new cluster numbers its messages from 0 without gaps, so stored read
positions mean nothing there.  :func:`migrate_topics` copies the messages,
compares the copy with its source, and only then translates the positions.
Each copied message keeps its old offset beside it as ``source_offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.operators.ordered import chunked_rank, chunked_running_sum
from regflow.sources.offset_store import STORE_KEY, OffsetStore
from regflow.sources.storage import BatchTable
from regflow.sources.topics import distinct_messages

PARTITION = ["topic", "partition"]
_CONTENT = ["timestamp", "timestamp_type", "key", "value"]
_COPY = ("topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary, "
         "source_offset long")


class IncompleteCopy(RuntimeError):
    """The copied topics differ from their source."""


def read_copy(spark: SparkSession, path: str) -> DataFrame:
    """The messages copied to the folder ``path`` so far."""
    done = BatchTable(path).batches(spark)
    return spark.read.schema(_COPY).parquet(*[f"{path}/batch_id={n}" for n in done]) if done \
        else spark.createDataFrame([], _COPY)


def copy_topics(messages: DataFrame, path: str) -> None:
    """Copy the messages after each partition's last copied one, numbered on from there."""
    spark = messages.sparkSession
    ends = read_copy(spark, path).groupBy(*PARTITION).agg(
        F.max("source_offset").alias("last"), F.count(F.lit(1)).alias("copied"))
    new = messages.select(*PARTITION, "offset", *_CONTENT).join(ends, PARTITION, "left") \
        .where("last is null or offset > last")
    ranked = chunked_rank(new, PARTITION, "offset", repeats=True)
    place = F.coalesce("copied", F.lit(0)) + F.col("rank")
    BatchTable(path).write(ranked.select(*PARTITION, place.alias("offset"), *_CONTENT, F.col("offset").alias("source_offset")),
                           len(BatchTable(path).batches(spark)))


def differing_partitions(messages: DataFrame, copied: DataFrame) -> DataFrame:
    """Partitions whose copy lacks, repeats or changes a message, or has a gap in its new offsets."""
    # Hashing passes over nulls, so these are told apart first.
    digest = F.xxhash64("source_offset", *_CONTENT, F.col("key").isNull(), F.col("value").isNull()).alias("digest")
    source = distinct_messages(messages.withColumn("source_offset", F.col("offset")).select(
        *PARTITION, "source_offset", digest)).select(*PARTITION, "digest", F.lit(0).alias("copy"), F.lit(None).cast("long").alias("offset"))
    both = source.unionByName(copied.select(*PARTITION, digest, F.lit(1).alias("copy"), "offset"))
    return both.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("n"), F.sum("copy").alias("copies"), F.bit_xor("digest").alias("difference"),
        F.max("offset").alias("last")).where("n <> 2 * copies or difference <> 0 or last + 1 <> copies").select(*PARTITION)


def translate_positions(store: DataFrame, copied: DataFrame) -> DataFrame:
    """Stored positions with ``new_offset``, the number of the partition's messages before the old position, and ``unread``.

    Positions in partitions without messages are left out; a null position stays null.
    """
    ends = copied.groupBy(*PARTITION).agg(F.min("source_offset").alias("first"), F.max("source_offset").alias("last"),
                                          F.count(F.lit(1)).alias("messages"))
    # On a doubled scale a position stands just before the message that it names.
    within = F.greatest("first", F.least(F.col("last") + 1, "until_offset"))
    placed = store.join(ends, PARTITION).withColumn("place", F.when(F.col("until_offset").isNotNull(), within * 2))
    points = placed.where("place is not null").select(*PARTITION, "place").distinct().withColumn("n", F.lit(0)).unionByName(
        copied.select(*PARTITION, (F.col("source_offset") * 2 + 1).alias("place"), F.lit(1).alias("n")))
    counted = chunked_running_sum(points, PARTITION, "place", "n", out="new_offset").where("place % 2 = 0").drop("n")
    return placed.join(counted, [*PARTITION, "place"], "left").select(
        *STORE_KEY, "until_offset", "new_offset", (F.col("messages") - F.col("new_offset")).alias("unread"))


def migrate_topics(messages: DataFrame, store: DataFrame, path: str) -> None:
    """Copy ``messages`` to ``path/topics`` and start the offset store ``path/offset_store`` with the translated positions.

    A rerun copies only messages that have arrived since.  It leaves the new
    store as it is, because consumers may already read from it.  Raises
    :class:`IncompleteCopy`, and starts no store, if the copy is not complete.
    """
    spark = messages.sparkSession
    copy_topics(messages, f"{path}/topics")
    copied = read_copy(spark, f"{path}/topics")
    wrong = differing_partitions(messages, copied).limit(5).collect()
    if wrong:
        raise IncompleteCopy(", ".join(f"{r.topic}-{r.partition}" for r in wrong))
    OffsetStore(f"{path}/offset_store").seed(
        translate_positions(store, copied).drop("until_offset").withColumnRenamed("new_offset", "until_offset"))


def migrated_positions(store: DataFrame, path: str) -> DataFrame:
    """Every position carried over to ``path``: the old one, the new one, and the messages still unread there."""
    spark = store.sparkSession
    new = OffsetStore(f"{path}/offset_store").read(spark).withColumnRenamed("until_offset", "new_offset")
    ends = read_copy(spark, f"{path}/topics").groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("messages"))
    return store.join(new, STORE_KEY).join(ends, PARTITION).select(
        *STORE_KEY, "until_offset", "new_offset", (F.col("messages") - F.col("new_offset")).alias("unread"))
