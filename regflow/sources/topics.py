"""Topic messages: archived batches, Kafka and file-backed topics.

A message is identified by ``(topic, partition, offset)``.  Archives may hold a
message more than once (a reload appends the same rows again); such rows are
full copies, so :func:`distinct_messages` keeps one per key.  Producer retries,
which repeat a value at a new offset, are different messages and stay.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regflow.session import deal_out

MESSAGE_KEY = ["topic", "partition", "offset"]

# Columns of an archived message, as a stream reader receives it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("timestamp_type", T.IntegerType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])


def only_topics(messages: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    """Keep messages of ``topics`` (all when ``None``); the filter reaches the scan."""
    if topics is None:
        return messages
    topics = list(topics)
    return messages.where(F.col("topic").isin(topics))


def read_archive(spark: SparkSession, path: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Batch read of archived messages from Parquet."""
    return only_topics(spark.read.parquet(path), topics)


def read_archive_stream(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                        max_files_per_trigger: int | None = None,
                        file_name_glob: str | None = None) -> DataFrame:
    """Streaming read of a folder of archived message files.

    New files are picked up as they land; ``max_files_per_trigger`` caps the
    intake of one micro-batch.  ``file_name_glob`` selects files by name when
    the folder also holds other tables.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_name_glob:
        reader = reader.option("pathGlobFilter", file_name_glob)
    return only_topics(reader.parquet(path), topics)


def distinct_messages(messages: DataFrame, unique: bool = False) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    ``unique=True`` states that the input already has one row per message
    (for example the keyed archive written by
    :func:`regflow.operators.archive.archive_upsert`) and skips the shuffle.

    Rows sharing the key are full copies, so every column derived from them
    is equal too and a plain ``distinct`` over the projected columns keeps one
    row per message.  That plans as a hash aggregate with the columns as keys
    (no sort), where ``dropDuplicates`` on the key would need ``first()`` over
    strings and fall back to a sort-based aggregate.

    Copies are rare, so a map-side partial aggregate would only rebuild every
    input split as a hash table without shrinking the shuffle.  Hash
    partitioning by the key first satisfies the aggregate's distribution, so
    the whole duplicate removal runs after the one exchange, in parallel.
    Project to the needed columns first: the shuffle then carries only those.
    """
    if unique:
        return messages
    return deal_out(messages, *MESSAGE_KEY).distinct()


def kafka_options(bootstrap_servers: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Connection options for Spark's Kafka source and sink."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    opts.update(extra or {})
    return opts


def kafka_read_options(bootstrap_servers: str, topics: Iterable[str], starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None, stream: bool = True,
                       extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for subscribing to ``topics`` with Spark's Kafka source.

    The source tracks offsets in the query checkpoint and rejects the consumer
    settings for automatic commits, offset reset and deserializers, so none
    are set here; ``fail on data loss`` stays on.
    """
    topics = list(topics)
    if not topics:
        raise ValueError("subscribe to at least one topic")
    opts = kafka_options(bootstrap_servers, extra)
    opts["subscribe"] = ",".join(topics)
    opts["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger and stream:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str],
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               stream: bool = True, extra: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to several topics and return rows shaped like the archive.

    ``starting_offsets`` is ``earliest``, ``latest`` or the JSON of
    :func:`starting_offsets_json`; it applies only when the streaming query has
    no checkpoint yet.  Offsets are tracked by the query's checkpoint, never
    auto-committed to the brokers.
    """
    opts = kafka_read_options(bootstrap_servers, topics, starting_offsets, max_offsets_per_trigger,
                              stream, extra)
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").options(**opts).load()
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("timestampType").alias("timestamp_type"), "key", "value",
    )


def starting_offsets_json(plan_rows: Iterable[tuple[str, int, int]]) -> str:
    """Kafka ``startingOffsets`` JSON from ``(topic, partition, start_offset)`` rows.

    The rows come from a resume plan, one per partition, so their number is
    bounded by the topics' partition count.
    """
    import json

    out: dict[str, dict[str, int]] = {}
    for topic, partition, start in plan_rows:
        out.setdefault(topic, {})[str(int(partition))] = int(start)
    return json.dumps(out, sort_keys=True)


def max_offsets_per_trigger(rate_per_partition: int, batch_seconds: float, partitions: int) -> int:
    """Kafka's per-trigger cap for a per-partition rate: rate x interval x partitions."""
    if rate_per_partition <= 0 or batch_seconds <= 0 or partitions <= 0:
        raise ValueError("rate, interval and partition count must be positive")
    return int(rate_per_partition * batch_seconds * partitions)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str | None = None,
                acks: str = "all", extra: dict[str, str] | None = None) -> None:
    """Publish ``messages`` (``value`` and optional ``key``/``partition``/``topic``).

    ``acks=all`` waits for every in-sync replica; a failed send fails the task
    and so the job.  Delivery is at least once.
    """
    opts = kafka_options(bootstrap_servers, {"kafka.acks": acks, **(extra or {})})
    if topic is not None:
        opts["topic"] = topic
    cols = [c for c in ("topic", "partition", "key", "value") if c in messages.columns]
    messages.select(*cols).write.format("kafka").options(**opts).save()


def write_file_topic(messages: DataFrame, path: str) -> None:
    """Append messages to a file-backed topic (a folder of Parquet files).

    A stream reading the folder with :func:`read_archive_stream` receives
    every appended file once; the write commits atomically, so a failed write
    adds nothing.
    """
    cols = [c for c in ("topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value")
            if c in messages.columns]
    messages.select(*cols).write.mode("append").parquet(path)
