"""Streaming jobs over a folder of tables, run to completion and read back.

The message archive ``topic_records.parquet`` in the folder is read as a
stream (one file or a folder of files), processed with
``availableNow`` micro-batches and the job's results are returned from its
sink tables.  Each call works in a fresh folder under the session's
checkpoint folder, so calls do not share state.  For a live feed, pass a Kafka
or file-topic stream to :func:`regflow.streaming.consumer.run_consumer`
instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.functions.timebins import utc_date
from regflow.operators import offsets, records
from regflow.operators.archive import (
    ARCHIVE_COLUMNS,
    ARCHIVE_SCHEMA,
    QUARANTINE_SCHEMA,
    REGISTRATIONS_SCHEMA,
    archive_files,
    archive_upsert,
    build_registration_tables,
    read_stored,
    small_file_archive,
)
from regflow.operators.channel_history import load_channel_history, read_channel_history
from regflow.operators.migration import migrate_topics, migrated_positions
from regflow.operators.publishing import publish_new_lines, publish_plan, topic_messages
from regflow.operators.registrants import load_registrants, read_registrants
from regflow.operators.rotation import publish_rotated_lines
from regflow.plans.reports import REGISTRATION_TOPIC, TEST_GROUP
from regflow.session import new_work_dir
from regflow.sources.offset_store import OffsetStore
from regflow.sources.storage import VersionedTable, merge_append, path_exists
from regflow.sources.tables import read_table, table_path
from regflow.sources.topics import distinct_messages, read_archive_stream, write_file_topic
from regflow.streaming.consumer import ConsumerOutputs, resume_from, run_consumer, run_distinct_estimates
from regflow.streaming.republish import Republisher
from regflow.streaming.silences import read_silences, start_silence_watch

# Resume plans larger than this are not broadcast into the stream join.
MAX_BROADCAST_PLAN_ROWS = 1_000_000


def archive_stream(spark: SparkSession, base_dir: str, topics=None) -> DataFrame:
    """The message archive of ``base_dir`` as a streaming source."""
    # Braces make the path a pattern; a pattern matches a table kept as one file as well as a folder of files.
    return read_archive_stream(spark, table_path(base_dir, "{topic_records}"), topics)


def running_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running totals per channel kept as stream state (complete mode)."""
    out = ConsumerOutputs(new_work_dir(spark, "running-totals"))
    run_consumer(archive_stream(spark, base_dir, [REGISTRATION_TOPIC]), out, None,
                 available_now=True, windows=False)
    return out.final_totals(spark)


def sliding_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final value of every sliding window emitted by the streaming window count."""
    out = ConsumerOutputs(new_work_dir(spark, "sliding-counts"))
    run_consumer(archive_stream(spark, base_dir, [REGISTRATION_TOPIC]), out, None,
                 available_now=True, totals=False)
    return out.final_windows(spark)


def sliding_counts_watermarked(spark: SparkSession, base_dir: str, lateness: str = "10 minutes",
                               messages: DataFrame | None = None, work_dir: str | None = None) -> DataFrame:
    """Sliding windows with a lateness watermark: bounded state, late records dropped.

    ``messages`` is a live stream to read instead of the archive.  A record is
    late only against earlier micro-batches, so the archive read in one batch
    drops nothing.  Running again with the same ``work_dir`` goes on with new messages.
    """
    out = ConsumerOutputs(work_dir or new_work_dir(spark, "sliding-counts-watermarked"))
    stream = archive_stream(spark, base_dir, [REGISTRATION_TOPIC]) if messages is None else messages
    run_consumer(stream, out, None, available_now=True, totals=False, event_watermark=lateness)
    return out.final_windows(spark)


def approx_distinct_registrants_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final streaming estimates of distinct registrants per sliding window and channel."""
    out = ConsumerOutputs(new_work_dir(spark, "distinct-estimates"))
    run_distinct_estimates(archive_stream(spark, base_dir, [REGISTRATION_TOPIC]), out, available_now=True)
    return out.final_estimates(spark)


def console_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows printed (at most 10) for the last micro-batch of the window stream."""
    out = ConsumerOutputs(new_work_dir(spark, "console-preview"))
    run_consumer(archive_stream(spark, base_dir, [REGISTRATION_TOPIC]), out, None,
                 available_now=True, totals=False, preview_rows=10)
    return out.preview.latest(spark, "window_start timestamp, window_end timestamp, "
                                     "channel string, registrations bigint")


def offset_commit_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offset store after the test group has drained the registration topic."""
    out = ConsumerOutputs(new_work_dir(spark, "offset-commits"))
    store = read_table(spark, base_dir, "offset_store").dropDuplicates(offsets.STORE_KEY)
    run_consumer(archive_stream(spark, base_dir, [REGISTRATION_TOPIC]), out, TEST_GROUP,
                 initial_store=store, available_now=True, windows=False)
    return out.offsets.read(spark)


def group_settings(spark: SparkSession, base_dir: str, groupid: str) -> dict:
    """One group's row of the settings table (five rows; read on the driver)."""
    rows = (read_table(spark, base_dir, "group_subscriptions")
            .where(F.col("groupid") == F.lit(groupid)).collect())
    if not rows:
        raise ValueError(f"unknown consumer group {groupid!r}")
    r = rows[0]
    return {"topics": sorted(set(r.topics or [])), "starting_offsets": r.starting_offsets,
            "max_rate_per_partition": r.max_rate_per_partition, "batch_seconds": r.batch_seconds}


def group_topics(spark: SparkSession, base_dir: str, groupid: str) -> list[str]:
    """Subscribed topics of one group."""
    return group_settings(spark, base_dir, groupid)["topics"]


def start_offsets(spark: SparkSession, base_dir: str, groupid: str, work_dir: str) -> DataFrame:
    """The group's resume plan, computed once and kept with the job's state."""
    path = f"{work_dir}/start_offsets"
    if not path_exists(spark, path):
        store = read_table(spark, base_dir, "offset_store").dropDuplicates(offsets.STORE_KEY)
        plan = offsets.resume_plan(read_table(spark, base_dir, "group_subscriptions"), store,
                                   read_table(spark, base_dir, "topic_records"))
        plan.where(F.col("groupid") == F.lit(groupid)).write.parquet(path)
    return spark.read.parquet(path)


def run_group_consumer(spark: SparkSession, base_dir: str, groupid: str, work_dir: str,
                       messages: DataFrame | None = None) -> ConsumerOutputs:
    """Consume the group's topics from where its resume plan starts them.

    The plan is joined into the stream; it has one row per subscribed
    partition and is broadcast only below :data:`MAX_BROADCAST_PLAN_ROWS`
    rows, beyond which the join shuffles.
    """
    out = ConsumerOutputs(work_dir)
    topics = group_topics(spark, base_dir, groupid)
    if not topics:
        raise ValueError(f"group {groupid!r} subscribes to no topic")
    plan = start_offsets(spark, base_dir, groupid, work_dir)
    small = plan.count() <= MAX_BROADCAST_PLAN_ROWS
    stream = messages if messages is not None else archive_stream(spark, base_dir, topics)
    stream = resume_from(stream.where(F.col("topic").isin(topics)), plan, broadcast=small)
    store = read_table(spark, base_dir, "offset_store").dropDuplicates(offsets.STORE_KEY)
    run_consumer(stream, out, groupid, initial_store=store, available_now=True)
    return out


def registration_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running totals of the test group's consumer (windows and offsets too)."""
    out = run_group_consumer(spark, base_dir, TEST_GROUP, new_work_dir(spark, "registration-job"))
    return out.final_totals(spark)


def seeded_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live running totals that start from the archive's counts up to the test group's stored offsets."""
    work = new_work_dir(spark, "seeded-totals")
    messages = read_table(spark, base_dir, "topic_records").where(F.col("topic") == REGISTRATION_TOPIC)
    offsets.switch_offsets(messages, read_table(spark, base_dir, "offset_store").dropDuplicates(offsets.STORE_KEY),
                           TEST_GROUP, REGISTRATION_TOPIC).write.parquet(f"{work}/switch")
    switch = spark.read.parquet(f"{work}/switch")
    history = records.registrations(messages.join(switch, offsets.PARTITION_KEY).where("offset < start_offset"), ["channel"])
    out = ConsumerOutputs(work)
    out.totals.seed(history.groupBy("topic", "partition", "channel").agg(F.count("*").alias("n")))
    live = resume_from(archive_stream(spark, base_dir, [REGISTRATION_TOPIC]), switch,
                       broadcast=switch.count() <= MAX_BROADCAST_PLAN_ROWS)
    run_consumer(live, out, None, available_now=True, windows=False)
    before = out.totals.seeded(spark).groupBy("channel").agg(F.sum("n").alias("history"))
    counted = out.final_totals(spark).join(before, "channel", "left").withColumn("history", F.coalesce("history", F.lit(0)))
    return counted.select("channel", "history", (F.col("total") - F.col("history")).alias("live"), "total")


def silent_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every time a topic partition received nothing for a minute or more, and which are still silent."""
    work = new_work_dir(spark, "silences")
    start_silence_watch(archive_stream(spark, base_dir), work, {"availableNow": True}).awaitTermination()
    return read_silences(spark, work)


def topic_archive_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive after loading the messages twice: one row per message."""
    path = f"{new_work_dir(spark, 'topic-archive')}/archive"
    msgs = read_table(spark, base_dir, "topic_records")
    for _ in range(2):
        archive_upsert(spark, msgs, path)
    return read_stored(spark, path, ARCHIVE_SCHEMA).select(
        "topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value", "date")


def archive_compaction(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Data files per topic and date before and after merging an archive that short batches have written."""
    archive = small_file_archive(new_work_dir(spark, "small-files"))
    messages = distinct_messages(read_table(spark, base_dir, "topic_records").select(*ARCHIVE_COLUMNS)) \
        .withColumn("date", utc_date("timestamp"))
    for n in range(batches):
        archive.append(messages.where(F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(batches)) == n))
    before = archive_files(spark, archive).withColumnRenamed("files", "files_before")
    archive.compact(spark)
    after = archive_files(spark, archive).withColumnRenamed("files", "files_after")
    counted = archive.read(spark).groupBy("topic", "date").agg(F.count("*").alias("messages"))
    return counted.join(before, ["topic", "date"]).join(after, ["topic", "date"])


def registration_table_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registrations table after building it twice (the quarantine is beside it)."""
    root = new_work_dir(spark, "registration-tables")
    msgs = read_table(spark, base_dir, "topic_records")
    for _ in range(2):
        build_registration_tables(spark, msgs, f"{root}/registrations", f"{root}/quarantine")
    return read_stored(spark, f"{root}/registrations", REGISTRATIONS_SCHEMA).select(
        "topic", "partition", "offset", "event_time", "field_0", "code", "field_2", "channel")


def write_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table after writing every invalid message into it twice."""
    path = f"{new_work_dir(spark, 'quarantine')}/quarantine"
    msgs = read_table(spark, base_dir, "topic_records")
    for _ in range(2):
        merge_append(spark, records.malformed_quarantine(msgs), path, ["topic", "partition", "offset"],
                     ["topic"], source=msgs.select("topic"))
    return read_stored(spark, path, QUARANTINE_SCHEMA).select(
        "topic", "partition", "offset", "reason", "field_count", "value")


def merge_offset_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offset store after merging the commit log into it, twice.

    Each merge writes a whole new version of the store; a version becomes
    current only once its write has committed, so readers never see half a
    merge, and applying the same log again yields the same table.
    """
    store = VersionedTable(f"{new_work_dir(spark, 'offset-store')}/offset_store")
    store.write(read_table(spark, base_dir, "offset_store").dropDuplicates(offsets.STORE_KEY), 0)
    commits = read_table(spark, base_dir, "offset_commits")
    for version in (1, 2):
        store.write(offsets.offset_upsert(store.read(spark, before=version), commits), version)
    return store.read(spark)


def registrant_table_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registrant table after loading the registration topic in two overlapping portions."""
    path = new_work_dir(spark, "registrants")
    msgs = read_table(spark, base_dir, "topic_records").where(F.col("topic") == REGISTRATION_TOPIC)
    for portion in (msgs.where("partition % 2 = 1"), msgs):
        load_registrants(spark, portion, path)
    return read_registrants(spark, path)


def registrant_channel_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The channel history after loading every other message, and then all of them."""
    path = new_work_dir(spark, "channel-history")
    msgs = read_table(spark, base_dir, "topic_records").where(F.col("topic") == REGISTRATION_TOPIC)
    for portion in (msgs.where("offset % 2 = 1"), msgs):
        load_channel_history(spark, portion, path)
    return read_channel_history(spark, path)


def topic_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every consumer position before and after all topics moved to a new cluster."""
    path = new_work_dir(spark, "topic-migration")
    store = read_table(spark, base_dir, "offset_store").dropDuplicates(offsets.STORE_KEY)
    migrate_topics(read_table(spark, base_dir, "topic_records"), store, path)
    return migrated_positions(store, path)


def labelled_topic_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled topic after every message of the registration topic was passed on."""
    out = Republisher(new_work_dir(spark, "labelled-topic"))
    out.start(archive_stream(spark, base_dir, [REGISTRATION_TOPIC]), {"availableNow": True}).awaitTermination()
    return out.read(spark, out.labelled)


def consumer_groups_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each consumer group read when all of them ran to the end of their topics.

    What every batch of every group reads is worked out in one pass over the
    archive.  The batches' positions are then committed to the groups' shared
    store one batch after the other, as running consumers do.
    """
    root = new_work_dir(spark, "consumer-groups")
    store = OffsetStore(f"{root}/offset_store")
    store.seed(read_table(spark, base_dir, "offset_store").dropDuplicates(offsets.STORE_KEY))
    batches = offsets.group_batches(read_table(spark, base_dir, "group_subscriptions"), store.read(spark),
                                    read_table(spark, base_dir, "topic_records"))
    batches.write.parquet(f"{root}/batches")
    batches = spark.read.schema(batches.schema).parquet(f"{root}/batches")
    # One row per batch with the positions it commits, as many as partitions were read.
    positions = F.collect_list(F.struct("topic", "partition", "until_offset")).alias("positions")
    for batch in batches.groupBy("batch_no", "groupid").agg(positions).orderBy("batch_no", "groupid").toLocalIterator():
        store.commit(spark, [(batch.groupid, *position) for position in batch.positions])
    return batches.groupBy(*offsets.STORE_KEY).agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"),
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("batches"))


def publish_and_count(spark: SparkSession, lines: DataFrame, work_dir: str) -> DataFrame:
    """Publish log lines (``log_file``, ``line_no``, ``value``) and count what the topic's consumer receives.

    Returns ``partition``, ``channel`` and ``registrations``.  Running again
    with the same ``work_dir`` publishes and counts only new lines.
    """
    publish_new_lines(lines, f"{work_dir}/topic", line_col="value")
    out = ConsumerOutputs(f"{work_dir}/consumer")
    run_consumer(read_archive_stream(spark, f"{work_dir}/topic"), out, TEST_GROUP, available_now=True,
                 unique_source=True, windows=False)
    return out.partition_totals(spark).select("partition", "channel", F.col("total").alias("registrations"))


def register_log_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines published round-robin to a file-backed registration topic."""
    topic_dir = f"{new_work_dir(spark, 'register-topic')}/register_topic"
    plan = publish_plan(read_table(spark, base_dir, "register_lines"))
    plan.write.mode("append").parquet(topic_dir)
    return spark.read.parquet(topic_dir).select("log_file", "line_no", "topic", "partition", "key", "value")


def rotated_log_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines that two runs published from rotated log files, without those copied from the day before."""
    topic_dir = f"{new_work_dir(spark, 'rotated-logs')}/register_topic"
    for _ in range(2):
        publish_rotated_lines(read_table(spark, base_dir, "register_lines"), topic_dir)
    return spark.read.parquet(topic_dir).select("log_file", "line_no", "value")


def topic_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log line handed to a file-backed topic as a keyless message."""
    topic_dir = f"{new_work_dir(spark, 'topic-publish')}/register_topic"
    write_file_topic(topic_messages(read_table(spark, base_dir, "register_lines")), topic_dir)
    return spark.read.parquet(topic_dir).select("topic", "key", "value")



def group_kafka_options(spark: SparkSession, base_dir: str, bootstrap_servers: str, groupid: str,
                        work_dir: str) -> dict[str, str]:
    """Kafka source options for a group's first start, from its settings and resume plan.

    The resume plan becomes ``startingOffsets`` (one entry per partition, so
    the plan is small enough to pass through the driver) and the group's rate
    cap becomes ``maxOffsetsPerTrigger`` = rate x batch interval x partitions.
    """
    from regflow.sources.topics import kafka_read_options, max_offsets_per_trigger, starting_offsets_json

    settings = group_settings(spark, base_dir, groupid)
    if not settings["topics"]:
        raise ValueError(f"group {groupid!r} subscribes to no topic")
    plan = start_offsets(spark, base_dir, groupid, work_dir)
    rows = [(r.topic, r.partition, r.start_offset) for r in plan.select("topic", "partition", "start_offset")
            .collect()]
    rate = settings["max_rate_per_partition"]
    cap = max_offsets_per_trigger(rate, settings["batch_seconds"], len(rows)) if rate and rows else None
    return kafka_read_options(bootstrap_servers, settings["topics"],
                              starting_offsets_json(rows) if rows else "earliest", cap)


def start_group_consumer_on_kafka(spark: SparkSession, base_dir: str, bootstrap_servers: str,
                                  groupid: str, work_dir: str) -> None:
    """Run the group's live consumer on Kafka with its stored settings.

    Options come from :func:`group_kafka_options`; the group's batch interval
    is the trigger.  Only the first
    start uses the plan: afterwards the checkpoint decides where reading
    continues.
    """
    settings = group_settings(spark, base_dir, groupid)
    opts = group_kafka_options(spark, base_dir, bootstrap_servers, groupid, work_dir)
    raw = spark.readStream.format("kafka").options(**opts).load()
    stream = raw.select("topic", "partition", "offset", "timestamp",
                        F.col("timestampType").alias("timestamp_type"), "key", "value")
    store = read_table(spark, base_dir, "offset_store").dropDuplicates(offsets.STORE_KEY)
    run_consumer(stream, ConsumerOutputs(work_dir), groupid, initial_store=store, unique_source=True,
                 trigger=f"{int(settings['batch_seconds'])} seconds")
