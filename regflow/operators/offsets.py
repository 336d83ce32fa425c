"""Consumer offsets: capped batches, stored positions, commits, lag and resume.

The offset store has one row per ``(groupid, topic, partition)`` holding
``until_offset``, the next offset the group will read.  The commit log has one
row per write.  Group ids and topics compare exactly: case and trailing
spaces make different keys.

Per-partition bounds (first offset, next offset) come from ``min``/``max``
aggregates, which need no duplicate removal and combine map-side.  Tables with
one row per partition are broadcast where they are joined to messages: a
shuffle join would deal the messages out by partition, of which there are few,
so that one task took in whole partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.functions.records import CHANNEL_CODES, OTHER_CHANNEL
from regflow.functions.timebins import utc_hour
from regflow.operators.ordered import chunked_previous, chunked_prior_max, chunked_rank, chunked_running_sum
from regflow.sources.offset_store import STORE_KEY
from regflow.sources.topics import MESSAGE_KEY, distinct_messages

PARTITION_KEY = ["topic", "partition"]

# Intake cap of a consumer: records per second per partition and batch interval.
DEFAULT_RATE_PER_PARTITION = 100
DEFAULT_BATCH_SECONDS = 3


def partition_bounds(messages: DataFrame) -> DataFrame:
    """``first_offset`` and ``next_offset`` (last + 1) per topic partition."""
    return messages.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("next_offset"))


def rate_limited_batches(messages: DataFrame, rate_per_partition: int = DEFAULT_RATE_PER_PARTITION,
                         batch_seconds: int = DEFAULT_BATCH_SECONDS, unique: bool = False) -> DataFrame:
    """Micro-batch number of every message for a consumer capped at rate x interval.

    Within a partition, messages are ranked by offset from 0 and
    ``batch_no = rank // cap``, so every batch but the last holds exactly the
    cap.  The rank is computed in offset chunks, so a large partition never
    sits in one task.
    """
    cap = int(rate_per_partition) * int(batch_seconds)
    if cap <= 0:
        raise ValueError("rate and interval must be positive")
    ranked = chunked_rank(messages.select(*MESSAGE_KEY), PARTITION_KEY, "offset", out="rank", repeats=not unique)
    return ranked.select(*MESSAGE_KEY, F.floor(F.col("rank") / F.lit(cap)).cast("long").alias("batch_no"))


def offset_ranges(batches: DataFrame) -> DataFrame:
    """First offset, next offset and size of each capped batch per partition."""
    return batches.groupBy("batch_no", *PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"))


def offset_lookup(store: DataFrame, groupid: str, topics: Iterable[str]) -> DataFrame:
    """Stored offsets of one group for its topics; the filter reaches the source.

    An empty result means nothing is stored.  A failed read raises, as every
    Spark read does; it is never mistaken for an empty store.
    """
    topics = list(topics)
    return (store.where((F.col("groupid") == F.lit(groupid)) & F.col("topic").isin(topics))
            .select("topic", "partition", "until_offset"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """The last write (largest ``commit_id``) per store key."""
    latest = commits.groupBy(*STORE_KEY).agg(F.max_by("until_offset", "commit_id").alias("until_offset"))
    return latest


def offset_upsert(store: DataFrame, commits: DataFrame) -> DataFrame:
    """Merge the commit log into the store; the latest write wins, even if lower.

    Stored rows without writes stay; repeated rows change nothing, and merging
    the same log again gives the same table.
    """
    latest = latest_commits(commits)
    kept = store.select(*STORE_KEY, "until_offset").join(latest.select(*STORE_KEY), STORE_KEY, "left_anti")
    return kept.unionByName(latest)


def offset_rewinds(commits: DataFrame) -> DataFrame:
    """Writes whose offset is lower than the key's previous write."""
    writes = commits.select("commit_id", *STORE_KEY, "until_offset", "committed_at")
    prev = chunked_previous(writes, STORE_KEY, "commit_id", "until_offset", out="previous_offset", repeats=True)
    return (prev.where(F.col("until_offset") < F.col("previous_offset"))
            .select("commit_id", *STORE_KEY, "previous_offset", "until_offset", "committed_at"))


def commit_progress(commits: DataFrame) -> DataFrame:
    """Per group and UTC hour: writes with an advance, summed advance, rewinds."""
    writes = commits.select("commit_id", *STORE_KEY, "until_offset", "committed_at")
    prev = chunked_previous(writes, STORE_KEY, "commit_id", "until_offset", out="previous_offset", repeats=True)
    adv = (F.col("until_offset") - F.col("previous_offset"))
    moved = prev.where(F.col("previous_offset").isNotNull()).select(
        "groupid", utc_hour("committed_at").alias("hour"), adv.alias("advance"))
    return moved.groupBy("groupid", "hour").agg(
        F.count(F.lit(1)).alias("writes"), F.sum("advance").cast("long").alias("advanced"),
        F.count(F.when(F.col("advance") < 0, True)).alias("rewinds"))


def consumer_lag(store: DataFrame, messages: DataFrame) -> DataFrame:
    """Remaining retained messages and a status for every stored position."""
    bounds = partition_bounds(messages).withColumnRenamed("next_offset", "log_end")
    s = store.select(*STORE_KEY, "until_offset").join(bounds, PARTITION_KEY, "left")
    until, first, end = F.col("until_offset"), F.col("first_offset"), F.col("log_end")
    status = (F.when(first.isNull(), "no_messages").when(until.isNull(), "unknown")
              .when(until > end, "ahead").when(until < first, "expired").otherwise("ok"))
    lag = (F.when(status == "ok", end - until).when(status == "expired", end - first)
           .when(status == "ahead", F.lit(0)))
    return s.select(*STORE_KEY, "until_offset", "first_offset", "log_end",
                    status.alias("status"), lag.cast("long").alias("lag"))


def offsets_at_time(messages: DataFrame, at) -> DataFrame:
    """Per partition, the smallest offset whose timestamp is at or after ``at``."""
    at_col = F.lit(at).cast("timestamp") if not hasattr(at, "_jc") else at
    return messages.groupBy(*PARTITION_KEY).agg(
        F.min(F.when(F.col("timestamp") >= at_col, F.col("offset"))).alias("offset"))


def offset_continuity(messages: DataFrame) -> DataFrame:
    """Per partition: offset range, distinct offsets, rows, gaps and repeated rows."""
    per_key = messages.groupBy(*PARTITION_KEY, "offset").agg(F.count(F.lit(1)).alias("copies"))
    out = per_key.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("distinct_offsets"), F.sum("copies").cast("long").alias("rows"))
    return out.select(
        *PARTITION_KEY, "first_offset", "last_offset", "distinct_offsets", "rows",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets"))
        .alias("missing_offsets"),
        (F.col("rows") - F.col("distinct_offsets")).alias("repeated_rows"))


def resume_plan(subscriptions: DataFrame, store: DataFrame, messages: DataFrame) -> DataFrame:
    """Where each group starts on each subscribed topic partition.

    A stored offset inside ``[first, next]`` is used as is (``stored``);
    otherwise the group's ``starting_offsets`` picks ``first`` (earliest) or
    ``next`` (latest), with source ``out_of_range`` when a stored row exists
    but is unusable and ``none`` when there is no row.
    """
    subs = subscriptions.select("groupid", F.explode(F.array_distinct("topics")).alias("topic"),
                                "starting_offsets")
    bounds = partition_bounds(messages)
    plan = subs.join(bounds, "topic")
    stored = store.select(*STORE_KEY, F.col("until_offset").alias("stored_offset"),
                          F.lit(True).alias("has_row"))
    plan = plan.join(stored, STORE_KEY, "left")
    stored_ok = (F.col("stored_offset").isNotNull() & (F.col("stored_offset") >= F.col("first_offset"))
                 & (F.col("stored_offset") <= F.col("next_offset")))
    fallback = (F.when(F.col("starting_offsets") == "latest", F.col("next_offset"))
                .otherwise(F.col("first_offset")))
    start = F.when(stored_ok, F.col("stored_offset")).otherwise(fallback)
    source = (F.when(stored_ok, "stored").when(F.col("has_row"), "out_of_range").otherwise("none"))
    return plan.select(*STORE_KEY, start.alias("start_offset"), source.alias("source"),
                       (F.col("next_offset") - start).alias("to_read"))


def group_batches(subscriptions: DataFrame, store: DataFrame, messages: DataFrame) -> DataFrame:
    """Every batch in which each consumer group reads its topics to their end, under its own rate cap.

    A partition starts where :func:`resume_plan` puts it.  A batch holds at
    most ``max_rate_per_partition * batch_seconds`` messages of a partition,
    lowest offsets first; without a positive cap one batch holds all.  One row
    per group, partition and ``batch_no`` (from 0): ``from_offset``,
    ``until_offset`` and ``records``.  In ``batch_no`` order the rows are the
    offset commits of the run; partitions without unread messages have none.
    """
    caps = subscriptions.select("groupid", (F.col("max_rate_per_partition") * F.col("batch_seconds")).alias("cap"))
    starts = resume_plan(subscriptions, store, messages).join(caps, "groupid").select(*STORE_KEY, "start_offset", "cap")
    unread = messages.select(*MESSAGE_KEY).join(F.broadcast(starts), PARTITION_KEY).where("offset >= start_offset").drop("start_offset")
    ranked = chunked_rank(unread, STORE_KEY, "offset", out="rank", repeats=True)
    batch_no = F.when(F.col("cap") >= 1, F.floor(F.col("rank") / F.col("cap"))).otherwise(0).cast("long")
    return ranked.groupBy(*STORE_KEY, batch_no.alias("batch_no")).agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"))


def switch_offsets(messages: DataFrame, store: DataFrame, groupid: str, topic: str) -> DataFrame:
    """Where a group goes on in each partition of a topic: ``topic``, ``partition`` and ``start_offset``.

    A stored offset is used when it lies within the partition's retained range;
    otherwise (no row, null or out of range) it is the earliest message.
    """
    bounds = partition_bounds(messages.where(F.col("topic") == F.lit(topic)))
    stored = offset_lookup(store, groupid, [topic])
    return bounds.join(stored, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        F.when(F.col("until_offset").between(F.col("first_offset"), F.col("next_offset")),
               F.col("until_offset")).otherwise(F.col("first_offset")).alias("start_offset"))


def resume_from_offsets(messages: DataFrame, store: DataFrame, groupid: str, topic: str,
                        unique: bool = False) -> DataFrame:
    """Messages the group has not consumed yet, from each partition's start (see :func:`switch_offsets`)."""
    msgs = messages.where(F.col("topic") == F.lit(topic))
    starts = F.broadcast(switch_offsets(msgs, store, groupid, topic))
    kept = msgs.select(*MESSAGE_KEY, "timestamp", "value").join(starts, PARTITION_KEY)
    kept = kept.where(F.col("offset") >= F.col("start_offset"))
    return distinct_messages(kept.select(*MESSAGE_KEY, "timestamp", "value"), unique=unique)


def double_counted(commits: DataFrame, regs: DataFrame) -> DataFrame:
    """Registrations that a group's totals counted more than once because its position moved back.

    Both tables are of one topic.  A write above the group's previous one in the partition has
    read the offsets in between.  Per ``groupid`` and ``channel``:
    ``registrations`` read at least once, ``counted`` with all repeated
    readings, and ``repeated``, those read more than once.

    Records are never paired with readings.  How often an offset was read only
    changes where a reading starts or ends, so the number of records below
    each such edge is enough to sum up everything in between.
    """
    group, place = ["groupid", "partition"], ["partition", "edge"]
    writes = chunked_previous(commits.select("commit_id", *STORE_KEY, "until_offset", "committed_at"), STORE_KEY, "commit_id",
                              "until_offset", out="previous_offset", repeats=True)
    ends = F.array(*[F.struct(F.col(c).alias("edge"), F.lit(step).alias("step"))
                     for c, step in (("previous_offset", 1), ("until_offset", -1))])
    edges = (writes.where("until_offset > previous_offset").select(*group, F.explode(ends).alias("end"))
             .groupBy(*group, F.col("end.edge").alias("edge")).agg(F.sum("end.step").alias("step")))
    times = chunked_running_sum(edges, group, "edge", "step", out="times")
    channels = F.array(*map(F.lit, dict.fromkeys([*CHANNEL_CODES.values(), OTHER_CHANNEL])))
    # On one line, the edge of an offset comes just before its record.
    line = edges.select(*place).distinct().select("partition", F.explode(channels).alias("channel"), (F.col("edge") * 2).alias("at"),
                                                  F.lit(0).alias("n")) \
        .unionByName(regs.select("partition", "channel", (F.col("offset") * 2 + 1).alias("at"), F.lit(1).alias("n")))
    below = chunked_running_sum(line, ["partition", "channel"], "at", "n", out="below").where("at % 2 = 0") \
        .select("partition", F.expr("at div 2").alias("edge"), "channel", "below")
    before = F.col("times") - F.col("step")

    def total(read: Callable[[Column], Column]) -> Column:
        return F.sum(F.col("below") * (read(before) - read(F.col("times")))).cast("long")

    return times.join(below, place).groupBy("groupid", "channel").agg(
        total(lambda n: (n >= 1).cast("int")).alias("registrations"), total(lambda n: n).alias("counted"),
        total(lambda n: (n >= 2).cast("int")).alias("repeated")).where("registrations > 0")


def commit_lag(commits: DataFrame, messages: DataFrame, chunk_seconds: int = 600) -> DataFrame:
    """For every offset write: messages that had arrived by its time but were unread.

    ``log_end`` is one past the highest offset among the partition's messages
    with a timestamp at or before ``committed_at`` (null when none had
    arrived); ``lag = log_end - until_offset``, negative when the write points
    past what had arrived.

    This is an as-of join done as one ordered pass: messages and writes of a
    partition are put on one time line (a message sorts before a write at
    the same instant) and each write takes the running maximum offset of the
    messages before it.  The running maximum is computed per ``chunk_seconds``
    of the time line plus a small per-chunk summary, so a busy partition is
    spread over many tasks and no write is paired with more than the rows
    before it.
    """
    msg_events = messages.select(*PARTITION_KEY, (F.unix_micros("timestamp") * 2).alias("pos"),
                             F.col("offset").alias("arrived"))
    write_events = commits.select(*PARTITION_KEY, (F.unix_micros("committed_at") * 2 + 1).alias("pos"),
                                 "commit_id", "groupid", "until_offset", "committed_at")
    events = msg_events.unionByName(write_events, allowMissingColumns=True)
    ahead = chunked_prior_max(events, PARTITION_KEY, "pos", "arrived", out="arrived_max",
                              width=2 * int(chunk_seconds) * 1_000_000, repeats=True)
    done = ahead.where(F.col("commit_id").isNotNull())
    log_end = F.col("arrived_max") + 1
    return done.select("commit_id", "groupid", *PARTITION_KEY, "until_offset", "committed_at",
                       log_end.alias("log_end"), (log_end - F.col("until_offset")).alias("lag"))


def commit_lag_by_hour(lags: DataFrame) -> DataFrame:
    """Per consumer group and UTC hour of the write: writes, worst and mean lag.

    ``lags`` is the output of :func:`commit_lag`; writes made before any
    message had arrived (null lag) count as writes but not in the lag figures.
    """
    return lags.groupBy("groupid", utc_hour("committed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("writes"), F.max("lag").alias("max_lag"), F.avg("lag").alias("mean_lag"))
