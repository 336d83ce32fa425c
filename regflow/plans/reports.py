"""Ready-made batch reports over a folder of tables.

Each function takes a session and the folder holding the tables
(``topic_records``, ``register_lines``, ``offset_store``, ``offset_commits``,
``group_subscriptions``, one ``<name>.parquet`` each) and returns a lazy
DataFrame.  Nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.operators import counts, offsets, publishing, quality, records
from regflow.sources.tables import read_table
from regflow.sources.topics import MESSAGE_KEY, distinct_messages, only_topics

REGISTRATION_TOPIC = "register_topic"
ALL_TOPICS = ["register_topic", "register_retry"]
TEST_GROUP = "register_group_test"
# Point in time for restarting consumers in the offsets-at-time report.
RESTART_AT = datetime(2026, 3, 5, 12, 0, 0, tzinfo=timezone.utc)


def _messages(spark: SparkSession, base_dir: str, topics=None) -> DataFrame:
    return only_topics(read_table(spark, base_dir, "topic_records"), topics)


def _registrations(spark: SparkSession, base_dir: str, columns, topics=(REGISTRATION_TOPIC,),
                   keep=("timestamp",)) -> DataFrame:
    msgs = _messages(spark, base_dir, list(topics) if topics else None)
    return records.registrations(msgs, columns, keep=list(keep))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "register_lines")


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    # Rows sharing a key are copies; keep one.
    return read_table(spark, base_dir, "offset_store").dropDuplicates(offsets.STORE_KEY)


# -- topic reading and parsing ------------------------------------------------

def topic_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """All messages of the subscribed topics from the earliest offset, once each."""
    msgs = _messages(spark, base_dir, ALL_TOPICS)
    return distinct_messages(msgs.select(*MESSAGE_KEY, "timestamp", "key", "value"))


def value_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct message's value as UTF-8 text (invalid bytes as U+FFFD)."""
    return records.value_decode(_messages(spark, base_dir))


def valid_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages with exactly three tab-separated fields, split into the fields."""
    return records.valid_records(_messages(spark, base_dir))


def channel_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid registrations labelled PC, APP or Other."""
    return records.channel_labels(_messages(spark, base_dir))


def malformed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages failing the record check, with the reason and the raw value."""
    return records.malformed_quarantine(_messages(spark, base_dir))


# -- counts ---------------------------------------------------------------------

def batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations per channel in each 3-second micro-batch."""
    return counts.batch_counts(_registrations(spark, base_dir, ["channel"]))


def salted_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations per raw code and 3-second batch, counted in two salted stages."""
    return counts.salted_counts(_registrations(spark, base_dir, ["code"]))


def sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations per channel in 60-second windows sliding every 6 seconds."""
    return counts.sliding_counts(_registrations(spark, base_dir, ["channel"]))


def running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total per channel at every 3-second batch end, carried forward."""
    return counts.running_totals(_registrations(spark, base_dir, ["channel"]))


def daily_channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations per UTC day and channel with the channel's share of the day."""
    return counts.daily_counts(_registrations(spark, base_dir, ["channel"]))


def distinct_registrants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations and distinct registrant ids per UTC day and channel."""
    return counts.daily_distinct(_registrations(spark, base_dir, ["field_0", "channel"]))


def approx_distinct_registrants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct registrants per channel in each sliding 60-second window."""
    regs = _registrations(spark, base_dir, ["field_0", "channel"])
    return counts.approx_distinct_in_windows(regs).drop("window_end")


def new_registrants_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-time registrants per UTC day and channel, and all registrants so far."""
    return counts.first_registrations_daily(
        _registrations(spark, base_dir, ["field_0", "channel"]))


def publish_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour, how long registrations took from their logged time to the topic."""
    return quality.publish_delay(_registrations(spark, base_dir, ["field_2"]))


def top_registrants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 registrant ids with most valid registrations on both topics."""
    regs = _registrations(spark, base_dir, ["field_0"], topics=ALL_TOPICS, keep=())
    return counts.top_ids(regs, 20)


def code_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations per raw application code with its channel."""
    return counts.code_profile(_registrations(spark, base_dir, ["code"], keep=()))


def hourly_hot_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour, the busiest registrant and code of the registration topic and their shares."""
    return counts.hourly_hot_keys(_registrations(spark, base_dir, ["field_0", "code"]))


def peak_window_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Busiest sliding 60-second window per UTC day and channel."""
    return counts.peak_windows_per_day(sliding_counts(spark, base_dir))


# -- data quality ---------------------------------------------------------------

def malformed_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid share of messages per topic partition and UTC hour."""
    return quality.malformed_rate(_messages(spark, base_dir))


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages older than a message written before them in their partition."""
    return quality.late_records(_messages(spark, base_dir))


def producer_retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values sent more than once to one partition at different offsets."""
    return quality.producer_retry_duplicates(_messages(spark, base_dir))


def retry_burst_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Producer retries per topic partition and UTC minute."""
    return quality.retry_burst_rate(_messages(spark, base_dir))


def partition_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per partition, share of the topic and deviation from the mean."""
    return quality.partition_balance(_messages(spark, base_dir))


def offset_continuity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and repeated offsets per topic partition of the archive."""
    return offsets.offset_continuity(_messages(spark, base_dir))


def log_line_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log file: valid, invalid, empty and repeated lines."""
    return quality.log_line_validation(_lines(spark, base_dir))


def publish_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts whose count in the logs differs from their count on the topic."""
    return publishing.publish_reconciliation(_lines(spark, base_dir), _messages(spark, base_dir))


# -- publishing -----------------------------------------------------------------

def round_robin_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target partition of every log line, in turn from partition 2 of 10."""
    return publishing.round_robin_assign(_lines(spark, base_dir)).select("log_file", "line_no", "partition")


def topic_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyless messages for every log line, unchanged."""
    return publishing.topic_messages(_lines(spark, base_dir))


# -- offsets --------------------------------------------------------------------

def rate_limited_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Micro-batch number of every message for a consumer capped at 100/s x 3 s."""
    return offsets.rate_limited_batches(_messages(spark, base_dir))


def offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and next offset of every capped micro-batch per partition."""
    return offsets.offset_ranges(rate_limited_batches(spark, base_dir))


def offset_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored offsets of the test group for the registration topic."""
    return offsets.offset_lookup(_store(spark, base_dir), TEST_GROUP, [REGISTRATION_TOPIC])


def offset_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offset store after merging the commit log (latest write wins)."""
    return offsets.offset_upsert(_store(spark, base_dir), read_table(spark, base_dir, "offset_commits"))


def offset_rewinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset writes that moved a group backwards in a partition."""
    return offsets.offset_rewinds(read_table(spark, base_dir, "offset_commits"))


def commit_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offsets advanced per consumer group and UTC hour."""
    return offsets.commit_progress(read_table(spark, base_dir, "offset_commits"))


def commit_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far behind the arrived messages each offset write was, at its own time."""
    return offsets.commit_lag(read_table(spark, base_dir, "offset_commits"), _messages(spark, base_dir))


def double_counted_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and channel, registrations that were counted again after the group's position moved back."""
    commits = read_table(spark, base_dir, "offset_commits").where(F.col("topic") == REGISTRATION_TOPIC)
    return offsets.double_counted(commits, _registrations(spark, base_dir, ["channel"], keep=()))


def commit_lag_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worst and mean lag of each group's offset writes per UTC hour."""
    return offsets.commit_lag_by_hour(commit_lag(spark, base_dir))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages left to read and a validity status per stored position."""
    return offsets.consumer_lag(_store(spark, base_dir), _messages(spark, base_dir))


def offsets_at_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """First offset at or after 2026-03-05 12:00 UTC per topic partition."""
    return offsets.offsets_at_time(_messages(spark, base_dir), F.lit(RESTART_AT))


def resume_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start offset and its source for each group and subscribed partition."""
    return offsets.resume_plan(read_table(spark, base_dir, "group_subscriptions"),
                               _store(spark, base_dir), _messages(spark, base_dir))


def resume_from_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration-topic messages the test group has not consumed yet."""
    return offsets.resume_from_offsets(_messages(spark, base_dir), _store(spark, base_dir),
                                       TEST_GROUP, REGISTRATION_TOPIC)
