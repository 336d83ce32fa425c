"""Data-quality reports on topics and logs: what to look at before replaying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regflow.functions.records import FIELD_COUNT, field_count
from regflow.functions.timebins import micros_between, utc_hour, utc_minute
from regflow.operators.grouping import grouped
from regflow.operators.ordered import chunked_prior_max, chunked_running_sum
from regflow.operators.records import parsed_messages
from regflow.sources.topics import MESSAGE_KEY, distinct_messages

PARTITION_KEY = ["topic", "partition"]


def malformed_rate(messages: DataFrame, unique: bool = False) -> DataFrame:
    """Share of messages failing the record check per topic partition and UTC hour."""
    parsed = parsed_messages(messages, ["valid", "null_value"], keep=["timestamp"], unique=unique)
    out = parsed.groupBy(*PARTITION_KEY, utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("valid"), True)).alias("invalid"),
        F.count(F.when(F.col("null_value"), True)).alias("null_values"))
    return out.withColumn("invalid_share", F.col("invalid") / F.col("messages"))


def late_records(messages: DataFrame, unique: bool = False) -> DataFrame:
    """Messages older than a message written before them in the same partition.

    ``lateness_us`` is the gap to the latest earlier-offset timestamp.
    """
    ahead = chunked_prior_max(messages.select(*MESSAGE_KEY, "timestamp"), PARTITION_KEY, "offset", "timestamp",
                              out="ahead", repeats=not unique)
    late = ahead.where(F.col("timestamp") < F.col("ahead"))
    return late.select(*MESSAGE_KEY, "timestamp", micros_between("timestamp", "ahead").alias("lateness_us"))


def producer_retry_duplicates(messages: DataFrame, unique: bool = False) -> DataFrame:
    """Values sent to one partition at two or more distinct offsets.

    Repeated rows are removed first by a hash exchange on the message key,
    which spreads evenly whatever the values.  The per-value aggregate is then
    algebraic (count, min, max) and made in parts, so a value repeated very
    often (a stuck producer) does not land in a single task.
    """
    msgs = distinct_messages(messages.where(F.col("value").isNotNull())
                             .select(*MESSAGE_KEY, "timestamp", "value"), unique=unique)
    per_value = grouped(
        msgs, [*PARTITION_KEY, "value"],
        [F.count(F.lit(1)).alias("n"), F.min("offset").alias("low"), F.max("offset").alias("high"),
         F.min("timestamp").alias("start"), F.max("timestamp").alias("end")],
        [F.sum("n").alias("copies"), F.min("low").alias("first_offset"), F.max("high").alias("last_offset"),
         micros_between(F.min("start"), F.max("end")).alias("span_us")])
    return per_value.where(F.col("copies") >= 2)


def retry_burst_rate(messages: DataFrame, unique: bool = False) -> DataFrame:
    """Producer retries per topic partition and UTC minute, with their share.

    A retry is a message whose exact value was already sent to the same
    partition at a lower offset.  Every value has one message that is no
    retry, its first, so a minute's retries are its messages with a value less
    the values first seen in it.  Both sides are counts, and no message is
    joined on its value.  Every minute with messages gets a
    row, with zero retries when there were none.
    """
    msgs = distinct_messages(messages.select(*MESSAGE_KEY, "timestamp", "value"), unique=unique) \
        .withColumn("minute", utc_minute("timestamp"))
    earliest = [F.min_by("minute", "offset").alias("minute"), F.min("offset").alias("offset")]
    firsts = (grouped(msgs.where(F.col("value").isNotNull()), [*PARTITION_KEY, "value"], earliest, earliest)
              .groupBy(*PARTITION_KEY, "minute").agg(F.count(F.lit(1)).alias("firsts")))
    per_minute = msgs.groupBy(*PARTITION_KEY, "minute").agg(
        F.count(F.lit(1)).alias("messages"), F.count("value").alias("valued"))
    retries = F.col("valued") - F.coalesce("firsts", F.lit(0))
    return per_minute.join(firsts, [*PARTITION_KEY, "minute"], "left").select(
        *PARTITION_KEY, "minute", "messages", retries.alias("retries"), (retries / F.col("messages")).alias("retry_share"))


def publish_delay(regs: DataFrame, logged_col: str = "field_2", time_col: str = "timestamp") -> DataFrame:
    """Per UTC hour: records, those without a logged time, and exact delay percentiles.

    The logged time is UTC text ``yyyy-MM-dd HH:mm:ss``; any other text is
    none.  A percentile is the smallest delay that at least so many of the
    hour's delays do not exceed, found from running counts per delay, which
    stay distributed within an hour.
    """
    logged = F.when(F.col(logged_col).rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
                    F.concat(logged_col, F.lit("Z")).try_cast("timestamp"))
    timed = regs.select(utc_hour(time_col).alias("hour"), micros_between(logged, time_col).alias("delay_us"))
    per_hour = timed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"), F.count("delay_us").alias("timed"), F.max("delay_us").alias("max_us"))
    per_delay = timed.where(F.col("delay_us").isNotNull()).groupBy("hour", "delay_us").agg(F.count(F.lit(1)).alias("n"))
    running = chunked_running_sum(per_delay, ["hour"], "delay_us", "n", out="upto", width=60_000_000)
    ranked = running.join(per_hour.select("hour", "timed"), "hour")
    found = ranked.groupBy("hour").agg(*[
        F.min(F.when(F.col("upto") * 100 >= F.col("timed") * share, F.col("delay_us"))).alias(name)
        for name, share in (("median_us", 50), ("p95_us", 95))])
    return per_hour.join(found, "hour", "left").select(
        "hour", "records", (F.col("records") - F.col("timed")).alias("untimed"), "median_us", "p95_us", "max_us")


def partition_balance(messages: DataFrame, unique: bool = False) -> DataFrame:
    """Distinct messages per partition, share of the topic and deviation from the mean."""
    per_part = (distinct_messages(messages.select(*MESSAGE_KEY), unique=unique)
                .groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("messages")))
    # One row per partition of a topic: small next to the messages.
    by_topic = Window.partitionBy("topic")
    total = F.sum("messages").over(by_topic)
    mean = F.avg("messages").over(by_topic)
    return per_part.select(*PARTITION_KEY, "messages", (F.col("messages") / total).alias("share"),
                           (F.col("messages") / mean - F.lit(1.0)).alias("deviation"))


def log_line_validation(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per log file: lines, valid and invalid lines, empty lines, repeated lines.

    A line is repeated when its exact text occurs earlier in the same file or
    anywhere in a file whose name sorts lower.  Every text has exactly one
    first occurrence, in the lowest-sorting file holding it, so ``repeated =
    lines - texts first seen in the file``.  Files are numbered in name order
    (one row per file), and the first file of each text is a ``min`` over that
    number: a hash aggregate that combines map-side, also for a text repeated
    very often such as the empty line.
    """
    files = lines.select("log_file").distinct()
    # One row per file: far fewer than lines.
    files = files.select("log_file", F.row_number().over(Window.orderBy("log_file")).alias("file_no"))
    checked = lines.join(files, "log_file").select(
        "log_file", "file_no", F.col(line_col).alias("line"),
        (field_count(F.col(line_col)) == FIELD_COUNT).alias("valid"))
    per_file = checked.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), True)).alias("valid_lines"),
        F.count(F.when(~F.col("valid"), True)).alias("invalid_lines"),
        F.count(F.when(F.col("line") == "", True)).alias("empty_lines"))
    firsts = (checked.groupBy("line").agg(F.min("file_no").alias("file_no"))
              .groupBy("file_no").agg(F.count(F.lit(1)).alias("first_seen")))
    firsts = firsts.join(files, "file_no").select("log_file", "first_seen")
    out = per_file.join(firsts, "log_file", "left").fillna(0, ["first_seen"])
    return out.select("log_file", "lines", "valid_lines", "invalid_lines", "empty_lines",
                      (F.col("lines") - F.col("first_seen")).alias("repeated_lines"))
