"""From raw topic messages to validated, labelled registrations.

Each function takes a DataFrame of raw messages (``topic, partition, offset,
timestamp, key, value``) and returns one row per distinct message.  Derived
columns are computed before duplicate rows are removed, so the shuffle that
removes them carries only the narrow columns a job needs, never whole values
it does not return.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.functions.records import decode_utf8, with_registration
from regflow.sources.topics import MESSAGE_KEY, distinct_messages

REGISTRATION_COLUMNS = ("field_0", "code", "field_2", "channel")


def parsed_messages(messages: DataFrame, columns: Sequence[str] = (),
                    keep: Sequence[str] = (), unique: bool = False) -> DataFrame:
    """Distinct messages with parse results.

    ``columns`` picks from ``valid``, ``field_count``, ``null_value``,
    ``text``, ``field_0``, ``code``, ``field_2`` and ``channel``; ``keep``
    names raw message columns to carry along (for example ``timestamp``).
    """
    if "text" in columns:
        text_only = [c for c in columns if c != "text"]
        if text_only:
            raise ValueError("text cannot be combined with parse columns")
        texts = messages.select(*MESSAGE_KEY, *keep, decode_utf8("value").alias("text"))
        return distinct_messages(texts, unique=unique)
    parsed = with_registration(messages, decode_utf8("value"), columns, keep=[*MESSAGE_KEY, *keep])
    return distinct_messages(parsed, unique=unique)


def registrations(messages: DataFrame, columns: Sequence[str] = REGISTRATION_COLUMNS,
                  keep: Sequence[str] = (), unique: bool = False) -> DataFrame:
    """Distinct valid registrations with the requested parse columns.

    Invalid messages are filtered out before the duplicate-removing shuffle.
    """
    parsed = with_registration(messages, decode_utf8("value"), ["valid", *columns],
                               keep=[*MESSAGE_KEY, *keep])
    return distinct_messages(parsed.where(F.col("valid")).drop("valid"), unique=unique)


def value_decode(messages: DataFrame, unique: bool = False) -> DataFrame:
    """Each distinct message's value as text (UTF-8, invalid bytes as U+FFFD)."""
    return parsed_messages(messages, ["text"], unique=unique)


def valid_records(messages: DataFrame, unique: bool = False) -> DataFrame:
    """Messages with exactly three tab-separated fields, split into the fields."""
    return registrations(messages, ["field_0", "code", "field_2"], unique=unique)


def channel_labels(messages: DataFrame, unique: bool = False) -> DataFrame:
    """Each valid registration labelled PC, APP or Other from its code."""
    return registrations(messages, ["channel"], unique=unique)


def registration_table(messages: DataFrame, unique: bool = False) -> DataFrame:
    """Valid labelled registrations with their event time, ready to store."""
    regs = registrations(messages, ["field_0", "code", "field_2", "channel"], keep=["timestamp"],
                         unique=unique)
    return regs.select(*MESSAGE_KEY, F.col("timestamp").alias("event_time"),
                       "field_0", "code", "field_2", "channel")


def malformed_quarantine(messages: DataFrame, unique: bool = False) -> DataFrame:
    """Every message that fails the registration check, with the reason.

    ``reason`` is ``null_value`` or ``field_count``; ``field_count`` is the
    number of fields after trailing tabs are removed (null for null values);
    ``value`` is the raw bytes.  Quarantined plus valid rows are all messages.
    """
    parsed = with_registration(messages, decode_utf8("value"), ["valid", "field_count", "null_value"],
                               keep=[*MESSAGE_KEY, "value"])
    bad = parsed.where(~F.col("valid"))
    out = bad.select(
        *MESSAGE_KEY,
        F.when(F.col("null_value"), "null_value").otherwise("field_count").alias("reason"),
        "field_count",
        "value",
    )
    return distinct_messages(out, unique=unique)
