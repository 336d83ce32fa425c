"""Column expressions shared by batch and streaming jobs."""

from regflow.functions.records import (
    CHANNEL_CODES,
    FIELD_COUNT,
    FIELD_SEPARATOR,
    OTHER_CHANNEL,
    channel_of,
    decode_utf8,
    field_count,
    record_fields,
    registration_columns,
)
from regflow.functions.timebins import bin_end, bin_start, micros_between, utc_date, utc_hour, utc_minute

__all__ = [
    "CHANNEL_CODES",
    "FIELD_COUNT",
    "FIELD_SEPARATOR",
    "OTHER_CHANNEL",
    "bin_end",
    "bin_start",
    "channel_of",
    "decode_utf8",
    "field_count",
    "micros_between",
    "record_fields",
    "registration_columns",
    "utc_date",
    "utc_hour",
    "utc_minute",
]
