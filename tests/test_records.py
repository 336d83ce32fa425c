"""The record check, field split, channel labels and UTF-8 repair on hand-made lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from regflow.functions.records import decode_utf8, registration_columns
from regflow.operators import records

# Made-up registration lines: (line, expected field count after trailing tabs
# are removed, expected channel or None when the line is rejected).
CASES = [
    ("u\t1\tt", 3, "PC"),
    ("u\t2\tt", 3, "APP"),
    ("u\t3\tt", 3, "Other"),
    ("u\t\tt", 3, "Other"),
    ("u\t01\tt", 3, "Other"),
    ("u\t 1\tt", 3, "Other"),
    ("u\t1 \tt", 3, "Other"),
    ("u\ta_b\tt", 3, "Other"),
    ("\t1\tt", 3, "PC"),
    ("\t\tt", 3, "Other"),
    ("用户\t2\tt", 3, "APP"),
    ("u\t1\tt\t", 3, "PC"),
    ("u\t2\tt\t\t", 3, "APP"),
    ("u\t1\t\n", 3, "PC"),
    ("u\t1\tt\r", 3, "PC"),
    ("u\t1\t", 2, None),
    ("\t\t", 1, None),
    ("u\t1", 2, None),
    ("u\t1\tt\tx", 4, None),
    ("u\t1\t\tx", 4, None),
    ("u,1,t", 1, None),
    ("", 1, None),
    ('{"u": 1, "c": "1"}', 1, None),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(CASES)], "i int, s string")
    rc = registration_columns(F.col("s"))
    got = {r.i: r for r in df.select("i", rc["field_count"].alias("n"), rc["channel"].alias("channel"),
                                     rc["valid"].alias("valid"), rc["field_2"].alias("f2")).collect()}
    for i, (line, n, channel) in enumerate(CASES):
        assert got[i].n == n, line
        assert got[i].channel == channel, line
        assert got[i].valid == (channel is not None), line
    assert got[14].f2 == "t\r"


def test_null_value_is_rejected(spark):
    df = spark.createDataFrame([(None,)], "s string")
    rc = registration_columns(F.col("s"))
    r = df.select(rc["valid"].alias("v"), rc["field_count"].alias("n"), rc["channel"].alias("c")).first()
    assert r.v is False and r.n is None and r.c is None


def test_utf8_repair_matches_python(spark):
    # Made-up byte strings built to be mostly ill-formed UTF-8.
    random.seed(7)
    pool = [b"\xe2", b"\x82", b"\xac", b"\xf0", b"\x9f", b"\x98", b"\x80", b"\xed", b"\xa0",
            b"\xc0", b"\xc2", b"\xff", b"\xe0", b"\xf4", b"\x90", b"a", b"\t", "用".encode(), b"\x00"]
    values = [b"".join(random.choice(pool) for _ in range(random.randint(0, 9))) for _ in range(2000)]
    df = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(values)], "i int, b binary")
    got = {r.i: r.t for r in df.select("i", decode_utf8("b").alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == v.decode("utf-8", errors="replace")


def _messages(spark, rows):
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")


def test_quarantine_and_valid_records_partition_the_messages(spark):
    import datetime as dt

    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up message values, one with an invalid byte.
    values = [b"u\t1\tt", b"u\t1", None, b"u\t2\tt\t", b"\xff\t2\tt", b"", b"a\tb\tc\td"]
    rows = [("t", 0, i, ts, None, bytearray(v) if v is not None else None) for i, v in enumerate(values)]
    rows.append(rows[0])  # a full copy of a message counts once
    msgs = _messages(spark, rows)
    valid = records.valid_records(msgs).collect()
    bad = records.malformed_quarantine(msgs).collect()
    assert sorted(r.offset for r in valid) == [0, 3, 4]
    assert sorted(r.offset for r in bad) == [1, 2, 5, 6]
    by_offset = {r.offset: r for r in bad}
    assert by_offset[2].reason == "null_value" and by_offset[2].field_count is None
    assert by_offset[5].field_count == 1 and by_offset[6].field_count == 4
    assert {r.offset: r.field_0 for r in valid}[4] == "�"


@pytest.mark.parametrize("code,channel", [("1", "PC"), ("2", "APP"), ("APP", "Other"), ("12", "Other"),
                                          ("2　", "Other"), ("", "Other")])
def test_channel_codes(spark, code, channel):
    from regflow.functions.records import channel_of

    assert spark.createDataFrame([(code,)], "c string").select(channel_of("c")).first()[0] == channel
