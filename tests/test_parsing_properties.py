"""The record check agrees with a plain Python statement of the rule on random lines."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regflow.functions.records import decode_utf8, with_registration

# Made-up line fragments: separators, codes, spaces, line ends and CJK text.
PIECES = ["\t", "\t", "1", "2", "01", " ", "\r", "\n", "a_b", "用户", ",", "", "　"]


def python_rule(line: str | None):
    if line is None:
        return None, False, None
    fields = line.rstrip("\t").split("\t")
    valid = len(fields) == 3
    channel = None
    if valid:
        channel = {"1": "PC", "2": "APP"}.get(fields[1], "Other")
    return len(fields), valid, channel


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=8).map("".join)),
                min_size=50, max_size=200))
def test_spark_rule_equals_python_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = with_registration(df, decode_utf8("s"), ["field_count", "valid", "channel"], keep=["i"])
    rows = {r.i: (r.field_count, r.valid, r.channel) for r in got.collect()}
    for i, line in enumerate(lines):
        assert rows[i] == python_rule(line), repr(line)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=50, max_size=200))
def test_decode_equals_python_replace(spark, values):
    # Made-up byte strings, mostly not valid UTF-8.
    df = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(values)], "i int, b binary")
    got = {r.i: r.t for r in df.select("i", decode_utf8(F.col("b")).alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == v.decode("utf-8", errors="replace")
