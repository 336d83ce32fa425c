"""Chunked ordering helpers equal plain window functions for any chunk width."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from regflow.operators import ordered

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-10_000, 10_000), st.integers(-50, 50)),
    min_size=1, max_size=120, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=6, deadline=None)
@given(rows=rows_strategy, width=st.integers(1, 5000))
def test_chunked_helpers_equal_plain_windows(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, pos long, v long")
    w = Window.partitionBy("k").orderBy("pos")
    want = {(r.k, r.pos): (r.rank, r.prev, r.pmax, r.run) for r in df.select(
        "k", "pos",
        (F.row_number().over(w) - 1).alias("rank"),
        F.lag("v").over(w).alias("prev"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("pmax"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run")).collect()}
    got = ordered.chunked_rank(df, ["k"], "pos", width=width)
    got = ordered.chunked_previous(got, ["k"], "pos", "v", out="prev", width=width)
    got = ordered.chunked_prior_max(got, ["k"], "pos", "v", out="pmax", width=width)
    got = ordered.chunked_running_sum(got, ["k"], "pos", "v", out="run", width=width)
    have = {(r.k, r.pos): (r.rank, r.prev, r.pmax, r.run) for r in got.collect()}
    assert have == want
