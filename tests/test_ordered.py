"""Chunked rank, previous value, prior maximum and running sum equal plain windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from regflow.operators import ordered
from regflow.plans import reports


def _data(spark):
    random.seed(3)
    rows = []
    for key in ["a", "b", "c"]:
        positions = random.sample(range(-50, 400), 120 if key == "a" else 15)
        rows += [(key, p, random.randint(-5, 50)) for p in positions]
    return spark.createDataFrame(rows, "k string, pos long, v long")


def _as_map(df, col):
    return {(r.k, r.pos): r[col] for r in df.select("k", "pos", col).collect()}


def test_chunked_rank(spark):
    df = _data(spark)
    got = _as_map(ordered.chunked_rank(df, ["k"], "pos", width=16), "rank")
    want = _as_map(df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy("pos")) - 1), "rank")
    assert got == want


def test_chunked_previous(spark):
    df = _data(spark)
    got = _as_map(ordered.chunked_previous(df, ["k"], "pos", "v", width=16), "previous")
    want = _as_map(df.withColumn("previous", F.lag("v").over(Window.partitionBy("k").orderBy("pos"))), "previous")
    assert got == want


def test_chunked_prior_max(spark):
    df = _data(spark)
    got = _as_map(ordered.chunked_prior_max(df, ["k"], "pos", "v", width=16), "prior_max")
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want = _as_map(df.withColumn("prior_max", F.max("v").over(w)), "prior_max")
    assert got == want


def test_chunked_running_sum(spark):
    df = _data(spark)
    got = _as_map(ordered.chunked_running_sum(df, ["k"], "pos", "v", width=16), "running")
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = _as_map(df.withColumn("running", F.sum("v").over(w)), "running")
    assert got == want


@pytest.mark.parametrize("report", ["late_records", "rate_limited_batches", "offset_rewinds"])
def test_ordered_reports_read_their_table_once(spark, data_root, report):
    df = getattr(reports, report)(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    assert plan.count("REPARTITION_BY_COL") - plan.count("ReusedExchange") <= 1
