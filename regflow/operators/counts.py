"""Counting registrations: micro-batches, sliding windows, running totals, reports.

Every function takes distinct registrations (see
:func:`regflow.operators.records.registrations`) with a time column and the
columns it groups by.  Counts are of records, not people; producer retries
count separately.

Scale notes: every aggregation is algebraic, so Spark combines map-side before
the shuffle and a hot key (one code or one registrant holding a large share of
the records) reaches the reducer as one partial row per map task.  Sliding
windows are counted per 6-second pane first and only the pane counts are
expanded into their ten windows, so the expansion never touches raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.functions.timebins import bin_end, bin_start, utc_date, utc_hour
from regflow.operators.grouping import grouped
from regflow.operators.ordered import chunked_running_sum
from regflow.session import deal_out, materialize

DEFAULT_BATCH_SECONDS = 3
DEFAULT_WINDOW_SECONDS = 60
DEFAULT_SLIDE_SECONDS = 6
DEFAULT_SALTS = 3


def batch_counts(regs: DataFrame, batch_seconds: float = DEFAULT_BATCH_SECONDS,
                 time_col: str = "timestamp", key: str = "channel") -> DataFrame:
    """Records per ``key`` in each epoch-aligned micro-batch ``[end - B, end)``."""
    return (regs.groupBy(bin_end(time_col, batch_seconds).alias("batch_end"), key)
            .agg(F.count(F.lit(1)).alias("registrations")))


def salted_counts(regs: DataFrame, batch_seconds: float = DEFAULT_BATCH_SECONDS,
                  salts: int = DEFAULT_SALTS, time_col: str = "timestamp",
                  key: str = "code") -> DataFrame:
    """Records per ``key`` and micro-batch, counted in two stages.

    Stage one counts per ``(batch_end, key, salt)``; stage two sums the salts.
    The salt is a hash of the message coordinates, so a retried task assigns
    the same salt again, and the result equals a plain count for any number of
    salts.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    salt = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(salts))
    first = (regs.groupBy(bin_end(time_col, batch_seconds).alias("batch_end"), key,
                          salt.alias("salt"))
             .agg(F.count(F.lit(1)).alias("partial")))
    return first.groupBy("batch_end", key).agg(F.sum("partial").alias("registrations"))


def _pane_seconds(window_seconds: int, slide_seconds: int) -> int:
    import math

    if window_seconds <= 0 or slide_seconds <= 0:
        raise ValueError("window and slide must be positive")
    return math.gcd(int(window_seconds), int(slide_seconds))


def windows_of_panes(panes: DataFrame, keys: list[str], aggs: list[Column],
                     window_seconds: int = DEFAULT_WINDOW_SECONDS,
                     slide_seconds: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """Sliding windows over rows counted per ``pane`` (its start time) and ``keys``."""
    w = F.window("pane", f"{int(window_seconds)} seconds", f"{int(slide_seconds)} seconds")
    out = panes.groupBy(w.alias("w"), *keys).agg(*aggs)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, *[c for c in out.columns if c not in ("w", *keys)])


def sliding_counts(regs: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                   slide_seconds: int = DEFAULT_SLIDE_SECONDS, time_col: str = "timestamp",
                   key: str = "channel") -> DataFrame:
    """Records per ``key`` in every window ``[start, start + W)``, start a multiple of S.

    A record belongs to ``W / S`` windows.  Windows without records give no row.
    """
    pane = _pane_seconds(window_seconds, slide_seconds)
    panes = (regs.groupBy(bin_start(time_col, pane).alias("pane"), key)
             .agg(F.count(F.lit(1)).alias("n")))
    return windows_of_panes(panes, [key], [F.sum("n").alias("registrations")],
                             window_seconds, slide_seconds)


def approx_distinct_in_windows(regs: DataFrame, value_col: str = "field_0",
                               window_seconds: int = DEFAULT_WINDOW_SECONDS,
                               slide_seconds: int = DEFAULT_SLIDE_SECONDS,
                               time_col: str = "timestamp", key: str = "channel",
                               lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-empty ``value_col`` per sliding window and ``key``.

    One HyperLogLog sketch is built per pane and the ten pane sketches of a
    window are merged, which is exact for small sets and within about 1% at
    ``lg_config_k=14``.  Windows whose records all have empty values estimate 0.
    """
    pane = _pane_seconds(window_seconds, slide_seconds)
    v = F.col(value_col)
    ids = regs.select(bin_start(time_col, pane).alias("pane"), key, F.when(v != "", v).alias("_id"))
    merged = F.hll_union_agg("sketch").alias("sketch")
    panes = grouped(ids, ["pane", key], [F.hll_sketch_agg("_id", lg_config_k).alias("sketch")], [merged])
    w = F.window("pane", f"{int(window_seconds)} seconds", f"{int(slide_seconds)} seconds")
    # Sketches take up to 16 KB each, so windows too are dealt out over partitions that grow with the input.
    out = deal_out(panes.select(w.alias("w"), key, "sketch"), "w", key).groupBy("w", key).agg(merged)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key,
                      F.hll_sketch_estimate("sketch").cast("double").alias("registrants_estimate"))


def running_totals(regs: DataFrame, batch_seconds: float = DEFAULT_BATCH_SECONDS,
                   time_col: str = "timestamp", key: str = "channel",
                   chunk_seconds: int = 86_400) -> DataFrame:
    """Running total per ``key`` at the end of every micro-batch, carried forward.

    The grid holds every batch end from a key's first record to the last
    batch end of any key, also for batches without records, so totals never
    decrease and never skip a batch.  The grid is generated per ``(key,
    chunk)`` in parallel and the running sum is computed per chunk, so no task
    holds more than one chunk's batches (a day by default).
    """
    width_us = int(round(batch_seconds * 1_000_000))
    chunk_us = int(chunk_seconds) * 1_000_000
    if chunk_us % width_us:
        raise ValueError("chunk_seconds must be a multiple of batch_seconds")
    counts = (regs.groupBy(F.unix_micros(bin_end(time_col, batch_seconds)).alias("end_us"), key)
              .agg(F.count(F.lit(1)).alias("n")))
    # One row per batch and key (bounded by the time span, not the volume);
    # the grid, the join and the chunk sums all read it, so it is computed once.
    counts = materialize(counts)
    span = counts.groupBy(key).agg(F.min("end_us").alias("first_us"), F.max("end_us").alias("last_us"))
    # One row per key: the set of keys is small (three channels), so one
    # window over all of them is cheap.
    span = span.withColumn("last_us", F.max("last_us").over(Window.partitionBy()))

    def floor_chunk(c: Column) -> Column:
        return c - F.pmod(c, F.lit(chunk_us))

    chunks = span.select(key, "first_us", "last_us", F.explode(F.sequence(
        floor_chunk(F.col("first_us")), floor_chunk(F.col("last_us")), F.lit(chunk_us))).alias("chunk_us"))
    grid = chunks.repartition(key, "chunk_us").select(key, F.explode(F.sequence(
        F.greatest(F.col("chunk_us"), F.col("first_us")),
        F.least(F.col("chunk_us") + F.lit(chunk_us - width_us), F.col("last_us")),
        F.lit(width_us))).alias("end_us"))
    dense = grid.join(counts, ["end_us", key], "left").fillna(0, ["n"])
    totals = chunked_running_sum(dense, [key], "end_us", "n", out="total", width=chunk_us)
    return totals.select(F.timestamp_micros("end_us").alias("batch_end"), key,
                         F.col("total").cast("long").alias("total"))


def daily_counts(regs: DataFrame, time_col: str = "timestamp", key: str = "channel") -> DataFrame:
    """Records per UTC day and ``key``, with the share of the day's records."""
    daily = (regs.groupBy(utc_date(time_col).alias("day"), key)
             .agg(F.count(F.lit(1)).alias("registrations")))
    day_total = F.sum("registrations").over(Window.partitionBy("day"))
    return daily.withColumn("share", F.col("registrations") / day_total)


def daily_distinct(regs: DataFrame, id_col: str = "field_0", time_col: str = "timestamp",
                   key: str = "channel") -> DataFrame:
    """Records and distinct non-empty ids per UTC day and ``key``.

    Counted in two explicit stages: records per ``(day, key, id)`` first
    (a hot id in several parts), then ids and records per ``(day, key)``.  That avoids the row expansion Spark uses
    to mix a distinct and a plain count in one aggregate.
    """
    per_id = grouped(regs.withColumn("day", utc_date(time_col)).withColumn("_id", F.col(id_col)), ["day", key, "_id"],
                     [F.count(F.lit(1)).alias("_n")], [F.sum("_n").alias("_n")])
    return per_id.groupBy("day", key).agg(
        F.sum("_n").cast("long").alias("registrations"),
        F.count(F.when(F.col("_id") != "", True)).alias("registrants"))


def first_registrations_daily(regs: DataFrame, id_col: str = "field_0", time_col: str = "timestamp",
                              channels: tuple[str, ...] = ("PC", "APP", "Other")) -> DataFrame:
    """Per UTC day and channel: ids seen for the first time, and ids so far.

    An id counts once, where its earliest record lies (ties by partition,
    then offset); empty ids do not count.  Every day from the first to the
    last record has a row for each of ``channels``, also without new ids.
    """
    day = utc_date(time_col)
    per_id = (regs.where(F.col(id_col) != "").groupBy(id_col)
              .agg(F.min(F.struct(time_col, "partition", "offset", day.alias("day"), "channel")).alias("first"),
                   F.max(day).alias("last_day")))
    # One row per day and channel from here on.
    daily = per_id.groupBy("first.day", "first.channel").agg(
        F.count(F.lit(1)).alias("new_registrants"), F.max("last_day").alias("last_day"))
    span = daily.agg(F.min("day").alias("a"), F.max("last_day").alias("b")).where("a is not null")
    grid = span.select(F.explode(F.sequence("a", "b")).alias("day")).select(
        "day", F.explode(F.array(*[F.lit(c) for c in channels])).alias("channel"))
    so_far = Window.partitionBy("channel").orderBy("day")
    return (grid.join(daily.drop("last_day"), ["day", "channel"], "left").fillna(0, ["new_registrants"])
            .withColumn("total_registrants", F.sum("new_registrants").over(so_far)))


def top_ids(regs: DataFrame, n: int = 20, id_col: str = "field_0") -> DataFrame:
    """The ``n`` ids with most records, ties by id; share of all records.

    Each map task keeps its own top rows (``TakeOrderedAndProject``), so no
    full sort of the ids happens.  Empty ids are not ranked but count in the
    total: they sort last among the top ``n + 1`` rows and are dropped after
    the limit.  The total is one extra row unioned to the top rows.  Both
    branches read the same unfiltered per-id aggregate, so Spark plans its
    exchange once and reuses it, and the archive is parsed once.
    """
    per_id = grouped(regs.withColumn("registrant", F.col(id_col)), ["registrant"],
                     [F.count(F.lit(1)).alias("n")], [F.sum("n").alias("registrations")])
    order = [(F.col("registrant") == "").asc(), F.col("registrations").desc(), F.col("registrant").asc()]
    top = per_id.orderBy(*order).limit(n + 1).withColumn("_total", F.lit(False))
    total = per_id.agg(F.sum("registrations").alias("registrations")).select(
        F.lit(None).cast("string").alias("registrant"), "registrations", F.lit(True).alias("_total"))
    both = top.unionByName(total)
    every = Window.partitionBy()
    ranked = Window.partitionBy("_total").orderBy(*order)
    out = both.select(
        "registrant", "registrations", "_total",
        F.row_number().over(ranked).cast("int").alias("rank"),
        F.max(F.when(F.col("_total"), F.col("registrations"))).over(every).alias("_all"))
    keep = ~F.col("_total") & (F.col("registrant") != "") & (F.col("rank") <= n)
    return out.where(keep).select(
        "rank", "registrant", "registrations", (F.col("registrations") / F.col("_all")).alias("share"))


def hourly_hot_keys(regs: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Per UTC hour: records, the busiest registrant and code, and their shares.

    Shows where one key holds a large share of an hour's records: the keys a
    two-stage (salted) count or a skew-aware join should spread.  Empty ids
    and codes are not candidates but count in the hour's total.

    Each record is counted once under its registrant and once under its code
    in a single aggregation, so the records are read once, and a key that fills
    an hour is counted in several parts.  The busiest key
    (smallest key on ties) is a ``min_by`` over ``(-count, key)``, an
    ordinary aggregate that combines map-side, so a hot hour is not ranked
    in one task.
    """
    hour = utc_hour(time_col).alias("hour")
    tagged = regs.select("*", hour, F.explode(F.array(
        F.struct(F.lit("registrant").alias("kind"), F.col("field_0").alias("k")),
        F.struct(F.lit("code").alias("kind"), F.col("code").alias("k")))).alias("t")).select("*", "t.*").drop("t")
    per_key = grouped(tagged, ["hour", "kind", "k"], [F.count(F.lit(1)).alias("n")], [F.sum("n").alias("n")])
    per_hour = per_key.groupBy("hour").agg(
        F.sum(F.when(F.col("kind") == "code", F.col("n"))).cast("long").alias("registrations"),
        F.min_by(F.col("k"), F.when((F.col("kind") == "registrant") & (F.col("k") != ""),
                                    F.struct((-F.col("n")).alias("neg"), F.col("k").alias("v"))))
        .alias("top_registrant"),
        F.max(F.when((F.col("kind") == "registrant") & (F.col("k") != ""), F.col("n"))).alias("reg_n"),
        F.min_by(F.col("k"), F.when((F.col("kind") == "code") & (F.col("k") != ""),
                                    F.struct((-F.col("n")).alias("neg"), F.col("k").alias("v"))))
        .alias("top_code"),
        F.max(F.when((F.col("kind") == "code") & (F.col("k") != ""), F.col("n"))).alias("code_n"))
    return per_hour.select(
        "hour", "registrations", "top_registrant",
        (F.col("reg_n") / F.col("registrations")).alias("top_registrant_share"),
        "top_code", (F.col("code_n") / F.col("registrations")).alias("top_code_share"))


def code_profile(regs: DataFrame) -> DataFrame:
    """Records per raw application code, its channel and its length in code points."""
    from regflow.functions.records import channel_of

    per_code = regs.groupBy("code").agg(F.count(F.lit(1)).alias("registrations"))
    return per_code.select("code", channel_of("code").alias("channel"), "registrations",
                           F.char_length("code").cast("int").alias("code_length"))


def peak_windows_per_day(windows: DataFrame, key: str = "channel") -> DataFrame:
    """Busiest sliding window per UTC day and ``key``; the earliest one on ties."""
    best = F.max(F.struct(F.col("registrations"), (-F.unix_micros("window_start")).alias("neg")))
    out = windows.groupBy(utc_date("window_start").alias("day"), key).agg(best.alias("b"))
    return out.select("day", key, F.timestamp_micros(-F.col("b.neg")).alias("peak_start"),
                      F.col("b.registrations").alias("peak"))
