"""Order-dependent calculations that stay distributed when one key is huge.

Ranks, previous values and running maxima per key are usually written as a
window ``partitionBy(key).orderBy(pos)``.  That puts every row of a key in one
task, which fails when a single key (a topic partition, a consumer group)
holds a large share of the data.  The helpers below split each key's range of
``pos`` into fixed-width chunks: the window runs per ``(key, chunk)``, a small
per-chunk summary carries the contribution of all earlier chunks, and one
join adds it back.  A task then holds at most one chunk, whatever the key's
size, and the summary has one row per non-empty chunk.

Where rows may be repeated in full, pass ``repeats=True`` instead of removing
them first: the rows are then dealt out by key and chunk once, repeats are
removed there, and the window and the summary both read that one exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regflow.session import deal_out

_CHUNK = "_chunk"


def _with_chunk(df: DataFrame, keys: Sequence[str], pos: str, width: int, repeats: bool) -> DataFrame:
    if width <= 0:
        raise ValueError("chunk width must be positive")
    # Exact integer floor division, also for negative positions.
    d = df.withColumn(_CHUNK, F.expr(f"(`{pos}` - pmod(`{pos}`, {int(width)})) div {int(width)}"))
    # The joins below drop null keys and positions; dropping them here keeps both their sides alike.
    for name in [*keys, _CHUNK] if repeats else []:
        d = d.where(F.col(name).isNotNull())
    return deal_out(d, *keys, _CHUNK).distinct() if repeats else d


def chunked_rank(df: DataFrame, keys: Sequence[str], pos: str, out: str = "rank",
                 width: int = 1 << 16, repeats: bool = False) -> DataFrame:
    """0-based position of each row among the rows of its key, ordered by ``pos``.

    ``pos`` must be a BIGINT that is unique within a key.
    """
    keys = list(keys)
    d = _with_chunk(df, keys, pos, width, repeats)
    local = F.row_number().over(Window.partitionBy(*keys, _CHUNK).orderBy(pos)) - 1
    d = d.withColumn("_local", local)
    sizes = d.groupBy(*keys, _CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy(_CHUNK)
                              .rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(*keys, _CHUNK, F.coalesce(before, F.lit(0)).alias("_before"))
    joined = d.join(sizes, [*keys, _CHUNK])
    return joined.withColumn(out, (F.col("_before") + F.col("_local")).cast("long")).drop(
        "_before", "_local", _CHUNK)


def chunked_previous(df: DataFrame, keys: Sequence[str], pos: str, value: str,
                     out: str = "previous", width: int = 1 << 20, repeats: bool = False) -> DataFrame:
    """``value`` of the row just before each row of its key in ``pos`` order.

    Null for the first row of a key.  ``pos`` must be unique within a key.
    """
    keys = list(keys)
    d = _with_chunk(df, keys, pos, width, repeats)
    local = F.lag(value).over(Window.partitionBy(*keys, _CHUNK).orderBy(pos))
    d = d.withColumn("_local", local).withColumn(
        "_first", F.row_number().over(Window.partitionBy(*keys, _CHUNK).orderBy(pos)) == 1)
    last = d.groupBy(*keys, _CHUNK).agg(F.max_by(value, pos).alias("_last"))
    carried = F.lag("_last").over(Window.partitionBy(*keys).orderBy(_CHUNK))
    last = last.select(*keys, _CHUNK, carried.alias("_carried"))
    joined = d.join(last, [*keys, _CHUNK])
    prev = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_local"))
    return joined.withColumn(out, prev).drop("_local", "_first", "_carried", _CHUNK)


def chunked_prior_max(df: DataFrame, keys: Sequence[str], pos: str, value: str,
                      out: str = "prior_max", width: int = 1 << 20, repeats: bool = False) -> DataFrame:
    """Largest ``value`` among rows of the same key with a smaller ``pos``.

    Null for the first row of a key.  ``pos`` must be unique within a key.
    """
    keys = list(keys)
    d = _with_chunk(df, keys, pos, width, repeats)
    local = F.max(value).over(Window.partitionBy(*keys, _CHUNK).orderBy(pos)
                              .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_local", local)
    # A maximum alone would let Spark skip the removal of repeats on this side, which then needs its own scan.
    chunk_max = d.groupBy(*keys, _CHUNK).agg(F.max(value).alias("_cmax"), F.count(F.lit(1)).alias("_n")).where("_n > 0")
    earlier = F.max("_cmax").over(Window.partitionBy(*keys).orderBy(_CHUNK)
                                  .rowsBetween(Window.unboundedPreceding, -1))
    chunk_max = chunk_max.select(*keys, _CHUNK, earlier.alias("_earlier"))
    joined = d.join(chunk_max, [*keys, _CHUNK])
    best = F.greatest(F.col("_local"), F.col("_earlier"))
    return joined.withColumn(out, best).drop("_local", "_earlier", _CHUNK)


def chunked_running_sum(df: DataFrame, keys: Sequence[str], pos: str, value: str,
                        out: str = "running", width: int = 1 << 20, repeats: bool = False) -> DataFrame:
    """Sum of ``value`` over rows of the same key with ``pos`` at or before each row's."""
    keys = list(keys)
    d = _with_chunk(df, keys, pos, width, repeats)
    local = F.sum(value).over(Window.partitionBy(*keys, _CHUNK).orderBy(pos)
                              .rowsBetween(Window.unboundedPreceding, 0))
    d = d.withColumn("_local", local)
    sums = d.groupBy(*keys, _CHUNK).agg(F.sum(value).alias("_csum"))
    before = F.sum("_csum").over(Window.partitionBy(*keys).orderBy(_CHUNK)
                                 .rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(*keys, _CHUNK, F.coalesce(before, F.lit(0)).alias("_before"))
    joined = d.join(sums, [*keys, _CHUNK])
    return joined.withColumn(out, F.col("_before") + F.col("_local")).drop(
        "_before", "_local", _CHUNK)
