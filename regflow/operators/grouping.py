"""Aggregation by keys that are nearly as many as the rows, such as registrants or message values.

A plain ``groupBy`` sends its groups to a fixed number of partitions, which
adaptive execution merges further, so the hash table of one task grows with
the input.  Few keys (channels, hours) do not mind; a million registrants do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.session import deal_out

# Tasks that share the rows of one key before its parts are merged.
PARTS = 32


def grouped(rows: DataFrame, keys: Sequence[str], first: Sequence[Column], merged: Sequence[Column]) -> DataFrame:
    """``rows`` aggregated by ``keys`` over a number of partitions that grows with the files they come from.

    Each key's rows are aggregated by ``first`` in up to :data:`PARTS` parts,
    so a key with very many rows is not left to one task.  ``merged``
    aggregates the columns of ``first`` over the parts.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).alias("_part")
    parts = deal_out(rows.select("*", part), *keys, "_part").groupBy(*keys, "_part").agg(*first)
    return deal_out(parts, *keys).groupBy(*keys).agg(*merged)
