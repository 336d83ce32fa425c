"""Intermediate tables in the cluster's shared folder, and hash-based sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.session import new_work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Costly columns are computed once however many branches read them, a lost
    executor repeats nothing behind the written files, and a join on the
    result starts from a plain exchange that adaptive execution can split
    where a key is hot.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_crc32(key: Column) -> Column:
    """CRC-32 of an id's decimal text, the stable number that splits rows into folds."""
    return F.crc32(key.cast("string").cast("binary"))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, chosen by a hash of ``key``: the same rows on every run.

    Meant for narrow inputs: each task keeps up to ``rows`` rows.
    """
    return df.orderBy(F.xxhash64(key), F.col(key)).limit(rows)
