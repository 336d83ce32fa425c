"""Reading registration log files: one row per line, with its file and line number.

Files are read in parallel splits by Spark's text source.  A line's number is
its split's starting line number plus its position inside the split: each
split's line count is aggregated into one small row per split, and a running
sum over the splits of a file gives the starting numbers.  No task ever holds
more than its own split, however large a file is.

Lines are separated by ``\\n`` only, so a carriage return before it stays part
of the line, as do tabs and every other character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``log_file`` (path relative to ``root``), ``line_no`` (from 1) and ``value``.

    Every line is kept, including empty and repeated ones.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(root).select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
    )
    splits = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("rid").alias("rid0"))
    # One row per split: the running sum per file is over a few rows only.
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block")
                             .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("path", "block", "rid0", F.coalesce(before, F.lit(0)).alias("before"))
    numbered = raw.join(splits, ["path", "block"])
    line_no = F.col("before") + (F.col("rid") - F.col("rid0")) + 1
    return numbered.select(_relative(F.col("path"), root).alias("log_file"),
                           line_no.cast("long").alias("line_no"), "value")


def _relative(path_col, root: str):
    """``path_col`` (a file URI) as a path relative to the ``root`` folder.

    A file URI spells a space as ``%20`` and keeps ``+``, which form decoding would turn into a space.
    """
    tail = root.rstrip("/").split("://")[-1].lstrip("/")
    return F.regexp_replace(F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B"))), "^.*?\\Q" + tail + "\\E/", "")
