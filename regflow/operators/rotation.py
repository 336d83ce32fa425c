"""Log files that begin with a copy of the last lines of the file before them.

When a log is rotated, the new day's file may start with the closing lines of
the old one.  Publishing both files would send these lines twice.
:func:`copied_lines` finds how far such a copy reads, and
:func:`publish_rotated_lines` leaves it out.

A file continues another if their names differ only in the first date and its
date is the next day.  For every length the sum of the hashed first lines of the new
file, weighted by place, is compared with that of the last lines of the old
one.  Running sums give these for all lengths at once, so the work grows with
the lines, however long the copy is and however often a line repeats.  Two
sums must agree; different lines of equal length do so once in about 10^18.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.operators.ordered import chunked_rank, chunked_running_sum
from regflow.operators.publishing import publish_new_lines, published_marks
from regflow.session import materialize

PRIME = 2**31 - 1
# One base of the place weights for each of the two sums.
BASES = (1_000_003, 998_244_353)
_DATED_NAME = r"(?s)^(.*?)(\d{4}-\d{2}-\d{2})(.*)$"


def power(base: int, exponent: str) -> Column:
    """``base`` to an SQL expression's power, modulo :data:`PRIME`, for exponents from 0 to 2^40.

    Each of the exponent's five bytes picks its factor from a constant table.
    """
    out = "1L"
    for shift in range(0, 40, 8):
        factors = ", ".join(f"{pow(base, digit << shift, PRIME)}L" for digit in range(256))
        out = f"{out} * get(array({factors}), int(shiftright({exponent}, {shift}) & 255)) % {PRIME}"
    return F.expr(out)


def _sums(lines: DataFrame, place: str, bases: list[int]) -> DataFrame:
    """Adds ``sum_0`` and ``sum_1``: the weighted hashes of each file's lines up to ``place``, modulo :data:`PRIME`."""
    out = lines
    for n, base in enumerate(bases):
        out = out.withColumn("term", F.col(f"hash_{n}") * power(base, place) % PRIME)
        out = chunked_running_sum(out, ["log_file"], place, "term", out=f"sum_{n}").withColumn(f"sum_{n}", F.col(f"sum_{n}") % PRIME)
    return out


def copied_lines(lines: DataFrame, files: DataFrame, line_col: str = "line") -> DataFrame:
    """The last copied line (``last_copied``) of each of ``files`` that begins with a copy of its predecessor's end.

    ``lines`` has ``log_file``, ``line_no`` and the text; ``files`` has ``log_file``.
    """
    part = [F.regexp_extract("log_file", _DATED_NAME, n) for n in (1, 2, 3)]
    names = lines.select("log_file").distinct().select(
        "log_file", part[0].alias("before"), F.try_to_date(part[1], "yyyy-MM-dd").alias("date"), part[2].alias("after")).where("date is not null")
    older = names.select(F.col("log_file").alias("older"), "before", F.date_add("date", 1).alias("date"), "after")
    pairs = materialize(names.join(files, "log_file", "left_semi").join(older, ["before", "date", "after"]).select("log_file", "older"))

    hashes = [F.pmod(F.xxhash64(F.lit(n), line_col), F.lit(PRIME)).alias(f"hash_{n}") for n in range(len(BASES))]
    hashed = lines.select("log_file", "line_no", *hashes)
    new = chunked_rank(hashed.join(pairs.select("log_file"), "log_file", "left_semi"), ["log_file"], "line_no") \
        .withColumn("length", F.col("rank") + 1)
    heads = _sums(new, "length", list(BASES)).join(pairs, "log_file")
    # The old file's lines are counted from its end: their weights fall where those of the new file rise.
    old = hashed.join(pairs.select(F.col("older").alias("log_file")), "log_file", "left_semi").withColumn("back", -F.col("line_no"))
    old = chunked_rank(old, ["log_file"], "back").withColumn("length", F.col("rank") + 1)
    tails = _sums(old, "length", [pow(base, -1, PRIME) for base in BASES]).select(
        F.col("log_file").alias("older"), "length",
        *[(F.col(f"sum_{n}") * power(base, "length + 1") % PRIME).alias(f"tail_{n}") for n, base in enumerate(BASES)])
    return heads.join(tails, ["older", "length"]).where("sum_0 = tail_0 and sum_1 = tail_1") \
        .groupBy("log_file").agg(F.max("line_no").alias("last_copied"))


def publish_rotated_lines(lines: DataFrame, topic_dir: str, line_col: str = "line") -> None:
    """Publish the new lines of growing, rotated log files, each logged line once.

    A file's copied lines are looked for until the first of its lines is
    published; by then the file before it must be complete.  See
    :func:`regflow.operators.publishing.publish_new_lines` for reruns and failures.
    """
    marks = published_marks(lines.sparkSession, topic_dir)[1]
    unseen = lines.select("log_file").distinct().join(marks, "log_file", "left_anti")
    if not unseen.isEmpty():
        copied = materialize(copied_lines(lines, unseen, line_col))
        lines = lines.join(copied, "log_file", "left").where("last_copied is null or line_no > last_copied").drop("last_copied")
    publish_new_lines(lines, topic_dir, line_col=line_col)
