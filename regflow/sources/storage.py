"""Idempotent table writes for jobs that may be retried or rerun.

* :class:`BatchTable` keeps one folder per micro-batch (``batch_id=N``).  A
  retried batch overwrites its own folder, so a stream sink written with it is
  exactly-once.  Readers take the latest batch or the latest row per key.
* :class:`CountTable` keeps counts that micro-batches add to.
* :class:`VersionedTable` keeps whole versions of a small table (``version=N``)
  for atomic replace-style merges, such as the offset store.  A version
  becomes visible only once Spark's job commit has written it completely.
* :func:`merge_append` appends only rows whose key is not yet stored, so
  loading the same rows twice adds nothing.

All paths go through Hadoop's file system API, so they work on HDFS, object
stores and local disks alike.
"""

from __future__ import annotations

import os
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop(spark: SparkSession):
    """Hadoop's file system classes, or ``None`` without a JVM gateway (Spark Connect)."""
    try:
        sc = spark.sparkContext
        return sc._jvm, sc._jsc.hadoopConfiguration()
    except Exception:
        return None


def _local(path: str) -> str:
    if "://" in path and not path.startswith("file:"):
        raise RuntimeError(f"listing {path} needs a classic Spark session")
    return path.replace("file://", "", 1).replace("file:", "", 1)


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop = _hadoop(spark)
    if hadoop is None:
        return os.path.exists(_local(path))
    jvm, conf = hadoop
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(conf).exists(hpath))


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with all its content, unless it exists: of several writers at once, one gets ``True``.

    This relies on a file system on which renaming never replaces a file, as
    HDFS; local disks link the finished file instead.
    """
    sc = spark.sparkContext
    jvm, conf = sc._jvm, sc._jsc.hadoopConfiguration()
    target, draft = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.{uuid.uuid4().hex}"))
    fs = target.getFileSystem(conf)
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
    if fs.getUri().getScheme() != "file":
        if not fs.exists(target) and fs.rename(draft, target):
            return True
        fs.delete(draft, False)
        return False
    try:
        os.link(draft.toUri().getPath(), target.toUri().getPath())
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(draft, False)


def next_number(exists: Callable[[int], bool]) -> int:
    """The first missing number of a series without gaps, found in few looks however long the series is."""
    beyond = 1
    while exists(beyond - 1):
        beyond *= 2
    return bisect_left(range(beyond), True, key=lambda n: not exists(n))


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers N of sub-folders ``<prefix>=N`` of ``path`` holding a ``_SUCCESS`` marker."""
    pattern = re.compile(rf"^{re.escape(prefix)}=(\d+)$")
    hadoop = _hadoop(spark)
    if hadoop is None:
        root = _local(path)
        if not os.path.isdir(root):
            return []
        names = [n for n in os.listdir(root) if os.path.exists(os.path.join(root, n, "_SUCCESS"))]
        return sorted(int(m.group(1)) for m in map(pattern.match, names) if m)
    jvm, conf = hadoop
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        m = pattern.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


class BatchTable:
    """A sink folder with one overwrite-on-retry sub-folder per micro-batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.path}/batch_id={int(batch_id)}")

    def batches(self, spark: SparkSession) -> list[int]:
        return committed_children(spark, self.path, "batch_id")

    def latest(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Rows of the last committed batch (empty with ``schema`` if none)."""
        done = self.batches(spark)
        if not done:
            if schema is None:
                raise FileNotFoundError(f"no committed batch under {self.path}")
            return spark.createDataFrame([], schema)
        return spark.read.parquet(f"{self.path}/batch_id={done[-1]}")

    @property
    def snapshot_path(self) -> str:
        return f"{self.path}_snapshots"

    def latest_per_key(self, spark: SparkSession, keys: Sequence[str], values: Sequence[str],
                       schema: str | None = None, upto: int | None = None) -> DataFrame:
        """For every key, the values written by the last batch that wrote the key.

        Reads start from the newest snapshot (see :meth:`compact`) and add the
        batches after it, so a long-running stream's sink stays cheap to read.
        ``upto`` ignores batches after that id.
        """
        done = [b for b in self.batches(spark) if upto is None or b <= upto]
        if not done:
            if schema is None:
                raise FileNotFoundError(f"no committed batch under {self.path}")
            return spark.createDataFrame([], schema)
        snaps = [v for v in committed_children(spark, self.snapshot_path, "upto") if v <= done[-1]]
        newer = [b for b in done if not snaps or b > snaps[-1]]
        cols = [*keys, *values]
        rows = None
        if newer:
            rows = (spark.read.parquet(self.path).where(F.col("batch_id").isin(newer))
                    .select(*cols, "batch_id"))
        if snaps:
            base = spark.read.parquet(f"{self.snapshot_path}/upto={snaps[-1]}").select(
                *cols, F.lit(snaps[-1]).cast("int").alias("batch_id"))
            rows = base if rows is None else base.unionByName(rows)
        picked = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*[F.col(v) for v in values]), "batch_id").alias("_v"))
        return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])

    def compact(self, spark: SparkSession, keys: Sequence[str], values: Sequence[str]) -> int | None:
        """Write the latest values per key up to the last committed batch as a snapshot.

        Later reads start from it; batch folders stay in place.  Returns the
        batch id the snapshot covers, or ``None`` when there is nothing yet.
        """
        done = self.batches(spark)
        if not done:
            return None
        snap = self.latest_per_key(spark, keys, values, upto=done[-1])
        snap.write.mode("overwrite").parquet(f"{self.snapshot_path}/upto={done[-1]}")
        return done[-1]


class CountTable:
    """Counts that a stream's micro-batches add to, one folder of increments per batch.

    Every :attr:`FOLD`-th batch also stores the sum of all before it, so reading
    the current counts never takes more than that many small folders.  Batches
    are numbered from 0 without gaps; a retried one rewrites its own folders.
    """

    FOLD = 50

    def __init__(self, path: str, keys: str):
        self.path = path.rstrip("/")
        self.keys = keys

    def batches(self, spark: SparkSession) -> range:
        """Numbers of the batches added so far."""
        return range(next_number(lambda n: path_exists(spark, f"{self.path}/batch_id={n}/_SUCCESS")))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The keys and their count ``n`` after all batches, or after those numbered below ``before``."""
        done = len(self.batches(spark)) if before is None else before
        return self._sum(spark, done - done % self.FOLD, done)

    def seed(self, counts: DataFrame) -> None:
        """Start from these counts, unless the table has been started."""
        if not path_exists(counts.sparkSession, f"{self.path}/whole=0/_SUCCESS"):
            counts.write.mode("overwrite").parquet(f"{self.path}/whole=0")

    def seeded(self, spark: SparkSession) -> DataFrame:
        """The counts that the table was started from."""
        return self._sum(spark, 0, 0)

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Add the increments of one batch, which have the table's keys and ``n``."""
        counts.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if (batch_id + 1) % self.FOLD == 0:
            folded = self._sum(counts.sparkSession, batch_id + 1 - self.FOLD, batch_id + 1)
            folded.write.mode("overwrite").parquet(f"{self.path}/whole={batch_id + 1}")

    def _sum(self, spark: SparkSession, whole: int, done: int) -> DataFrame:
        """The whole table stored before batch ``whole``, and the increments from there up to batch ``done``."""
        started = whole > 0 or path_exists(spark, f"{self.path}/whole=0/_SUCCESS")
        paths = [f"{self.path}/whole={whole}"] * started + [f"{self.path}/batch_id={n}" for n in range(whole, done)]
        schema = f"{self.keys}, n long"
        rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
        return rows.groupBy(*rows.columns[:-1]).agg(F.sum("n").alias("n"))


class VersionedTable:
    """Whole-table versions ``version=N``; the highest committed version is current."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def versions(self, spark: SparkSession) -> list[int]:
        return committed_children(spark, self.path, "version")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current version, or the latest one numbered below ``before``.

        Writers that add one version per step find the previous one with a
        single existence check instead of listing every version, so the cost
        does not grow with the number of versions kept.
        """
        if before is not None and before > 0:
            for v in range(before - 1, max(before - 4, -1), -1):
                if path_exists(spark, f"{self.path}/version={v}/_SUCCESS"):
                    return spark.read.parquet(f"{self.path}/version={v}")
        done = [v for v in self.versions(spark) if before is None or v < before]
        if not done:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return spark.read.parquet(f"{self.path}/version={done[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``; rewriting the same version replaces it."""
        df.write.mode("overwrite").parquet(f"{self.path}/version={int(version)}")


def touched_partitions(rows: DataFrame, stored: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``stored`` without the partitions that hold none of the ``partition_by`` values of ``rows``.

    The values are read first, all in one pass, so the scan is given a plain
    filter and lists only the folders it needs.
    """
    if not partition_by:
        return stored
    found = rows.agg(*[F.collect_set(name).alias(name) for name in partition_by],
                     *[F.max(F.col(name).isNull()).alias(f"{name}_null") for name in partition_by]).first()
    for name in partition_by:
        touched = F.col(name).isin(found[name])
        stored = stored.where(touched | F.col(name).isNull() if found[f"{name}_null"] else touched)
    return stored


def merge_append(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str],
                 partition_by: Sequence[str] = (), source: DataFrame | None = None) -> None:
    """Append the rows whose key is not yet in the table at ``path``; see :func:`unstored`."""
    writer = unstored(spark, rows, path, keys, partition_by, source).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def unstored(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str],
             partition_by: Sequence[str] = (), source: DataFrame | None = None) -> DataFrame:
    """The rows whose key is not yet in the table at ``path``.

    ``source`` may name what ``rows`` are made from, with at least their
    ``partition_by`` columns and values: looking these up there spares the work that leads to ``rows``.

    Only the stored partitions that the new rows touch are read: their
    ``partition_by`` values, as few as the table's folders, filter the stored
    side.  Spark's job commit makes an
    append all-or-nothing, so a failed run can simply be repeated.
    Rows already dealt out by exactly ``keys`` are not shuffled again.
    """
    keys = list(keys)
    if not path_exists(spark, path):
        return rows
    # The rows' schema also reads a table whose earlier loads were empty
    # (such a table has no data files to take a schema from).
    stored = spark.read.schema(rows.schema).parquet(path)
    stored = touched_partitions(rows if source is None else source, stored, partition_by).select(*keys)
    return rows.join(stored, keys, "left_anti")
