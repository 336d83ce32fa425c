"""Spark session settings and the shared work folder for checkpoints and tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every regflow job relies on: UTC session time (days and hours are
# UTC calendar units), adaptive execution to coalesce small shuffles and split
# skewed partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Additional settings for large clusters reading tens of terabytes:
# - start with many shuffle partitions and let adaptive execution coalesce
#   them to ~256 MB each, so a skewed or large stage never has too few tasks;
# - read Parquet in 256 MB splits;
# - broadcast a join side only when its measured size is under 64 MB
#   (otherwise sort-merge join, with adaptive skew splitting);
# - keep streaming state in RocksDB with changelog checkpoints, so window and
#   dedup state may exceed executor memory and checkpoints stay incremental;
# - re-launch slow tasks speculatively.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.speculation": "true",
}


# Compressed input for each partition of rows that are dealt out, and the most partitions
# asked for: beyond 320 GB partitions grow instead, and Spark spills what memory cannot hold.
PARTITION_BYTES = 16 << 20
MAX_PARTITIONS = 20_000


def build_session(master: str | None = None, app_name: str = "regflow",
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` plus ``conf``.

    ``cluster=True`` adds :data:`CLUSTER_CONF`.  Streaming state settings take
    effect for queries started without a checkpoint.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own, which is then set as
    the session's checkpoint folder; a cluster session without the setting
    is an error, since executors cannot share a machine-local folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # Spark Connect: no direct context, the setting alone decides
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = (sc.getCheckpointDir() if sc is not None else None) or configured
    if root:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="regflow-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`checkpoint_root` for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def input_bytes(df) -> int:
    """About how many bytes the files that ``df`` reads have; 0 if it reads none or their sizes cannot be seen.

    Sizes are looked up for at most 100 files, spread evenly over all of them.
    """
    try:
        sc = df.sparkSession.sparkContext
    except Exception:
        return 0  # Spark Connect: no access to the file system
    files = df.inputFiles()
    some = files[::-(-len(files) // 100)] if files else []
    conf, total = sc._jsc.hadoopConfiguration(), 0
    for name in some:
        path = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(name))
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total * len(files) // max(len(some), 1)


def deal_out(df, *columns: str):
    """``df`` dealt out by ``columns`` over a number of partitions that grows with the files it reads.

    There is one for every :data:`PARTITION_BYTES` of them, and at least as
    many as the session's shuffles have.  Without a number, adaptive execution
    merges partitions until they reach a size on disk.  Hash tables and sorts
    of narrow rows take more than 30 times that size in memory, so whatever
    follows works on the partitions as dealt.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = min(-(-input_bytes(df) // PARTITION_BYTES), MAX_PARTITIONS)
    return df.repartition(max(least, wanted), *columns)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it.

    For small intermediates that several branches of one plan read: without
    it each branch would recompute the scan and parse below.  The lineage is
    cut, so a lost executor recomputes nothing behind the checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
