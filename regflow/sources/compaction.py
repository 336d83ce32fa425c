"""A partitioned table whose files can be merged while others read and write it.

Every load and every merge writes folders of its own.  Which folders make up
each partition is kept in a small numbered list, and a change takes effect by
creating the next list, in one step.  Readers take the last list, so they
always see a whole table; a run that stops before its list exists has changed
nothing.  If another writer's list was first, the change is applied to that
one and tried again.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from regflow.sources.storage import create_file, next_number, path_exists

TARGET_BYTES = 128 << 20
MERGED = "merged-"


class ListedTable:
    """The table in the folder ``path``, partitioned by ``partition_by``; a row's file depends on ``spread_by``."""

    def __init__(self, path: str, schema: str, partition_by: list[str], spread_by: list[str]):
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.spread_by = spread_by

    def _list_path(self, number: int) -> str:
        return f"{self.path}/lists/{number}"

    def folders(self, spark: SparkSession) -> dict[str, list[str]]:
        """Folders of every partition, by the partition's own path."""
        return self._last_list(spark)[1]

    def _last_list(self, spark: SparkSession) -> tuple[int, dict[str, list[str]]]:
        number = next_number(lambda n: path_exists(spark, self._list_path(n)))
        text = spark.read.text(self._list_path(number - 1), wholetext=True).first()[0] if number else "{}"
        return number, json.loads(text)

    def _change(self, spark: SparkSession, change: Callable[[dict[str, list[str]]], None]) -> None:
        """Create the next list; ``change`` is applied anew whenever another writer was faster."""
        while True:
            number, folders = self._last_list(spark)
            change(folders)
            if create_file(spark, self._list_path(number), json.dumps(folders)):
                return

    def read(self, spark: SparkSession, partitions: dict[str, list[str]] | None = None) -> DataFrame:
        """All rows, or those that the given loads hold of some partitions."""
        chosen = self.folders(spark) if partitions is None else partitions
        paths = [f"{self.path}/data/load={load}/{part}" for part, loads in chosen.items() for load in loads]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*paths)

    def _stored(self, spark: SparkSession, loads: set[str]) -> list[Row]:
        """``part``, ``load``, ``files`` and ``bytes`` of everything that these loads wrote."""
        if not loads:
            return []
        # Only names and lengths are read, not the files.
        listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                  .load([f"{self.path}/data/load={load}" for load in sorted(loads)]))
        place = [F.regexp_extract("path", r"/load=([^/]+)/(.*)/[^/]+$", n) for n in (1, 2)]
        return (listed.groupBy(place[0].alias("load"), place[1].alias("part"))
                .agg(F.count("*").alias("files"), F.sum("length").alias("bytes")).where("part <> ''").collect())

    def _write(self, rows: DataFrame, load: str) -> None:
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.path}/data/load={load}")

    def append(self, rows: DataFrame) -> None:
        """Add rows; readers see all of them at once."""
        load = uuid.uuid4().hex
        self._write(rows, load)
        written = [row.part for row in self._stored(rows.sparkSession, {load})]

        def add(folders: dict[str, list[str]]) -> None:
            for part in written:
                folders.setdefault(part, []).append(load)

        self._change(rows.sparkSession, add)

    def files(self, spark: SparkSession) -> dict[str, dict[str, tuple[int, int]]]:
        """Number and total bytes of the current data files, by partition and load."""
        current = self.folders(spark)
        out: dict[str, dict[str, tuple[int, int]]] = {part: {} for part in current}
        for row in self._stored(spark, set(chain.from_iterable(current.values()))):
            if row.load in current.get(row.part, ()):
                out[row.part][row.load] = (row.files, row.bytes)
        return out

    def compact(self, spark: SparkSession, target_bytes: int = TARGET_BYTES) -> dict[str, list[str]]:
        """Merge small files into files of about ``target_bytes``; returns the loads replaced in each partition.

        Only partitions with something to merge are rewritten, and of a large
        one only the loads with small files.  A partition below the target
        ends as one file.  Replaced files stay in place for readers that still use them.
        """
        replaced: dict[str, list[str]] = {}
        jobs: defaultdict[str, list[str]] = defaultdict(list)
        pieces: dict[str, int] = {}
        for part, loads in self.files(spark).items():
            whole = sum(size for _, size in loads.values())
            small = {load: (n, size) for load, (n, size) in loads.items()
                     if whole <= target_bytes or 2 * size < target_bytes * n}
            wanted = max(math.ceil(sum(size for _, size in small.values()) / target_bytes), 1)
            settled = len(small) == 1 and next(iter(small)).startswith(MERGED)
            if not settled and sum(n for n, _ in small.values()) > wanted:
                # Partitions that end as one file are merged together, larger ones in a job each.
                job = part if wanted > 1 else ""
                replaced[part], pieces[job] = list(small), wanted
                jobs[job].append(part)
        merged: dict[str, str] = {}
        for job, parts in jobs.items():
            load = MERGED + uuid.uuid4().hex
            merged |= dict.fromkeys(parts, load)
            rows = self.read(spark, {part: replaced[part] for part in parts})
            if job:
                piece = F.pmod(F.xxhash64(*self.spread_by), F.lit(pieces[job])).cast("int")
                self._write(rows.repartitionById(pieces[job], piece), load)
            else:
                self._write(rows.repartition(*self.partition_by), load)

        def swap(folders: dict[str, list[str]]) -> None:
            for part, old in replaced.items():
                if not set(old) <= set(folders[part]):
                    raise RuntimeError(f"another run has merged {part}")
                folders[part] = [load for load in folders[part] if load not in old] + [merged[part]]

        if replaced:
            self._change(spark, swap)
        return replaced
