"""One store of read positions that many consumer groups write to at once.

Every commit is a small numbered file with the positions it sets.  A writer
takes the next free number; if another writer was faster, it notices and takes
the one after, so no commit is lost and nobody waits.  The latest commit of a
key ``(groupid, topic, partition)`` counts, and keys compare exactly.  From time
to time a writer folds all commits so far into one table, from which later reads start.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.sources.storage import create_file, next_number, path_exists

STORE_KEY = ["groupid", "topic", "partition"]
STORE_SCHEMA = "groupid string, topic string, partition int, until_offset bigint"


class OffsetStore:
    """The store in the folder ``path``."""

    FOLD = 500

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._next: int | None = None  # the free number after this writer's last commit

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commits/{number}"

    def commits(self, spark: SparkSession) -> int:
        """Number of commits so far."""
        return next_number(lambda n: path_exists(spark, self._commit_path(n)))

    def seed(self, initial: DataFrame) -> None:
        """Start the store with these rows, one per key, unless it has been started."""
        spark = initial.sparkSession
        if not path_exists(spark, f"{self.path}/whole/0/_SUCCESS"):
            initial.select(*STORE_KEY, "until_offset").write.mode("overwrite").parquet(f"{self.path}/whole/0")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current position of every key, or that before commit number ``before``.

        Missing rows mean that nothing is stored; a failed read raises.
        """
        done = self.commits(spark) if before is None else before
        whole = next((n for n in range((done - (before is not None)) // self.FOLD * self.FOLD, -1, -self.FOLD)
                      if path_exists(spark, f"{self.path}/whole/{n}/_SUCCESS")), None)
        rows = spark.createDataFrame([], f"{STORE_SCHEMA}, number long")
        if whole is not None:
            stored = spark.read.schema(STORE_SCHEMA).parquet(f"{self.path}/whole/{whole}")
            rows = stored.withColumn("number", F.lit(-1).cast("long"))
        newer = [self._commit_path(n) for n in range(whole or 0, done)]
        if newer:
            rows = rows.unionByName(spark.read.schema(STORE_SCHEMA).json(newer).select(
                "*", F.col("_metadata.file_name").cast("long").alias("number")))
        return rows.groupBy(*STORE_KEY).agg(F.max_by("until_offset", "number").alias("until_offset"))

    def commit(self, spark: SparkSession, positions: Iterable[tuple[str, str, int, int]]) -> int:
        """Set positions, given as ``(groupid, topic, partition, until_offset)``; other rows stay.

        A commit holds what one micro-batch of one group read, at most a row
        per partition.  Returns the commit's number.
        """
        names = [*STORE_KEY, "until_offset"]
        text = "".join(json.dumps(dict(zip(names, row, strict=True))) + "\n" for row in positions)
        number = self._next if self._next is not None else self.commits(spark)
        while not create_file(spark, self._commit_path(number), text):
            number = self.commits(spark)  # others have committed meanwhile
        self._next = number + 1
        if (number + 1) % self.FOLD == 0:
            self.read(spark, before=number + 1).write.mode("overwrite").parquet(f"{self.path}/whole/{number + 1}")
        return number
