"""The offset store in a relational database, through Spark's JDBC source.

Reading filters by group and topic; Spark pushes both predicates into the
database query.  Writing replaces one row per ``(groupid, topic, partition)``:
Spark's JDBC writer can only append or overwrite, so the rows go to a staging
table first and one ``MERGE`` (or MySQL's ``REPLACE ... SELECT``) applies them
in a single statement, which is atomic and safe to repeat.  Database errors
raise; nothing is swallowed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from regflow.operators.offsets import offset_lookup

# Statements applying the staging table to the store; {store} and {staging}
# are table names.  Standard SQL MERGE (Derby, H2, PostgreSQL 15+, Oracle,
# SQL Server) and MySQL's REPLACE.
MERGE_SQL = {
    "standard": (
        'MERGE INTO {store} t USING {staging} s '
        'ON t.groupid = s.groupid AND t.topic = s.topic AND t."partition" = s."partition" '
        'WHEN MATCHED THEN UPDATE SET until_offset = s.until_offset '
        'WHEN NOT MATCHED THEN INSERT (groupid, topic, "partition", until_offset) '
        'VALUES (s.groupid, s.topic, s."partition", s.until_offset)'
    ),
    "mysql": (
        "REPLACE INTO {store} (groupid, topic, `partition`, until_offset) "
        "SELECT groupid, topic, `partition`, until_offset FROM {staging}"
    ),
}

# Strings as VARCHAR so that equality filters push down on every database.
STAGING_COLUMN_TYPES = "groupid VARCHAR(255), topic VARCHAR(255)"


def read_offsets_jdbc(spark: SparkSession, url: str, table: str, groupid: str,
                      topics: Iterable[str], properties: dict[str, str]) -> DataFrame:
    """A group's stored offsets for ``topics``; the filter runs in the database."""
    store = spark.read.jdbc(url, table, properties=properties)
    return offset_lookup(store, groupid, topics)


def upsert_offsets_jdbc(spark: SparkSession, offsets: DataFrame, url: str, table: str,
                        staging_table: str, properties: dict[str, str],
                        dialect: str = "standard") -> int:
    """Replace or insert one row per key of ``offsets`` in ``table``.

    ``offsets`` has ``groupid, topic, partition, until_offset`` with one row
    per key (one per partition read in a micro-batch).  Returns the number of
    rows the statement reported.
    """
    (offsets.select("groupid", "topic", "partition", "until_offset")
     .write.option("createTableColumnTypes", STAGING_COLUMN_TYPES)
     .jdbc(url, staging_table, mode="overwrite", properties=properties))
    statement = MERGE_SQL[dialect].format(store=table, staging=staging_table)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            changed = stmt.executeUpdate(statement)
        finally:
            stmt.close()
        conn.commit()
        return int(changed)
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
