"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.session import materialize


def _toward_smaller(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (``a``, ``b``): ``node`` and ``component``, its smallest node.

    Each pass ties a node's larger neighbours to its smallest one, then its
    smaller neighbours among themselves.  Passes needed grow with the
    logarithm of the longest chain, links never outgrow the input, and a
    checkpoint ends each pass.  The loop ends when a pass changes nothing,
    that is when every component is a star around its smallest node.
    """
    links = materialize(_toward_smaller(links))
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = _toward_smaller(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        links = materialize(_toward_smaller(
            large.join(low, "a").select("b", "low").toDF("a", "b")
            .unionByName(low.select("a", F.col("low").alias("b")))))
