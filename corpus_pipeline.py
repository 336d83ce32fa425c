"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns the
documents it keeps, with all their columns; the last returns the packed pieces.
``run`` applies them in order, storing each stage's result in the cluster's
shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm import jobs, language_id, quality, simhash
from regflow.llm.staging import stage
from regflow.sources.tables import read_table

# A document is kept if its language is this likely: short or mixed texts in a known language stay.
LANGUAGE_CONFIDENCE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no letters, null and empty ones included, or is not clearly in a known language."""
    model = language_id.fit(docs, "doc_id", "text", "lang")
    return docs.where(language_id.predict_language(model, F.col("text"))["score"] >= LANGUAGE_CONFIDENCE)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that compress like texts labelled as bad; null and empty texts get the score of an empty one."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", "quality")
    return docs.where(quality.score_quality(model, F.col("text")) >= jobs.QUALITY_THRESHOLD)


def with_row_keys(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """The documents with a stored column that tells rows with equal or null ids apart, and that column's new name."""
    key = "_row"
    while key in docs.columns:
        key += "_"
    return stage(docs.withColumn(key, F.monotonically_increasing_id()), name), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, null ids last.

    Texts without words, null ones included, are copies of each other.
    """
    rows, key = with_row_keys(docs, "near-dedup-rows")
    ordered = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                       F.xxhash64("text").alias("text_hash"), F.col(key).alias("row"))
    groups = simhash.near_duplicate_groups(rows.select(ordered.alias("_key"), "text"), "_key", "text")
    copies = groups.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias(key))
    return rows.join(copies, key, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their target weights; a document of a small source may repeat.

    Null texts and texts without words have no tokens to mix and are dropped.
    """
    rows, key = with_row_keys(docs, "mixture-rows")
    copies = jobs.training_mixture(rows, id_col=key, place=F.xxhash64("doc_id", "text")) \
        .select(F.col("id").alias(key), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(f"{key}copy"))
    return rows.join(copies, key).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences; null and empty texts take one token each."""
    return jobs.packed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
