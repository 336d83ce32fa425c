"""Jobs over a folder of tables: each applies one operator to its whole table.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).  Columns beyond these are ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm import (ann, exact_topk, html_text, language_id, licences, mixing, packing, quality, resampling, simhash,
                         vector_codes as compression, vector_duplicates, vector_tiles, warc)
from regflow.llm.staging import id_crc32
from regflow.session import new_work_dir
from regflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.3
# Rows of the fold with this remainder never teach a model.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 3, 1
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0

# Target weights of the training mixture: by kind of source, and by language; sources of one language weigh the same.
# All other languages and texts without one weigh together as much as the least listed language.
DOMAIN_WEIGHTS = {"crawl": 0.4, "curated": 0.6}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, None: 0.1}
CRAWL_SOURCES = ("src0",)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, read the archive back, and report each record's payload and type."""
    path = new_work_dir(spark, "page-archive")
    warc.write_archive(warc.response_records(read_table(spark, folder, "pages"), "page_id", "url", "html"), path)
    return warc.read_archive(spark, path).select(
        F.col("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32(F.col("payload")).alias("payload_digest"), "record_type", "refers_to")


def _held_out(key: str, folds: int, remainder: int) -> Column:
    """Whether a row belongs to the fold that is kept for testing; a null id does not."""
    return F.coalesce(id_crc32(F.col(key)) % folds == remainder, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language and its probability for every document; a third of them never taught the model."""
    documents = read_table(spark, folder, "documents")
    held_out = _held_out("doc_id", LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)
    model = language_id.fit(documents.where(~held_out), "doc_id", "text", "lang")
    return documents.select("doc_id", held_out.alias("held_out"),
                            language_id.predict_language(model, F.col("text")).alias("_p")) \
        .select("doc_id", "held_out", "_p.lang_pred", "_p.score")


def training_mixture(documents: DataFrame, budget_share: float = 1.0, max_epochs: int = 4, id_col: str = "doc_id",
                     place: Column | None = None) -> DataFrame:
    """How often each document enters a mixture with the target weights above."""
    levels = {
        "domain": F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("curated"),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }
    return mixing.mix(documents, id_col, levels, [DOMAIN_WEIGHTS, LANGUAGE_WEIGHTS, {}],
                      mixing.word_count(F.col("text")), budget_share, max_epochs, place=place)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture over all documents: ``doc_id``, its place in the source tree, ``tokens``, ``copies``."""
    return training_mixture(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def packed_documents(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's pieces with their place in token sequences of equal capacity.

    The vocabulary defaults to ``byte_bpe_50k.tiktoken`` in the folder that
    the environment variable TOKENIZER_DIR names.  Null and empty texts take
    one token each.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_texts(documents, "doc_id", "text", path, SEQUENCE_TOKENS)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into token sequences."""
    return packed_documents(read_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: counts, first and last place, labels and how complete the notice is."""
    found = licences.scan_licences(read_table(spark, folder, "documents"), "doc_id", "text")
    at = F.transform("places", lambda p: p["at"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels never taught the model."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.fit(documents, labels.where(~_held_out("doc_id", QUALITY_FOLDS, QUALITY_HELD_OUT)),
                        "doc_id", "text", "quality")
    return documents.select("doc_id", _held_out("doc_id", QUALITY_FOLDS, QUALITY_HELD_OUT).alias("held_out"),
                            quality.score_quality(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages")
    weights = html_text.fit(pages, "page_id", "html")
    return pages.select("page_id", "url", html_text.extract_text(weights, F.col("html")).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near copies."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), "doc_id", "text")
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, by inner product, found through one-bit codes."""
    index = ann.build_index(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return ann.nearest(index, index.where("id % 20 = 0"), 20) \
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def highest_integer_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest scoring other vectors of every twentieth one, exactly, on components scaled by 64 and floored."""
    rows = vector_tiles.usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding") \
        .withColumn("vector", exact_topk.quantise(F.col("vector"), 64))
    return exact_topk.top_k(rows.where("id % 20 = 0"), rows, 20) \
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte code of every vector, with its error and that of all vectors with its label."""
    coded = compression.compress(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return coded.withColumnRenamed("id", "vec_id")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Likeness of every document to the benchmark texts, and the tenth drawn by it."""
    drawn = resampling.resample(read_table(spark, folder, "documents"), "doc_id", "text",
                                read_table(spark, folder, "benchmark"), "text")
    return drawn.withColumnRenamed("id", "doc_id")


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of every vector among those with its label, and which one of each group to keep."""
    found = vector_duplicates.near_duplicate_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return found.withColumnRenamed("id", "vec_id")
