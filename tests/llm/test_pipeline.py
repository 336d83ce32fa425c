"""The whole pipeline over a folder of small tables made up for the test."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_the_columns_and_take_effect(spark, documents, tmp_path):
    copies = documents.where("doc_id < 20").selectExpr("doc_id + 1000 as doc_id", "text", "lang", "source", "score")
    docs = documents.unionByName(copies)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = documents.where("doc_id < 200").selectExpr("doc_id", "1 as quality")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{len(kept)}")
        docs = spark.read.parquet(f"{tmp_path}/{len(kept)}")
        assert docs.columns == documents.columns
        kept[name] = {r.doc_id for r in docs.collect()}
    languages, quality, distinct, mixed = kept.values()
    assert not languages & {200, 201, 202} and set(range(200)) <= quality
    assert set(range(200)) <= distinct and not distinct & set(range(1000, 1020)) and mixed <= distinct
    assert corpus_pipeline.run(spark, str(tmp_path)).where("offset is null").count() == 0


def test_rows_with_repeated_and_null_ids_count_one_by_one(spark):
    rng = random.Random(9)
    texts = [prose(rng, "en", 60) for _ in range(12)]
    # Made up: 0 has a copy without id, 1 one with its own id, 2 and 3 stand without id, 2 twice; 4 to 11 share one id.
    rows = [(0, texts[0]), (None, texts[0]), (1, texts[1]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]),
            *((7, t) for t in texts[4:])]
    docs = spark.createDataFrame([(i, t, "en", "s1", 5) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, _row int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert Counter(r.doc_id for r in kept) == {0: 1, 1: 1, None: 2, 7: 8}
    # One leaf fills the whole budget with one copy of each row.
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in mixed) == Counter(rows) and {r._row for r in mixed} == {5}


def test_empty_tables(spark, documents, tmp_path):
    documents.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
