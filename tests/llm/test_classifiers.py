"""Held-out accuracy of the language and quality models, and their answers for odd texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from regflow.llm import language_id, quality
from tests.llm.conftest import prose


def test_languages_are_told_apart_on_unseen_texts(spark, documents):
    model = language_id.fit(documents.where("doc_id % 4 <> 0 or doc_id is null"), "doc_id", "text", "lang")
    rows = documents.select("doc_id", "lang", "text", language_id.predict_language(model, F.col("text")).alias("p")).collect()
    unseen = [r for r in rows if r.doc_id is not None and r.doc_id < 200 and r.doc_id % 4 == 0]
    assert sum(r.p.lang_pred == r.lang for r in unseen) >= 0.95 * len(unseen)
    assert all(0 <= r.p.score <= 1 for r in rows) and len(rows) == documents.count()
    for r in rows:
        if r.text in (None, "", "1234 !?"):
            assert (r.p.lang_pred, r.p.score) == ("und", 0.0)


def test_a_rare_language_and_rows_without_id_are_sampled_by_language(spark):
    rng = random.Random(4)
    rows = [(None if i % 2 else str(i), prose(rng, "en", 8), "en") for i in range(4000)]
    rows += [(str(10_000 + i), prose(rng, "es", 8), "es") for i in range(3)]
    texts = spark.createDataFrame(rows, "id string, text string, language string")
    taken = language_id.language_sample(texts, 100, 10).groupBy("language").count().collect()
    assert dict(taken) == {"en": 100, "es": 3}
    model = language_id.fit(texts, "id", "text", "language", max_train_rows=100)
    assert model.languages == ["en", "es"] and model.predict(prose(rng, "es", 40))[0] == "es"


def test_most_language_weights_are_exactly_zero(documents):
    model = language_id.fit(documents, "doc_id", "text", "lang")
    assert 0 < (model.weights != 0).mean() < 0.2


def test_nothing_to_learn_languages_from(spark, documents):
    model = language_id.fit(documents.where("false"), "doc_id", "text", "lang")
    assert model.predict("some text") == ("und", 0.0)
    assert documents.where("false").select(language_id.predict_language(model, F.col("text"))).count() == 0


def test_ngrams_do_not_depend_on_chunks(monkeypatch):
    text = prose(random.Random(1), "es", 50)
    whole = sorted(b for part in language_id.ngram_buckets(text) for b in part.tolist())
    monkeypatch.setattr(language_id, "_CHUNK", 7)
    assert sorted(b for part in language_id.ngram_buckets(text) for b in part.tolist()) == whole


def _labelled(spark):
    """Prose is labelled good; shouted and symbol-ridden versions, made up here, are labelled bad."""
    rng = random.Random(3)
    texts = [(i, prose(rng, ("en", "de", "es")[i % 3], 60)) for i in range(400)]
    rows = [(i, t if i % 2 else t.upper().replace(" ", "!! ") if i % 4 else t.replace(" ", "### ")) for i, t in texts]
    return (spark.createDataFrame([*rows, (400, None), (401, ""), (402, "de " * 100_000)], "doc_id long, text string"),
            spark.createDataFrame([*((i, i % 2) for i, _ in texts), (400, 1), (401, None), (None, 0), (3, 1)],
                                  "doc_id long, quality int"))


def test_quality_follows_labels_on_unseen_texts(spark):
    documents, labels = _labelled(spark)
    model = quality.fit(documents, labels.where("doc_id % 5 <> 0"), "doc_id", "text", "quality")
    scores = dict(documents.select("doc_id", quality.score_quality(model, F.col("text"))).collect())
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    assert scores[400] == scores[401]
    right = [(scores[i] >= 0.5) == (i % 2 == 1) for i in range(0, 400, 5)]
    assert sum(right) >= 0.95 * len(right)


def test_quality_of_a_long_text_depends_on_all_of_it():
    rng = random.Random(6)
    good = [prose(rng, "en", 60) for _ in range(200)]
    bad = [prose(rng, "de", 60) for _ in range(200)]
    model = quality.train(bad, good, 32768)
    short, long = (model.features(prose(rng, "en", words))[1] for words in (600, 60_000))
    assert long > 0.8 * short > 0
    assert model.score(prose(rng, "en", 2000) + prose(rng, "de", 40_000)) < 0.5


def test_quality_without_labels_of_both_sides(spark):
    documents, labels = _labelled(spark)
    assert quality.fit(documents, labels.where("false"), "doc_id", "text", "quality").score("any") == 0.5
    assert quality.fit(documents, labels.where("quality = 1"), "doc_id", "text", "quality").score("any") > 0.9


def test_an_id_with_many_texts_gives_the_quality_model_one(spark, monkeypatch):
    taught = []
    monkeypatch.setattr(quality, "train", lambda bad, good, size, share: taught.extend([bad, good]))
    documents = spark.range(1000).selectExpr("id % 2 as doc_id", "concat('text ', id) as text")
    labels = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, quality int")
    quality.fit(documents, labels, "doc_id", "text", "quality")
    assert [len(side) for side in taught] == [1, 1]


def test_more_labels_in_the_same_shares_leave_the_scores_in_place():
    rng = random.Random(8)
    good, bad = ([prose(rng, lang, rng.randint(2, 12)) for _ in range(1600)] for lang in ("en", "de"))
    shares = quality.train(bad[:200], good, 32768), quality.train(bad[:200], good[:200], 32768, 1600 / 1800)
    texts = ["", "1", *(prose(rng, lang, 5) for lang in ("en", "de") for _ in range(50))]
    natural, evened = (np.array([m.score(t) for t in texts]) for m in shares)
    assert abs(natural[0] - evened[0]) < 0.15 and ((natural >= 0.3) == (evened >= 0.3)).mean() > 0.95


def test_long_texts_teach_with_an_excerpt(spark):
    texts = spark.createDataFrame([(None,), ("",), ("short",), ("0123456789" * 5,)], "text string")
    found = [r[0] for r in texts.select(quality.excerpt(F.col("text"), 12)).collect()]
    assert found[:3] == [None, "", "short"] and len(found[3]) == 12 and found[3] in "0123456789" * 5
