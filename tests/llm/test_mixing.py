"""Budgets down the source tree, and the texts that fill them."""

import pytest
from pyspark.sql import functions as F

from regflow.llm import jobs, mixing

LEAVES = [("web", "en", "a", 100), ("web", "en", "b", 1000), ("web", "de", "c", 1000), ("books", "en", "d", 1000), (None, None, None, 10)]


def budgets(spark, share, epochs, weights):
    leaves = spark.createDataFrame(LEAVES, "domain string, lang string, source string, tokens long")
    out = mixing.leaf_budgets(leaves, ["domain", "lang", "source"], weights, share, epochs).collect()
    return {r.source: round(r.budget, 6) for r in out}


def test_a_shortage_goes_to_siblings_before_other_branches(spark):
    weights = [{"web": 1, "books": 1}, {}, {}]
    found = budgets(spark, 910 / 3110, 1, [{"web": 2, "books": 1}, {}, {}])
    # The unnamed leaf has only 10; web gets 600 of the rest, so en and de 300 each; source a lacks 50, which b takes.
    assert found == {"a": 100, "b": 200, "c": 300, "d": 300, None: 10}
    assert sum(budgets(spark, 1.0, 1, weights).values()) == pytest.approx(3110)
    assert sum(budgets(spark, 5.0, 2, weights).values()) == pytest.approx(6220)


def test_a_source_without_weight_costs_no_budget(spark):
    for weights in ([{}, {}, {"a": 0}], [{}, {"de": 0}, {}], [{"web": 1, "books": 1, None: 0}, {}, {}], [{}, {"en": 1, None: 0}, {}]):
        found = budgets(spark, 2000 / 3110, 2, weights)
        assert sum(found.values()) == pytest.approx(2000)
        assert not {"a", "c", None} <= set(found)


def test_texts_fill_their_leaf_in_epochs(spark):
    rows = [(i, "big" if i < 3000 else "small", "w " * (1 + i % 3)) for i in range(3100)] + [(9999, "big", None), (None, "big", "w")]
    texts = spark.createDataFrame(rows, "id long, source string, text string").withColumn("copies", F.lit(0))

    def mixed(seed):
        return mixing.mix(texts, "id", {"source": F.col("source")}, [{"big": 1, "small": 0.1}],
                          mixing.word_count(F.col("text")), 0.5, 4, seed)

    found = mixed(0).groupBy("source").agg(F.sum(F.col("tokens") * F.col("copies")).alias("t"), F.min("copies").alias("low")).collect()
    taken = {r.source: r.t for r in found}
    total = sum(1 + i % 3 for i in range(3100)) + 1
    assert 0 <= taken["big"] - total * 0.5 / 1.1 < 3 and 0 <= taken["small"] - total * 0.05 / 1.1 < 3
    ids = [{r.id for r in mixed(seed).collect()} for seed in (0, 0, 1)]
    assert ids[0] == ids[1] != ids[2]


def test_small_sources_repeat_up_to_the_limit(spark):
    texts = spark.createDataFrame([(i, "big" if i else "small", "w w") for i in range(100)], "id long, source string, text string")
    found = mixing.mix(texts, "id", {"source": F.col("source")}, [{}], mixing.word_count(F.col("text")), 1.0, 4)
    assert {r.id: r.copies for r in found.collect()}[0] == 4
    assert mixing.mix(texts.where("false"), "id", {"source": F.col("source")}, [{}], mixing.word_count(F.col("text"))).count() == 0


def test_texts_without_a_listed_language_share_one_small_weight(spark):
    langs = ["en", "de", "fr", "es", None, "it", "xx"]
    texts = spark.createDataFrame([(i, langs[i % 7], "s1", "w") for i in range(7000)], "doc_id long, lang string, source string, text string")
    taken = {r.lang: r.t for r in jobs.training_mixture(texts, 0.2).groupBy("lang").agg(F.sum(F.col("tokens") * F.col("copies")).alias("t")).collect()}
    assert taken == {lang: pytest.approx(1400 * share / 1.1, abs=2) for lang, share in
                     {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, None: 0.1 / 3, "it": 0.1 / 3, "xx": 0.1 / 3}.items()}
