"""Small document tables that several tests share; all texts are made up for the tests."""

import random

import pytest

WORDS = {
    "en": "the of and to in that with for this from ship water night light house through".split(),
    "de": "der die und das nicht mit sich auf ein Schiff Wasser Nacht Licht Haus durch über".split(),
    "es": "el los que del las por con una barco agua noche señal casa entre también año".split(),
}


def prose(rng: random.Random, lang: str, words: int) -> str:
    """Random words of a language, with sentence breaks."""
    picked = [rng.choice(WORDS[lang]) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(picked))


@pytest.fixture(scope="session")
def documents(spark):
    """200 texts in three languages, some odd rows, and an extra column whose name operators use themselves."""
    rng = random.Random(5)
    rows = [(i, prose(rng, ("en", "de", "es")[i % 3], rng.randint(20, 120)), ("en", "de", "es")[i % 3], f"s{i % 4}", 1)
            for i in range(200)]
    rows += [(200, None, None, None, 1), (201, "", "en", "s0", 1), (202, "1234 !?", "en", "s0", 1), (None, "x", "en", None, 1),
             (203, "the water " * 30_000, "en", "s1", 1), (5, rows[5][1], "es", "s1", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int").repartition(3)
