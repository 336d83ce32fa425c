"""Licence notices found through a positional index of rare words.

Every licence template has a key phrase that must be there word for word.  The
rarest words of the phrase, by their document frequency over the whole corpus,
are its postings: word and place in the template.  A text's own places of these
few words, shifted by their places in the template, are intersected; where all
agree, the whole phrase is verified, and the words around it tell how much of
the template is there.

Everything is built from Spark's own column functions and works row by row, so
no text is shuffled and a text with very many notices costs no more than its
length.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digits, lower-case letters and everything beyond ASCII make up words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Rarest words of a key phrase that are looked up.
RARE_WORDS = 3


@dataclass(frozen=True)
class Template:
    """A licence label, the phrase that proves it, and the usual words around it."""

    label: str
    phrase: str
    notice: str = ""

    @property
    def words(self) -> list[str]:
        """Words of the notice, or of the phrase where there is no wider notice."""
        return (self.notice or self.phrase).split()

    @property
    def phrase_at(self) -> int:
        """Place of the phrase's first word in the notice."""
        phrase, words = self.phrase.split(), self.words
        return next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)


# Phrases whose places are counted and reported on their own.
BASE_TEMPLATES = (
    Template("mit", "under the mit license", "released under the mit license"),
    Template("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
)
# Further notices, by the wording of the licences themselves.
MORE_TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Template("gpl-3", "gnu general public license version 3",
             "this work is licensed under the gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2",
             "this work is licensed under the gnu general public license version 2"),
    Template("gpl", "gnu general public license as published by the free software foundation"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl-3", "gnu affero general public license"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("mpl-2", "mozilla public license v 2"),
    Template("epl-2", "eclipse public license v 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Template("cc-by", "creative commons attribution 4 0"),
    Template("cc0", "cc0 1 0"),
    Template("unlicense", "free and unencumbered software released into the public domain"),
    Template("all-rights-reserved", "all rights reserved"),
)


def text_words(text: Column) -> Column:
    """Words of a whole text with A-Z in lower case; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(f"({WORD})"), 1)


def inverse_frequencies(texts: DataFrame, text_col: str, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each vocabulary word over all texts."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    # The empty word is in no text; it counts the texts themselves.
    met = texts.select(F.explode(F.concat(F.array(F.lit("")), F.array_intersect(known, text_words(F.col(text_col)))))
                       .alias("word"))
    counts = {row.word: row.n for row in met.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) + 1 for w in vocabulary}


def rare_postings(template: Template, idf: dict[str, float]) -> list[tuple[str, int]]:
    """The phrase's ``RARE_WORDS`` rarest words with their places in it; a short phrase repeats its last one."""
    phrase = list(enumerate(template.phrase.split()))
    rarest = [(word, at) for at, word in sorted(phrase, key=lambda p: (-idf[p[1]], p[0]))[:RARE_WORDS]]
    return rarest + rarest[-1:] * (RARE_WORDS - len(rarest))


def _template_table(base: tuple[Template, ...], more: tuple[Template, ...], idf: dict[str, float]) -> Column:
    """All templates as one constant array of structs."""
    rows = []
    for i, t in enumerate(base + more):
        total = sum(idf[w] for w in t.words)
        rare = ", ".join(f"named_struct('word', '{w}', 'at', {at})" for w, at in rare_postings(t, idf))
        weights = ", ".join(f"{idf[w] / total!r}D" for w in t.words)
        rows.append(f"named_struct('label', '{t.label}', 'is_base', {str(i < len(base)).lower()}, "
                    f"'phrase', split('{t.phrase}', ' '), 'phrase_at', {t.phrase_at}, "
                    f"'notice', split('{' '.join(t.words)}', ' '), 'weights', array({weights}), 'rare', array({rare}))")
    return F.expr(f"array({', '.join(rows)})")


def _phrase_places(template: Column, words: Column, hits: Column) -> Column:
    """Word numbers at which the template's key phrase starts, in text order."""
    def shifted(posting: Column) -> Column:
        return F.transform(F.filter(hits, lambda hit: hit["word"] == posting["word"]), lambda hit: hit["at"] - posting["at"])

    agreed = reduce(F.array_intersect, [shifted(template["rare"][i]) for i in range(RARE_WORDS)])
    phrase = template["phrase"]
    return F.filter(agreed, lambda at: (at >= 0) & (F.slice(words, F.greatest(at, F.lit(0)) + 1, F.size(phrase)) == phrase))


def _coverage(template: Column, words: Column, places: Column) -> Column:
    """Largest share of the notice's word weight in place around any of ``places``."""
    def share(at: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.size(template["notice"]) - 1), F.lit(0.0),
            lambda total, i: total + F.when(F.get(words, at + i - template["phrase_at"]) == F.get(template["notice"], i),
                                            F.get(template["weights"], i)).otherwise(0.0))

    return F.array_max(F.transform(places, share))


def scan_licences(texts: DataFrame, id_col: str, text_col: str, base: tuple[Template, ...] = BASE_TEMPLATES,
                  more: tuple[Template, ...] = MORE_TEMPLATES) -> DataFrame:
    """Licence notices of every whole text.

    Returns ``doc_id``, ``n_words``, ``places`` (array of ``label`` and
    ``at``, the word number where a base phrase starts), ``base_labels`` and
    ``labels`` (sorted arrays; the second adds the further templates) and
    ``score``, how much of the best matching notice is there (0 without any,
    at most 1).  A null text is an empty one.  Repeated rows and null ids are
    returned as they come.
    """
    templates = base + more
    idf = inverse_frequencies(texts, text_col, sorted({w for t in templates for w in t.words}))
    known = F.array(*[F.lit(w) for w in sorted({w for t in templates for w, _ in rare_postings(t, idf)})])
    words, hits, found = F.col("_words"), F.col("_hits"), F.col("_found")
    scanned = (
        texts.select(F.col(id_col).alias("doc_id"), text_words(F.col(text_col)).alias("_words"))
        .withColumn("_hits", F.when(
            F.arrays_overlap(words, known),
            F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                     lambda h: F.array_contains(known, h["word"]))))
        .withColumn("_found", F.when(hits.isNotNull(), F.filter(
            F.transform(_template_table(base, more, idf),
                        lambda t: F.struct(t.alias("template"), _phrase_places(t, words, hits).alias("at"))),
            lambda f: F.size(f["at"]) > 0))))

    def labels(of: Column) -> Column:
        named = F.transform(of, lambda f: f["template"]["label"])
        return F.coalesce(F.sort_array(F.array_distinct(named)), F.array().cast("array<string>"))

    of_base = F.filter(found, lambda f: f["template"]["is_base"])
    places = F.flatten(F.transform(of_base, lambda f: F.transform(
        f["at"], lambda at: F.struct(f["template"]["label"].alias("label"), at.cast("long").alias("at")))))
    score = F.array_max(F.transform(found, lambda f: _coverage(f["template"], words, f["at"])))
    return scanned.select(
        "doc_id", F.size(words).cast("long").alias("n_words"),
        F.coalesce(places, F.array().cast("array<struct<label:string,at:bigint>>")).alias("places"),
        labels(of_base).alias("base_labels"), labels(found).alias("labels"),
        F.least(F.coalesce(score, F.lit(0.0)), F.lit(1.0)).alias("score"))
