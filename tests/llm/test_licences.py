"""Licence notices against a plain word-by-word search."""

import re

from regflow.llm import licences

NOTICE = "Released under the MIT License."
TEXTS = [
    None, "", "...", NOTICE, "mit license under the", "UNDER THE MIT LICENSE under the mit license", "summit license under the mits",
    "Licensed under the Apache License, Version 2.0. CC BY-NC 4.0", "xapache license version 2", "apache license version 22",
    "éunder the mit license", "under the mit license", "This work is licensed under the GNU General Public License, version 3.",
    "All rights reserved.", "word " * 100_000 + NOTICE, (NOTICE + " ") * 5_000, "nc by cc by nc",
]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(t.label, i) for t in licences.BASE_TEMPLATES for i in range(len(words))
              if words[i:i + len(t.phrase.split())] == t.phrase.split()]
    return len(words), sorted(places), sorted({label for label, _ in places})


def test_every_place_of_every_phrase(spark):
    texts = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, places string")
    rows = {r.doc_id: r for r in licences.scan_licences(texts, "doc_id", "text").collect()}
    for i, text in enumerate(TEXTS):
        assert (rows[i].n_words, sorted(map(tuple, rows[i].places)), rows[i].base_labels) == plain(text), text and text[:80]
        assert set(rows[i].base_labels) <= set(rows[i].labels)
        assert (rows[i].score > 0) == bool(rows[i].labels) and rows[i].score <= 1
    assert rows[12].labels == ["gpl-3"] and rows[13].labels == ["all-rights-reserved"]
    assert rows[3].score > rows[5].score


def test_empty_table(spark):
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0
