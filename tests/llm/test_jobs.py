"""What each job returns for a folder of small tables made up for the tests: columns, types and values."""

import base64
import hashlib
import zlib

import pytest

from regflow.llm import jobs
from tests.llm.test_html_text import LABELLED

TEXTS = [
    "The ship from the house with water and light, licensed under the MIT license.", "",
    None, "der die und das nicht mit sich auf ein Schiff Wasser Nacht", "the of and to in that with for this from ship water",
    "the of and to in that with for this from ship water",
]
PAGES = [(1, "u1", LABELLED), (2, "u2", None), (3, "u3", LABELLED), (4, "u4", "<p>ü")]
LONG, INT, TEXT, REAL, BOOL = "bigint", "int", "string", "double", "boolean"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    documents = [(i, t, ("en", "en", None, "de", "en", "en")[i], f"src{i % 2}") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(0, 1), (4, 1), (3, 0)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    spark.createDataFrame([("the ship",), (None,)], "text string").write.parquet(f"{root}/benchmark.parquet")
    vectors = [(i, [float(i == j) for j in range(16)], 1) for i in range(4)] + [(20, [1.0] + [0.25] * 15, 1), (21, None, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    return root


def run(spark, folder, job, **columns):
    """The job's rows by their first column, after a check of its columns and types."""
    found = job(spark, folder)
    assert dict(found.dtypes) == columns
    return found.collect()


def test_page_archive(spark, folder):
    rows = {r.page_id: r for r in run(spark, folder, jobs.page_archive, page_id=LONG, payload_bytes=LONG, payload_digest=TEXT,
                                      record_type=TEXT, refers_to=LONG)}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), digest)
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 3), 2: ("response", None), 3: ("response", None), 4: ("response", None)}


def test_document_languages(spark, folder):
    rows = run(spark, folder, jobs.document_languages, doc_id=LONG, held_out=BOOL, lang_pred=TEXT, score=REAL)
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in range(6)}
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1, 2} and all(0 <= r.score <= 1 for r in rows)


def test_document_quality(spark, folder):
    rows = run(spark, folder, jobs.document_quality, doc_id=LONG, held_out=BOOL, score=REAL, predicted=INT)
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(6)}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_document_licences(spark, folder):
    rows = {r.doc_id: r for r in run(spark, folder, jobs.document_licences, doc_id=LONG, n_words=LONG, n_base=LONG, first_word=LONG,
                                     last_word=LONG, base_labels=TEXT, labels=TEXT, score=REAL)}
    assert tuple(rows[0])[1:6] == (14, 1, 10, 10, "mit") and "mit" in rows[0].labels.split(",")
    assert all(tuple(rows[i])[1:7] == (0, 0, None, None, "", "") for i in (1, 2)) and len(rows) == 6


def test_page_texts(spark, folder):
    rows = run(spark, folder, jobs.page_texts, page_id=LONG, url=TEXT, text=TEXT, n_chars=LONG)
    text = "Head One two three four."
    assert {tuple(r) for r in rows} == {(1, "u1", text, 24), (2, "u2", "", 0), (3, "u3", text, 24), (4, "u4", "ü", 1)}


def test_near_duplicates(spark, folder):
    rows = {r.doc_id: r for r in run(spark, folder, jobs.near_duplicates, doc_id=LONG, fingerprint=TEXT, component_id=LONG)}
    assert {i: r.component_id for i, r in rows.items()} == {0: 0, 1: 1, 2: 1, 3: 3, 4: 4, 5: 4}
    assert rows[1].fingerprint == "0" * 16 and all(len(r.fingerprint) == 16 for r in rows.values())


def test_document_sequences(spark, folder):
    rows = run(spark, folder, jobs.document_sequences, doc_id=LONG, piece=INT, start=LONG, length=LONG, ids_crc32=LONG,
               sequence_id=LONG, offset=LONG)
    assert len(rows) == 6 and len({r.sequence_id for r in rows}) == 1
    assert {r.ids_crc32 for r in rows if r.length == 1} == {zlib.crc32(bytes(4))}


def test_source_mixture(spark, folder):
    rows = run(spark, folder, jobs.source_mixture, doc_id=LONG, domain=TEXT, lang=TEXT, source=TEXT, tokens=LONG, copies=INT)
    assert {r.doc_id for r in rows} <= {0, 3, 4, 5} and all(1 <= r.copies <= 4 for r in rows)


@pytest.mark.parametrize(("job", "kind", "best"), [(jobs.nearest_vectors, REAL, 1.0), (jobs.highest_integer_products, LONG, 4096)])
def test_searches(spark, folder, job, kind, best):
    rows = run(spark, folder, job, query_id=LONG, rank=INT, vec_id=LONG, score=kind)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in rows}
    assert found[0, 1] == (20, best) and found[20, 1] == (0, best) and found[20, 2] == (1, best / 4) and len(found) == 8


def test_vector_codes(spark, folder):
    rows = run(spark, folder, jobs.vector_codes, vec_id=LONG, code=TEXT, error=LONG, label_error=LONG, codebooks_sha256=TEXT)
    assert {r.vec_id for r in rows} == {0, 1, 2, 3, 20} and {(len(r.code), r.error) for r in rows} == {(16, 0)}


def test_duplicate_vectors(spark, folder):
    rows = run(spark, folder, jobs.duplicate_vectors, vec_id=LONG, n_links=LONG, component_id=LONG, kept=BOOL)
    assert {tuple(r) for r in rows} == {(i, 0, i, True) for i in (0, 1, 2, 3, 20, 21)}


def test_benchmark_like_documents(spark, folder):
    rows = run(spark, folder, jobs.benchmark_like_documents, doc_id=LONG, n_features=LONG, weight=LONG, score=LONG, rank=LONG)
    assert {r.doc_id: r.n_features for r in rows} == {0: 14, 1: 0, 2: 0, 3: 12, 4: 12, 5: 12}
    assert all(r["rank"] is None for r in rows)
