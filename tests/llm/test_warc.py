"""Round trips through the content-addressed archive."""

import base64
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regflow.llm import warc

PAGES = [(1, "http://a", "same"), (2, "http://b", "same"), (7, None, "same"), (3, "http://c\r\nX: y", None), (4, "d", ""),
         (5, "http://e", "WARC/1.1\r\n\r\nnaïve \r\n\r\n"), (6, "http://f", "long " * 50_000), (6, "http://f", "long " * 50_000)]
SCHEMA = "page_id long, url string, html string"


def test_records_come_back_unchanged_and_payloads_are_stored_once(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA).withColumn("payload", F.lit("an extra column"))
    records = warc.response_records(pages, "page_id", "url", "html")
    warc.write_archive(records, f"{tmp_path}/a")
    back = warc.read_archive(spark, f"{tmp_path}/a")
    key = ["record_id", "header", "payload"]
    assert sorted(map(tuple, records.select(*key).collect())) == sorted(map(tuple, back.select(*key).collect()))
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == len({h or "" for _, _, h in PAGES})
    types = {r.record_id: (r.record_type, r.refers_to) for r in back.collect()}
    assert types == {1: ("revisit", 7), 2: ("revisit", 7), 7: ("response", None), 3: ("revisit", 4), 4: ("response", None),
                     5: ("response", None), 6: ("response", None)}
    small = {r.record_id: r.record_type for r in warc.read_archive(spark, f"{tmp_path}/a", min_revisit_bytes=5).collect()}
    assert set(small.values()) == {"response"}


def test_digest_is_base32_sha1(spark):
    rows = spark.createDataFrame([(b"",), (b"abc",), (bytes(range(256)),)], "p binary")
    for p, digest in rows.select("p", warc.sha1_base32(F.col("p"))).collect():
        assert digest == base64.b32encode(hashlib.sha1(p).digest()).decode()


def test_a_damaged_payload_is_noticed(spark, tmp_path):
    record = spark.createDataFrame([(1, b"h", b"p")], "record_id long, header binary, payload binary")
    warc.write_archive(record, f"{tmp_path}/a")
    spark.read.parquet(f"{tmp_path}/a/payloads").withColumn("payload", F.lit(b"q")).write.parquet(f"{tmp_path}/b/payloads")
    spark.read.parquet(f"{tmp_path}/a/headers").write.parquet(f"{tmp_path}/b/headers")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{tmp_path}/b").collect()


def test_exported_files_are_valid_warc(spark, tmp_path):
    pages = spark.createDataFrame(PAGES[:6], SCHEMA)
    warc.write_archive(warc.response_records(pages, "page_id", "url", "html"), f"{tmp_path}/a")
    warc.write_warc_files(warc.read_archive(spark, f"{tmp_path}/a").coalesce(1), f"{tmp_path}/w")
    data = b"".join(p.read_bytes() for p in Path(tmp_path, "w").glob("part-*"))
    seen = {}
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert header.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        seen[int(re.search(rb"urn:page:(\d+)", header)[1])] = (b"WARC-Type: revisit" in header, rest[:size].decode())
        data = rest[size + 4:]
    assert seen[1] == (True, "") and seen[7] == (False, "same") and seen[5] == (False, PAGES[5][2])


def test_empty_table(spark, tmp_path):
    warc.write_archive(warc.response_records(spark.createDataFrame([], SCHEMA), "page_id", "url", "html"), f"{tmp_path}/a")
    assert warc.read_archive(spark, f"{tmp_path}/a").count() == 0
