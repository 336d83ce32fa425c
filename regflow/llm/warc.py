"""Content-addressed WARC archive.

Captures often repeat a payload.  The archive keeps each distinct payload once
under its SHA-256 digest and every record's exact header bytes in a table of
their own; a join on the digest gives the original records back.  An archive is
a folder with two Parquet tables:

``payloads``
    ``digest`` (SHA-256, hexadecimal), ``payload`` (bytes), ``holder_id``
    (largest ``record_id`` that carries the payload).
``headers``
    ``record_id``, ``header`` (exact bytes up to and including the blank
    line), ``digest``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# conv() writes base-32 digits as 0-9A-V; RFC 4648 spells them A-Z2-7.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC4648_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """Upper-case base-32 SHA-1 of ``payload``, as WARC digest fields spell it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), _CONV_DIGITS, _RFC4648_DIGITS)


def response_records(pages: DataFrame, id_col: str, url_col: str, body_col: str,
                     captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC response record per page: ``record_id``, ``header``, ``payload``.

    A null body is an empty payload.  A null URL leaves ``WARC-Target-URI``
    out; control characters in a URL, which would break the header, are
    removed.  ``captured_at`` fills the mandatory ``WARC-Date`` of pages that
    carry no time of their own.
    """
    page = pages.select(F.col(id_col).alias("record_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(body_col).cast("binary"), F.lit(b"")).alias("payload"))
    url = F.regexp_replace("url", r"[\x00-\x1F\x7F]", "")
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: response"),
        F.format_string("WARC-Record-ID: <urn:page:%s>", F.col("record_id").cast("string")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), sha1_base32(F.col("payload"))),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length("payload").cast("string")),
        F.lit("\r\n"),
    )
    return page.select("record_id", header.cast("binary").alias("header"), "payload")


def write_archive(records: DataFrame, path: str) -> None:
    """Store ``records`` (``record_id``, ``header``, ``payload``) as a new archive at ``path``.

    Payloads are grouped by digest and bytes together, so map-side combining
    collapses a payload that a large share of the records carries.  A null
    payload is stored as an empty one.
    """
    keyed = records.withColumn("payload", F.coalesce("payload", F.lit(b""))) \
        .withColumn("digest", F.sha2("payload", 256))
    (keyed.groupBy("digest", "payload").agg(F.max("record_id").alias("holder_id"))
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))
    (keyed.select("record_id", "header", "digest")
     .write.option("compression", "zstd").parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Every original record of an archive, with its place among equal payloads.

    Columns: ``record_id``, ``header``, ``payload``, ``record_type``,
    ``refers_to``.  Of the records that share a payload of at least
    ``min_revisit_bytes`` bytes, the one with the largest id is the
    ``response``; the others are ``revisit`` and refer to it.  Smaller
    payloads are all ``response``.  Equal ids (a record stored twice) are
    both kept, with the same type.  Reading fails if a stored payload no
    longer matches its digest.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    headers = spark.read.parquet(f"{path}/headers")
    verified = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")) \
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    revisit = ((F.octet_length("payload") >= min_revisit_bytes)
               & ~F.col("record_id").eqNullSafe(F.col("holder_id")) & F.col("holder_id").isNotNull())
    return headers.join(payloads, "digest").select(
        "record_id", "header", verified.alias("payload"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("holder_id")).alias("refers_to"))


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write records of :func:`read_archive` as standard WARC/1.1 text files under ``path``.

    Revisits carry no payload and name the response that holds it.  A record
    ends with two line breaks, which is the text writer's line separator, so
    the files need no Python in the tasks.
    """
    revisit_header = F.concat(
        F.regexp_replace(
            F.regexp_replace(F.col("header").cast("string"), r"\r\nWARC-Type: \w+", "\r\nWARC-Type: revisit"),
            r"\r\nContent-Length: \d+\r\n\r\n$", ""),
        F.lit(f"\r\nWARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: <urn:page:"),
        F.col("refers_to").cast("string"), F.lit(">\r\nContent-Length: 0\r\n\r\n"))
    text = F.when(F.col("record_type") == "revisit", revisit_header) \
        .otherwise(F.concat(F.col("header").cast("string"), F.col("payload").cast("string")))
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)
