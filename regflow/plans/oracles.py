"""DuckDB SQL that states what each report returns, for testing the Spark jobs.

Each ``sql/<report>.sql`` file is written against the raw tables registered as
views under their own names.  The common steps (one row per message, UTF-8
repair, the three-field check, channel labels, per-partition bounds) live in
``sql/shared_ctes.sql`` and are prefixed to every query by :func:`oracle_sql`.

DuckDB cannot decode invalid UTF-8 leniently, so :func:`utf8_text_sql` repairs
it in SQL: a BLOB cast to VARCHAR spells every byte above 0x7F (and control
bytes) as ``\\xHH``; a regular expression splits that text into well-formed
UTF-8 sequences and maximal ill-formed subparts, each subpart becomes
U+FFFD, and the text is cast back and decoded.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Escaped bytes as DuckDB spells them in a BLOB-to-VARCHAR cast.
_CONT = r"\\x[89AB][0-9A-F]"
# Well-formed UTF-8 sequences (Unicode Table 3-7), as escaped text.
_WELL_FORMED = [
    r"[^\\]",
    r"\\x[0-7][0-9A-F]",
    r"\\x(?:C[2-9A-F]|D[0-9A-F])" + _CONT,
    r"\\xE0\\x[AB][0-9A-F]" + _CONT,
    r"\\x(?:E[1-9A-C]|E[EF])" + _CONT + _CONT,
    r"\\xED\\x[89][0-9A-F]" + _CONT,
    r"\\xF0\\x(?:9[0-9A-F]|[AB][0-9A-F])" + _CONT + _CONT,
    r"\\xF[1-3]" + _CONT + _CONT + _CONT,
    r"\\xF4\\x8[0-9A-F]" + _CONT + _CONT,
]
# Maximal ill-formed subparts, longest first: a truncated well-formed prefix,
# else any single byte above 0x7F.
_ILL_FORMED = [
    r"\\xF0\\x(?:9[0-9A-F]|[AB][0-9A-F])" + _CONT,
    r"\\xF[1-3]" + _CONT + _CONT,
    r"\\xF4\\x8[0-9A-F]" + _CONT,
    r"\\xF0\\x(?:9[0-9A-F]|[AB][0-9A-F])",
    r"\\xF[1-3]" + _CONT,
    r"\\xF4\\x8[0-9A-F]",
    r"\\xE0\\x[AB][0-9A-F]",
    r"\\x(?:E[1-9A-C]|E[EF])" + _CONT,
    r"\\xED\\x[89][0-9A-F]",
    r"\\x[89A-F][0-9A-F]",
]


def utf8_text_sql(column: str = '"value"') -> str:
    """DuckDB expression decoding a BLOB column with U+FFFD for ill-formed bytes."""
    pattern = f"({'|'.join(_WELL_FORMED)})|{'|'.join(_ILL_FORMED)}"
    return (
        f"coalesce(try(decode({column})), decode(CAST(array_to_string(list_transform("
        f"regexp_extract_all(CAST({column} AS VARCHAR), '{pattern}', 1), "
        "lambda x: CASE WHEN coalesce(x, '') = '' THEN '\\xEF\\xBF\\xBD' ELSE x END), '') AS BLOB)))"
    )


def oracle_names() -> list[str]:
    """Reports that have an oracle query."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "shared_ctes")


def oracle_sql(name: str) -> str:
    """The complete DuckDB query for report ``name``."""
    return with_shared_ctes((SQL_DIR / f"{name}.sql").read_text())


def with_shared_ctes(body: str) -> str:
    """Prefix a query over the raw tables with the shared steps as CTEs."""
    body = body.strip()
    shared = (SQL_DIR / "shared_ctes.sql").read_text().strip().format(utf8_text=utf8_text_sql())
    if body[:4].upper() == "WITH":
        return f"WITH {shared},\n{body[4:].lstrip()}"
    return f"WITH {shared}\n{body}"
