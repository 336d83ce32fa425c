"""The registration record check and channel labels as Spark column expressions.

A registration line is ``registrant<TAB>code<TAB>time``.  A line counts as a
registration when, after dropping every trailing tab, it splits on tab into
exactly three fields; empty inner fields still count and only the tab
separates.  The second field is the application code, compared as a string
with no trimming or casting, so ``01``, `` 1`` and ``1 `` are all Other.

Everything here is a built-in expression, so parsing runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Record layout: fields are separated by a tab and a record has three of them.
FIELD_SEPARATOR = "\t"
FIELD_COUNT = 3

# Application codes and the channel each one stands for; any other code is Other.
CHANNEL_CODES = {"1": "PC", "2": "APP"}
OTHER_CHANNEL = "Other"

_REGEX_SPECIALS = set(".$|()[]{}^?*+\\")


def _literal_pattern(separator: str) -> str:
    """A Java regex matching ``separator`` literally (``split`` takes a regex)."""
    return "".join("\\" + c if c in _REGEX_SPECIALS else c for c in separator)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Message bytes as text; each maximal invalid UTF-8 subsequence becomes U+FFFD.

    A null value stays null.  String input passes through the same repair.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def record_fields(text: Column | str, separator: str = FIELD_SEPARATOR) -> Column:
    """The fields of a line after trailing separators are removed.

    Trailing empty fields do not count (``u<TAB>1<TAB>`` has two fields), an
    empty line has one empty field and a null line gives null.
    """
    trimmed = F.rtrim(_col(text), F.lit(separator))
    return F.split(trimmed, _literal_pattern(separator), -1)


def field_count(text: Column | str, separator: str = FIELD_SEPARATOR) -> Column:
    """Number of fields of a line as :func:`record_fields` splits it; null for null."""
    t = _col(text)
    return F.when(t.isNotNull(), F.size(record_fields(t, separator)).cast("int"))


def channel_of(code: Column | str, codes: dict[str, str] | None = None,
               other: str = OTHER_CHANNEL) -> Column:
    """Channel label of an application code by exact string match."""
    codes = CHANNEL_CODES if codes is None else codes
    c = _col(code)
    label = None
    for value, name in codes.items():
        label = F.when(c == value, name) if label is None else label.when(c == value, name)
    return F.lit(other) if label is None else label.otherwise(other)


def registration_columns(text: Column | str, separator: str = FIELD_SEPARATOR,
                         expected_fields: int = FIELD_COUNT) -> dict[str, Column]:
    """Columns derived from one decoded line.

    ``fields``, ``field_count``, ``valid`` (non-null and exactly
    ``expected_fields`` fields), ``field_0``, ``code``, ``field_2`` and
    ``channel``; the field and channel columns are null for invalid lines.
    """
    fields = record_fields(text, separator)
    count = F.size(fields)
    valid = F.coalesce(count == expected_fields, F.lit(False))
    code = F.when(valid, F.get(fields, 1))
    return {
        "field_count": F.when(_col(text).isNotNull(), count.cast("int")),
        "valid": valid,
        "field_0": F.when(valid, F.get(fields, 0)),
        "code": code,
        "field_2": F.when(valid, F.get(fields, 2)),
        "channel": F.when(valid, channel_of(code)),
    }


def with_registration(df: DataFrame, text: Column, columns: Sequence[str],
                      keep: Sequence[str] = (), separator: str = FIELD_SEPARATOR,
                      expected_fields: int = FIELD_COUNT) -> DataFrame:
    """``keep`` columns plus the requested :func:`registration_columns` of ``text``.

    The line is split once into a column of its own and every derived column
    reads that array.  Spark keeps the two projections apart because the
    array is used several times, so the split, trim and UTF-8 repair run once
    per row instead of once per derived column.
    """
    split = df.select(*keep, text.isNull().alias("_null"), record_fields(text, separator).alias("_fields"))
    fields = F.col("_fields")
    valid = F.coalesce(F.size(fields) == expected_fields, F.lit(False))
    code = F.when(valid, F.get(fields, 1))
    derived = {
        "valid": valid,
        "field_count": F.when(~F.col("_null"), F.size(fields).cast("int")),
        "null_value": F.col("_null"),
        "field_0": F.when(valid, F.get(fields, 0)),
        "code": code,
        "field_2": F.when(valid, F.get(fields, 2)),
        "channel": F.when(valid, channel_of(F.get(fields, 1))),
    }
    return split.select(*keep, *[derived[c].alias(c) for c in columns])
