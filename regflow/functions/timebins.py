"""Epoch-aligned time bins in exact integer microseconds.

Batches and sliding-window panes are intervals ``[start, start + width)`` whose
start is a multiple of the width since the Unix epoch.  Working on
``unix_micros`` with ``pmod`` keeps the arithmetic exact (no floating point)
and correct for instants before 1970.  Days and hours are UTC units computed
the same way, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _micros(seconds: float) -> int:
    width = int(round(seconds * 1_000_000))
    if width <= 0:
        raise ValueError(f"bin width must be positive, got {seconds!r} seconds")
    return width


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bin_start(ts: Column | str, seconds: float) -> Column:
    """Start of the epoch-aligned bin of ``seconds`` that holds ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_micros(seconds))))


def bin_end(ts: Column | str, seconds: float) -> Column:
    """Exclusive end of the epoch-aligned bin of ``seconds`` that holds ``ts``."""
    width = _micros(seconds)
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)) + F.lit(width))


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """``later - earlier`` in microseconds as a BIGINT."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    us = F.unix_micros(_col(ts))
    day_us = 86_400_000_000
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(day_us))) / F.lit(day_us)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """``ts`` truncated to its UTC hour."""
    return bin_start(ts, 3600)


def utc_minute(ts: Column | str) -> Column:
    """``ts`` truncated to its UTC minute."""
    return bin_start(ts, 60)
