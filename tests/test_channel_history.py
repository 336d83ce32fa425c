"""Periods of equal channel, whatever the order in which messages are loaded."""

import datetime as dt
import itertools
import random
import tempfile

import pytest

from regflow.operators import channel_history
from regflow.sources.storage import BatchTable, VersionedTable
from regflow.sources.topics import MESSAGE_SCHEMA

START = dt.datetime(2026, 3, 2, 23, 58)


def message(offset, who, code, seconds, partition=0):
    return ("t", partition, offset, START + dt.timedelta(seconds=seconds), 0, None, bytearray(f"{who}\t{code}\tx", "utf-8"))


def expected(messages):
    """The periods in plain Python."""
    regs = sorted({(m[6].decode().split("\t")[0], m[3], m[1], m[2], m[6].decode().split("\t")[1]) for m in messages})
    out = []
    for who, rows in itertools.groupby((r for r in regs if r[0]), key=lambda r: r[0]):
        periods = [(code, list(run)) for code, run in itertools.groupby(rows, key=lambda r: r[4])]
        for n, (code, run) in enumerate(periods):
            end = periods[n + 1][1][0][1] if n + 1 < len(periods) else None
            out.append((who, n + 1, {"1": "PC", "2": "APP"}[code], run[0][1], end, len(run)))
    return out


def periods(spark, path):
    rows = channel_history.read_channel_history(spark, path)
    assert rows.columns == ["registrant", "period_no", "channel", "valid_from", "valid_to", "registrations"]
    return sorted(map(tuple, rows.collect()), key=lambda r: r[:2])


def test_any_portions_in_any_order_give_the_same_history(spark):
    dice = random.Random(5)
    # Made-up registrations over two days: long quiet spells, equal times and an empty id.
    rows = [message(n, dice.choice(["a", "a", "b", ""]), dice.choice("112"), dice.choice([0, 1, 59, 60, 61, 130, 4000]),
                    partition=n % 2) for n in range(60)]
    path = tempfile.mkdtemp()
    loaded = []
    for portion in (rows[40:], rows[:20], rows[10:45], rows[:20]):
        channel_history.load_channel_history(spark, spark.createDataFrame(portion, MESSAGE_SCHEMA), path)
        loaded += portion
        assert periods(spark, path) == expected(loaded)
    # The last load brought nothing new, so the table was not written again.
    assert VersionedTable(f"{path}/history").versions(spark) == [0, 1, 2]


def test_a_late_message_splits_a_period(spark):
    path = tempfile.mkdtemp()
    load = lambda *rows: channel_history.load_channel_history(spark, spark.createDataFrame(rows, MESSAGE_SCHEMA), path)
    load(message(1, "a", 1, 0), message(2, "a", 1, 500))
    assert [(r[2], r[5]) for r in periods(spark, path)] == [("PC", 2)]
    load(message(3, "a", 2, 200))
    assert [(r[2], r[5]) for r in periods(spark, path)] == [("PC", 1), ("APP", 1), ("PC", 1)]


@pytest.mark.parametrize("table", ["runs", "history"])
def test_the_next_load_makes_up_for_a_stopped_one(spark, monkeypatch, table):
    path = tempfile.mkdtemp()
    rows = [message(n, "a", 1 + n % 2, n * 40) for n in range(6)]
    kind = BatchTable if table == "runs" else VersionedTable
    write = kind.write

    def stop(self, *args, **kwargs):
        if self.path.endswith(table):
            raise OSError("stopped")
        write(self, *args, **kwargs)

    monkeypatch.setattr(kind, "write", stop)
    with pytest.raises(OSError):
        channel_history.load_channel_history(spark, spark.createDataFrame(rows, MESSAGE_SCHEMA), path)
    monkeypatch.setattr(kind, "write", write)
    channel_history.load_channel_history(spark, spark.createDataFrame(rows[:2], MESSAGE_SCHEMA), path)
    assert periods(spark, path) == expected(rows)
