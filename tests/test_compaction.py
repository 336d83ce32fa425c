"""Merging small files of a table that others read and write meanwhile."""

import tempfile

import pytest

from regflow.operators.archive import small_file_archive
from regflow.sources.compaction import ListedTable


def message(offset, topic="a b+c", day=2, value=b"\xff\t"):
    """A made-up message with odd topic name and invalid bytes."""
    return (topic, 0, offset, f"2026-03-{day:02} 10:00:00", 0, None, value, f"2026-03-{day:02}")


def rows(spark, *messages):
    raw = spark.createDataFrame(messages, "topic string, partition int, offset long, timestamp string, timestamp_type int, "
                                          "key binary, value binary, date string")
    return raw.withColumns({"timestamp": raw.timestamp.cast("timestamp"), "date": raw.date.cast("date")})


def file_counts(table, spark):
    return {part: sum(n for n, _ in loads.values()) for part, loads in table.files(spark).items()}


def content(table, spark):
    return sorted((r.topic, r.offset, str(r.date), r.value) for r in table.read(spark).collect())


def test_merging_changes_files_only(spark):
    table = small_file_archive(tempfile.mkdtemp())
    assert table.read(spark).count() == 0 and table.compact(spark) == {}
    for n in range(3):
        table.append(rows(spark, message(2 * n), message(2 * n + 1, value=None)).repartition(2))
    table.append(rows(spark, message(9, day=3), message(9, "other")))
    before, kept = content(table, spark), table.read(spark)
    assert sorted(file_counts(table, spark).values()) == [1, 1, 6]
    replaced = table.compact(spark)
    assert len(replaced) == 1 and set(file_counts(table, spark).values()) == {1}
    assert content(table, spark) == before and table.compact(spark) == {}
    assert kept.count() == len(before)  # a reader that started before the merge goes on
    table.append(rows(spark, message(100)))
    assert list(table.compact(spark)) == list(replaced) and len(content(table, spark)) == len(before) + 1


def test_large_partitions_end_as_files_of_the_target_size(spark):
    table = small_file_archive(tempfile.mkdtemp())
    for n in range(2):
        table.append(rows(spark, *[message(n * 500 + i, value=str(hash(i)).encode() * 9) for i in range(500)]).repartition(4))
    total = sum(size for loads in table.files(spark).values() for _, size in loads.values())
    table.compact(spark, target_bytes=total // 3)
    assert set(file_counts(table, spark).values()) == {4} and table.read(spark).count() == 1000
    assert table.compact(spark, target_bytes=total // 3) == {}


def test_a_load_during_a_merge_is_kept(spark, monkeypatch):
    table = small_file_archive(tempfile.mkdtemp())
    for n in range(2):
        table.append(rows(spark, message(n)))
    write = ListedTable._write

    def write_while_another_run(self, merged, load):
        write(self, merged, load)
        monkeypatch.setattr(ListedTable, "_write", write)
        act()

    act = lambda: small_file_archive(table.path).append(rows(spark, message(7)))
    monkeypatch.setattr(ListedTable, "_write", write_while_another_run)
    table.compact(spark)
    assert [r[1] for r in content(table, spark)] == [0, 1, 7] and set(file_counts(table, spark).values()) == {2}
    act = lambda: small_file_archive(table.path).compact(spark)
    monkeypatch.setattr(ListedTable, "_write", write_while_another_run)
    with pytest.raises(RuntimeError, match="another run"):
        table.compact(spark)
    assert [r[1] for r in content(table, spark)] == [0, 1, 7]
