"""Lines that log rotation copied into the next day's file."""

import itertools
import random
import tempfile

from regflow.operators.rotation import copied_lines, publish_rotated_lines

SCHEMA = "log_file string, line_no long, line string"


def table(spark, files):
    rows = [(name, 3 * n + 1, text) for name, texts in files.items() for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def overlap(old, new):
    return max(k for k in range(min(len(old), len(new)) + 1) if old[len(old) - k:] == new[:k])


def test_copies_of_any_length_are_found(spark):
    # Few different texts, so that many lengths nearly fit.
    dice = random.Random(3)
    files, expected = {}, {}
    for shard in range(60):
        old = [dice.choice(["", "a", "A", "a "][:dice.choice([1, 2, 4])]) for _ in range(dice.randrange(1, 9))]
        new = old[dice.randrange(len(old)):] * dice.randrange(2) + [dice.choice(["", "a", "b"]) for _ in range(dice.randrange(1, 6))]
        files[f"s{shard}/2026-02-28.log"], files[f"s{shard}/2026-03-01.log"] = old, new
        if overlap(old, new):
            expected[f"s{shard}/2026-03-01.log"] = 3 * overlap(old, new) - 2
    lines = table(spark, files)
    found = copied_lines(lines, lines.select("log_file").distinct()).collect()
    assert len(expected) > 20
    assert {r.log_file: r.last_copied for r in found} == expected


def test_only_the_next_day_of_the_same_log_continues_a_file(spark):
    names = ["a-2026-03-01-2026-03-01", "a-2026-03-02-2026-03-02", "a-2026-03-03-2026-03-01", "b-2026-03-02-2026-03-01",
             "plain", "a-2026-13-99-2026-03-01", "a-2026-03-02-2026-03-01"]
    lines = table(spark, dict.fromkeys(names, ["x"]))
    found = copied_lines(lines, lines.select("log_file").distinct()).collect()
    assert sorted(r.log_file for r in found) == ["a-2026-03-02-2026-03-01", "a-2026-03-03-2026-03-01"]


def test_growing_files_end_up_the_same_as_complete_ones(spark):
    days = {"2026-03-01": ["a", "b", "b", ""], "2026-03-02": ["b", "", "c", "c"], "2026-03-03": ["c", "c"]}
    steps = [{"2026-03-01": 2}, {"2026-03-01": 4, "2026-03-02": 2}, {"2026-03-01": 4, "2026-03-02": 3},
             {name: len(texts) for name, texts in days.items()}]
    topics = []
    for runs in (steps, [*steps[-1:], *steps[-1:]]):
        topic = f"{tempfile.mkdtemp()}/topic"
        for sizes in runs:
            publish_rotated_lines(table(spark, {name: days[name][:size] for name, size in sizes.items()}), topic)
        rows = spark.read.parquet(topic).orderBy("log_file", "line_no").collect()
        topics.append([(r.log_file, bytes(r.value).decode()) for r in rows])
    assert topics[0] == topics[1] == list(itertools.chain(
        [("2026-03-01", text) for text in ["a", "b", "b", ""]], [("2026-03-02", "c")] * 2))
