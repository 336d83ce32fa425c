"""Silent partitions are reported once the time limit has passed, batch by batch and across restarts."""

import datetime as dt
import tempfile

from regflow.plans import streams
from regflow.sources.topics import read_archive_stream
from regflow.streaming.silences import read_silences, start_silence_watch
from tests.test_streaming import EPOCH, _land


def seconds(moment):
    return moment and (moment - EPOCH.replace(tzinfo=None)).total_seconds()


def test_silences_are_reported_while_they_last(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()

    def report(as_of=None):
        rows = read_silences(spark, work, as_of and EPOCH + dt.timedelta(seconds=as_of)).collect()
        return sorted((r.partition, seconds(r.silent_from), seconds(r.silent_to), r.resumed_offset) for r in rows)

    def run(*batches):
        _land(spark, folder, batches)
        start_silence_watch(read_archive_stream(spark, folder, max_files_per_trigger=1), work, {"availableNow": True}).awaitTermination()

    run([(0, 0, 10, "a"), (1, 0, 0, "b"), (0, 1, 5, "late")], [(0, 2, 50, "c")])
    assert report(59) == [] and report(60) == [(1, 0, None, None)] and report() == []
    # A restart, a copy of an old message, and one that ends partition 1's silence.
    run([(0, 0, 10, "a"), (0, 3, 109, "d")], [(1, 1, 61, None), (1, 2, 40, "late"), (1, 3, 121, "e")])
    assert report() == [(1, 0, 61, 1), (1, 61, 121, 3)]
    assert report(170) == [(0, 109, None, None), (1, 0, 61, 1), (1, 61, 121, 3)]


def test_an_archive_kept_as_a_folder_of_files_is_watched_too(spark):
    base = tempfile.mkdtemp()
    _land(spark, f"{base}/topic_records.parquet", [[(0, 0, 0, "a\t1\tt"), (0, 1, 10, "b\t1\tt")], [(0, 2, 70, "c\t2\tt")]])
    rows = streams.silent_partitions(spark, base).collect()
    assert [(r.partition, seconds(r.silent_from), seconds(r.silent_to), r.resumed_offset) for r in rows] == [(0, 10, 70, 2)]
    assert sorted(map(tuple, streams.running_totals_stream(spark, base).collect())) == [("APP", 1), ("PC", 2)]


def test_no_silence_is_reported_before_the_first_message(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    start_silence_watch(read_archive_stream(spark, folder), work, {"availableNow": True}).awaitTermination()
    assert read_silences(spark, work).count() == 0
