"""Registrations passed on to a labelled topic, and invalid messages to another."""

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from regflow.sources.storage import BatchTable
from regflow.sources.topics import MESSAGE_SCHEMA, read_archive_stream, write_file_topic
from regflow.streaming.republish import Republisher

AT = dt.datetime(2026, 3, 2)
# Made-up lines: two registrations, one without an id, and three that are none.
LINES = [b"ann\t1\tnoon", b"bob\t7\t\xff", b"\t2\tnoon", b"ann,1", None, b""]


def land(spark, folder, first=0):
    rows = [("t", 3, first + n, AT, 0, bytearray(b"k"), None if line is None else bytearray(line)) for n, line in enumerate(LINES)]
    write_file_topic(spark.createDataFrame(rows + rows[:1], MESSAGE_SCHEMA).coalesce(1), folder)


def run(spark, folder, out):
    out.start(read_archive_stream(spark, folder), {"availableNow": True}).awaitTermination()


def sent(spark, out, topic):
    rows = out.read(spark, topic).collect()
    return {r.source_offset: (r.key and bytes(r.key), None if r.value is None else bytes(r.value)) for r in rows}, len(rows)


def test_messages_are_labelled_and_keyed(spark):
    folder, out = f"{tempfile.mkdtemp()}/in", Republisher(tempfile.mkdtemp())
    land(spark, folder)
    run(spark, folder, out)
    assert sent(spark, out, out.labelled) == ({
        0: (b"ann", b"ann\tPC\tnoon"), 1: (b"bob", "bob\tOther\t�".encode()), 2: (None, b"\tAPP\tnoon")}, 3)
    assert sent(spark, out, out.invalid) == ({3: (b"k", b"ann,1"), 4: (b"k", None), 5: (b"k", b"")}, 3)


def test_a_failed_send_stops_the_job_and_a_restart_sends_everything_once(spark, monkeypatch):
    folder, out = f"{tempfile.mkdtemp()}/in", Republisher(tempfile.mkdtemp())
    land(spark, folder)
    run(spark, folder, out)
    land(spark, folder, first=10)
    write = BatchTable.write

    def fail(self, *args):
        if self.path.endswith("invalid"):
            raise OSError("send failed")
        write(self, *args)

    monkeypatch.setattr(BatchTable, "write", fail)
    with pytest.raises(StreamingQueryException, match="send failed"):
        run(spark, folder, out)
    monkeypatch.setattr(BatchTable, "write", write)
    land(spark, folder)  # the first messages are delivered again
    run(spark, folder, out)
    labelled, n = sent(spark, out, out.labelled)
    assert (sorted(labelled), n) == ([0, 1, 2, 10, 11, 12], 6)
    invalid, n = sent(spark, out, out.invalid)
    assert (sorted(invalid), n) == ([3, 4, 5, 13, 14, 15], 6)
