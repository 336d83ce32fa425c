"""Publishing growing log files over several runs."""

import tempfile

from regflow.operators import publishing
from regflow.sources.storage import VersionedTable


def test_each_line_is_published_once(spark, monkeypatch):
    topic = f"{tempfile.mkdtemp()}/topic"
    schema = "log_file string, line_no long, line string"

    def publish(**sizes):
        rows = [(name, n, f"{name}{n}") for name, size in sizes.items() for n in range(1, size + 1)]
        publishing.publish_new_lines(spark.createDataFrame(rows, schema), topic)

    def messages():
        rows = spark.read.parquet(topic).collect()
        places = sorted((r.offset * 10 + (r.partition - 2) % 10) for r in rows)
        assert places == list(range(len(rows)))  # partitions take turns across runs
        return sorted(bytes(r.value).decode() for r in rows)

    publish(a=3, b=1)
    assert messages() == ["a1", "a2", "a3", "b1"]
    publish(a=3, b=1)
    assert len(messages()) == 4
    # This run stops after its messages are out, before it has stored how far it came.
    write = VersionedTable.write
    monkeypatch.setattr(VersionedTable, "write", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    try:
        publish(a=5, b=1, c=2)
    except OSError:
        pass
    monkeypatch.setattr(VersionedTable, "write", write)
    publish(a=5, b=2, c=2)
    assert messages() == ["a1", "a2", "a3", "a4", "a5", "b1", "b2", "c1", "c2"]
