"""The command line lists the reports and writes one to Parquet."""

from __future__ import annotations

import os
import tempfile

from regflow.__main__ import REPORTS, main


def test_cli_runs_a_report(spark, data_root, capsys):
    assert main(["list"]) == 0
    assert "sliding_counts" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(), "lookup")
    assert main(["run", "offset_lookup", "--tables", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["topic", "partition", "until_offset"]
    assert len(REPORTS) == 62
