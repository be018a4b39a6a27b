"""The command-line entry point finds and runs reports."""

from __future__ import annotations

import tempfile

from table_helpers import tables
from emotide.__main__ import main


def test_writes_a_report(spark):
    out = tempfile.mkdtemp(prefix="cli-test-") + "/labels"
    assert main(["label_frequencies", tables("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["label", "frequency", "first_seen"]
