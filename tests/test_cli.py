"""The command line lists the named jobs and writes a job's result."""

from __future__ import annotations

import os

from clicktrail import cli
from clicktrail.plans import catalog


def test_named_jobs_cover_the_catalog():
    names = cli.named_jobs()
    assert "hot_event_types" in names and "stream_type_counts" in names
    assert all(not name.startswith("_") for name in names)
    assert names["top_event_types"] is catalog.top_event_types


def test_run_writes_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "top")
    assert cli.main(["run", "top_event_types", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
