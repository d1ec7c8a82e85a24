"""The command-line entry point lists the jobs and runs one to Parquet."""

import os
import tempfile

from chainlens.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"ledger", "report_suite", "stream_ledger", "nonce_gaps"} <= set(listed)
    assert "raw_tables" not in listed


def test_runs_a_job_to_parquet(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "busiest")
    folder = os.path.join(data_root, "sf0.001")
    assert main(["busiest_blocks", folder, "--output", out]) == 0
    # A session that was already running is left running.
    assert spark.read.parquet(out).count() == 8
