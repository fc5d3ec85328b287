"""The command line runs a job by name and writes its result."""

import tempfile

import pytest

from cartlake.__main__ import _jobs, main


def test_run_writes_a_job_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/usage"
    main(["run", "storage_usage", sf0001, "--out", out])
    rows = {r.zone: r.files for r in spark.read.parquet(out).collect()}
    assert sum(rows.values()) == spark.read.parquet(f"{sf0001}/lake_files.parquet").count()


def test_every_documented_job_is_reachable():
    jobs = _jobs()
    for name in ("daily_kpis", "transaction_etl", "validate_files", "stream_funnel",
                 "quality_scorecard", "lake_refresh"):
        assert name in jobs
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "/nowhere"])
