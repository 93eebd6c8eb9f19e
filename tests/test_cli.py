"""The command-line runner writes a job's result."""

from __future__ import annotations

import os

from emporium.__main__ import main


def test_cli_writes_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "kpi")
    main(["monthly_kpi_summary", sf001, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns[0] == "year_month" and written.count() > 0
