"""Every job that has a SQL statement of its result must return the same rows."""

from __future__ import annotations

import pytest

from emporium.plans.registry import JOBS
from emporium.plans.sql import statements
from tests.compare import assert_same_rows

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    source = f"{data_root}/{folder}"
    df = JOBS[name](spark, source)
    assert_same_rows(df, source, STATEMENTS[name])
