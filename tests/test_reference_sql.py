"""Every job with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from salesstar.plans import jobs
from tests.compare import assert_same
from tests.conftest import data_dir

REFERENCE = jobs.reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, path), path, REFERENCE[name])
