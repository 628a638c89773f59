"""Idempotency tests for jobs rerun against the same warehouse."""

import shutil

import pyarrow.parquet as pq
import pytest

from foyer.plans import names
from foyer.queries.catalog import JOBS
from tests.support.checks import assert_same_rows, values


@pytest.mark.parametrize("job", ["dim_pass_plan", "dim_customer_initial_load"])
def test_job_is_idempotent(spark, messy_dir, warehouse, job):
    first_result = JOBS[job](spark, messy_dir, warehouse.root).toArrow()
    assert_same_rows(JOBS[job](spark, messy_dir, warehouse.root), first_result)
