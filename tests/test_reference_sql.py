"""Each job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from rxmart import jobs
from rxmart.plans.reference_sql import BY_QUERY

from compare import diff

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_equals_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    only_spark, only_duckdb, n_spark, n_duckdb = diff(getattr(jobs, name)(spark, path), path, BY_QUERY[name])
    assert not only_spark and not only_duckdb, (only_spark, only_duckdb)
    assert n_spark == n_duckdb
