"""Unit-price positions equal a full sort per group, package ids aside."""

from __future__ import annotations

import os

import pytest

from rxmart import jobs
from rxmart.plans.reference_sql import RANK_UNIT_PRICE_POSITIONS

from compare import diff


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_rank_unit_prices_positions(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    ranked = jobs.rank_unit_prices(spark, path).select("HCPCS_Code", "month_year", "WAC_per_unit", "rn", "n")
    only_spark, only_duckdb, n_spark, n_duckdb = diff(ranked, path, RANK_UNIT_PRICE_POSITIONS)
    assert not only_spark and not only_duckdb, (only_spark, only_duckdb)
    assert n_spark == n_duckdb
