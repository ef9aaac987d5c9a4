"""The one-scan series builders equal the builders over the three series."""

from __future__ import annotations

import os

import pytest

from rxmart.operators.staging import typed_feed
from rxmart.plans import marts
from rxmart.sources.tables import TableFolder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_one_scan_series_equal_three_series(spark, data_root, folder):
    typed = typed_feed(TableFolder(spark, os.path.join(data_root, folder)).feed())
    asp, wac, awp = marts.asp_series(typed), marts.wac_series(typed), marts.awp_series(typed)
    unified = marts.unified_series(asp, wac, awp)
    assert rows(marts.unified_series_of_feed(typed).select(*unified.columns)) == rows(unified)
    spine = marts.period_spine(asp, wac, awp)
    assert rows(marts.period_spine_of_feed(typed).select(*spine.columns)) == rows(spine)
