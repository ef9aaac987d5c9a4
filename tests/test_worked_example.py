"""A small hand-worked feed: history and snapshot values checked by hand.

The feed rows are made up for this test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rxmart.operators.staging import stage_feed, typed_feed
from rxmart.plans import marts
from rxmart.sources.feed import FEED_SCHEMA

NOW = dt.datetime(2025, 1, 1)

# code, labeler, drug, ndc, units, limit, wac pkg, awp pkg, override, month label
ROWS = [
    ("J0001", "Acme", "Alpha", "1", "10", "10.60", "100", "120", None, "January.2024"),
    ("J0001", "Acme", "Alpha", "2", "5", "10.60", "70", "N/A", "0", "January.2024"),
    ("J0001", "Acme", "Alpha", "1", "10", "99.00", "990", "990", None, "Feburary.2024"),
    ("J0001", "Acme", "Alpha", "1", "0", None, "100", "120", None, "April.2024"),
    ("J0001", "Acme", "Alpha", "1", "10", "11.00", "130", "156", None, "July.2024"),
    ("J0001", "Acme", "Alpha", "1", "10", "11.00", "140", "168", "12", "October.2024"),
    ("J0002", "Acme", "Beta", "3", "1", "21.20", "30", "36", None, "November.2024"),
    ("J0003", "Acme", "Gamma", "4", "1", "10.60", "10", "12", None, "October.2024"),
    ("J0003", "Zeta", "Gamma", "5", "1", "21.20", "20", None, None, "October.2024"),
    ("J0003", "Zeta", "Gamma", "6", "1", "31.80", "60", None, None, "October.2024"),
]
FIELDS = ("HCPCS_Code", "LABELER_NAME", "Drug_Name", "NDC2", "BILLUNITSPKG", "Payment_Limit",
          "Current_WAC_Package_Price", "Current_AWP_Package_Price", "ASP_Override", "month_year")


@pytest.fixture(scope="module")
def feed(spark):
    rows = []
    for r in ROWS:
        d = dict(zip(FIELDS, r))
        rows.append(tuple(d.get(f.name) for f in FEED_SCHEMA.fields[:-1]) + (dt.datetime(2025, 1, 1),))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_history(feed):
    h = marts.quarterly_history(stage_feed(feed), NOW)
    got = {(r.HCPCS_Code, r.Quarter): (r.Manufacturer, r.ASP, r.Median_WAC, r.Median_AWP) for r in h.collect()}
    assert got == {
        ("J0001", "Q12024"): ("Acme", "10.00", "12.00", "12.00"),
        ("J0001", "Q22024"): ("Acme", "NA", "NA", "NA"),
        ("J0001", "Q32024"): ("Acme", "10.38", "13.00", "15.60"),
        ("J0001", "Q42024"): ("Acme", "12.00", "14.00", "16.80"),
        ("J0002", "Q42024"): ("Acme", "20.00", "30.00", "36.00"),
        ("J0003", "Q42024"): ("Zeta", "25.00", "20.00", "12.00"),
    }


def _snap(rows):
    return {(r.HCPCS_Code, r.month_year): (r.ASP_current_quarter, r.ASP_prev_quarter, r.ASP_Quarterly_Change_Pct,
                                          r.Median_WAC, r.Median_AWP, r.ASP_by_WAC_ratio, r.ASP_by_AWP_ratio)
            for r in rows}


def test_latest_quarter_snapshot(feed):
    typed = typed_feed(feed)
    h = marts.quarterly_history(stage_feed(feed), NOW)
    got = _snap(marts.pricing_snapshot(typed, h, NOW).collect())
    D = Decimal
    assert got == {
        ("J0001", "October.2024"): (D("12.0000"), D("10.3800"), D("15.6069"), D("14.0000"), D("16.8000"),
                                    D("0.8571"), D("0.7143")),
        ("J0003", "October.2024"): (D("30.0000"), None, None, D("20.0000"), D("12.0000"), D("1.5000"), D("2.5000")),
    }
    all_months = _snap(marts.pricing_snapshot(typed, h, NOW, months="all").collect())
    assert set(all_months) == {("J0001", "October.2024"), ("J0003", "October.2024"), ("J0002", "November.2024")}


def test_earlier_quarter_snapshot(feed):
    typed = typed_feed(feed)
    h = marts.quarterly_history(stage_feed(feed), NOW)
    rows = marts.snapshot_rows(typed, h, marts.month_targets(typed, dt.date(2024, 7, 1)), NOW).collect()
    D = Decimal
    assert _snap(rows) == {
        ("J0001", "July.2024"): (D("10.3774"), D("10.0000"), D("3.7740"), D("13.0000"), D("15.6000"),
                                 D("0.7983"), D("0.6652")),
    }


def test_snapshot_attributes_come_from_one_row(feed):
    typed = typed_feed(feed)
    h = marts.quarterly_history(stage_feed(feed), NOW)
    row = [r for r in marts.pricing_snapshot(typed, h, NOW).collect() if r.HCPCS_Code == "J0003"][0]
    assert (row.Manufacturer, row.Payment_Limit, row.hcpcs_drug) == ("Zeta", Decimal("31.8000"), "Gamma (J0003)")
