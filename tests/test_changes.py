"""Price changes through time: versions against a rebuild for every month, and tie order of snapshots."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from rxmart import jobs
from rxmart.operators.staging import typed_feed
from rxmart.plans import changes
from rxmart.plans.reference_sql import PREVIOUS_MONTH_ASP, quarterly_history_before
from rxmart.sources.tables import TableFolder

from compare import diff, duckdb_rows


def test_versions_equal_a_rebuild_at_any_month(spark, small):
    found = {}
    for code, quarter, start, end, *values in jobs.history_versions(spark, small).collect():
        found.setdefault((code, quarter), []).append((start, end or dt.date.max, values))
    for versions in found.values():
        versions.sort()
        assert all(a[1] == b[0] and a[2] != b[2] for a, b in pairwise(versions)) and versions[-1][1] == dt.date.max
    for day in (dt.date(2016, 3, 1), dt.date(2019, 11, 1), dt.date(2023, 2, 1), dt.date(2024, 10, 1), dt.date(2100, 1, 1)):
        wanted = {(code, quarter): values for code, quarter, *values in duckdb_rows(small, quarterly_history_before(day))[1]}
        assert wanted == {key: values for key, versions in found.items() for start, end, values in versions if start <= day < end}


def test_versions_follow_an_earlier_month_that_arrives_late(spark, small):
    """Made-up rows: February first, a restatement of it, then January, then a row of February that no longer counts."""
    feed = TableFolder(spark, small).feed()
    given = [("February.2020", "20", "2020-03-05"), ("February.2020", "30", "2020-04-01"), ("January.2020", "7", "2020-06-02"), ("Feb.2020", "99", "2020-08-09")]
    texts = {"HCPCS_Code": "J1", "Drug_Name": "Drug", "LABELER_NAME": "Maker", "BILLUNITSPKG": "1"}
    rows = spark.createDataFrame(given, "month_year string, price string, loaded string")
    made = rows.select(*[
        (F.col("month_year") if c == "month_year" else F.col("price") if c == "Current_WAC_Package_Price" else F.col("loaded").cast("timestamp_ntz") if c == "loaded_at"
         else F.lit(texts.get(c)).cast("string")).alias(c) for c in feed.columns])
    found = changes.history_versions(typed_feed(made)).orderBy("valid_from").select("valid_from", "valid_to", "Median_WAC").collect()
    april, may, july = dt.date(2020, 4, 1), dt.date(2020, 5, 1), dt.date(2020, 7, 1)
    assert [tuple(r) for r in found] == [(april, may, "20.00"), (may, july, "25.00"), (july, None, "7.00")]


@pytest.mark.parametrize("job", ("pricing_snapshot", "month_snapshot"))
def test_snapshot_ties_follow_feed_order(spark, small, scratch, job):
    """Two made-up rows of one package: the feed gives the dosage before the description, so the greater dosage wins."""
    tied = TableFolder(spark, small).feed().where("month_year = 'October.2024' and HCPCS_Code is not null").limit(1).drop("HCPCS_Code_Dosage", "J_Code_Desc", "ASP_Override")
    made = [tied.withColumns({"HCPCS_Code_Dosage": F.lit(d), "J_Code_Desc": F.lit(j), "ASP_Override": F.lit(a)}) for d, j, a in (("2 MG", "A", "8"), ("1 MG", "B", "9"))]
    made[0].unionByName(made[1]).write.parquet(f"{scratch}/drug_price_feed.parquet")
    assert [r["ASP_current_quarter"] for r in getattr(jobs, job)(spark, scratch).collect()] == [Decimal(8)]


def test_spellings_keep_accents_and_symbols_apart(spark):
    names = ["Médical, Inc.", "MÉDICAL INC", "Medical Inc", "médical inc", "A+B", "A-B", "ab", "…", " "]
    valid = spark.createDataFrame([(n, f"J{i % 2}") for i, n in enumerate(names)] + [("MÉDICAL INC", "J7")], "LABELER_NAME string, HCPCS_Code string")
    found = {r["LABELER_NAME"]: tuple(r)[1:] for r in changes.manufacturer_spellings(valid).collect()}
    same = {"Médical, Inc.": 1, "MÉDICAL INC": 2, "médical inc": 1}
    assert found == {**{n: ("MÉDICAL INC", 3, k, k) for n, k in same.items()}, "A-B": ("A-B", 2, 1, 1), "ab": ("A-B", 2, 1, 1)}


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_previous_asp_comes_from_an_earlier_month(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    found = jobs.consolidated_drugs_by_period(spark, path).select(
        "HCPCS_Code", "previous_period_date", "ASP_per_Unit_Previous_Quarter", "ASP_per_Unit_Current_Quarter")
    only_spark, only_duckdb, n, _ = diff(found, path, PREVIOUS_MONTH_ASP)
    assert not only_spark and not only_duckdb and n > 0
