"""Texts, times and missing tables that sample tables seldom hold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxmart import jobs
from rxmart.functions import columns as C
from rxmart.operators.staging import stage_feed, typed_feed
from rxmart.plans.marts import consolidated_drugs, now_lit
from rxmart.sources.tables import TableFolder


def test_patterns_end_with_the_text(spark):
    df = spark.createDataFrame([("1/5/2024\n", "12\n", "July.2024\t"), ("1/5/2024", "12", " July.2024\n")], "d string, n string, m string")
    rows = df.select(C.parse_effect_date("d"), C.parse_decimal("n").cast("string"), C.parse_period("m")).collect()
    july = dt.date(2024, 7, 1)
    assert [tuple(r) for r in rows] == [(None, None, july), (dt.date(2024, 1, 5), "12.0000", july)]


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(now_lit(dt.datetime(2026, 1, 1)).cast("string")).first()[0] == "2026-01-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_the_staged_table_cuts_texts(spark, small):
    feed = TableFolder(spark, small).feed().withColumn("J_Code_Desc", F.repeat(F.lit("x"), 900))
    assert stage_feed(feed).select(F.max(F.length("J_Code_Desc"))).first()[0] == 500
    whole = consolidated_drugs(typed_feed(feed, whole_texts=True), jobs.NOW)
    assert whole.select(F.min(F.length("J_Code_Desc"))).first()[0] == 900


def test_consolidated_rows_are_limited_before_the_shuffle(spark, small):
    plan = jobs.consolidated_drugs(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Join" not in plan


@pytest.fixture()
def feed_only(spark, small, scratch) -> str:
    TableFolder(spark, small).feed().write.parquet(f"{scratch}/drug_price_feed.parquet")
    return scratch


def test_refreshes_start_without_stored_tables_and_take_up_their_store(spark, feed_only):
    store = f"{feed_only}/store"
    first = jobs.refresh_all(spark, feed_only, store=store).first()
    kept = jobs.upsert_history_changed_only(spark, feed_only, now=dt.datetime(2027, 1, 1), store=store)
    assert first["history_rows"] == kept.count() > 0
    assert kept.where(F.col("Updated_date") > F.lit("2026-06-01").cast("timestamp_ntz")).isEmpty()
