"""Plans that keep the feed's rows where they are read, and code that the JVM compiles."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from rxmart import jobs
from rxmart.operators.keyed import first_period_rows
from rxmart.operators.ranking import exact_medians
from rxmart.operators.staging import rows_of_quarter, typed_feed
from rxmart.plans import marts, refresh
from rxmart.sources.feed import FEED_SCHEMA
from rxmart.sources.warehouse import Warehouse


def feed_of(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in FEED_SCHEMA) for r in rows], FEED_SCHEMA)


def test_typing_pass_is_short_enough_to_be_compiled(spark, scratch, capsys):
    """The JVM interprets methods of 8,000 bytes and more."""
    feed_of(spark, [{"HCPCS_Code": "J1", "month_year": "Jan.2024"}]).write.parquet(scratch)
    typed_feed(spark.read.schema(FEED_SCHEMA).parquet(scratch)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_first_month_rows_are_found_without_a_shuffle_of_the_rows(spark, capsys):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 5, 1), None]
    staged = spark.createDataFrame([("J1", d, None if d is None else (d.month - 1) // 3) for d in days], "HCPCS_Code string, period_date date, quarter_idx int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = first_period_rows(staged)
        found.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(r.period_date for r in found.collect()) == [days[0], days[1], days[3]]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_only_the_newest_months_are_sorted_for_the_consolidated_table(spark):
    rows = spark.createDataFrame(
        [("J1", dt.date(2024, m, 1)) for m in (1, 2, 3, 3, 3)] + [("J2", dt.date(2024, m, 1)) for m in (1, 1, 2)] + [("J3", None), ("J3", dt.date(2024, 1, 1))],
        "HCPCS_Code string, period_date date")
    kept = marts._newest_months(rows, F.count(F.lit(1))).groupBy("HCPCS_Code").count().collect()
    assert {r.HCPCS_Code: r["count"] for r in kept} == {"J1": 3, "J2": 3, "J3": 2}


def test_full_refresh_stores_only_the_columns_that_the_history_reads(spark, scratch):
    feed = feed_of(spark, [{"HCPCS_Code": "J1", "month_year": m, "Drug_Name": "a", "Payment_Limit": "1.06"} for m in ("Jan.2024", "Apr.2024")])
    refresh.refresh_all(spark, feed, Warehouse(spark, scratch), dt.datetime(2026, 1, 1))
    assert spark.read.parquet(f"{scratch}/typed_feed/v000001").columns == list(marts.HISTORY_INPUT)
    assert spark.read.parquet(f"{scratch}/typed_feed/v000002").count() == 1


def test_changed_codes_are_recomputed_without_a_shuffle_of_the_rows(spark, capsys):
    rows = [{"HCPCS_Code": c, "month_year": m, "ASP": a, "updatedDate": d} for c, m, a, d in (
        ("J1", "Jan.2024", "1", "2024-01-05"), ("J1", "Feb.2024", "2", "2024-11-05"), ("J2", "Jan.2024", "3", "2024-01-05"))]
    typed, since, now = typed_feed(feed_of(spark, rows), whole_texts=True), dt.date(2024, 10, 1), dt.datetime(2026, 1, 1)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        updated = refresh.refresh_changed_codes(typed, marts.consolidated_drugs(refresh.prior_feed(typed, since), now), since, now)
        updated.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(updated.collect()) == sorted(marts.consolidated_drugs(typed, now).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_slices_drop_old_months_before_they_sort_rows(spark, small, capsys):
    jobs.slice_prices(spark, small).explain()
    assert "_since" in capsys.readouterr().out


def test_reporting_tables_drop_old_months_before_they_sort_rows(spark, capsys):
    typed = typed_feed(feed_of(spark, [{"HCPCS_Code": "J1", "month_year": f"{m}.2024", "ASP": "1"} for m in ("Jan", "Feb", "Mar")]), whole_texts=True)
    now = dt.datetime(2026, 1, 1)
    table = refresh.reporting_tables(typed, typed, now)["consolidated"]
    table.explain()
    assert "_since" in capsys.readouterr().out
    assert table.collect() == marts.consolidated_drugs(typed, now).collect()


def test_one_row_per_key_sorts_only_columns_that_decide(spark, small, capsys):
    jobs.one_row_per_key(spark, small).explain()
    assert "Effect_Date" not in capsys.readouterr().out


def test_quarterly_asp_reads_the_feed_itself(spark, small):
    assert all(small in path for path in jobs.quarterly_asp(spark, small).inputFiles())


def test_first_month_rows_come_from_the_feed_itself(spark, small):
    assert all(small in path for path in jobs.first_month_rows(spark, small).inputFiles())


def test_medians_count_prices_once(spark, scratch, capsys):
    spark.sql("select 'J1' code, cast(1 as decimal(18,4)) wac, cast(2 as decimal(18,4)) awp").write.parquet(scratch)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        exact_medians(spark.read.parquet(scratch), ["code"], ["wac", "awp"]).explain()
        assert "ReusedExchange" in capsys.readouterr().out
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_rows_of_a_quarter_are_filtered_by_their_text_first(spark, scratch, capsys):
    labels = ["Jan.2024", " march.2024 ", "Apr.2024", "Feb.2023", "Foo.2024"]
    feed_of(spark, [{"HCPCS_Code": "J1", "month_year": m} for m in labels]).write.parquet(scratch)
    found = rows_of_quarter(typed_feed(spark.read.schema(FEED_SCHEMA).parquet(scratch)), 2024 * 4)
    found.explain()
    assert re.search(r"Contains\(month_year#\d+, 2024\)", capsys.readouterr().out)
    assert sorted(r.month_year for r in found.collect()) == sorted(labels[:2])
