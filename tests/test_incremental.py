"""The incremental refresh against a full one: late files, a restart and a replayed batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from rxmart import jobs
from rxmart.plans import refresh
from rxmart.sources.feed import FEED_SCHEMA
from rxmart.sources.tables import TableFolder
from rxmart.sources.warehouse import Warehouse
from rxmart.streaming.incremental import BatchRefresher, incremental_refresh


def values(df):
    return sorted(tuple(r) for r in df.drop("Updated_date").select(F.struct("*").cast("string")).collect())


def test_late_files_restart_and_replay_equal_a_full_refresh(spark, small, scratch):
    t = TableFolder(spark, small)
    stored = {"history": t.history(), "snapshot": t.snapshot()}
    full = Warehouse(spark, f"{scratch}/full", initial=stored)
    refresh.refresh_all(spark, t.feed(), full, jobs.NOW)
    wh = Warehouse(spark, f"{scratch}/incremental", initial=stored)
    early = F.col("source_file").contains("_rev") | (F.crc32("source_file") % 2 == 0)  # restatements before what they restate
    for part in (early, ~early):
        t.feed().where(part).coalesce(2).write.mode("append").parquet(f"{scratch}/landing")
        incremental_refresh(spark, f"{scratch}/landing", wh, f"{scratch}/checkpoint")
    BatchRefresher(wh)(t.feed().where(~early), 1)
    for name in ("history", "snapshot"):
        assert values(wh.read(name).select(*full.read(name).columns)) == values(full.read(name))


def test_whole_rows_are_kept_from_the_latest_quarter_on_only(spark, scratch):
    rows = [tuple({"HCPCS_Code": "J1", "month_year": m, "Payment_Limit": "1.06"}.get(f.name) for f in FEED_SCHEMA) for m in ("Jan.2023", "Jan.2024", "Apr.2024")]
    wh = Warehouse(spark, scratch)
    BatchRefresher(wh)(spark.createDataFrame(rows, FEED_SCHEMA), 0)
    assert [r.month_year for r in spark.read.parquet(f"{scratch}/sums/rows").collect()] == ["Apr.2024"]
    assert wh.read("history").count() == 3
