"""Refresh jobs over a warehouse folder: reruns, failures and empty feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rxmart.operators.keyed import upsert
from rxmart.plans import marts, refresh
from rxmart.plans.marts import HISTORY_COLUMNS, HISTORY_KEYS, SNAPSHOT_COLUMNS
from rxmart.operators.staging import stage_feed, typed_feed
from rxmart.sources.tables import TableFolder
from rxmart.sources.warehouse import Warehouse

NOW = dt.datetime(2026, 1, 1)


def fixed_clock():
    return dt.datetime(2026, 1, 1, 2, 0, 0)


def warehouse(spark, folder, root):
    t = TableFolder(spark, folder)
    return t, Warehouse(spark, root, initial={"history": t.history(), "snapshot": t.snapshot(), "log": t.log()})


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_refresh_all_twice_equals_once(spark, small, scratch):
    t, wh = warehouse(spark, small, scratch)
    first = refresh.refresh_all(spark, t.feed(), wh, NOW, fixed_clock).first()
    h1 = rows(wh.read("history"), HISTORY_COLUMNS)
    s1 = rows(wh.read("snapshot"), SNAPSHOT_COLUMNS)
    second = refresh.refresh_all(spark, t.feed(), wh, NOW, fixed_clock).first()
    assert rows(wh.read("history"), HISTORY_COLUMNS) == h1
    assert rows(wh.read("snapshot"), SNAPSHOT_COLUMNS) == s1
    assert first.status == second.status == "SUCCESS"
    assert first.history_rows == second.history_rows > 0


def test_refresh_all_matches_its_definition(spark, small, scratch):
    t, wh = warehouse(spark, small, scratch)
    refresh.refresh_all(spark, t.feed(), wh, NOW, fixed_clock)
    rebuilt = marts.quarterly_history(stage_feed(t.feed()), NOW)
    merged = upsert(t.history(), rebuilt, HISTORY_KEYS)
    assert rows(wh.read("history"), HISTORY_COLUMNS) == rows(merged, HISTORY_COLUMNS)
    new_rows = marts.pricing_snapshot(typed_feed(t.feed()), merged, NOW)
    want = marts.retain_latest_quarter(upsert(t.snapshot(), new_rows, ("HCPCS_Code", "month_year")))
    assert rows(wh.read("snapshot"), SNAPSHOT_COLUMNS) == rows(want, SNAPSHOT_COLUMNS)
    # Retention leaves one parsed quarter plus labels that do not parse.
    snap = wh.read("snapshot").select(marts.C.quarter_index(marts.C.parse_period("month_year")).alias("q"))
    assert snap.where(F.col("q").isNotNull()).select("q").distinct().count() == 1


class FailingSnapshotWrites(Warehouse):
    """A warehouse whose snapshot writes fail, as a lost storage node would."""

    def stage_version(self, name, df, partition_by=(), sort_by=()):
        if name == "snapshot":
            raise OSError("made-up storage failure for the test")
        return super().stage_version(name, df, partition_by, sort_by)


def test_failure_keeps_previous_tables_and_logs(spark, small, scratch):
    t, wh = warehouse(spark, small, scratch)
    refresh.refresh_all(spark, t.feed(), wh, NOW, fixed_clock)
    before = rows(wh.read("history"), HISTORY_COLUMNS)
    later = dt.datetime(2027, 1, 1)
    failing = FailingSnapshotWrites(spark, scratch, initial=wh.initial)
    with pytest.raises(OSError):
        refresh.refresh_all(spark, t.feed(), failing, later, fixed_clock)
    # The history written before the failure never became current.
    assert rows(wh.read("history"), HISTORY_COLUMNS) == before
    statuses = [r.status for r in wh.read_log().orderBy("id").collect()]
    assert statuses[-1] == "FAILED" and "COMPLETED" in statuses


def test_empty_feed_changes_nothing(spark, small, scratch):
    t, wh = warehouse(spark, small, scratch)
    out = refresh.refresh_all(spark, t.feed().where(F.lit(False)), wh, NOW, fixed_clock).first()
    assert (out.quarters_processed, out.history_rows, out.snapshot_rows) == (0, 0, 0)
    assert wh.current_paths() == {}


def test_missing_history_counts_as_empty(spark, small, scratch):
    t = TableFolder(spark, small)
    wh = Warehouse(spark, scratch)
    out = refresh.refresh_all(spark, t.feed(), wh, NOW, fixed_clock).first()
    assert out.history_rows == wh.read("history").count()


def test_refresh_quarter_then_latest(spark, small, scratch):
    t, wh = warehouse(spark, small, scratch)
    out = refresh.refresh_quarter(spark, t.feed(), wh, NOW, dt.date(2024, 10, 1), fixed_clock).first()
    assert out.quarter == "Q42024" and out.history_rows > 0
    hist = wh.read("history")
    assert hist.where(F.col("Quarter") == "Q42024").where(F.col("Updated_date") == F.lit(NOW)).count() == out.history_rows


def test_reporting_tables_logged(spark, small, scratch):
    t, wh = warehouse(spark, small, scratch)
    out = {r.table_name: r.row_count for r in refresh.refresh_reporting_tables(spark, t.feed(), wh, NOW,
                                                                                 fixed_clock).collect()}
    assert set(out) == {"consolidated", "asp", "wac", "awp", "unified"}
    last = wh.read_log().orderBy(F.col("id").desc()).first()
    assert (last.refresh_type, last.status, last.rows_asp) == ("daily_auto", "SUCCESS", out["asp"])


def test_changed_codes_equal_full_rebuild(spark, small):
    t = TableFolder(spark, small)
    typed = typed_feed(t.feed())
    since = dt.date(2024, 10, 1)
    prior = marts.consolidated_drugs(refresh.prior_feed(typed, since), NOW)
    updated = refresh.refresh_changed_codes(typed, prior, since, NOW)
    full = marts.consolidated_drugs(typed, NOW)
    changed = refresh.changed_codes(typed, since)
    a = rows(updated.join(changed, "HCPCS_Code", "left_semi"), updated.columns)
    b = rows(full.join(changed, "HCPCS_Code", "left_semi"), full.columns)
    assert a == b and len(a) > 0
    assert os.path.isdir(small)
