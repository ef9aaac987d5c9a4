"""Lasting stores: repeated refreshes, an evolved run log and declared text widths."""

from __future__ import annotations

from pyspark.sql import functions as F

from rxmart import jobs
from rxmart.plans import refresh, runlog
from rxmart.sources.feed import LOG_SCHEMA
from rxmart.sources.tables import TableFolder
from rxmart.sources.warehouse import Warehouse


def test_second_refresh_starts_from_the_first(spark, small, scratch):
    first, second = jobs.repeated_refreshes(spark, small, store=scratch).collect()
    assert first.inserted + first.updated > 0 and second.inserted > 0 and second.unchanged > 0
    assert second.history_rows == first.history_rows + second.inserted
    feed = TableFolder(spark, small).feed()
    nothing, again = refresh.repeated_refreshes(spark, [feed.limit(0), feed], Warehouse(spark, scratch), jobs.NOW).collect()
    assert tuple(nothing) == (1, 0, 0, 0, second.history_rows, second.snapshot_rows)
    assert tuple(again) == (2, 0, 0, second.inserted + second.updated + second.unchanged, second.history_rows, second.snapshot_rows)


def test_readers_see_the_evolved_log(spark, small, scratch):
    wh = Warehouse(spark, scratch, initial={"log": TableFolder(spark, small).log()})
    log = refresh.RunLog(wh, "manual", refresh.utc_now)
    log.write([log.event("STARTED", "made up for the test")])
    rows = wh.read_log().count()
    wh.replace("log", runlog.evolve_table(wh.read_log()))
    assert len(wh.read_log().columns) == 7 and wh.read_log().count() == rows
    log.write([log.event("COMPLETED", "made up for the test", rows_asp=1)])
    assert wh.read_log().count() == rows + 1 and wh.read_log().agg(F.count_distinct("id")).first()[0] == rows + 1
    assert Warehouse(spark, scratch).read_log().columns == [c for c in LOG_SCHEMA.names if not c.startswith("rows_")]


def test_widths_apply_only_where_all_texts_fit(spark, scratch):
    wh = Warehouse(spark, scratch)
    texts = [("é" * 5, "x" * 6, None), ("🎉" * 5, " x", None)]  # made up for the test
    wh.replace("drugs", spark.createDataFrame(texts, "a string, b string, c string"))
    report = refresh.set_text_widths(wh, "drugs", {"a": 5, "b": 5, "c": 1})
    assert [tuple(r) for r in report.collect()] == [("a", 5, 5, 0, True), ("b", 5, 6, 1, False), ("c", 1, None, 0, True)]
    stored = Warehouse(spark, scratch).read("drugs")
    assert sorted(map(tuple, stored.collect())) == sorted(texts)
    assert [f.metadata.get("__CHAR_VARCHAR_TYPE_STRING") for f in stored.schema] == ["varchar(5)", None, "varchar(1)"]
