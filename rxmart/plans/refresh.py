"""Refresh jobs: build the reporting tables and publish them to a warehouse.

A full refresh is one pass over the feed, not a loop over quarters: a
history row depends only on its own quarter and the snapshot only on the
latest quarter plus earlier history, so Spark computes every quarter in
parallel. Intermediate results that are read more than once are written as
table versions and read back, which also cuts their lineage; nothing is
cached on executors, so a lost executor only costs a recomputed task.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rxmart.operators.keyed import change_counts, upsert
from rxmart.operators.staging import rows_of_quarter, stage_feed, typed_feed
from rxmart.plans import marts
from rxmart.plans.marts import CODE, HISTORY_COLUMNS, HISTORY_KEYS, HISTORY_VALUES, SNAPSHOT_COLUMNS, SNAPSHOT_KEYS
from rxmart.sources.feed import LOG_SCHEMA
from rxmart.sources.warehouse import Warehouse

HISTORY_LAYOUT = {"partition_by": ("Quarter",), "sort_by": (CODE,)}
SNAPSHOT_LAYOUT = {"sort_by": (CODE, "month_year")}
SERIES_LAYOUT = {"sort_by": (CODE, "Date")}


class RunLog:
    """Appends the events of one run to the warehouse's run log."""

    def __init__(self, wh: Warehouse, refresh_type: str, clock: Callable[[], _dt.datetime]):
        self.wh = wh
        self.refresh_type = refresh_type
        self.clock = clock
        log = wh.read_log()
        if log is None:
            top_id, top_run = 0, 0
        else:
            r = log.agg(F.max("id").alias("i"), F.max("run_id").alias("r")).first()
            top_id, top_run = r["i"] or 0, r["r"] or 0
        self.run_id = top_run + 1
        self._next_id = top_id + 1

    def write(self, events: list[dict]) -> None:
        rows = []
        for e in events:
            row = {f.name: None for f in LOG_SCHEMA.fields}
            row.update(e)
            row["id"] = self._next_id
            row["run_id"] = self.run_id
            row["refresh_type"] = self.refresh_type
            self._next_id += 1
            rows.append(tuple(row[f.name] for f in LOG_SCHEMA.fields))
        self.wh.append_log(self.wh.spark.createDataFrame(rows, LOG_SCHEMA))

    def event(self, status: str, message: str, started: _dt.datetime | None = None,
              completed: _dt.datetime | None = None, **counts) -> dict:
        return {"status": status, "message": message, "started_at": started or self.clock(),
                "completed_at": completed, **counts}


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _typed_once(wh: Warehouse, typed: DataFrame) -> DataFrame:
    """Write the typed feed once as a scratch version; every branch reads it back."""
    path = wh.stage_version("typed_feed", typed)
    return wh.read_version(path, typed.columns)


def _rebuild_history(wh: Warehouse, staged: DataFrame, now) -> tuple[str, DataFrame]:
    """Rebuild the feed's history and keep it as a version for reuse."""
    path = wh.stage_version("history_rebuilt", marts.quarterly_history(staged, now), **HISTORY_LAYOUT)
    return path, wh.read_version(path, HISTORY_COLUMNS)


def _merge_history(wh: Warehouse, rebuilt: DataFrame) -> tuple[str, DataFrame]:
    merged = upsert(wh.read("history"), rebuilt, HISTORY_KEYS).select(*HISTORY_COLUMNS)
    path = wh.stage_version("history", merged, **HISTORY_LAYOUT)
    return path, wh.read_version(path, HISTORY_COLUMNS)


def _merge_snapshot(wh: Warehouse, new_rows: DataFrame) -> str:
    stored = wh.read("snapshot")
    if stored is not None:
        stored = stored.select(*SNAPSHOT_COLUMNS)
    merged = marts.retain_latest_quarter(upsert(stored, new_rows, SNAPSHOT_KEYS))
    return wh.stage_version("snapshot", merged, **SNAPSHOT_LAYOUT)


REFRESH_RESULT = StructType([
    StructField("status", StringType()), StructField("quarters_processed", LongType()),
    StructField("history_rows", LongType()), StructField("snapshot_rows", LongType()),
    StructField("duration_seconds", LongType()),
])


def refresh_all(spark: SparkSession, feed: DataFrame, wh: Warehouse, now: _dt.datetime,
                clock: Callable[[], _dt.datetime] = utc_now, replace_snapshot: bool = False) -> DataFrame:
    """Full refresh: every quarter's history merged, then the latest-quarter snapshot.

    Writes the merged history and the snapshot (upserted, then retention to
    the latest quarter; or replaced when ``replace_snapshot``) and commits
    both together. Logs ``STARTED``, one ``COMPLETED_QUARTER`` per quarter and
    ``COMPLETED``; on failure logs ``FAILED``, leaves the previous tables
    current and raises. An empty feed changes no table.
    """
    started = clock()
    t0 = time.monotonic()
    log = RunLog(wh, "manual", clock)
    log.write([log.event("STARTED", "Full refresh of every quarter in the feed", started)])
    try:
        typed = typed_feed(feed)
        staged = _typed_once(wh, typed.select(*marts.HISTORY_INPUT))
        rebuilt_path, rebuilt = _rebuild_history(wh, staged, now)
        per_quarter = rebuilt.groupBy("Quarter").agg(F.count(F.lit(1)).alias("n")).collect()
        history_rows = sum(r["n"] for r in per_quarter)
        if history_rows == 0:
            log.write([log.event("COMPLETED", "Feed has no dated rows; tables unchanged", started, clock())])
            return spark.createDataFrame([("SUCCESS", 0, 0, 0, int(time.monotonic() - t0))], REFRESH_RESULT)
        hpath, merged = _merge_history(wh, rebuilt)
        latest = staged.agg(F.max("quarter_idx")).first()[0]
        new_rows = marts.pricing_snapshot(_typed_once(wh, rows_of_quarter(typed, latest)), merged, now)
        if replace_snapshot:
            spath = wh.stage_version("snapshot", new_rows, **SNAPSHOT_LAYOUT)
        else:
            spath = _merge_snapshot(wh, new_rows)
        snapshot_rows = wh.read_version(spath, SNAPSHOT_COLUMNS).count()
        wh.commit({"history": hpath, "snapshot": spath, "history_rebuilt": rebuilt_path})
    except Exception as exc:
        log.write([log.event("FAILED", f"Refresh failed: {exc}", started, clock())])
        raise
    # The new tables are current from here on, so an error below is no failed refresh.
    finished = clock()
    quarters = sorted(per_quarter, key=lambda r: (r["Quarter"][2:], r["Quarter"][1]))
    events = [
        log.event("COMPLETED_QUARTER", f"{r['Quarter']}: {r['n']} history rows", started, finished)
        for r in quarters
    ]
    events.append(log.event("COMPLETED", f"{len(quarters)} quarters, {history_rows} history rows, "
                                         f"{snapshot_rows} snapshot rows", started, finished))
    log.write(events)
    return spark.createDataFrame(
        [("SUCCESS", len(quarters), history_rows, snapshot_rows, int(time.monotonic() - t0))], REFRESH_RESULT)


def repeated_refreshes(spark: SparkSession, feeds: list[DataFrame], wh: Warehouse, now: _dt.datetime,
                       clock: Callable[[], _dt.datetime] = utc_now) -> DataFrame:
    """Full refreshes one after the other on one store, each starting from the tables the last one left.

    One row per refresh: how many of its history keys were new to the store,
    held other values or the same ones, and the rows of both tables after it. A
    feed without dated rows changes nothing and counts no keys.
    """
    rows = []
    for run, feed in enumerate(feeds, start=1):
        before = wh.read("history")
        changed = refresh_all(spark, feed, wh, now, clock).first()["history_rows"] > 0
        counts = tuple(change_counts(before, wh.read("history_rebuilt"), HISTORY_KEYS, HISTORY_VALUES).first()) if changed else (0, 0, 0)
        tables = [wh.read(name) for name in ("history", "snapshot")]
        rows.append((run, *counts, *(0 if table is None else table.count() for table in tables)))
    return spark.createDataFrame(rows, "run int, inserted long, updated long, unchanged long, history_rows long, snapshot_rows long")


def set_text_widths(wh: Warehouse, name: str, widths: dict[str, int]) -> DataFrame:
    """Rewrite a stored table with declared widths for its text columns, every row and text whole.

    Widths count characters. A column with a longer text keeps its type. They
    are declared as Spark's own tables do it, so catalogs and database writers
    see ``varchar`` columns. Returns a row per column: its width, its longest
    text, the number of texts that don't fit and whether the width was applied.
    """
    table = wh.read(name)
    found = table.agg(*[x for c, width in widths.items() for x in (
        F.max(F.length(c)).cast("long"), F.count_if(F.length(c) > width))]).first()
    rows = [(c, width, found[2 * i], found[2 * i + 1], found[2 * i + 1] == 0) for i, (c, width) in enumerate(widths.items())]
    fitting = {c: width for c, width, _, _, applied in rows if applied}
    wh.replace(name, table.select(*[
        F.col(c).alias(c, metadata={"__CHAR_VARCHAR_TYPE_STRING": f"varchar({fitting[c]})"}) if c in fitting else F.col(c) for c in table.columns]))
    return wh.spark.createDataFrame(rows, "column_name string, width int, longest long, too_long long, applied boolean")


QUARTER_RESULT = StructType([
    StructField("quarter", StringType()), StructField("snapshot_rows", LongType()),
    StructField("history_rows", LongType()),
])


def refresh_quarter(spark: SparkSession, feed: DataFrame, wh: Warehouse, now: _dt.datetime,
                    quarter_start: _dt.date | None = None,
                    clock: Callable[[], _dt.datetime] = utc_now) -> DataFrame:
    """Refresh one quarter: its history rows and its first-month snapshot rows.

    The quarter's history is rebuilt and upserted; the snapshot rows of the
    quarter's first month take their previous ASP from the updated history,
    are upserted, and retention keeps the latest quarter. Defaults to the
    latest staged quarter.
    """
    started = clock()
    log = RunLog(wh, "manual", clock)
    try:
        typed = typed_feed(feed)
        if quarter_start is None:
            latest = typed.where(F.col("period_date").isNotNull()).agg(F.max("period_date").alias("d")).first()["d"]
            if latest is None:
                return spark.createDataFrame([], QUARTER_RESULT)
            quarter_start = _dt.date(latest.year, 3 * ((latest.month - 1) // 3) + 1, 1)
        q_idx = quarter_start.year * 4 + (quarter_start.month - 1) // 3
        label = f"Q{(quarter_start.month - 1) // 3 + 1}{quarter_start.year}"
        typed = _typed_once(wh, rows_of_quarter(typed, q_idx))
        staged = typed.select(*stage_feed(feed).columns)
        rebuilt_path, rebuilt = _rebuild_history(wh, staged, now)
        hpath, merged = _merge_history(wh, rebuilt)
        targets = marts.month_targets(typed, quarter_start)
        new_rows = marts.snapshot_rows(typed, merged, targets, now).select(*SNAPSHOT_COLUMNS)
        npath = wh.stage_version("snapshot_built", new_rows, **SNAPSHOT_LAYOUT)
        built = wh.read_version(npath, SNAPSHOT_COLUMNS)
        spath = _merge_snapshot(wh, built)
        snapshot_rows = built.count()
        history_rows = rebuilt.count()
        wh.commit({"history": hpath, "snapshot": spath})
    except Exception as exc:
        log.write([log.event("FAILED", f"Quarter refresh failed: {exc}", started, clock())])
        raise
    log.write([log.event("COMPLETED_QUARTER", f"{label}: {snapshot_rows} pricing rows, {history_rows} history rows",
                         started, clock())])
    return spark.createDataFrame([(label, snapshot_rows, history_rows)], QUARTER_RESULT)


def rebuild_snapshot(spark: SparkSession, feed: DataFrame, wh: Warehouse, now: _dt.datetime,
                     clock: Callable[[], _dt.datetime] = utc_now) -> DataFrame:
    """Replace the snapshot (history kept and merged) and report its months."""
    refresh_all(spark, feed, wh, now, clock, replace_snapshot=True)
    snap = wh.read("snapshot")
    return snap.groupBy("month_year").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(CODE).alias("codes"))


REPORTING_RESULT = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def reporting_tables(typed: DataFrame, prices: DataFrame, now) -> dict[str, DataFrame]:
    asp = marts.asp_series(prices)
    wac = marts.wac_series(prices)
    awp = marts.awp_series(prices)
    return {
        "consolidated": marts.consolidated_of_newest(typed, now),
        "asp": asp,
        "wac": wac,
        "awp": awp,
        "unified": marts.unified_series(asp, wac, awp),
    }


def refresh_reporting_tables(spark: SparkSession, feed: DataFrame, wh: Warehouse, now: _dt.datetime,
                             clock: Callable[[], _dt.datetime] = utc_now) -> DataFrame:
    """Replace the consolidated table, the three series and the unified table.

    The drug class lookup is left alone. All five versions are committed
    together, then one ``daily_auto`` event records the first four counts.
    """
    started = clock()
    log = RunLog(wh, "daily_auto", clock)
    try:
        typed = typed_feed(feed, whole_texts=True)
        tables = reporting_tables(typed, _typed_once(wh, typed.select(*marts.SERIES_INPUT)), now)
        layout = {"consolidated": {"sort_by": (CODE,)}, "unified": {"sort_by": (CODE, "date")}}
        paths = {name: wh.stage_version(name, df, **layout.get(name, SERIES_LAYOUT)) for name, df in tables.items()}
        counts = {name: wh.read_version(path, tables[name].columns).count() for name, path in paths.items()}
        wh.commit(paths)
    except Exception as exc:
        log.write([log.event("FAILED", f"Reporting refresh failed: {exc}", started, clock())])
        raise
    log.write([log.event(
        "SUCCESS", "Reporting tables rebuilt", started, clock(),
        rows_consolidated=counts["consolidated"], rows_asp=counts["asp"], rows_wac=counts["wac"],
        rows_awp=counts["awp"])])
    return spark.createDataFrame(list(counts.items()), REPORTING_RESULT)


def changed_codes(typed: DataFrame, since: _dt.date) -> DataFrame:
    updated = F.try_to_date(F.col("updatedDate"), "yyyy-MM-dd")
    return typed.where(updated >= F.lit(since).cast("date")).select(CODE).distinct()


def refresh_changed_codes(typed: DataFrame, prior: DataFrame, since: _dt.date, now) -> DataFrame:
    """Recompute consolidated rows of codes updated since ``since`` from all their rows.

    The codes are broadcast, so that no task has to read all rows of a large code.
    """
    changed = F.broadcast(changed_codes(typed, since))
    rebuilt = marts.consolidated_of_newest(typed.join(changed, CODE, "left_semi"), now)
    kept = prior.join(changed, CODE, "left_anti")
    return kept.unionByName(rebuilt.select(*prior.columns))


def prior_feed(typed: DataFrame, since: _dt.date) -> DataFrame:
    """The feed as it stood before ``since``: rows updated on or after it removed."""
    updated = F.try_to_date(F.col("updatedDate"), "yyyy-MM-dd")
    return typed.where(updated.isNull() | (updated < F.lit(since).cast("date")))
