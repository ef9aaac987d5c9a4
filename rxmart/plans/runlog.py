"""Queries over the append-only run log.

Events are only appended; the state of a run is read from its events (the
greatest id wins), never updated in place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

LOG_COLUMNS = ("id", "run_id", "refresh_type", "status", "message", "started_at", "completed_at")
COUNT_COLUMNS = ("rows_consolidated", "rows_asp", "rows_wac", "rows_awp")
TERMINAL = ("COMPLETED", "FAILED", "SUCCESS")


def recent_log_entries(log: DataFrame, n: int = 10, errors_only: bool = False) -> DataFrame:
    rows = log.where(F.col("status").isin("ERROR", "FAILED")) if errors_only else log
    return rows.select(*LOG_COLUMNS).orderBy(F.col("started_at").desc_nulls_last(), F.col("id").desc()).limit(n)


def refresh_progress(log: DataFrame) -> DataFrame:
    done = F.col("status") == "COMPLETED"
    return log.agg(
        F.count_if(F.col("status") == "COMPLETED_QUARTER").alias("completed_quarters"),
        F.max(F.when(done, F.struct(F.col("completed_at").isNotNull(), "completed_at", "id", "run_id"))).alias("_last"),
    ).select(
        "completed_quarters",
        F.col("_last.run_id").alias("last_completed_run"),
        F.col("_last.completed_at").alias("last_completed_at"),
    )


def run_status(log: DataFrame) -> DataFrame:
    return log.groupBy("run_id").agg(
        F.max_by(F.struct("status", "message"), "id").alias("_last"),
        F.min("started_at").alias("first_started"),
        F.max("completed_at").alias("last_completed"),
        F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.count_if(F.col("status") == "COMPLETED_QUARTER").alias("quarters_done"),
    ).select("run_id", "_last.status", "_last.message", "first_started", "last_completed", "errors", "quarters_done")


def runs_on_day(log: DataFrame, day: _dt.date) -> DataFrame:
    runs = log.groupBy("run_id").agg(
        F.max_by(F.struct("refresh_type", "status"), "id").alias("_last"),
        F.min("started_at").alias("started"),
        F.max("completed_at").alias("finished"),
        *[F.max(c).alias(c) for c in COUNT_COLUMNS],
    )
    return runs.where(F.to_date("started") == F.lit(day).cast("date")).select(
        "run_id", "_last.refresh_type", "_last.status", "started", "finished",
        F.timestamp_diff("SECOND", F.col("started"), F.col("finished")).cast(LongType()).alias("duration_seconds"),
        *COUNT_COLUMNS,
    )


def open_runs(log: DataFrame) -> DataFrame:
    runs = log.groupBy("run_id").agg(
        F.min(F.when(F.col("status") == "STARTED", F.col("started_at"))).alias("started_at"),
        F.count_if(F.col("status") == "STARTED").alias("_starts"),
        F.count_if(F.col("status").isin(*TERMINAL)).alias("_ends"),
        F.max_by("status", "id").alias("last_status"),
        F.count(F.lit(1)).alias("events"),
    )
    return runs.where((F.col("_starts") > 0) & (F.col("_ends") == 0)).select("run_id", "started_at", "last_status", "events")


def evolve_table(df: DataFrame, drop: tuple[str, ...] = COUNT_COLUMNS) -> DataFrame:
    """Drop columns if present (an absent column is not an error)."""
    return df.drop(*[c for c in drop if c in df.columns])
