"""Runnable jobs: one function per report, table build or refresh.

Each job takes a Spark session and the folder holding the warehouse's
Parquet tables (``drug_price_feed``, ``drug_class``, ``price_history``,
``price_snapshot``, ``refresh_log``) and returns a DataFrame. Jobs that
write tables write them to ``store``, a folder that later runs take up again
(by default a fresh one below the session's checkpoint folder), and return what
they read back. Parameters default to values that
make a run repeatable (a fixed ``now``), and every default can be overridden
by keyword.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.functions import columns as C
from rxmart.operators import keyed, staging
from rxmart.plans import audits, changes, marts, refresh, reports, runlog
from rxmart.plans.marts import CODE, HISTORY_COLUMNS, HISTORY_KEYS, HISTORY_VALUES, SNAPSHOT_COLUMNS
from rxmart.sources import lookup, tables
from rxmart.sources.tables import TableFolder
from rxmart.sources.warehouse import Warehouse
from rxmart.sources.workspace import materialize, new_job_folder

NOW = _dt.datetime(2026, 1, 1)
"""Default refresh time stamped on rebuilt rows, fixed so reruns repeat."""
AS_OF = _dt.date(2025, 1, 1)
"""Default end (exclusive) of the one-year trend window."""
LATE_CUTOFF = _dt.datetime(2024, 1, 1)
"""Default load-time cutoff for the late-restatement report."""
CHANGED_SINCE = _dt.date(2024, 10, 1)
"""Default start of the changed-code window for the incremental legacy refresh."""
CONSOLIDATED_WIDTHS = {"Brand_name": 18000, "Concat": 18100, "Short_Description": 300, "J_Code_Desc": 450}
"""Declared widths of the consolidated table's long texts."""
SEARCH_TERMS = ("mg",)
"""Default label search terms."""


def _t(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


def _typed(spark, folder) -> DataFrame:
    return staging.typed_feed(_t(spark, folder).feed(), whole_texts=True)


def _staged(spark, folder) -> DataFrame:
    return staging.stage_feed(_t(spark, folder).feed())


def _typed_once(spark, folder, whole_texts: bool = False) -> DataFrame:
    """The typed feed written once, for jobs that read it in several branches."""
    return materialize(staging.typed_feed(_t(spark, folder).feed(), whole_texts), "typed-feed")


def _staged_once(spark, folder, columns: Sequence[str] = staging.STAGED_COLUMNS) -> DataFrame:
    """The staged columns that a job needs written once, for jobs that read them in several branches."""
    return materialize(staging.stage_feed(_t(spark, folder).feed()).select(*columns), "staged-feed")


def _warehouse(spark: SparkSession, folder: str, name: str, store: str | None = None) -> Warehouse:
    """The tables a job writes: those in ``store`` as the last run left them, else a fresh copy of ``folder``'s.

    A table that neither has counts as empty.
    """
    t = _t(spark, folder)
    stored = {"history": (tables.HISTORY, t.history), "snapshot": (tables.SNAPSHOT, t.snapshot), "log": (tables.LOG, t.log)}
    return Warehouse(spark, store or new_job_folder(spark, name),
                     initial={key: read() for key, (table, read) in stored.items() if t.has(table)})


def _feed_history(spark, folder, now=NOW) -> DataFrame:
    return marts.quarterly_history(_staged_once(spark, folder, marts.HISTORY_INPUT), now)


# ---------------------------------------------------------------- scans and columns


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).feed()


def valid_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return staging.valid_rows(_t(spark, folder).feed()).select(
        CODE, "LABELER_NAME", "NDC2", "month_year", "Payment_Limit", "Current_WAC_Package_Price", "source_file",
        "loaded_at")


def stage_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder)


def parse_period(spark: SparkSession, folder: str) -> DataFrame:
    return audits.parsed_labels(_t(spark, folder).feed())


def quarter_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.quarter_keys(_staged(spark, folder))


def parse_effect_date(spark: SparkSession, folder: str) -> DataFrame:
    return audits.effect_dates(_t(spark, folder).feed())


def unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder).select(CODE, "NDC2", "month_year", "WAC_per_unit", "AWP_per_unit")


def derived_asp(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder).select(CODE, "NDC2", "month_year", "ASP")


def listed_asp(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder).select(CODE, "NDC2", "month_year", F.col("listed_ASP").alias("listed_asp"))


def drug_label(spark: SparkSession, folder: str) -> DataFrame:
    return audits.drug_labels(staging.valid_rows(_t(spark, folder).feed()))


def last_price_change(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder).select(
        CODE, "NDC2", "month_year",
        C.last_price_change("Current_WAC_Effect_Date", "Current_AWP_Effect_Date").alias("last_change"))


def history_measures(spark: SparkSession, folder: str) -> DataFrame:
    return marts.history_numbers(_t(spark, folder).history()).select(
        CODE, "Quarter", "quarter_idx", "asp", "median_wac", "median_awp")


# ---------------------------------------------------------------- aggregates and windows


def monthly_medians(spark: SparkSession, folder: str) -> DataFrame:
    # Every branch of the median plan reads one shared value-count exchange,
    # so the feed is typed once without writing it first.
    return marts.monthly_medians(_staged(spark, folder))


def first_month_rows(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.first_period_rows(_staged(spark, folder)).select(
        CODE, "Quarter", "period_date", "Manufacturer", "NDC2", "ASP", "WAC_per_unit", "AWP_per_unit")


def quarterly_medians(spark: SparkSession, folder: str) -> DataFrame:
    first = keyed.first_period_rows(_staged(spark, folder))
    keys = first.select(CODE, "Quarter").distinct()
    med = marts.quarterly_medians(first)
    return keys.join(med, [CODE, "Quarter"], "left").select(
        CODE, "Quarter",
        C.round_to(F.col("WAC_per_unit_median"), C.PRICE).alias("median_wac"),
        C.round_to(F.col("AWP_per_unit_median"), C.PRICE).alias("median_awp"))


def quarterly_asp(spark: SparkSession, folder: str) -> DataFrame:
    return marts.quarterly_asp(keyed.first_period_rows(_staged(spark, folder)))


def quarter_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return audits.quarter_calendar(_staged(spark, folder))


def feed_extent(spark: SparkSession, folder: str) -> DataFrame:
    return audits.feed_extent(_staged(spark, folder))


def one_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    # Columns after the override in the order of preference can't change what is returned.
    staged = _staged(spark, folder).select(
        CODE, "month_year", "Manufacturer", "Drug_Name", "NDC2", "J_Code_Desc", "HCPCS_Code_Dosage", "BILLUNITSPKG", "Payment_Limit",
        "ASP_Override", "ASP")
    best = keyed.one_row_per_key(staged, [CODE, "month_year"], staging.STAGED_PREFERENCE)
    return best.select(CODE, "month_year", "Manufacturer", "Drug_Name", "NDC2", "ASP", "Payment_Limit")


def months_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return audits.months_by_quarter(_t(spark, folder).snapshot())


def distinct_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["HCPCS_Code", "Manufacturer", "Drug_Name", "HCPCS_Code_Dosage", "BILLUNITSPKG", "Payment_Limit",
            "ASP_Override", "ASP", "Current_WAC_Effect_Date", "Current_AWP_Effect_Date", "J_Code_Desc",
            "month_name", "year_name", "month_year", "period_date", "Quarter"]
    return _staged(spark, folder).select(*cols).distinct()


def rank_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    return marts.rank_unit_prices(_staged_once(spark, folder, (CODE, "month_year", "WAC_per_unit", "NDC2")))


def recency_rank(spark: SparkSession, folder: str) -> DataFrame:
    return marts.recency_rank(_staged_once(spark, folder))


# ---------------------------------------------------------------- audits


def month_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.month_format_profile(_t(spark, folder).feed())


def month_separator_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.month_separator_counts(_t(spark, folder).feed())


def quarter_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.quarter_profile(_staged(spark, folder))


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.table_summary(_t(spark, folder).snapshot())


def month_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return audits.month_distribution(_t(spark, folder).snapshot())


def duplicate_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audits.duplicate_key_counts(t.feed(), t.history(), t.snapshot())


def grain_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audits.grain_comparison(t.snapshot(), t.history())


def code_drilldown(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return audits.code_drilldown(t.snapshot(), t.history(), code)


def latest_feed_month(spark: SparkSession, folder: str) -> DataFrame:
    return audits.latest_feed_month(_staged(spark, folder))


def code_reconciliation(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    feed = _t(spark, folder).feed()
    return audits.code_reconciliation(staging.valid_rows(feed), marts.consolidated_drugs(_typed(spark, folder), now))


def table_freshness(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    t = _t(spark, folder)
    return audits.table_freshness(t.feed(), t.history(), t.snapshot(), t.log(), now)


def snapshot_change_check(spark: SparkSession, folder: str) -> DataFrame:
    return audits.snapshot_change_check(_t(spark, folder).snapshot())


def snapshot_ratio_check(spark: SparkSession, folder: str) -> DataFrame:
    return audits.snapshot_ratio_check(_t(spark, folder).snapshot())


def shared_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audits.shared_codes(t.snapshot(), t.history())


def orphan_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audits.orphan_codes(t.snapshot(), t.history())


def quarter_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audits.quarter_coverage_gaps(t.history(), t.snapshot())


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audits.table_row_counts({
        "drug_price_feed": t.feed(), "drug_class": t.drug_class(), "price_history": t.history(),
        "price_snapshot": t.snapshot(), "refresh_log": t.log(),
    })


def retention_preview(spark: SparkSession, folder: str) -> DataFrame:
    return audits.retention_preview(_t(spark, folder).snapshot())


def rejected_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.rejected_feed_rows(_t(spark, folder).feed())


def unclassified_codes(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    t = _t(spark, folder)
    typed = _typed_once(spark, folder)
    snap = marts.pricing_snapshot(typed, marts.quarterly_history(typed.select(*staging.STAGED_COLUMNS), now), now)
    return audits.unclassified_codes(snap, lookup.one_class_per_code(t.drug_class()))


# ---------------------------------------------------------------- history and snapshot


def quarterly_history(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    return _feed_history(spark, folder, now)


def pricing_snapshot(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    typed = _typed_once(spark, folder)
    history = marts.quarterly_history(typed.select(*staging.STAGED_COLUMNS), now)
    return marts.pricing_snapshot(typed, history, now)


def pricing_snapshot_all_months(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    typed = _typed_once(spark, folder)
    history = marts.quarterly_history(typed.select(*staging.STAGED_COLUMNS), now)
    return marts.pricing_snapshot(typed, history, now, months="all").select(
        CODE, "month_year", "Manufacturer", "ASP_current_quarter", "ASP_prev_quarter", "ASP_Quarterly_Change_Pct",
        "Median_WAC", "Median_AWP", "ASP_by_WAC_ratio", "ASP_by_AWP_ratio")


def month_snapshot(spark: SparkSession, folder: str, year: int | None = None, month: int | None = None,
                   now=NOW) -> DataFrame:
    typed = _typed_once(spark, folder)
    history = marts.quarterly_history(typed.select(*staging.STAGED_COLUMNS), now)
    period = _dt.date(year, month, 1) if year and month else None
    return marts.month_snapshot(typed, history, period, now)


def previous_quarter_asp(spark: SparkSession, folder: str) -> DataFrame:
    return marts.previous_quarter_asp(_t(spark, folder).history())


def history_changes(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    return marts.history_changes(_feed_history(spark, folder, now))


def late_row_impact(spark: SparkSession, folder: str, cutoff: _dt.datetime = LATE_CUTOFF, now=NOW) -> DataFrame:
    typed = materialize(staging.typed_feed(_t(spark, folder).feed()).select(*marts.HISTORY_INPUT, "loaded_at"), "loaded-feed")
    early = marts.quarterly_history(typed.where(F.col("loaded_at") <= marts.now_lit(cutoff)), now)
    full = marts.quarterly_history(typed, now)
    e = early.select(*HISTORY_KEYS, *[F.col(v).alias("e_" + v) for v in HISTORY_VALUES])
    f = full.select(*HISTORY_KEYS, *[F.col(v).alias("f_" + v) for v in HISTORY_VALUES])
    j = e.join(f, list(HISTORY_KEYS), "full_outer")
    same = None
    for v in HISTORY_VALUES:
        x = F.col("e_" + v).eqNullSafe(F.col("f_" + v))
        same = x if same is None else same & x
    # ASP is never null in a history row ('NA' at least), so it marks presence.
    differ = ~same | (F.col("e_ASP").isNull() != F.col("f_ASP").isNull())
    return j.where(differ).select(
        *HISTORY_KEYS, F.col("e_ASP").alias("early_asp"), F.col("f_ASP").alias("full_asp"),
        F.col("e_Median_WAC").alias("early_median_wac"), F.col("f_Median_WAC").alias("full_median_wac"),
        F.col("e_Median_AWP").alias("early_median_awp"), F.col("f_Median_AWP").alias("full_median_awp"))


def history_versions(spark: SparkSession, folder: str) -> DataFrame:
    typed = staging.typed_feed(_t(spark, folder).feed()).select(*marts.HISTORY_INPUT, "loaded_at")
    return changes.history_versions(materialize(typed, "loaded-feed"))


def package_price_spans(spark: SparkSession, folder: str) -> DataFrame:
    return changes.package_price_spans(_typed(spark, folder))


def restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    return changes.restatement_report(_typed(spark, folder))


def payment_margin(spark: SparkSession, folder: str) -> DataFrame:
    return changes.payment_margin(_staged_once(spark, folder))


def feed_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return changes.feed_turnover(_staged_once(spark, folder))


def manufacturer_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return changes.manufacturer_spellings(staging.valid_rows(_t(spark, folder).feed()))


# ---------------------------------------------------------------- merges and refresh jobs


def upsert_history(spark: SparkSession, folder: str, now=NOW, store: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, "upsert-history", store)
    merged = keyed.upsert(wh.read("history"), _feed_history(spark, folder, now), HISTORY_KEYS)
    return wh.replace("history", merged.select(*HISTORY_COLUMNS), **refresh.HISTORY_LAYOUT)


def upsert_history_changed_only(spark: SparkSession, folder: str, now=NOW, store: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, "upsert-history-changed", store)
    merged = keyed.upsert_changed_only(wh.read("history"), _feed_history(spark, folder, now), HISTORY_KEYS,
                                       HISTORY_VALUES, "Updated_date")
    return wh.replace("history", merged.select(*HISTORY_COLUMNS), **refresh.HISTORY_LAYOUT)


def upsert_counts(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    t = _t(spark, folder)
    stored = t.history() if t.has(tables.HISTORY) else None
    return keyed.change_counts(stored, _feed_history(spark, folder, now), HISTORY_KEYS,
                               HISTORY_VALUES)


def feed_code_coverage(spark: SparkSession, folder: str, now=NOW, store: str | None = None) -> DataFrame:
    before = _warehouse(spark, folder, "coverage", store).read("history")
    return audits.feed_code_coverage(_t(spark, folder).feed(), before, upsert_history(spark, folder, now, store))


def replace_history_table(spark: SparkSession, folder: str, now=NOW, store: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, "replace-history", store)
    return wh.replace("history", _feed_history(spark, folder, now), **refresh.HISTORY_LAYOUT)


def retain_latest_quarter(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "retain-latest")
    kept = marts.retain_latest_quarter(wh.read("snapshot"))
    return wh.replace("snapshot", kept, **refresh.SNAPSHOT_LAYOUT).select(
        CODE, "month_year", "Manufacturer", "ASP_current_quarter", "Updated_date")


def refreshed_snapshot(spark: SparkSession, folder: str, now=NOW, store: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, "refreshed-snapshot", store)
    refresh.refresh_all(spark, _t(spark, folder).feed(), wh, now)
    return wh.read("snapshot").select(
        CODE, "month_year", "Manufacturer", "ASP_current_quarter", "ASP_prev_quarter", "ASP_Quarterly_Change_Pct",
        "Median_WAC", "Median_AWP", "ASP_by_WAC_ratio", "ASP_by_AWP_ratio", "Updated_date")


def refresh_all(spark: SparkSession, folder: str, now=NOW, store: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, "refresh-all", store)
    return refresh.refresh_all(spark, _t(spark, folder).feed(), wh, now)


def refresh_quarter(spark: SparkSession, folder: str, quarter_start: _dt.date | None = None, now=NOW, store: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, "refresh-quarter", store)
    return refresh.refresh_quarter(spark, _t(spark, folder).feed(), wh, now, quarter_start)


def rebuild_snapshot(spark: SparkSession, folder: str, now=NOW, store: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, "rebuild-snapshot", store)
    return refresh.rebuild_snapshot(spark, _t(spark, folder).feed(), wh, now)


def refresh_reporting_tables(spark: SparkSession, folder: str, now=NOW, store: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, "reporting-tables", store)
    return refresh.refresh_reporting_tables(spark, _t(spark, folder).feed(), wh, now)


def refresh_changed_codes(spark: SparkSession, folder: str, since: _dt.date = CHANGED_SINCE, now=NOW) -> DataFrame:
    typed = _typed_once(spark, folder, whole_texts=True)
    wh = _warehouse(spark, folder, "changed-codes")
    prior = wh.replace("consolidated", marts.consolidated_of_newest(refresh.prior_feed(typed, since), now))
    updated = refresh.refresh_changed_codes(typed, prior, since, now)
    return wh.replace("consolidated", updated, sort_by=(CODE,)).select(
        CODE, "ASP_per_Unit_Current_Quarter", "ASP_per_Unit_Previous_Quarter", "ASP_Quarterly_Change_Pct",
        "period_date")


def evolve_log_table(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "evolve-log")
    return wh.replace("log", runlog.evolve_table(wh.read_log()), sort_by=("id",))


def repeated_refreshes(spark: SparkSession, folder: str, cutoff: _dt.datetime = LATE_CUTOFF, now=NOW, store: str | None = None) -> DataFrame:
    feed = _t(spark, folder).feed()
    early = feed.where(F.col("loaded_at") <= marts.now_lit(cutoff))
    return refresh.repeated_refreshes(spark, [early, feed], _warehouse(spark, folder, "repeated-refreshes", store), now)


def set_text_widths(spark: SparkSession, folder: str, now=NOW, store: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, "text-widths", store)
    wh.replace("consolidated", marts.consolidated_of_newest(_typed(spark, folder), now), sort_by=(CODE,))
    return refresh.set_text_widths(wh, "consolidated", CONSOLIDATED_WIDTHS)


# ---------------------------------------------------------------- legacy tables and reports


def consolidated_drugs(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    return marts.consolidated_drugs(_typed(spark, folder), now)


def consolidated_drugs_by_period(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    return marts.consolidated_drugs_by_period(_typed(spark, folder), now)


def asp_series(spark: SparkSession, folder: str) -> DataFrame:
    return marts.ordered_series(marts.asp_series(_typed(spark, folder)))


def wac_series(spark: SparkSession, folder: str) -> DataFrame:
    return marts.ordered_series(marts.wac_series(_typed(spark, folder)))


def awp_series(spark: SparkSession, folder: str) -> DataFrame:
    return marts.ordered_series(marts.awp_series(_typed(spark, folder)))


def unified_series(spark: SparkSession, folder: str) -> DataFrame:
    return marts.unified_series_of_feed(_typed(spark, folder))


def period_spine(spark: SparkSession, folder: str) -> DataFrame:
    return marts.period_spine_of_feed(_typed(spark, folder))


def empty_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.empty_price_rows(unified_series(spark, folder))


def missing_ratio_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.missing_ratio_rows(unified_series(spark, folder))


def pricing_table(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    return reports.pricing_table(consolidated_drugs(spark, folder), limit)


def top_asp_changes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return reports.top_asp_changes(consolidated_drugs(spark, folder), k)


def brand_price_ratios(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return reports.brand_price_ratios(consolidated_drugs(spark, folder), k)


def asp_trend(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return reports.asp_trend(marts.asp_series(_typed(spark, folder)), as_of)


def wac_trend(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return reports.wac_trend(marts.wac_series(_typed(spark, folder)), as_of)


def awp_trend(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return reports.awp_trend(marts.awp_series(_typed(spark, folder)), as_of)


def slice_prices(spark: SparkSession, folder: str, codes: Sequence[str] = (), manufacturers: Sequence[str] = (),
                 categories: Sequence[str] = (), start: _dt.date | None = None, end: _dt.date | None = None,
                 limit: int = 5000) -> DataFrame:
    typed = _typed(spark, folder)
    return reports.slice_prices(marts.unified_series_of_feed(typed), marts.consolidated_of_newest(typed, NOW),
                                codes, manufacturers, categories, start, end, limit)


def search_drugs(spark: SparkSession, folder: str, terms: Sequence[str] = SEARCH_TERMS) -> DataFrame:
    return reports.search_drugs(_t(spark, folder).history(), terms)


def drug_history(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    return reports.drug_history(unified_series(spark, folder), code)


def complete_records(spark: SparkSession, folder: str) -> DataFrame:
    return reports.complete_records(unified_series(spark, folder)).select(
        CODE, "quarter", "date", "asp", "wac", "awp")


def quarterly_trend(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    return reports.quarterly_trend(unified_series(spark, folder), code)


def sample_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return reports.sample_rows(_t(spark, folder).snapshot(), n).select(
        CODE, "month_year", "Manufacturer", "ASP_current_quarter", "Updated_date")


def latest_period_previews(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.latest_period_previews(t.history(), t.snapshot())


def relate_by_code(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    t = _t(spark, folder)
    typed = _typed(spark, folder)
    return reports.relate_by_code(marts.asp_series(typed), marts.consolidated_of_newest(typed, now),
                                  lookup.one_class_per_code(t.drug_class()))


def load_drug_class(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.one_class_per_code(_t(spark, folder).drug_class())


# ---------------------------------------------------------------- run log


def recent_log_entries(spark: SparkSession, folder: str, n: int = 10, errors_only: bool = False) -> DataFrame:
    return runlog.recent_log_entries(_t(spark, folder).log(), n, errors_only)


def refresh_progress(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.refresh_progress(_t(spark, folder).log())


def runs_on_day(spark: SparkSession, folder: str, day: _dt.date | None = None) -> DataFrame:
    log = _t(spark, folder).log()
    if day is None:
        latest = log.agg(F.max("started_at").alias("m")).first()["m"]
        day = latest.date() if latest is not None else _dt.date(1970, 1, 1)
    return runlog.runs_on_day(log, day)


def open_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.open_runs(_t(spark, folder).log())


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.run_status(_t(spark, folder).log())


__all__ = [n for n in dir() if not n.startswith("_") and n not in (
    "annotations", "DataFrame", "SparkSession", "F", "C", "Sequence", "keyed", "staging", "audits", "marts",
    "refresh", "reports", "runlog", "lookup", "TableFolder", "Warehouse", "new_job_folder", "CODE",
    "HISTORY_COLUMNS", "HISTORY_KEYS", "HISTORY_VALUES", "SNAPSHOT_COLUMNS")]
