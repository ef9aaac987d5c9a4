"""Data-quality audits and profiles of the feed and the stored tables.

Every audit is one or two aggregations; scalars such as "the latest
quarter" are one-row aggregates joined back by broadcast, so nothing is
collected to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from rxmart.functions import columns as C
from rxmart.plans.marts import CODE, history_numbers, now_lit

# ---------------------------------------------------------------- parsing views


def parsed_labels(feed: DataFrame) -> DataFrame:
    """Every distinct non-null month label with the month it names."""
    return feed.select("month_year").where(F.col("month_year").isNotNull()).distinct().select(
        "month_year", C.parse_period("month_year").alias("period_date")
    )


def quarter_keys(staged: DataFrame) -> DataFrame:
    """Quarter label, start and index of every distinct parsed month."""
    return staged.select("period_date").where(F.col("period_date").isNotNull()).distinct().select(
        "period_date",
        C.quarter_label("period_date").alias("quarter"),
        C.quarter_start("period_date").alias("quarter_start"),
        C.quarter_index("period_date").alias("quarter_idx"),
    )


def effect_dates(feed: DataFrame) -> DataFrame:
    """Every distinct effective-date text with the date it names."""
    texts = feed.select(F.col("Current_WAC_Effect_Date").alias("date_text")).unionByName(
        feed.select(F.col("Current_AWP_Effect_Date").alias("date_text"))
    )
    return texts.where(F.col("date_text").isNotNull()).distinct().select(
        "date_text", C.parse_effect_date("date_text").alias("effect_date")
    )


def drug_labels(valid: DataFrame) -> DataFrame:
    return valid.select(CODE, "Drug_Name").distinct().select(
        CODE, "Drug_Name",
        C.drug_label_live(CODE, "Drug_Name").alias("label_live"),
        C.drug_label_legacy(CODE, "Drug_Name").alias("label_legacy"),
    )


# ---------------------------------------------------------------- feed profiles


def quarter_calendar(staged: DataFrame) -> DataFrame:
    """Distinct quarter starts of staged rows, ascending, with row counts."""
    d = staged.where(F.col("period_date").isNotNull())
    return d.groupBy(C.quarter_start("period_date").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select("quarter_start", C.quarter_label("quarter_start").alias("quarter"), "rows").orderBy("quarter_start")


def feed_extent(staged: DataFrame) -> DataFrame:
    dated = F.col("period_date").isNotNull()
    return staged.agg(
        F.min("period_date").alias("earliest_period"),
        F.max("period_date").alias("latest_period"),
        F.count_distinct(F.when(dated, F.col("quarter_idx"))).alias("quarters"),
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(~dated).alias("unparsed_rows"),
    )


def month_format_profile(feed: DataFrame, n: int = 20) -> DataFrame:
    g = feed.groupBy("month_year").agg(F.count(F.lit(1)).alias("rows"))
    return g.select(
        "month_year", F.octet_length("month_year").cast(IntegerType()).alias("label_bytes"), "rows"
    ).orderBy(F.col("rows").desc(), F.col("month_year").asc_nulls_first()).limit(n)


def month_separator_counts(feed: DataFrame) -> DataFrame:
    m = F.col("month_year")
    counts = feed.agg(F.count_if(m.contains(".")).alias("dot"), F.count_if(m.contains("-")).alias("hyphen"))
    return counts.select(
        F.explode(F.array(
            F.struct(F.lit(".").alias("separator"), F.col("dot").alias("rows")),
            F.struct(F.lit("-").alias("separator"), F.col("hyphen").alias("rows")),
        )).alias("s")
    ).select("s.separator", "s.rows")


def quarter_profile(staged: DataFrame) -> DataFrame:
    d = staged.where(F.col("period_date").isNotNull())
    return d.groupBy("Quarter", "quarter_idx").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(CODE).alias("codes"),
        F.count_distinct("month_year").alias("month_labels"),
        F.min("period_date").alias("first_period"),
        F.max("period_date").alias("last_period"),
    ).select(F.col("Quarter").alias("quarter"), "quarter_idx", "rows", "codes", "month_labels",
             "first_period", "last_period").orderBy("quarter_idx")


def latest_feed_month(staged: DataFrame) -> DataFrame:
    last = staged.where(F.col("period_date").isNotNull()).groupBy(CODE).agg(F.max("period_date").alias("last"))
    months = last.groupBy("last").agg(F.count(F.lit(1)).alias("n"))
    return months.agg(
        F.max("last").alias("latest_period"), F.coalesce(F.max_by("n", "last"), F.lit(0)).cast(LongType()).alias("codes_latest"),
        F.coalesce(F.sum("n"), F.lit(0)).cast(LongType()).alias("codes_all"))


def rejected_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows no table uses, counted by the first rule they break."""
    m = F.col("month_year")
    reason = (
        F.when(F.col(CODE).isNull(), F.lit("null_code"))
        .when(m.isNull(), F.lit("null_month"))
        .when(m == F.lit("month_year"), F.lit("header"))
        .when(~m.contains("."), F.lit("no_dot"))
        .when(F.octet_length(m) < 8, F.lit("too_short"))
        .when(C.parse_period(m).isNull(), F.lit("unparsed_month"))
    )
    return feed.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"))


def code_reconciliation(valid: DataFrame, consolidated: DataFrame) -> DataFrame:
    a = valid.agg(F.count_distinct(CODE).alias("codes")).select(F.lit("feed").alias("source"), "codes")
    b = consolidated.agg(F.count(F.lit(1)).alias("codes")).select(F.lit("consolidated").alias("source"), "codes")
    return a.unionByName(b)


# ---------------------------------------------------------------- stored tables


def _snapshot_periods(snapshot: DataFrame) -> DataFrame:
    p = C.parse_period("month_year")
    return snapshot.withColumn("_period", p).withColumn("_q", C.quarter_index(F.col("_period"))).withColumn(
        "_quarter", C.quarter_label(F.col("_period")))


def months_by_quarter(snapshot: DataFrame) -> DataFrame:
    s = _snapshot_periods(snapshot)
    return s.groupBy("_quarter", "_q").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(CODE).alias("codes"),
        F.array_join(F.array_sort(F.collect_set("month_year")), ",").alias("months"),
    ).orderBy(F.col("_q").asc_nulls_last()).select(F.col("_quarter").alias("quarter"), "rows", "codes", "months")


def table_summary(snapshot: DataFrame) -> DataFrame:
    s = _snapshot_periods(snapshot)
    return s.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(CODE).alias("codes"),
        F.count_distinct("month_year").alias("months"),
        F.count_distinct("_q").alias("quarters"),
        F.min("_period").alias("earliest_period"),
        F.max("_period").alias("latest_period"),
    ).select("*", C.quarter_label("latest_period").alias("latest_quarter"))


def month_distribution(snapshot: DataFrame) -> DataFrame:
    g = snapshot.groupBy("month_year").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(CODE).alias("codes"))
    return g.orderBy(C.parse_period("month_year").desc_nulls_last(), F.col("month_year").asc_nulls_first())


def _duplicates(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    complete = None
    for k in keys:
        e = F.col(k).isNotNull()
        complete = e if complete is None else complete & e
    distinct_keys = df.where(complete).select(*keys).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    return rows.crossJoin(distinct_keys).select(
        F.lit(name).alias("table_name"), "rows", "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("duplicates"))


def duplicate_key_counts(feed: DataFrame, history: DataFrame, snapshot: DataFrame) -> DataFrame:
    return _duplicates(feed, "feed", [CODE, "NDC2", "month_year"]).unionByName(
        _duplicates(history, "history", [CODE, "Quarter"])).unionByName(
        _duplicates(snapshot, "snapshot", [CODE, "month_year"]))


def grain_comparison(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    s = snapshot.agg(F.count(F.lit(1)).alias("snapshot_rows"), F.count_distinct(CODE).alias("snapshot_codes"),
                     F.count_distinct("month_year").alias("snapshot_periods"))
    h = history.agg(F.count(F.lit(1)).alias("history_rows"), F.count_distinct(CODE).alias("history_codes"),
                    F.count_distinct("Quarter").alias("history_periods"))
    return s.crossJoin(h).select(
        "*", C.safe_ratio(F.col("snapshot_rows").cast("decimal(20,0)"), F.col("history_rows").cast("decimal(20,0)"),
                          C.CENTS).alias("row_ratio"))


def shared_codes(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    return snapshot.select(CODE).distinct().join(history.select(CODE), CODE, "left_semi")


def orphan_codes(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    s = snapshot.select(CODE).distinct()
    h = history.select(CODE).distinct()
    a = s.join(h, CODE, "left_anti").agg(F.count(F.lit(1)).alias("codes")).select(
        F.lit("snapshot_only").alias("side"), "codes")
    b = h.join(s, CODE, "left_anti").agg(F.count(F.lit(1)).alias("codes")).select(
        F.lit("history_only").alias("side"), "codes")
    return a.unionByName(b)


def quarter_coverage_gaps(history: DataFrame, snapshot: DataFrame, n: int = 20) -> DataFrame:
    h = history.select(CODE, "Quarter")
    hq = h.groupBy("Quarter").agg(F.count_distinct(CODE).alias("history_codes"))
    s = _snapshot_periods(snapshot).where(F.col("_quarter").isNotNull()).select(
        CODE, F.col("_quarter").alias("Quarter")).distinct()
    covered = s.join(h.distinct(), [CODE, "Quarter"], "left_semi").groupBy("Quarter").agg(
        F.count(F.lit(1)).alias("snapshot_codes"))
    j = hq.join(covered, "Quarter", "left").select(
        "Quarter", "history_codes", F.coalesce(F.col("snapshot_codes"), F.lit(0)).cast(LongType()).alias("snapshot_codes"))
    order = C.quarter_label_to_index("Quarter")
    return j.where(F.col("history_codes") != F.col("snapshot_codes")).orderBy(
        order.asc_nulls_last(), "Quarter").limit(n)


def code_drilldown(snapshot: DataFrame, history: DataFrame, code: str | None = None, n: int = 10) -> DataFrame:
    if code is None:
        pick = shared_codes(snapshot, history).agg(F.min(CODE).alias("_pick"))
    else:
        pick = snapshot.sparkSession.range(1).select(F.lit(code).alias("_pick"))
    pick = F.broadcast(pick)
    m = snapshot.join(pick, F.col(CODE) == F.col("_pick")).select(
        F.lit("monthly").alias("grain"), CODE, F.col("month_year").alias("period"),
        F.col("ASP_current_quarter").cast(C.PRICE).alias("asp"),
        C.parse_period("month_year").alias("_o1"))
    m = m.orderBy(F.col("_o1").desc_nulls_last(), F.col("period")).limit(n)
    q = history_numbers(history).join(pick, F.col(CODE) == F.col("_pick")).select(
        F.lit("quarterly").alias("grain"), CODE, F.col("Quarter").alias("period"),
        F.col("asp").cast(C.PRICE).alias("asp"), F.col("quarter_idx").alias("_qi"))
    q = q.orderBy(F.col("_qi").desc_nulls_last(), F.col("period")).limit(n)
    return m.select("grain", CODE, "period", "asp").unionByName(q.select("grain", CODE, "period", "asp"))


def retention_preview(snapshot: DataFrame) -> DataFrame:
    s = _snapshot_periods(snapshot)
    latest = s.agg(F.max("_period").alias("_latest"))
    j = s.crossJoin(F.broadcast(latest)).withColumn("_lq", C.quarter_index(F.col("_latest")))
    kept = F.col("_q").isNull() | (F.col("_q") == F.col("_lq")) | F.col("_lq").isNull()
    return j.agg(
        F.first(C.quarter_label(F.col("_latest")), ignorenulls=True).alias("latest_quarter"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(~kept).alias("rows_to_drop"),
        F.count_distinct(F.when(~kept, F.col("_q"))).alias("quarters_to_drop"),
    )


def table_freshness(feed: DataFrame, history: DataFrame, snapshot: DataFrame, log: DataFrame,
                    now: _dt.datetime) -> DataFrame:
    def one(df: DataFrame, name: str, col: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"), F.max(col).alias("latest")).select(
            F.lit(name).alias("table_name"), "rows", F.col("latest").cast("timestamp_ntz").alias("latest"))

    t = one(feed, "feed", "loaded_at").unionByName(one(history, "history", "Updated_date")).unionByName(
        one(snapshot, "snapshot", "Updated_date")).unionByName(one(log, "log", "started_at"))
    now_c = now_lit(now)
    return t.select("*", F.timestamp_diff("MINUTE", F.col("latest"), now_c).cast(LongType()).alias("minutes_since"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def snapshot_change_check(snapshot: DataFrame) -> DataFrame:
    cur = F.col("ASP_current_quarter")
    prev = F.col("ASP_prev_quarter")
    s = snapshot.select(
        CODE, "month_year", "ASP_Quarterly_Change_Pct",
        C.price_change(cur, prev, percent=True, dtype=C.PRICE).alias("recomputed_pct"),
        C.price_change(cur, prev, percent=False, dtype=C.FRACTION).alias("change_fraction"),
    )
    return s.where(~F.col("recomputed_pct").eqNullSafe(F.col("ASP_Quarterly_Change_Pct")))


def snapshot_ratio_check(snapshot: DataFrame) -> DataFrame:
    asp = F.col("ASP_current_quarter")
    s = snapshot.select(
        CODE, "month_year", "ASP_by_WAC_ratio", "ASP_by_AWP_ratio",
        C.safe_ratio(asp, F.col("Median_WAC")).alias("asp_wac"),
        C.safe_ratio(asp, F.col("Median_AWP")).alias("asp_awp"),
        C.safe_ratio(F.col("Median_WAC"), F.col("Median_AWP")).alias("wac_awp"),
    )
    return s.where(~F.col("asp_wac").eqNullSafe(F.col("ASP_by_WAC_ratio"))
                   | ~F.col("asp_awp").eqNullSafe(F.col("ASP_by_AWP_ratio")))


def empty_price_rows(unified: DataFrame) -> DataFrame:
    return unified.where(F.col("asp").isNull() & F.col("wac").isNull() & F.col("awp").isNull()).select(
        CODE, "date").distinct()


def missing_ratio_rows(unified: DataFrame) -> DataFrame:
    a, w, p = F.col("asp"), F.col("wac"), F.col("awp")
    bad = (a.isNotNull() & w.isNotNull() & (w != 0) & F.col("asp_wac_ratio").isNull()) | (
        a.isNotNull() & p.isNotNull() & (p != 0) & F.col("asp_awp_ratio").isNull())
    return unified.where(bad).select(CODE, "date", "quarter", "asp", "wac", "awp", "asp_wac_ratio", "asp_awp_ratio")


def unclassified_codes(snapshot: DataFrame, classes: DataFrame) -> DataFrame:
    firsts = snapshot.groupBy(CODE).agg(F.min_by(F.struct("Manufacturer", "Drug_Name"), F.col("month_year")).alias("_r"))
    return firsts.join(classes.select(CODE), CODE, "left_anti").select(CODE, "_r.Manufacturer", "_r.Drug_Name")


def feed_code_coverage(feed: DataFrame, before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Per quarter, the feed's codes that have no history row before and after a refresh.

    Every feed row with a code and a readable month counts, valid or not, so
    codes whose rows were all rejected show up as lost.
    """
    key = [CODE, "Quarter"]
    codes = feed.select(CODE, C.quarter_label(C.parse_period("month_year")).alias("Quarter")).dropna().distinct()
    for name, history in (("before", before), ("after", after)):
        held = codes.limit(0) if history is None else history.select(*key).distinct()
        codes = codes.join(held.withColumn(name, F.lit(True)), key, "left")
    return codes.groupBy("Quarter").agg(
        F.count("*").alias("feed_codes"), F.count_if(F.col("before").isNull()).alias("missing_before"), F.count_if(F.col("after").isNull()).alias("missing_after"),
        F.array_sort(F.collect_list(F.when(F.col("after").isNull(), F.col(CODE)))).alias("lost_codes"))
