"""Reporting tables built from the staged feed.

Live tables: the quarterly history (one row per code and quarter) and the
latest-quarter snapshot (one row per code and month label). Legacy tables:
the consolidated drug table (one row per code), three unaggregated price
series and the unified monthly series. All are lazy DataFrames; nothing here
reads or writes storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from rxmart.functions import columns as C
from rxmart.operators.keyed import first_period_rows, one_row_per_key
from rxmart.operators.ranking import exact_medians, exact_ranks, medians_of_counts
from rxmart.operators.staging import SNAPSHOT_PREFERENCE, STAGED_COLUMNS, STAGED_PREFERENCE

CODE = "HCPCS_Code"
HISTORY_COLUMNS = ("HCPCS_Code", "Quarter", "Manufacturer", "hcpcs_drug", "ASP", "Median_WAC",
                   "Median_AWP", "Updated_date")
HISTORY_VALUES = ("Manufacturer", "hcpcs_drug", "ASP", "Median_WAC", "Median_AWP")
SNAPSHOT_KEYS = ("HCPCS_Code", "month_year")
HISTORY_KEYS = ("HCPCS_Code", "Quarter")
# What the history, and what the price series, read of a typed feed.
HISTORY_INPUT = (CODE, "Manufacturer", "Drug_Name", "period_date", "Quarter", "quarter_idx", "ASP", "WAC_per_unit", "AWP_per_unit")
SERIES_INPUT = (CODE, "period_date", "Quarter", "listed_ASP", "Current_WAC_Unit_Price", "Current_AWP_Unit_Price")


def now_lit(now: _dt.datetime | Column) -> Column:
    if isinstance(now, Column):
        return now.cast(TimestampNTZType())
    # As text: a Python datetime would be read in the process's time zone and shown in the session's.
    return F.lit(now.isoformat(sep=" ")).cast(TimestampNTZType())


# ---------------------------------------------------------------- history


def quarterly_medians(first_rows: DataFrame) -> DataFrame:
    """Exact unrounded median unit WAC and AWP per (code, quarter)."""
    return exact_medians(first_rows, [CODE, "Quarter"], ["WAC_per_unit", "AWP_per_unit"])


def quarterly_asp_groups(first_rows: DataFrame) -> DataFrame:
    """Sum and count of first-month ASP per code, quarter, manufacturer and label."""
    return first_rows.groupBy(
        CODE, "Quarter", "quarter_idx", "Manufacturer",
        C.drug_label_live(CODE, "Drug_Name").alias("hcpcs_drug"),
    ).agg(
        F.sum("ASP").alias("_asp_sum"),
        F.count("ASP").alias("_asp_n"),
        F.count(F.lit(1)).alias("n"),
    )


def quarterly_asp(first_rows: DataFrame) -> DataFrame:
    g = quarterly_asp_groups(first_rows)
    return g.select(
        CODE, "Quarter", "Manufacturer", "hcpcs_drug",
        C.round_to(C.exact_mean(F.col("_asp_sum"), F.col("_asp_n")), C.CENTS).alias("asp"),
        F.col("n").cast(LongType()).alias("n"),
    )


def history_asp(first_rows: DataFrame) -> DataFrame:
    """Winning (manufacturer, label) per (code, quarter) and its mean ASP, unrounded."""
    g = quarterly_asp_groups(first_rows)
    best = g.groupBy(CODE, "Quarter", "quarter_idx").agg(
        F.max(F.struct("Manufacturer", "hcpcs_drug", "_asp_sum", "_asp_n")).alias("_w")
    )
    return best.select(
        CODE, "Quarter", "quarter_idx",
        F.col("_w.Manufacturer").alias("Manufacturer"),
        F.col("_w.hcpcs_drug").alias("hcpcs_drug"),
        C.exact_mean(F.col("_w._asp_sum"), F.col("_w._asp_n")).alias("_asp"),
    )


def quarterly_history(staged: DataFrame, now) -> DataFrame:
    """One row per (code, quarter): first-month ASP and median unit prices as text.

    Only the rows of the earliest month a code has in the quarter count. The
    manufacturer and label come from the greatest (manufacturer, label) pair
    of those rows; ASP is the mean within that pair, the medians span all of
    them. Each measure is rounded once to 2 dp and written as text or ``NA``.
    """
    first = first_period_rows(staged)
    asp = history_asp(first)
    med = quarterly_medians(first)
    return asp.join(med, [CODE, "Quarter"], "left").select(
        CODE, "Quarter", "Manufacturer", "hcpcs_drug",
        C.na_text(F.col("_asp")).alias("ASP"),
        C.na_text(F.col("WAC_per_unit_median")).alias("Median_WAC"),
        C.na_text(F.col("AWP_per_unit_median")).alias("Median_AWP"),
        now_lit(now).alias("Updated_date"),
    )


def label_sums(typed: DataFrame) -> DataFrame:
    """ASP sums of each manufacturer and label by code and month; sums of several sets of rows add up."""
    return typed.groupBy(CODE, "Quarter", "quarter_idx", "period_date", "Manufacturer", C.drug_label_live(CODE, "Drug_Name").alias("hcpcs_drug")).agg(
        F.sum("ASP").alias("asp_sum"), F.count("ASP").alias("asp_n"))


def history_of_sums(labels: DataFrame, prices: DataFrame, now) -> DataFrame:
    """``quarterly_history`` of the rows behind some :func:`label_sums` and value counts by code and month."""
    key = [CODE, "Quarter"]
    sums = first_period_rows(labels).groupBy(*key, "Manufacturer", "hcpcs_drug").agg(F.sum("asp_sum").alias("asp_sum"), F.sum("asp_n").alias("asp_n"))
    best = sums.groupBy(*key).agg(F.max(F.struct("Manufacturer", "hcpcs_drug", "asp_sum", "asp_n")).alias("best"))
    counts = first_period_rows(prices, among=labels).groupBy(*key, "measure", "value").agg(F.sum("n").alias("n"))
    return best.join(medians_of_counts(counts, key, ["WAC_per_unit", "AWP_per_unit"]), key, "left").select(
        *key, "best.Manufacturer", "best.hcpcs_drug", C.na_text(C.exact_mean(F.col("best.asp_sum"), F.col("best.asp_n"))).alias("ASP"),
        C.na_text("WAC_per_unit_median").alias("Median_WAC"), C.na_text("AWP_per_unit_median").alias("Median_AWP"), now_lit(now).alias("Updated_date"))


def history_numbers(history: DataFrame) -> DataFrame:
    """Stored history with its text measures read back as 2-dp numbers."""
    return history.select(
        CODE, "Quarter",
        C.quarter_label_to_index("Quarter").alias("quarter_idx"),
        C.from_na_text("ASP").alias("asp"),
        C.from_na_text("Median_WAC").alias("median_wac"),
        C.from_na_text("Median_AWP").alias("median_awp"),
    )


def _with_previous_asp(history: DataFrame) -> DataFrame:
    """History measures plus the latest strictly earlier quarter of the code with an ASP.

    One window per code ordered by the chronological quarter key; a code has
    one row per quarter, so its partition stays small however large the feed.
    """
    h = history_numbers(history)
    w = Window.partitionBy(CODE).orderBy(F.col("quarter_idx").asc_nulls_first(), "Quarter").rowsBetween(
        Window.unboundedPreceding, -1)
    has = F.col("asp").isNotNull() & F.col("quarter_idx").isNotNull()
    # A label that does not parse has no place in time and no previous quarter.
    known = F.col("quarter_idx").isNotNull()
    return h.select(
        "*",
        F.when(known, F.last(F.when(has, F.col("Quarter")), ignorenulls=True).over(w)).alias("prev_quarter"),
        F.when(known, F.last(F.when(has, F.col("asp")), ignorenulls=True).over(w)).cast(C.CENTS).alias("prev_asp"),
    )


def previous_quarter_asp(history: DataFrame) -> DataFrame:
    """For each history key, the latest strictly earlier quarter of the code with an ASP."""
    return _with_previous_asp(history).select(CODE, "Quarter", "prev_quarter", "prev_asp")


def history_changes(history: DataFrame) -> DataFrame:
    """Quarter-over-quarter ASP change of each history key, in percent."""
    return _with_previous_asp(history).select(
        CODE, "Quarter", F.col("asp").cast(C.CENTS).alias("asp"), "prev_quarter", "prev_asp",
        C.price_change("asp", "prev_asp", percent=True, dtype=C.PRICE).alias("change_pct"),
    )


# ---------------------------------------------------------------- snapshot


def latest_quarter_targets(staged: DataFrame, months: str = "first") -> DataFrame:
    """Target months of the latest staged quarter, one row each.

    ``months='first'`` keeps the quarter's first calendar month only;
    ``'all'`` keeps its three months. Columns: ``period_date``, ``_target_q``.
    """
    latest = staged.where(F.col("period_date").isNotNull()).agg(F.max("quarter_idx").alias("_target_q"))
    start = F.make_date((F.col("_target_q") / 4).cast("int"), (F.pmod(F.col("_target_q"), F.lit(4)) * 3 + 1), F.lit(1))
    offsets = [0] if months == "first" else [0, 1, 2]
    return latest.where(F.col("_target_q").isNotNull()).select(
        "_target_q", F.explode(F.array(*[F.add_months(start, k) for k in offsets])).alias("period_date")
    )


def month_targets(spark_df: DataFrame, period: _dt.date) -> DataFrame:
    """A single target month as a one-row DataFrame."""
    one = spark_df.sparkSession.range(1)
    return one.select(
        F.lit(period).cast("date").alias("period_date"),
        C.quarter_index(F.lit(period).cast("date")).alias("_target_q"),
    )


def previous_asp_for_targets(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Per code: ASP of its latest history quarter before the target quarter with an ASP."""
    h = history_numbers(history).where(F.col("asp").isNotNull() & F.col("quarter_idx").isNotNull())
    tq = targets.select("_target_q").distinct()
    return (
        h.join(F.broadcast(tq), F.col("quarter_idx") < F.col("_target_q"), "inner")
        .groupBy(CODE, "_target_q")
        .agg(F.max_by("asp", "quarter_idx").alias("ASP_prev_quarter"))
    )


SNAPSHOT_COLUMNS = (
    "HCPCS_Code", "Manufacturer", "Drug_Name", "hcpcs_drug", "BILLUNITSPKG", "HCPCS_Code_Dosage",
    "Payment_Limit", "Current_WAC_Effect_Date", "Current_AWP_Effect_Date", "J_Code_Desc",
    "month_name", "year_name", "month_year", "ASP_Override", "ASP_current_quarter",
    "ASP_prev_quarter", "ASP_Quarterly_Change_Pct", "Median_WAC", "Median_AWP",
    "ASP_by_WAC_ratio", "ASP_by_AWP_ratio", "Updated_date",
)


def snapshot_rows(typed: DataFrame, history: DataFrame, targets: DataFrame, now,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Snapshot rows for the target months: one per (code, month label).

    Attributes come from one whole staged row (greatest by manufacturer, drug
    name, package, then the other columns in feed order). Medians span every row of the
    key; ratios divide the current ASP by the unrounded median. The previous
    ASP is the history's latest earlier quarter with an ASP.
    """
    rows = typed.join(F.broadcast(targets), "period_date", "inner")
    med = exact_medians(rows, list(SNAPSHOT_KEYS), ["WAC_per_unit", "AWP_per_unit"])
    return snapshot_of_best(best_rows(rows), med, history, targets, now, extra)


def best_rows(typed: DataFrame) -> DataFrame:
    """The whole row that stands for each code and month label; the best of several sets' best rows is that of all."""
    return one_row_per_key(typed.select(*[c for c in STAGED_PREFERENCE if c in typed.columns]), list(SNAPSHOT_KEYS), SNAPSHOT_PREFERENCE)


def snapshot_of_best(best: DataFrame, med: DataFrame, history: DataFrame, targets: DataFrame, now, extra: tuple[str, ...] = ()) -> DataFrame:
    """Snapshot rows from the best row and the medians of each code and month label."""
    best = best.join(F.broadcast(targets), "period_date")
    prev = previous_asp_for_targets(history, targets)
    j = best.join(med, list(SNAPSHOT_KEYS), "left").join(prev, [CODE, "_target_q"], "left")
    wac = F.col("WAC_per_unit_median")
    awp = F.col("AWP_per_unit_median")
    out = j.select(
        CODE, "Manufacturer", "Drug_Name",
        C.drug_label_live(CODE, "Drug_Name").alias("hcpcs_drug"),
        "BILLUNITSPKG", "HCPCS_Code_Dosage", "Payment_Limit", "Current_WAC_Effect_Date",
        "Current_AWP_Effect_Date", "J_Code_Desc", "month_name", "year_name", "month_year", "ASP_Override",
        F.col("ASP").alias("ASP_current_quarter"),
        F.col("ASP_prev_quarter").cast(C.PRICE).alias("ASP_prev_quarter"),
        C.price_change("ASP", "ASP_prev_quarter", percent=True).alias("ASP_Quarterly_Change_Pct"),
        C.round_to(wac, C.PRICE).alias("Median_WAC"),
        C.round_to(awp, C.PRICE).alias("Median_AWP"),
        C.safe_ratio("ASP", wac).alias("ASP_by_WAC_ratio"),
        C.safe_ratio("ASP", awp).alias("ASP_by_AWP_ratio"),
        now_lit(now).alias("Updated_date"),
        *extra,
        C.safe_ratio(wac, awp).alias("_wac_by_awp"),
    )
    return out


def pricing_snapshot(typed: DataFrame, history: DataFrame, now, months: str = "first") -> DataFrame:
    """Latest-quarter snapshot; ``history`` supplies the previous ASP."""
    rows = snapshot_rows(typed, history, latest_quarter_targets(typed, months), now)
    return rows.select(*SNAPSHOT_COLUMNS)


def month_snapshot(typed: DataFrame, history: DataFrame, period: _dt.date | None, now) -> DataFrame:
    """The specified monthly snapshot for one month, with extra price columns."""
    if period is None:
        targets = typed.where(F.col("period_date").isNotNull()).agg(F.max("period_date").alias("period_date"))
        targets = targets.where(F.col("period_date").isNotNull()).select(
            "period_date", C.quarter_index("period_date").alias("_target_q"))
    else:
        targets = month_targets(typed, period)
    rows = snapshot_rows(typed, history, targets, now,
                         extra=("APC_Payment_Limit", "Current_WAC_Package_Price", "Current_AWP_Package_Price"))
    return rows.select(
        CODE, "month_year", "Manufacturer", "APC_Payment_Limit", "Current_WAC_Package_Price",
        "Current_AWP_Package_Price", "ASP_current_quarter", "ASP_prev_quarter", "ASP_Quarterly_Change_Pct",
        "Median_WAC", "Median_AWP", "ASP_by_WAC_ratio", "ASP_by_AWP_ratio",
        F.col("_wac_by_awp").alias("WAC_by_AWP_ratio"),
    )


def monthly_medians(staged: DataFrame) -> DataFrame:
    """Exact median unit WAC and AWP per (code, month label), 4 dp."""
    keys = staged.select(*SNAPSHOT_KEYS).distinct()
    med = exact_medians(staged, list(SNAPSHOT_KEYS), ["WAC_per_unit", "AWP_per_unit"])
    return keys.join(med, list(SNAPSHOT_KEYS), "left").select(
        *SNAPSHOT_KEYS,
        C.round_to(F.col("WAC_per_unit_median"), C.PRICE).alias("median_wac"),
        C.round_to(F.col("AWP_per_unit_median"), C.PRICE).alias("median_awp"),
        F.coalesce(F.col("WAC_per_unit_n"), F.lit(0)).cast(LongType()).alias("n_wac"),
        F.coalesce(F.col("AWP_per_unit_n"), F.lit(0)).cast(LongType()).alias("n_awp"),
    )


def retain_latest_quarter(snapshot: DataFrame) -> DataFrame:
    """Keep rows of the latest parsed quarter and rows whose label does not parse."""
    q = C.quarter_index(C.parse_period("month_year"))
    tagged = snapshot.withColumn("_q", q)
    latest = tagged.agg(F.max("_q").alias("_latest_q"))
    return (
        tagged.crossJoin(F.broadcast(latest))
        .where(F.col("_q").isNull() | F.col("_latest_q").isNull() | (F.col("_q") == F.col("_latest_q")))
        .select(*snapshot.columns)
    )


# ---------------------------------------------------------------- legacy tables

# Feed columns in delivery order after the code, for the legacy tie-break.
LEGACY_PREFERENCE = (
    "LABELER_NAME", "Drug_Name", "NDC2", "HCPCS_Code_Dosage", "J_Code_Desc", "Short_Description",
    "BILLUNITSPKG", "Payment_Limit", "ASP_Override", "feed_ASP", "APC_Payment_Limit",
    "Current_WAC_Package_Price", "Current_AWP_Package_Price", "Current_WAC_Unit_Price",
    "Current_AWP_Unit_Price", "Current_WAC_Effect_Date", "Current_AWP_Effect_Date", "month_year",
    "month_name", "year_name", "product", "route_of_administration", "brand_generic",
    "product_category", "HCPCS_Deactivation", "updatedDate", "source_file", "loaded_at",
)


def _recency_struct(df: DataFrame, order: tuple[str, ...]) -> Column:
    """Newest period first (null periods last), then the greatest row."""
    return F.struct(
        F.col("period_date").isNotNull().alias("_has_period"),
        F.col("period_date").alias("_period"),
        *[F.col(c).alias("_o_" + c) for c in order if c in df.columns],
    )


CONSOLIDATED_COLUMNS = (
    "HCPCS_Code", "Brand_name", "Concat", "Manufacturer", "Short_Description", "J_Code_Desc",
    "ASP_per_Unit_Previous_Quarter", "ASP_per_Unit_Current_Quarter", "Medicare_Payment_Limit",
    "ASP_Quarterly_Change_Pct", "Median_WAC_per_HCPCS_Unit", "Median_AWP_per_HCPCS_Unit",
    "WAC_AWP_Last_Change", "ASP_WAC_Ratio", "ASP_AWP_Ratio", "month_year", "month_name", "year_name",
    "period_date", "product", "route_of_administration", "brand_generic", "product_category",
    "HCPCS_Deactivation", "data_refresh_timestamp",
)


def consolidated_drugs(typed: DataFrame, now) -> DataFrame:
    """One row per code from its latest feed row, with the next row's ASP.

    Each task keeps its two best rows of a code before they are shuffled, so
    a code with very many rows is never gathered in one task.
    """
    return _consolidated(typed.select(CODE, _recency_struct(typed, LEGACY_PREFERENCE).alias("_r")), now).drop("previous_period_date")


def consolidated_of_newest(typed: DataFrame, now) -> DataFrame:
    """The table of :func:`consolidated_drugs`, for jobs whose plans may hold a join.

    Rows of all months but those with a code's two newest rows are dropped where
    they are read, so the wide rows of the whole feed are never sorted.
    """
    return consolidated_drugs(_newest_months(typed, F.count(F.lit(1))), now)


def consolidated_drugs_by_period(typed: DataFrame, now) -> DataFrame:
    """As :func:`consolidated_drugs`, but with the ASP of the code's latest earlier month, not of the next row.

    Each month is first reduced to the row that comes first in it. A month
    whose ASP is missing still is the previous one; rows without a month never are.
    """
    typed = _newest_months(typed, F.lit(1))
    rows = typed.select(CODE, _recency_struct(typed, LEGACY_PREFERENCE).alias("_r"))
    monthly = rows.groupBy(CODE, F.col("_r._period").alias("_month")).agg(F.max("_r").alias("_r")).select(CODE, "_r")
    return _consolidated(monthly, now, previous="_r._has_period")


def _newest_months(typed: DataFrame, weight: Column) -> DataFrame:
    """Rows of each code's newest months, as many as it takes for their weights to reach two; no month is the oldest."""
    month = F.coalesce("period_date", F.make_date(F.lit(1), F.lit(1), F.lit(1)))
    newer = Window.partitionBy(CODE).orderBy(F.desc("_month")).rowsBetween(Window.unboundedPreceding, -1)
    since = typed.groupBy(CODE, month.alias("_month")).agg(weight.alias("_n")).withColumn("_newer", F.sum("_n").over(newer)) \
        .where("_newer is null or _newer < 2").groupBy(CODE).agg(F.min("_month").alias("_since"))
    return typed.join(F.broadcast(since), CODE).where(month >= F.col("_since")).select(*typed.columns)


def _consolidated(ranked: DataFrame, now, previous: str = "true") -> DataFrame:
    """One row per code from its two newest rows; the second counts where ``previous`` holds for it."""
    place = F.row_number().over(Window.partitionBy(CODE).orderBy(F.desc("_r")))
    first = ranked.withColumn("_place", place).where("_place <= 2").groupBy(CODE).agg(
        F.max(F.when(F.col("_place") == 1, F.col("_r"))).alias("_top"),
        F.max(F.when((F.col("_place") == 2) & F.expr(previous), F.col("_r"))).alias("_second"),
    ).select(CODE, "_top.*", "_second")

    def listed(override: Column, asp: Column) -> Column:
        return C.listed_asp(override, asp)

    cur = listed(F.col("_o_ASP_Override"), F.col("_o_feed_ASP"))
    prev = listed(F.col("_second._o_ASP_Override"), F.col("_second._o_feed_ASP"))
    wac = F.col("_o_Current_WAC_Unit_Price")
    awp = F.col("_o_Current_AWP_Unit_Price")

    def o(c: str) -> Column:
        return F.col("_o_" + c).alias(c)

    return first.select(
        CODE,
        F.col("_o_Drug_Name").alias("Brand_name"),
        C.drug_label_legacy(CODE, "_o_Drug_Name").alias("Concat"),
        F.col("_o_LABELER_NAME").alias("Manufacturer"),
        o("Short_Description"), o("J_Code_Desc"),
        F.col("_second._period").alias("previous_period_date"),
        prev.alias("ASP_per_Unit_Previous_Quarter"),
        cur.alias("ASP_per_Unit_Current_Quarter"),
        F.col("_o_Payment_Limit").alias("Medicare_Payment_Limit"),
        C.price_change(cur, prev, percent=False, dtype=C.FRACTION).alias("ASP_Quarterly_Change_Pct"),
        wac.alias("Median_WAC_per_HCPCS_Unit"),
        awp.alias("Median_AWP_per_HCPCS_Unit"),
        C.last_price_change("_o_Current_WAC_Effect_Date", "_o_Current_AWP_Effect_Date").alias("WAC_AWP_Last_Change"),
        C.safe_ratio(cur, wac).alias("ASP_WAC_Ratio"),
        C.safe_ratio(cur, awp).alias("ASP_AWP_Ratio"),
        o("month_year"), o("month_name"), o("year_name"),
        F.col("_period").alias("period_date"),
        o("product"), o("route_of_administration"), o("brand_generic"), o("product_category"),
        o("HCPCS_Deactivation"),
        now_lit(now).alias("data_refresh_timestamp"),
    )


def _series(typed: DataFrame, price: Column, name: str) -> DataFrame:
    return typed.where(price.isNotNull()).select(
        CODE,
        C.round_to(price, C.CENTS).alias(name),
        F.col("Quarter").alias("quarter"),
        F.col("period_date").alias("Date"),
    )


def asp_series(typed: DataFrame) -> DataFrame:
    """One row per valid feed row with a listed ASP, at 2 dp."""
    return _series(typed, F.col("listed_ASP"), "asp")


def wac_series(typed: DataFrame) -> DataFrame:
    return _series(typed, F.col("Current_WAC_Unit_Price"), "Median_WAC")


def awp_series(typed: DataFrame) -> DataFrame:
    return _series(typed, F.col("Current_AWP_Unit_Price"), "Median_AWP")


def ordered_series(series: DataFrame) -> DataFrame:
    """Order by code, then date; the other columns come last, so that a month with very many rows can be split."""
    rest = [c for c in series.columns if c not in (CODE, "Date")]
    return series.orderBy(*[F.col(c).asc_nulls_first() for c in (CODE, "Date", *rest)])


# The three series prices of a typed feed row, as (series label, column).
SERIES_PRICES = (("asp", "listed_ASP"), ("wac", "Current_WAC_Unit_Price"), ("awp", "Current_AWP_Unit_Price"))


def period_spine(asp: DataFrame, wac: DataFrame, awp: DataFrame) -> DataFrame:
    cols = [CODE, "Date", "quarter"]
    return asp.select(*cols).unionByName(wac.select(*cols)).unionByName(awp.select(*cols)).distinct()


def period_spine_of_feed(typed: DataFrame) -> DataFrame:
    """Every (code, date, quarter) with at least one series price, from one scan."""
    has_price = F.lit(False)
    for _, col in SERIES_PRICES:
        has_price = has_price | F.col(col).isNotNull()
    return typed.where(has_price).select(
        CODE, F.col("period_date").alias("Date"), F.col("Quarter").alias("quarter")).distinct()


def _unify(tagged: DataFrame) -> DataFrame:
    """Per (code, date, quarter): the mean of each series' 2-dp prices, ratios and flags."""
    def mean_of(label: str) -> Column:
        hit = F.col("_s") == label
        return C.round_to(C.exact_mean(F.sum(F.when(hit, F.col("_v"))), F.count(F.when(hit, F.col("_v")))), C.CENTS)

    g = tagged.groupBy(CODE, "Date", "quarter").agg(
        mean_of("asp").alias("asp"), mean_of("wac").alias("wac"), mean_of("awp").alias("awp")
    )
    return g.select(
        CODE, "quarter", F.col("Date").alias("date"), "asp", "wac", "awp",
        C.safe_ratio("asp", "wac").alias("asp_wac_ratio"),
        C.safe_ratio("asp", "awp").alias("asp_awp_ratio"),
        C.availability_flag("asp").alias("has_asp"),
        C.availability_flag("wac").alias("has_wac"),
        C.availability_flag("awp").alias("has_awp"),
    )


def unified_series(asp: DataFrame, wac: DataFrame, awp: DataFrame) -> DataFrame:
    """Three prices, two ratios and three flags per (code, date, quarter).

    A tagged union and one conditional aggregate replace the three-way full
    outer join, and each series is averaged per key before any ratio, so no
    join can multiply rows.
    """
    def tag(df: DataFrame, col: str, label: str) -> DataFrame:
        return df.select(CODE, "Date", "quarter", F.lit(label).alias("_s"), F.col(col).alias("_v"))

    return _unify(tag(asp, "asp", "asp").unionByName(tag(wac, "Median_WAC", "wac")).unionByName(tag(awp, "Median_AWP", "awp")))


def unified_series_of_feed(typed: DataFrame) -> DataFrame:
    """``unified_series`` of the three series of ``typed``, built in one scan.

    Each typed row is unpivoted into its (up to three) 2-dp series prices, so
    the feed is read and typed once and the aggregate combines map-side.
    """
    long = typed.select(
        CODE, F.col("period_date").alias("Date"), F.col("Quarter").alias("quarter"),
        *[C.round_to(F.col(col), C.CENTS).alias(label) for label, col in SERIES_PRICES],
    ).unpivot([CODE, "Date", "quarter"], [label for label, _ in SERIES_PRICES], "_s", "_v")
    return _unify(long.where(F.col("_v").isNotNull()))


# ---------------------------------------------------------------- ranks


def rank_unit_prices(staged: DataFrame) -> DataFrame:
    """Ascending position of each non-null unit WAC within (code, month label)."""
    columns = [CODE, "month_year", "WAC_per_unit", "NDC2"]
    ranked = exact_ranks(staged.select(*columns), [CODE, "month_year"], "WAC_per_unit")
    return ranked.select(CODE, "month_year", "WAC_per_unit", "rn", "n", "NDC2")


def recency_rank(staged: DataFrame) -> DataFrame:
    """Each code's rows numbered newest month first, with a dense month rank."""
    order = STAGED_PREFERENCE
    s = staged.withColumn("_r", _recency_struct(staged, tuple(c for c in order if c in staged.columns)))
    ranked = exact_ranks(s, [CODE], "_r", columns=[CODE, "period_date", "Manufacturer", "NDC2"])
    periods = staged.select(CODE, "period_date").distinct()
    dense = periods.select(
        CODE, "period_date",
        F.dense_rank().over(Window.partitionBy(CODE).orderBy(F.col("period_date").desc_nulls_last())).alias("period_dense"),
    )
    r = ranked.select(
        CODE, "period_date", "Manufacturer", "NDC2", (F.col("n") - F.col("rn") + 1).alias("period_rank")
    ).alias("r")
    d = dense.alias("d")
    cond = (F.col("r." + CODE) == F.col("d." + CODE)) & F.col("r.period_date").eqNullSafe(F.col("d.period_date"))
    return r.join(d, cond, "left").select(
        F.col("r." + CODE).alias(CODE), F.col("r.period_date").alias("period_date"), "r.Manufacturer", "r.NDC2",
        F.col("period_rank").cast(LongType()).alias("period_rank"),
        F.col("period_dense").cast(LongType()).alias("period_dense"),
    )
