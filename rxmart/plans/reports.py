"""Dashboard result tables and previews.

Row limits always follow a total order (first metric descending, nulls last,
then the grouping keys), so a top-k never depends on partitioning. Spark
plans ``orderBy(...).limit(k)`` as a distributed top-k.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmart.functions import columns as C
from rxmart.plans.marts import CODE

PRICING_TABLE_COLUMNS = ("HCPCS_Code", "Brand_name", "Manufacturer", "ASP_per_Unit_Current_Quarter",
                         "ASP_per_Unit_Previous_Quarter", "ASP_Quarterly_Change_Pct", "product_category")


def pricing_table(consolidated: DataFrame, limit: int = 100) -> DataFrame:
    rows = consolidated.select(*PRICING_TABLE_COLUMNS).distinct()
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in PRICING_TABLE_COLUMNS]).limit(limit)


def top_asp_changes(consolidated: DataFrame, k: int = 20) -> DataFrame:
    g = consolidated.groupBy("Brand_name").agg(F.avg(F.col("ASP_Quarterly_Change_Pct").cast("double")).alias("avg_change"))
    return g.orderBy(F.col("avg_change").desc_nulls_last(), F.col("Brand_name").asc_nulls_first()).limit(k)


def brand_price_ratios(consolidated: DataFrame, k: int = 20) -> DataFrame:
    g = consolidated.groupBy("Brand_name").agg(
        F.avg(F.col("ASP_WAC_Ratio").cast("double")).alias("avg_asp_wac"),
        F.avg(F.col("ASP_AWP_Ratio").cast("double")).alias("avg_asp_awp"),
    )
    return g.orderBy(F.col("avg_asp_wac").desc_nulls_last(), F.col("avg_asp_awp").desc_nulls_last(),
                     F.col("Brand_name").asc_nulls_first()).limit(k)


def price_trend(series: DataFrame, value: str, out: str, as_of: _dt.date) -> DataFrame:
    """Mean of ``value`` per (code, date) over ``[as_of - 12 months, as_of)``."""
    end = F.lit(as_of).cast("date")
    start = F.add_months(end, -12)
    rows = series.where((F.col("Date") >= start) & (F.col("Date") < end))
    return rows.groupBy(CODE, "Date").agg(F.avg(F.col(value).cast("double")).alias(out))


def asp_trend(asp: DataFrame, as_of: _dt.date) -> DataFrame:
    return price_trend(asp, "asp", "avg_asp", as_of)


def wac_trend(wac: DataFrame, as_of: _dt.date) -> DataFrame:
    return price_trend(wac, "Median_WAC", "avg_wac", as_of)


def awp_trend(awp: DataFrame, as_of: _dt.date) -> DataFrame:
    return price_trend(awp, "Median_AWP", "avg_awp", as_of)


def slice_prices(unified: DataFrame, consolidated: DataFrame, codes: Sequence[str] = (),
                 manufacturers: Sequence[str] = (), categories: Sequence[str] = (),
                 start: _dt.date | None = None, end: _dt.date | None = None, limit: int = 5000) -> DataFrame:
    """Dashboard filters over the unified series, with its row cap."""
    attrs = consolidated.select(CODE, "Manufacturer", "product_category")
    rows = unified.join(attrs, CODE, "left")
    if codes:
        rows = rows.where(F.col(CODE).isin(list(codes)))
    if manufacturers:
        rows = rows.where(F.col("Manufacturer").isin(list(manufacturers)))
    if categories:
        rows = rows.where(F.col("product_category").isin(list(categories)))
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end).cast("date"))
    return rows.select(CODE, "date", "quarter", "asp", "wac", "awp", "Manufacturer", "product_category").orderBy(
        F.col(CODE).asc_nulls_first(), F.col("date").asc_nulls_first(), F.col("quarter").asc_nulls_first()).limit(limit)


def search_drugs(history: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Distinct (code, label) pairs whose label words include every term."""
    words = F.split(F.lower(F.col("hcpcs_drug")), r"[^\p{L}\p{N}]+")
    wanted = F.array(*[F.lit(t.lower()) for t in terms]) if terms else F.array().cast("array<string>")
    found = F.size(F.array_except(wanted, words)) == 0
    return history.where(F.col("hcpcs_drug").isNotNull() & found).select(CODE, "hcpcs_drug").distinct()


def _of_code(unified: DataFrame, code: str | None) -> DataFrame:
    """Rows of one code, by default the first; a given code is filtered where the feed is read."""
    if code is not None:
        return unified.where(F.col(CODE) == code)
    first = F.broadcast(unified.agg(F.min(CODE).alias("_pick")))
    return unified.join(first, F.col(CODE) == F.col("_pick")).drop("_pick")


def drug_history(unified: DataFrame, code: str | None = None) -> DataFrame:
    rows = _of_code(unified, code)
    return rows.select(CODE, "quarter", "date", "asp", "wac", "awp", "asp_wac_ratio", "asp_awp_ratio").orderBy(
        F.col("date").desc_nulls_last(), F.col("quarter").asc_nulls_last())


def complete_records(unified: DataFrame) -> DataFrame:
    return unified.where((F.col("has_asp") == 1) & (F.col("has_wac") == 1) & (F.col("has_awp") == 1))


def quarterly_trend(unified: DataFrame, code: str | None = None) -> DataFrame:
    rows = _of_code(unified, code)
    g = rows.groupBy("quarter").agg(
        F.min("date").alias("first_date"),
        F.avg(F.col("asp").cast("double")).alias("avg_asp"),
        F.avg(F.col("wac").cast("double")).alias("avg_wac"),
    )
    return g.orderBy(F.col("quarter").isNull(), F.col("first_date").asc_nulls_last(), "quarter").select(
        "quarter", "first_date", "avg_asp", "avg_wac")


def sample_rows(snapshot: DataFrame, n: int = 10) -> DataFrame:
    return snapshot.orderBy(F.col("Updated_date").desc_nulls_last(), F.col(CODE).asc_nulls_first(),
                            F.col("month_year").asc_nulls_first()).limit(n)


def relate_by_code(series: DataFrame, consolidated: DataFrame, classes: DataFrame) -> DataFrame:
    """Add drug attributes and class to every series row; a drug filter then reaches it.

    The per-code tables are small next to the series; adaptive execution
    broadcasts them when their measured size allows and splits a skewed code
    otherwise.
    """
    attrs = consolidated.select(CODE, "Brand_name", "Manufacturer", "product_category")
    return series.join(attrs, CODE, "inner").join(classes, CODE, "left").select(
        CODE, "Date", "asp", "Brand_name", "Manufacturer", "product_category", "General_Drug_Class",
        "Specialized_Drug_Class")


def latest_period_previews(history: DataFrame, snapshot: DataFrame, quarters: int = 10, months: int = 20) -> DataFrame:
    """The newest rows of both stored tables, by time, then code and label; labels that don't parse come last."""
    def newest(df: DataFrame, name: str, when: Column, label: str, month: Column, quarter: Column, n: int) -> DataFrame:
        order = [F.col("_when").desc_nulls_last(), CODE, label]
        top = df.withColumn("_when", when).orderBy(*order).limit(n)
        return top.select(F.lit(name).alias("table_name"), F.row_number().over(Window.orderBy(*order)).alias("position"), CODE,
                          month.alias("month_year"), quarter.alias("Quarter"), "hcpcs_drug")

    month = C.parse_period("month_year")
    return newest(history, "price_history", C.quarter_label_to_index("Quarter"), "Quarter", F.lit(None).cast("string"), F.col("Quarter"), quarters).unionByName(
        newest(snapshot, "price_snapshot", month, "month_year", F.col("month_year"), C.quarter_label(month), months))
