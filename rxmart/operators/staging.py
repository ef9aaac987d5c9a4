"""Validate and type the raw feed.

``typed_feed`` keeps every feed column, typed; ``stage_feed`` is the staged
table the quarterly jobs read. Both are one narrow projection over the scan,
so Spark prunes unread columns and fuses the work into one code-generated
stage with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions import columns as C

# Numeric feed columns, read as decimal(18,4) when the text is a plain number.
NUMERIC_FEED_COLUMNS = (
    "BILLUNITSPKG", "Payment_Limit", "ASP_Override", "ASP", "APC_Payment_Limit",
    "Current_WAC_Package_Price", "Current_AWP_Package_Price",
    "Current_WAC_Unit_Price", "Current_AWP_Unit_Price",
)

# Widths the staged table cuts text to.
TEXT_WIDTHS = {
    "HCPCS_Code": 100, "HCPCS_Code_Dosage": 100, "Manufacturer": 255, "NDC2": 50,
    "Drug_Name": 500, "J_Code_Desc": 500,
}

# Staged columns in their stored order.
STAGED_COLUMNS = (
    "HCPCS_Code", "Manufacturer", "NDC2", "Drug_Name", "J_Code_Desc", "HCPCS_Code_Dosage",
    "BILLUNITSPKG", "Payment_Limit", "ASP_Override", "Current_WAC_Package_Price",
    "Current_AWP_Package_Price", "Current_WAC_Effect_Date", "Current_AWP_Effect_Date",
    "month_year", "month_name", "year_name", "WAC_per_unit", "AWP_per_unit", "ASP",
    "period_date", "Quarter", "quarter_idx",
)

# Preference order when one staged row must stand for many: greatest
# manufacturer, drug name and package first, then every other staged column
# in stored order, then the extra typed feed columns (nulls lowest).
STAGED_PREFERENCE = ("Manufacturer", "Drug_Name", "NDC2") + tuple(
    c for c in STAGED_COLUMNS if c not in ("Manufacturer", "Drug_Name", "NDC2")
) + ("Short_Description", "APC_Payment_Limit", "feed_ASP", "Current_WAC_Unit_Price",
     "Current_AWP_Unit_Price", "product", "route_of_administration", "brand_generic",
     "product_category", "HCPCS_Deactivation", "updatedDate")

# The same for snapshot rows, but in the order in which the feed delivers its columns.
SNAPSHOT_PREFERENCE = (
    "Manufacturer", "Drug_Name", "NDC2", "HCPCS_Code_Dosage", "J_Code_Desc", "BILLUNITSPKG", "Payment_Limit",
    "ASP_Override", "Current_WAC_Package_Price", "Current_AWP_Package_Price", "Current_WAC_Effect_Date",
    "Current_AWP_Effect_Date", "month_year", "month_name", "year_name", "Short_Description", "feed_ASP",
    "APC_Payment_Limit", "Current_WAC_Unit_Price", "Current_AWP_Unit_Price",
) + STAGED_PREFERENCE[-6:]


def valid_rows(feed: DataFrame) -> DataFrame:
    """Rows with a code and a dotted month label of at least 8 bytes.

    Header rows (label equal to ``month_year``), null labels, hyphenated and
    short labels are dropped; the test is on the raw text.
    """
    return feed.where(C.valid_month_label("HCPCS_Code", "month_year"))


def typed_feed(feed: DataFrame, whole_texts: bool = False) -> DataFrame:
    """Valid feed rows with every column typed and the staged columns derived.

    ``ASP`` is the derived ASP of the live tables (override, else limit /
    1.06); the feed's own ASP column is kept as ``feed_ASP`` and the legacy
    listed ASP as ``listed_ASP``. Texts are cut to the staged table's widths
    unless ``whole_texts`` is set, as for reports that only borrow the typing.
    """
    v = valid_rows(feed)

    def text(source: str, name: str):
        return (F.col(source) if whole_texts else C.cut_text(source, TEXT_WIDTHS[name])).alias(name)

    nums = {c: C.parse_decimal(c) for c in NUMERIC_FEED_COLUMNS}
    typed = v.select(
        text("HCPCS_Code", "HCPCS_Code"),
        text("LABELER_NAME", "Manufacturer"),
        text("NDC2", "NDC2"),
        text("Drug_Name", "Drug_Name"),
        text("J_Code_Desc", "J_Code_Desc"),
        text("HCPCS_Code_Dosage", "HCPCS_Code_Dosage"),
        nums["BILLUNITSPKG"].alias("BILLUNITSPKG"),
        nums["Payment_Limit"].alias("Payment_Limit"),
        nums["ASP_Override"].alias("ASP_Override"),
        nums["Current_WAC_Package_Price"].alias("Current_WAC_Package_Price"),
        nums["Current_AWP_Package_Price"].alias("Current_AWP_Package_Price"),
        C.parse_effect_date("Current_WAC_Effect_Date").alias("Current_WAC_Effect_Date"),
        C.parse_effect_date("Current_AWP_Effect_Date").alias("Current_AWP_Effect_Date"),
        F.col("month_year"),
        F.col("month_name"),
        F.col("year_name"),
        C.parse_period("month_year").alias("period_date"),
        F.col("Short_Description"),
        nums["APC_Payment_Limit"].alias("APC_Payment_Limit"),
        nums["ASP"].alias("feed_ASP"),
        nums["Current_WAC_Unit_Price"].alias("Current_WAC_Unit_Price"),
        nums["Current_AWP_Unit_Price"].alias("Current_AWP_Unit_Price"),
        F.col("product"),
        F.col("route_of_administration"),
        F.col("brand_generic"),
        F.col("product_category"),
        F.col("HCPCS_Deactivation"),
        F.col("updatedDate"),
        F.col("source_file"),
        F.col("loaded_at"),
        F.col("LABELER_NAME"),
    )
    return typed.select(
        "*",
        C.unit_price("Current_WAC_Package_Price", "BILLUNITSPKG").alias("WAC_per_unit"),
        C.unit_price("Current_AWP_Package_Price", "BILLUNITSPKG").alias("AWP_per_unit"),
        C.derived_asp("ASP_Override", "Payment_Limit").alias("ASP"),
        C.listed_asp("ASP_Override", "feed_ASP").alias("listed_ASP"),
        C.quarter_label("period_date").alias("Quarter"),
        C.quarter_index("period_date").alias("quarter_idx"),
    )


def stage_feed(feed: DataFrame) -> DataFrame:
    """The staged table: one typed row per valid feed row, repeats kept."""
    return typed_feed(feed).select(*STAGED_COLUMNS)


def rows_of_quarter(typed: DataFrame, quarter_idx: int) -> DataFrame:
    """Rows of a typed feed in one quarter.

    Labels without the quarter's year are dropped by their text first: a filter
    on the quarter parses each label several times, more work than typing the row.
    """
    return typed.where(F.col("month_year").contains(f"{quarter_idx // 4:04d}")).where(F.col("quarter_idx") == quarter_idx)


def preference(df: DataFrame, order: tuple[str, ...] = STAGED_PREFERENCE):
    """Struct of the preference columns present in ``df``, for ``max``."""
    return F.struct(*[F.col(c) for c in order if c in df.columns])
