"""The raw monthly price feed and the stored tables a previous run left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Data columns of the feed, in the order the files deliver them. Every one is
# read as text: the files carry header rows and junk in numeric columns.
FEED_TEXT_COLUMNS = (
    "HCPCS_Code", "HCPCS_Code_Dosage", "LABELER_NAME", "NDC2", "Drug_Name",
    "J_Code_Desc", "Short_Description", "BILLUNITSPKG", "Payment_Limit",
    "ASP_Override", "ASP", "APC_Payment_Limit", "Current_WAC_Package_Price",
    "Current_AWP_Package_Price", "Current_WAC_Unit_Price", "Current_AWP_Unit_Price",
    "Current_WAC_Effect_Date", "Current_AWP_Effect_Date", "month_year",
    "month_name", "year_name", "product", "route_of_administration",
    "brand_generic", "product_category", "HCPCS_Deactivation", "updatedDate",
)

FEED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in FEED_TEXT_COLUMNS]
    + [StructField("source_file", StringType()), StructField("loaded_at", TimestampNTZType())]
)

DRUG_CLASS_SCHEMA = StructType([
    StructField("HCPCS_Code", StringType()),
    StructField("General_Drug_Class", StringType()),
    StructField("Specialized_Drug_Class", StringType()),
])

HISTORY_SCHEMA = StructType([
    StructField("HCPCS_Code", StringType()),
    StructField("Quarter", StringType()),
    StructField("Manufacturer", StringType()),
    StructField("hcpcs_drug", StringType()),
    StructField("ASP", StringType()),
    StructField("Median_WAC", StringType()),
    StructField("Median_AWP", StringType()),
    StructField("Updated_date", TimestampNTZType()),
])

_P = DecimalType(18, 4)
_R = DecimalType(10, 4)
SNAPSHOT_SCHEMA = StructType([
    StructField("HCPCS_Code", StringType()),
    StructField("Manufacturer", StringType()),
    StructField("Drug_Name", StringType()),
    StructField("hcpcs_drug", StringType()),
    StructField("BILLUNITSPKG", _P),
    StructField("HCPCS_Code_Dosage", StringType()),
    StructField("Payment_Limit", _P),
    StructField("Current_WAC_Effect_Date", DateType()),
    StructField("Current_AWP_Effect_Date", DateType()),
    StructField("J_Code_Desc", StringType()),
    StructField("month_name", StringType()),
    StructField("year_name", StringType()),
    StructField("month_year", StringType()),
    StructField("ASP_Override", _P),
    StructField("ASP_current_quarter", _P),
    StructField("ASP_prev_quarter", _P),
    StructField("ASP_Quarterly_Change_Pct", _R),
    StructField("Median_WAC", _P),
    StructField("Median_AWP", _P),
    StructField("ASP_by_WAC_ratio", _R),
    StructField("ASP_by_AWP_ratio", _R),
    StructField("Updated_date", TimestampNTZType()),
])

LOG_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("run_id", LongType()),
    StructField("refresh_type", StringType()),
    StructField("status", StringType()),
    StructField("message", StringType()),
    StructField("started_at", TimestampNTZType()),
    StructField("completed_at", TimestampNTZType()),
    StructField("rows_consolidated", LongType()),
    StructField("rows_asp", LongType()),
    StructField("rows_wac", LongType()),
    StructField("rows_awp", LongType()),
])


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan the raw feed with the declared all-text schema.

    No type is inferred and no row is dropped: header rows, junk and repeats
    pass through. Only the columns a query selects are read from Parquet.
    For CSV files pass ``header``/``quote`` options as the files need.
    """
    return spark.read.schema(FEED_SCHEMA).format(fmt).options(**options).load(path)


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, HISTORY_SCHEMA)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SNAPSHOT_SCHEMA)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LOG_SCHEMA)


def read_drug_class_table(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    return spark.read.schema(DRUG_CLASS_SCHEMA).format(fmt).options(**options).load(path)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
