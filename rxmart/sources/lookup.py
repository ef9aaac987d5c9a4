"""The two-level drug class lookup."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.operators.keyed import one_row_per_key
from rxmart.sources.feed import DRUG_CLASS_SCHEMA


def one_class_per_code(classes: DataFrame) -> DataFrame:
    """One row per exact code text: the greatest (general, specialized) pair.

    Codes are not trimmed or case-folded, so ``j1234`` and ``J1234 `` stay
    separate keys; class texts are returned unchanged.
    """
    return one_row_per_key(
        classes.select("HCPCS_Code", "General_Drug_Class", "Specialized_Drug_Class").where(F.col("HCPCS_Code").isNotNull()),
        ["HCPCS_Code"], ["General_Drug_Class", "Specialized_Drug_Class"],
    )


def load_drug_class(spark: SparkSession, source: str | Iterable[tuple], fmt: str = "csv") -> DataFrame:
    """Load the lookup from comma-separated, quoted CSV with a header, from
    another file format, or from literal rows, and make it one row per code."""
    if isinstance(source, str):
        reader = spark.read.schema(DRUG_CLASS_SCHEMA).format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True).option("quote", '"').option("escape", '"')
        df = reader.load(source)
    else:
        df = spark.createDataFrame(list(source), DRUG_CLASS_SCHEMA)
    return one_class_per_code(df)
