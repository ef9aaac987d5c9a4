"""The stored copy of the typed feed."""

from __future__ import annotations

from rxmart import jobs
from rxmart.sources.feed import FEED_SCHEMA


def test_staged_copy_keeps_the_feed_order(spark, scratch):
    """Sorting it would hold all rows of a task in memory, and no reader needs an order."""
    months = ["Oct.2024", "Jan.2023", "Apr.2024"]
    rows = [tuple({"HCPCS_Code": "J1", "month_year": m}.get(f.name) for f in FEED_SCHEMA) for m in months]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/drug_price_feed.parquet")
    for copy in (jobs._staged_once(spark, scratch), jobs._typed_once(spark, scratch)):
        assert [r.month_year for r in copy.select("month_year").collect()] == months
