"""Change counts count every update key once, even when the target repeats it."""

from __future__ import annotations

from rxmart.operators.keyed import change_counts

SCHEMA = "k string, q string, v string"


def test_counts_each_key_once(spark):
    # Made-up stored rows: key a repeats with one equal and one different
    # value, key b repeats with two different values, key c is stored once.
    target = spark.createDataFrame(
        [("a", "Q1", "1"), ("a", "Q1", "2"), ("b", "Q1", "5"), ("b", "Q1", "6"), ("c", "Q1", None)], SCHEMA)
    updates = spark.createDataFrame([("a", "Q1", "1"), ("b", "Q1", "7"), ("c", "Q1", None), ("d", "Q1", "9")], SCHEMA)
    row = change_counts(target, updates, ["k", "q"], ["v"]).first()
    assert (row["inserted"], row["updated"], row["unchanged"]) == (1, 1, 2)
    assert row["inserted"] + row["updated"] + row["unchanged"] == updates.count()


def test_no_target_inserts_everything(spark):
    updates = spark.createDataFrame([("a", "Q1", "1"), ("b", "Q2", None)], SCHEMA)
    row = change_counts(None, updates, ["k", "q"], ["v"]).first()
    assert (row["inserted"], row["updated"], row["unchanged"]) == (2, 0, 0)
