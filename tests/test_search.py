"""Label word search: whole words, any case, every term required."""

from __future__ import annotations

from rxmart.plans.reports import search_drugs


def test_search_matches_whole_words_in_any_case(spark):
    # Made-up labels: one matching word, a word that only contains the term,
    # upper case, punctuation between words and a null label.
    rows = [
        ("J0001", "Zenmab 10 MG (J0001)"),
        ("J0002", "zenmab-mab (J0002)"),
        ("J0003", "MAB, Lulone (J0003)"),
        ("J0004", None),
        ("J0003", "MAB, Lulone (J0003)"),
    ]
    history = spark.createDataFrame(rows, "HCPCS_Code string, hcpcs_drug string")
    got = sorted(tuple(r) for r in search_drugs(history, ["Mab"]).collect())
    assert got == [("J0002", "zenmab-mab (J0002)"), ("J0003", "MAB, Lulone (J0003)")]
    both = sorted(tuple(r) for r in search_drugs(history, ["mab", "lulone"]).collect())
    assert both == [("J0003", "MAB, Lulone (J0003)")]
    assert search_drugs(history, ["j0001", "mg"]).count() == 1
