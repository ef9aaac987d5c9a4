"""Phrase mining against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from rxmart.llm.collocations import collocations

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def brute_force(rows, longest, min_count, limit):
    counts, totals, out = Counter(), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = tuple(re.findall("[^ \t]+", piece))
            totals[lang] += len(words)
            counts.update((lang, words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1}
    for lang in totals:
        found = []
        for (own, words), a in frequent.items():
            inside = lambda other: any(other[i : i + len(words)] == words for i in range(len(other) - len(words) + 1))
            if own != lang or any(l == lang and len(w) > len(words) and n >= a and inside(w) for (l, w), n in frequent.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:limit], 1)]
    return sorted(out)


def made_up_rows(seed: int):
    """Random texts over few words, with copies, a hot language, odd white space and long repeats; made up for the test."""
    draw = random.Random(seed)
    words = ["The", "of", "new", "York", "é", "São", "Paulo", "\x00", "a b", "x_y", "'s", "\x1c"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "!?", "\r\n", " ; ", "\x0b"]
    passage = " ".join(draw.choice(words) for _ in range(90))
    text = lambda: "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randint(0, 60)))
    rows = [(draw.choice(["en", "en", "de", None, ""]), text()) for _ in range(120)]
    return rows + [("en", passage)] * 9 + [("de", f"new {passage}. Of")] * 3 + [("en", None), ("fr", ""), ("en", "buy now " * 3000)]


@pytest.mark.parametrize("seed,longest,min_count,limit", [(1, 5, 8, 2000), (2, 3, 4, 10), (3, 2, 1, 50)])
def test_equals_counting_every_phrase(spark, seed, longest, min_count, limit):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string").repartition(3)
    found = collocations(docs, longest, min_count, limit)
    assert tuple(found.columns) == COLUMNS
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, longest, min_count, limit)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).count() == 0
