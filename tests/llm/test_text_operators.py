"""Corpus operators on small rows with odd cases, against plain statements of what they return.

All texts here are made up for the tests.
"""

from __future__ import annotations

import gzip
import io
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from rxmart.llm import chunks, decontamination, extraction, jaccard, lengths, packing, quality, records, tokens, warc
from rxmart.llm.graph import connected_components

DOCS = "doc_id long, text string, id string, row int"  # two names that the operators use inside


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


def docs(spark, texts: list[str | None]):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)] + [(None, "no id", "x", 1)], DOCS)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    base = words(rng, 120)
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in base.split()) for _ in range(40)]
    return [None, "", " \n ", "two words", "Two  WORDS", "é É", base, base.upper(), *near, words(rng, 30_000), *[words(rng, 60) for _ in range(20)]]


def shingle_set(text: str | None, k: int) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))) if w else frozenset()


@pytest.mark.parametrize(("k", "percent", "region"), [(3, 90, 1024), (5, 80, 1024), (3, 90, 5)])
def test_jaccard_components_equal_brute_force(spark, texts, k, percent, region):
    sets = [shingle_set(t, k) for t in texts]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = jaccard.jaccard_components(docs(spark, texts), k, percent, region_documents=region).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, component))]


@pytest.mark.parametrize("percent", [67, 80, 90])
@pytest.mark.parametrize("size", [6, 12, 36, 50, 130, 400])
def test_partners_at_the_threshold_share_enough_parts(size, percent):
    rng = np.random.default_rng(size)
    for _ in range(200):
        one = rng.integers(0, 2**64, size, dtype=np.uint64)
        new = size * (100 - percent) // (100 + percent)
        two = np.concatenate((one[new:], rng.integers(0, 2**64, new, dtype=np.uint64)))
        if not new:
            continue
        shared = np.intersect1d(*[jaccard.part_keys(np.sort(s), percent) for s in (one, two)]) & np.uint64(63)
        assert any(np.sum(shared == c) >= jaccard.parts_of(int(c), percent)[1] for c in np.unique(shared))


def test_small_sets_that_four_cuts_leave_whole_still_share_a_part():
    found = np.random.default_rng(4).integers(0, 2**64, 400, dtype=np.uint64)
    lower = [h < 2**63 for h in (found, *[jaccard.mix(found + np.uint64(k)) for k in (1, 2, 3)])]
    one = np.sort(found[np.all(lower, axis=0)][:5])  # all in the first of two parts each time
    assert len(one) == 5 and len(np.intersect1d(jaccard.part_keys(one, 80), jaccard.part_keys(one[1:], 80)))


def test_components_of_a_long_chain_and_an_empty_table(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(50)] + [(70, 80), (80, 80), (None, 3)], "a long, b long")
    got = {r.id: r.component for r in connected_components(chain).collect()}
    assert got == {i: 0 for i in range(51)} | {70: 70, 80: 70}
    assert connected_components(chain.limit(0)).count() == 0


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(5)
    passage, own = words(rng, 60), [words(rng, 80) for _ in range(6)]
    given = [None, "", own[0], f"{own[1]} {passage} {own[2]}", f"{own[3]}\n{passage}\n{own[4]}", own[5]]
    rows = {r.doc_id: r for r in chunks.remove_repeated_passages(docs(spark, given)).collect()}
    assert [rows[i].text for i in (0, 1, 2, 3, 5)] == [given[i] for i in (0, 1, 2, 3, 5)] and rows[None].text == "no id"
    left = rows[4].text
    assert own[3] in left and own[4].split(" ", 8)[-1] in left
    assert rows[4].removed_words >= 20 and len(left) < len(given[4]) - 100 and rows[4].id == "x"


def test_only_passages_that_an_earlier_document_holds_as_a_whole_go(spark):
    rng = random.Random(6)
    few = "red green blue grey pink".split()
    drawn = [" ".join(rng.choices(few, k=300)) for _ in range(30)]  # all short word runs recur, none of 20 words does
    copy = words(rng, 90)
    given = [*drawn, copy, re.sub(" ", "\n", copy.upper()), f"{drawn[0]} {words(rng, 5)}"]
    rows = {r.doc_id: r for r in chunks.remove_repeated_passages(docs(spark, given)).collect()}
    assert [rows[i].text for i in range(31)] == given[:31] and not any(rows[i].removed_words for i in range(31))
    assert (rows[31].text, rows[31].removed_words) == ("", 90)
    assert rows[32].removed_passages == 1 and 280 < rows[32].removed_words <= 300 and rows[32].text.endswith(given[32][-20:])


def test_most_repeated_words_go_and_insertions_move_only_near_cuts(spark):
    rng = random.Random(8)
    shared = [words(rng, rng.randint(50, 120)) for _ in range(60)]
    given = [" ".join([words(rng, 40), rng.choice(shared), words(rng, 40), rng.choice(shared)]) for _ in range(200)]
    seen, repeated = set(), []
    for text in given:  # plain statement: words in runs of 20 that an earlier text holds
        own = text.split()
        runs = [tuple(own[i : i + 20]) for i in range(len(own) - 19)]
        repeated.append({i + k for i, run in enumerate(runs) if run in seen for k in range(20)})
        seen.update(runs)
    gone = {r.doc_id: r.removed_words for r in chunks.remove_repeated_passages(docs(spark, given)).collect()}
    assert all(gone[i] <= len(found) for i, found in enumerate(repeated))
    assert sum(gone[i] for i in range(200)) > 0.85 * sum(map(len, repeated))

    text = words(rng, 2000)
    row, changed = chunks.row_chunks(pa.array([text, text[:5000] + " inserted words " + text[5000:]]), 20)
    assert len(set(np.diff(row.ends - row.begins))) > 5 and len(np.setdiff1d(row.digests, changed.digests)) < 25 < len(row.digests) / 10


def test_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(7)
    items = [words(rng, n) for n in (8, 20, 50)]
    long = words(rng, 20_000)
    given = [None, long, f"{long} {items[0].upper()}, {words(rng, 9)}", items[1].replace(" ", " , "), f"{words(rng, 5)} {items[2]}", items[2][:60]]
    bench = spark.createDataFrame([*enumerate(items), (3, None), (4, "too short"), (None, items[0])], "item_id long, text string")
    got = decontamination.contaminated_documents(docs(spark, given), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(2, 0), (3, 1), (4, 2)]
    assert decontamination.contaminated_documents(docs(spark, given), bench.limit(0)).count() == 0


def test_items_are_found_in_typographic_punctuation(spark):
    bench = spark.createDataFrame([(0, "Who wrote 'Faust' - and when did it first appear in print?")], "item_id long, text string")
    given = ["“Who wrote ‘Faust’ — and when did it first appear\u00a0in print…”", "Who wrote Hamlet — and when did it first appear on stage?"]
    assert [r.doc_id for r in decontamination.contaminated_documents(docs(spark, given), bench).collect()] == [docs(spark, given).first().doc_id]


def test_items_shorter_than_a_shingle_are_found(spark):
    bench = spark.createDataFrame([(0, "Who wrote Faust?"), (1, "faust"), (2, "wrote who"), (3, " ?! "), (4, "")], "item_id long, text string")
    given = ["He asked: who wrote 'Faust' and when was it first shown", "Faust", "who wrote", "", None]
    got = decontamination.contaminated_documents(docs(spark, given), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.item_shingles) for r in got) == [(0, 0, 1), (0, 1, 1), (1, 1, 1)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_pieces_give_the_ids_of_whole_texts(name, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    odd = ["", " ", "  a  b ", "it 's Don't\n\nstop", "x\x01y \x01 z", "a  b", "é ́e", "<|endoftext|> 12 3.4", "A  <|ENDOFTEXT|>b", "ΣΑΣ ΣΑΣ.", "日本 語\t字"]
    odd += [t for t in texts if t]
    with open(path, encoding="utf-8") as f:
        got = [ids.tolist() for ids in tokens.Encoder(f.read()).encode(odd)]
    assert got == [whole.encode(t, add_special_tokens=False).ids for t in odd]


def test_sequences_are_full_and_hold_every_piece_once(spark, texts):
    vocabulary = tokens.send_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.token_pieces(docs(spark, texts), vocabulary, 256, 0, keep_ids=True)
    packed = packing.pack_pieces(pieces, 256).toPandas().sort_values(["sequence_id", "offset"])
    before = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
    assert (before == packed["offset"]).all() and (packed["offset"] + packed["length"]).max() <= 256
    gaps: list[int] = []  # one piece at a time, longest first, into the smallest gap that holds it
    for length in sorted(packed["length"], reverse=True):
        gap = min((g for g in gaps if g >= length), default=256)
        if gap in gaps:
            gaps.remove(gap)
            gaps.append(gap - length)
        else:
            gaps.append(256 - length)
    assert packed["sequence_id"].nunique() <= len(gaps)
    assert len(packed[["doc_id", "piece"]].drop_duplicates()) == len(packed) == pieces.count()
    assert packing.pack_pieces(pieces.limit(0), 256).count() == 0


def test_records_come_back_in_order_and_damage_is_noticed(spark, texts, scratch):
    vocabulary = tokens.send_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    records.write_records(docs(spark, texts), scratch, vocabulary, end_id=0)
    rows = sorted(records.read_records(spark, scratch, vocabulary).collect())
    want = [[*ids.tolist(), 0] for ids in tokens.encoder(vocabulary).encode([t or "" for t in texts])]
    assert [(r.id, r.ids, r.n_tokens) for r in rows] == [(i, w, len(w)) for i, w in enumerate(want)]
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    framed = bytearray(records.frame(b"payload"))
    framed[14] ^= 1
    with pytest.raises(ValueError):
        records.read_frame(io.BytesIO(bytes(framed)))


def test_context_limits_equal_direct_sums(spark):
    sizes = [0, 1, 1, 5, 5000, 5000, 9000]
    histogram = spark.createDataFrame([(n, sizes.count(n)) for n in set(sizes)], "n_tokens long, n_docs long")
    for r in lengths.context_limits(histogram).collect():
        assert r.tokens_kept == sum(min(n, r.context_limit) for n in sizes) and r.docs_cut == sum(n > r.context_limit for n in sizes)
    assert lengths.context_limits(histogram.limit(0)).count() == 0


def test_pages_lose_their_furniture(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies on this site and you can
    accept them all here.</div><main><h1>A &amp; B</h1><p>The first   part of the text is long enough to be told from a menu by its words.<p>Short <b>one</b><br>more.
    <section id="comments"><p>I think that this is the best of all the articles that I have read on the site.</section><p>Last &lt;line&gt;</main>
    <aside>Related</aside><footer>&copy; The site and all that is in it belongs to us and to no one else.</footer>"""
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old"), (4, "<p>" * 3000 + "<a", "old")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extraction.extract_text(pages).collect()}
    assert got[1].split("\n") == ["A & B", "The first part of the text is long enough to be told from a menu by its words.", "Short one more.", "Last <line>"]
    assert got[2] == got[3] == ""


PROSE = "This is the part of the page that people came for and it has all the small words of prose."


def test_short_blocks_of_an_article_follow_their_neighbours():
    links = "<ul><li><a href=/a>One story</a><li><a href=/b>Another story</a></ul>"
    page = f"""<article><h1>Title</h1><p><a href=/me>By me</a></p><p>{PROSE}</p><p>Short.</p><div class="ad">Buy</div><p>Shorter.</p><h2>Part</h2><p>{PROSE}</p>
    <h2>More stories</h2>{links}<p>Share this</p>{links}<p>Read more</p></article><article><h2>Brief</h2>{links}<p>All of it.</p></article>"""
    assert extraction.main_text(page).split("\n") == ["Title", PROSE, "Short.", "Shorter.", "Part", PROSE, "Brief", "All of it."]


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-sidebar", "content-sidebar-wrap", "widget"])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_wrappers_named_after_furniture_keep_their_article(name, tag):
    comment = f'<div id="comments"><article class="comment"><p>{PROSE.upper()}</p></article></div>'
    page = f"""<div class="{name}"><nav><a href=/>Home</a></nav><{tag}><h1>Title</h1><p>{PROSE}</p>{comment}</{tag}><div class="site-footer"><p>{PROSE.upper()}</p></div></div>"""
    assert extraction.main_text(page).split("\n") == ["Title", PROSE]
    assert extraction.main_text(f"<main><article><p>{PROSE}</p></article>{comment}</main>") == PROSE


@pytest.mark.parametrize("long", [
    "Wczoraj wieczorem mieszkańcy miasteczka spotkali się przy rynku, żeby wspólnie obejrzeć pokaz sztucznych ogni.",
    "Вчера вечером жители городка встретились на площади, чтобы вместе посмотреть праздничный фейерверк.",
    "昨天晚上，镇上的居民聚集在广场上，一起观看节日的烟花表演，大家都很高兴。",
    "for row in rows: total[row.key] += row.value; count[row.key] += 1; print(row.key, total[row.key])",
])
def test_pages_without_known_stop_words_keep_their_long_blocks(long):
    menu, footer = "<ul><li><a href=/a>A</a><li><a href=/b>B</a></ul>", "<footer>C</footer>"
    assert extraction.main_text(f"{menu}<div><p>{long}</p><p>{long}</p></div>{footer}").split("\n") == [long, long]
    assert extraction.main_text(f"{menu}<p>{PROSE} {PROSE}</p><p>{PROSE}</p><pre>{long}</pre><pre>{long}</pre>{footer}").split("\n")[2:] == [long, long]


def test_unclosed_tags_cost_no_more_than_closed_ones():
    sentence = "The river was high and the old bridge had been closed to all traffic for most of the week."
    begin = time.process_time()
    text = extraction.main_text("<article>" + f"<b><i>{sentence}</u><p>" * 30_000 + "</article>")
    assert text == "\n".join([sentence] * 30_000) and time.process_time() - begin < 30


def test_quality_holds_on_unseen_documents(spark):
    rng = random.Random(11)
    rows = [(words(rng, 60) if i % 3 else " ".join(w + "!!" for w in words(rng, 60).upper().split()), int(i % 3 > 0)) for i in range(300)]
    model = quality.fit_quality(spark.createDataFrame([*rows[:200], (None, 1), ("x", None)], "text string, quality int"))
    scored = quality.score_quality(spark.createDataFrame([*rows[200:], (None, 1)], "text string, score int"), model).collect()
    assert np.mean([(r.score >= 0.3) == r_label for r, (_, r_label) in zip(scored, rows[200:])]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 101
    for labels in ([], [("a", 1)], [("a", None)]):  # nothing to tell apart
        model = quality.fit_quality(spark.createDataFrame(labels, "text string, quality int"))
        assert {r.score for r in quality.score_quality(spark.createDataFrame(rows[:9], "text string, score int"), model).collect()} == {0.5}


def test_copies_of_one_text_do_not_fill_the_sample(spark):
    rng = random.Random(12)
    copies = [(words(rng, 60), 1)] * 900
    rows = [(words(rng, 60) if i % 3 else words(rng, 60).upper(), int(i % 3 == 0)) for i in range(90)]
    labels, _ = quality._draw(spark.createDataFrame([*copies, *rows], "text string, label int"), 60)
    assert len(labels) == 60 and 25 <= labels.count(0) <= 55
    rare = spark.createDataFrame([*[(words(rng, 20), 1) for _ in range(300)], ("BUY NOW", 0)], "text string, quality int")
    assert quality.fit_quality(rare, sample_rows=10).weights.any()


def test_archives_store_each_payload_once(spark, scratch):
    long = "<p>" + "é" * 200
    pages = spark.createDataFrame([(5, "http://a/ b", long), (2, None, long), (9, "c", long), (3, "d", "short"), (4, "e", "short"), (6, "f", None)], "page_id long, url string, html string")
    archives = warc.write_archives(pages, scratch)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, archives).collect()}
    assert got == {2: ("response", None, 403), 5: ("revisit", 2, 403), 9: ("revisit", 2, 403), 3: ("response", None, 5), 4: ("response", None, 5), 6: ("response", None, 0)}
    assert gzip.decompress(warc.record(1, "u", b"x", None, "d")).startswith(b"WARC/1.1\r\nWARC-Type: response")


def test_only_texts_that_lose_a_passage_are_returned_beside_their_rows():
    text = " ".join(f"word{i}" for i in range(30))  # made up for the test
    digests = next(chunks.row_chunks(pa.array([text]), 20)).digests.view(np.int64).tolist()
    rows = pa.array([{"id": 1, "text": text}, {"id": 2, "text": text}, {"id": 3, "text": None}])
    batch = pa.RecordBatch.from_arrays([rows, pa.array([None, digests, None], pa.list_(pa.int64()))], ["row", "repeats"])
    done = next(chunks._without_repeats(20, 1)(iter([batch])))
    assert done.column("text").to_pylist() == [None, "", None]
    assert done.column("runs").to_pylist() == [0, 1, 0]
