"""Aligned tokens against a plain alignment by decoded bytes alone."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from rxmart.llm import alignment


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def byte_table() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable Latin-1 itself, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_alignment(text, a, b, spelling):
    """Groups of ids, or None for a text without tokens."""
    whole = (" " + (text or "")).encode()
    ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
    ids_b = b.encode(text or "")
    parts_a = [bytes(spelling[c] for c in a.id_to_token(i)) for i in ids_a]
    parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
        return None
    ends = lambda parts: [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
    ends_a, ends_b = ends(parts_a), ends(parts_b)
    groups, start = [], 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        groups.append(([i for i, e in zip(ids_a, ends_a) if start < e <= cut], [i for i, e in zip(ids_b, ends_b) if start < e <= cut]))
        start = cut
    return groups


def test_equals_plain_alignment(spark, files):
    # Random texts, made up for the test, with white space, symbols and scripts that the tokenizers cut inside characters.
    draw = random.Random(5)
    parts = ["word", "Tion", "é", "中文", "🎉", "𝔘", " ", " ", " ", "  ", "\n", "\t", "▁", "<|endoftext|>", "<s>", "<0x41>", ".,", "12345", "\x00", "ﬁ", "naïve", "́"]
    texts = ["".join(draw.choice(parts[:-6] + parts[-5:]) for _ in range(draw.randint(0, 14))) for _ in range(400)]
    texts += [None, "", " ", "tail ", " lead", "the same", "the same", "long" * 2000, "中" * 500]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    spelling = byte_table()
    wanted = [plain_alignment(text, a, b, spelling) for text in texts]
    held = Counter()
    for groups in wanted:
        held.update({(x, y) for ids_a, ids_b in groups or [] for x in ids_a for y in ids_b})
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)

    docs = spark.createDataFrame([(i // 2 if i < 4 else i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    tokenizers = alignment.send_tokenizers(spark, *files)
    found = alignment.rated_documents(alignment.aligned_documents(docs, tokenizers), alignment.model_size(tokenizers)).collect()
    rows = []
    for i, groups in enumerate(wanted):
        groups = groups or []
        links = [(x, y) for ids_a, ids_b in groups for x in ids_a for y in ids_b]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        rows.append((i // 2 if i < 4 else i, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), text,
                     len(links), sum(held[link] == highest[link[0]] for link in links), sum(held[link] for link in links)))
    assert sum(groups is None for groups in wanted) > 20 and sum(groups is not None for groups in wanted) > 100
    assert sorted(tuple(r) for r in found) == sorted(rows)


def test_empty_table(spark, files):
    tokenizers = alignment.send_tokenizers(spark, *files)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.rated_documents(alignment.aligned_documents(docs, tokenizers), alignment.model_size(tokenizers)).count() == 0
