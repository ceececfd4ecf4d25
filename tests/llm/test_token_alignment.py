"""Token alignment against comparing every pair of tokens, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sondekit.llm import token_alignment
from sondekit.llm.token_alignment import align_tokens, default_pieces, gallop, load_pieces
from sondekit.llm.tokens import default_tokenizer


@pytest.mark.parametrize("seed", range(20))
def test_galloping_finds_the_first_value_not_below(seed):
    draw = random.Random(seed)
    long = np.array(sorted(draw.sample(range(5000), draw.randint(1, 900))))
    # Crowded at either end, so that the search has to go far both ways.
    short = np.array(sorted(draw.sample(range(0 if seed % 2 else 4000, 1000 if seed % 2 else 5200), draw.randint(1, 300))))
    assert (gallop(short, long) == np.searchsorted(long, short)).all()


def spans(parts):
    at, out = 0, []
    for part in parts:
        out.append((at, at + len(part)))
        at += len(part)
    return out


def plainly(texts):
    """The definition, each token with each: numbers, links and groups of every text."""
    a_model = Tokenizer.from_file(default_tokenizer())
    a_model.encode_special_tokens = True
    signs = {chr(b): b for b in range(256) if chr(b).isprintable() and b > 32 and b not in (160, 173)}
    signs |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in signs)}
    b_model, b_bytes = load_pieces(default_pieces())
    links, groups = [], []
    for text in texts:
        a, b = (a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        parts = [bytes(signs[c] for c in a_model.id_to_token(i)) for i in a], [b_bytes[i] for i in b]
        if any(b"".join(p) != f" {text}".encode() for p in parts):
            a, b, parts = [], [], ([], [])
        a_spans, b_spans = map(spans, parts)
        links.append([(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e])
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        inside = lambda ids, own, low, high: ",".join(str(i) for i, (s, e) in zip(ids, own) if low <= s and e <= high)
        groups.append((len(a), len(b), len(cuts), ";".join(
            f"{inside(a, a_spans, low, high)}|{inside(b, b_spans, low, high)}" for low, high in zip([0, *cuts], cuts))))
    holders = Counter(pair for found in links for pair in set(found))
    best = {}
    for (x, _), n in holders.items():
        best[x] = max(n, best.get(x, 0))
    return [(n_a, n_b, n, len(found), sum(holders[p] == best[p[0]] for p in found), sum(holders[p] for p in found), text)
            for found, (n_a, n_b, n, text) in zip(links, groups)]


def test_equals_comparing_every_pair_of_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 300)
    draw = random.Random(3)
    texts = ["".join(draw.choices(["the ", "Straße", "naïve\n", "漢字", "😀", " 12.5", "ing", "\t", "re"], k=draw.randint(1, 60))) for _ in range(60)]
    # Odd texts: none, the sign that stands for a space, special tokens as plain text, a repeated row.
    texts += [None, "", " ", "a▁b", "<|endoftext|> <s>", "<0x41>", "\x00", texts[0], "x" * 5000]
    df = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    rows = align_tokens(df, default_tokenizer(), default_pieces()).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    assert [tuple(r)[1:] for r in rows] == plainly(texts)


def test_odd_rows(odd, empty):
    rows = align_tokens(odd, default_tokenizer(), default_pieces(), digest=True).collect()
    assert len(rows) == odd.count() and all(len(r["groups"]) in (0, 64) for r in rows)
    assert align_tokens(empty, default_tokenizer(), default_pieces()).count() == 0
