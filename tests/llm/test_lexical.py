"""Ranked search against a plain scan of all documents for each item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from rigwatch.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, item_id string, score string, `a.b` int"


def _terms(text):
    return [t.translate({i: i + 32 for i in range(65, 91)}) for t in TERM.findall(text or "")]


def _expected(docs, items, k):
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in _terms(text)
                if t in c
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, held", [(lexical.BLOCK, lexical.HELD), (60, 30)])
def test_ranks_equal_a_plain_scan(spark, monkeypatch, block, held):
    monkeypatch.setattr(lexical, "BLOCK", block)
    monkeypatch.setattr(lexical, "HELD", held)
    draw = random.Random(1)
    words = ["Éa", "éa", "EÑ", "eÑ", "x1", "ab", "AB", "a", "b", "über", "日本", " ", "zz9", *(f"w{i}" for i in range(60))]

    def text(n):
        return "".join(draw.choice(words) + draw.choice([" ", "-", "\n", "..", "\x7f", "\x00"]) for _ in range(n))

    docs = [(i, text(draw.randrange(60))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "-- ! --"), (None, "x1 ab"), (303, "w1 " * 50_000), (7, "ab b"), (7, "ab b")]
    docs += [(400 + i, "copied text ab w5") for i in range(80)]
    items = {i: text(12) for i in range(40)} | {90: "w3 w3 w3", 91: "ab", 92: "unheard", 93: "copied ab", 94: "!"}
    rows = [*items.items(), (90, "w3 w3 w3"), (95, None), (None, "ab"), (96, "w1 ab"), (96, "w2 w1")]
    items[96] = "w1 ab w2 w1"
    table = spark.createDataFrame([(*d, "clash", "clash", 0) for d in docs], SCHEMA).repartition(5)
    asked = spark.createDataFrame([(*r, 0) for r in rows], "item_id long, text string, doc_id int")
    got = lexical.ranked(table, asked, k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == _expected(docs, items, 7)


def test_nothing_to_rank(spark):
    empty, asked = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "ab")], "item_id long, text string")
    assert lexical.ranked(empty, asked).collect() == []
    assert lexical.ranked(spark.createDataFrame([(1, "ab", "", "", 0)], SCHEMA), asked.limit(0)).collect() == []
