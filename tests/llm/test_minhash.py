"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rigwatch.llm import minhash
from rigwatch.llm.minhash import near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, component_id string, n int"


def _edited(rng: random.Random, words: list[str], changes: int) -> list[str]:
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return out


def _rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "ONE ", "one two", "é É"]
    for size in (40, 300):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        texts += [" ".join(_edited(rng, base, rng.randrange(size // 20 + 1))) for _ in range(60)]
        texts += [" ".join(base)] * 30
    texts += [" ".join(f"x{rng.randrange(50)}" for _ in range(80)) for _ in range(40)]
    texts.append("long " * 50_000 + " ".join(map(str, range(30_000))))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [(i, t, "clash", 1) for i, t in zip(ids, texts)] + [(None, "one two", "clash", 1), (None, "only here", "", 1)]


def _all_pairs(rows: list[tuple], words: int, percent: int) -> dict:
    def grams(text):
        found = (text or "").encode().lower().split()
        k = min(words, len(found))
        return {tuple(found[i : i + k]) for i in range(len(found) - k + 1)} if k else set()

    sets = {r[0]: grams(r[1]) for r in rows if r[0] is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("words,percent,group", [(3, 85, 2_000_000), (3, 85, 2_000), (5, 80, 2_000_000)])
def test_groups_equal_those_of_all_pairs(spark, words, percent, group):
    rows = _rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=words, percent=percent, group=group).collect()
    assert len(got) == len(rows)
    assert {r[0]: tuple(r[1:4]) for r in got if r[0] is not None} == _all_pairs(rows, words, percent)


def test_a_task_holds_few_of_many_pages_that_share_a_template_only(spark, monkeypatch):
    template = " ".join(f"t{i}" for i in range(124))
    texts = [template + "".join(f" own{i}-{j}" for j in range(20)) for i in range(600)]
    texts += [text + " end" for text in texts[:20]]
    group, held, confirmed = 4_000, [], minhash._confirmed

    def recorded(members, *rest):
        held.extend(members.groupBy("key", "part").agg(F.sum("n").alias("n")).collect())
        return confirmed(members, *rest)

    monkeypatch.setattr(minhash, "_confirmed", recorded)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), group=group).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 600 for i in range(620)}
    assert max(r.n for r in held) <= 3 * group


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(100)))
    rows = [(1, text), (2, text + " end"), (1, text), (3, "other"), (3, "text"), (4, None), (None, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = without_near_duplicates(docs).collect()
    assert sorted(left, key=str) == sorted([(1, text), (3, "other"), (3, "text"), (4, None), (None, None)], key=str)
