"""The corpus pipeline over a small corpus made up for the test, stage by stage."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from rigwatch.llm.mixing import mix, replayed, training_order

FOOTER = "This line stands at the end of every single page."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(5)
    words = ["river", "stone", "bridge", "walked", "evening", "towards", "their", "house", "and", "the", "a", "of"]

    def prose(n):
        return " ".join(" ".join(draw.choices(words, k=9)).capitalize() + "." for _ in range(n))

    good = [(i, f"{prose(12)}\n{FOOTER}", "en", f"s{i % 3}" if i % 7 else None) for i in range(90)]
    bad = [(100 + i, "$$$ BUY NOW !!! " * 30, "en", "s0") for i in range(40)]
    copies = [(200 + i, "Extra. " + good[i][1], "en", "s1") for i in range(10)]
    rows = [(*row, len(row[1])) for row in good + bad + copies] + [(300, None, None, None, None)]
    folder = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(folder / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i, *_ in good + bad], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_each_stage_takes_effect(spark, corpus):
    docs, seen = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    columns = docs.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.landed(stage(spark, docs, corpus), f"stage-{i}")
        seen[name] = docs.collect()
        assert i == 4 or docs.columns == columns
    good = {r.doc_id for r in seen["quality"]}
    assert set(range(90)) <= good and not good & set(range(100, 140))
    assert sum(FOOTER in (r.text or "") for r in seen["common lines"]) == 1
    assert len(seen["common lines"]) == len(seen["quality"])
    distinct = {r.doc_id for r in seen["near-duplicates"]}
    assert all((i in distinct) + (200 + i in distinct) == 1 for i in range(10))
    assert len(seen["tokens"]) == len(seen["source mix"])
    again = corpus_pipeline.run(spark, corpus).orderBy("position", "doc_id").collect()
    assert again == sorted(seen["tokens"], key=lambda r: (r.position, r.doc_id))
    assert all(r.tokens for r in again) and again[0].position == 0 and again[-1].position < 1


def test_order_of_a_written_mix_is_restored(spark):
    docs = spark.createDataFrame(
        [(i, "w " * (1 + i % 13), f"s{i % 3}" if i % 50 else None) for i in range(800)], "doc_id long, text string, source string"
    )
    weights = {"s0": 5.0, "s1": 2.0, "s2": 1.0, None: 1.0}
    constant = [(source, at, weight) for source, weight in weights.items() for at in (0.0, 1.0)]
    order = training_order(mix(docs, spark.createDataFrame(constant, "source string, at double, weight double")))
    taken = order.select("doc_id", "text", "source").repartition(5)
    restored = training_order(replayed(taken))
    want, got = order.collect(), restored.collect()
    assert len(want) == len(got)
    for source in weights:
        assert [r.doc_id for r in want if r.source == source] == [r.doc_id for r in got if r.source == source]
    gaps = [abs(a.position - b.position) for a, b in zip(sorted(want, key=str), sorted(got, key=str))]
    assert max(gaps) < 0.02
