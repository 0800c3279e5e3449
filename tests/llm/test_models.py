"""Tokens against the tokenizers library, and quality scores against held-out labels."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from rigwatch.llm import bpe, quality
from rigwatch.llm.queries import default_tokenizer, document_quality


@pytest.fixture(scope="module")
def library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _texts() -> list[str | None]:
    rng = random.Random(2)
    parts = ["the ", "ing", "É", "é", " \x1c!", "'s", "<|endoftext|>", "ΣΣ ", "42", "\n", "ß", "日本", "!?", " ", "İ"]
    texts = ["".join(rng.choice(parts) for _ in range(40)) for _ in range(100)]
    texts += ["".join(rng.choice("etaoinsh") for _ in range(3000)) for _ in range(5)]
    return [None, "", "  \n", "a" * 5000, "word " * 20_000, *texts]


def test_tokens_equal_those_of_the_library(spark, library):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    got = {r.doc_id: r for r in bpe.round_trip(docs, default_tokenizer()).collect()}
    tokens = {r.doc_id: r.tokens for r in bpe.encoded(docs, default_tokenizer()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert tokens[i] == ids and got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        shown = library.decode(ids, skip_special_tokens=False)
        assert got[i].decoded_sha256 == sha256(shown.encode()).hexdigest()


def test_decoded_text_reads_like_the_original(library):
    with open(default_tokenizer(), encoding="utf-8") as file:
        model = bpe.Model(file.read())
    ids = list(bpe.Encoder(model).encode("Zwölf Boxkämpfer 日本"))
    assert "".join(bpe.Decoder(model).text(ids)) == "zwölf boxkämpfer 日本 "


def test_words_of_many_texts_are_merged_together(library, monkeypatch):
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = bpe.Encoder(bpe.Model(file.read()))
    monkeypatch.setattr(encoder, "merged", lambda _: pytest.fail("a short word was merged by itself"))
    texts = ["", "<|endoftext|> x", "Zwölf, zwölf Boxkämpfer's 日本", "<|ENDOFTEXT|>", *(f"made{i}up words{i}" for i in range(500))]
    assert list(encoder.encode_all(texts)) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_an_encoder_remembers_few_words(library):
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = bpe.Encoder(bpe.Model(file.read()))
    # Each worker process has an encoder, and keeps up to twice these numbers.
    assert encoder.pieces.most + encoder.words.most <= 100_000


def test_tokens_of_a_table_decode_to_text(spark, library):
    texts = ["Zwölf Boxkämpfer 日本", "", None, "word " * 3000, "e\u0301 <|endoftext|> x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = bpe.encoded(docs, default_tokenizer())
    tokens = tokens.union(spark.createDataFrame([(9, None)], tokens.schema))
    got = {r.doc_id: r.text for r in bpe.decoded(tokens, default_tokenizer()).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 9)] == ["zwölf boxkämpfer 日本 ", "", "", "word " * 3000, ""]
    digests = {r.doc_id: r.text_sha256 for r in bpe.round_trip(docs, default_tokenizer()).collect()}
    assert digests == {i: sha256(got[i].encode()).hexdigest() for i in range(5)}


def _labelled(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeiounrst") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    rows = []
    for i in range(600):  # made-up texts: every third one shouts or repeats itself
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(20, 300)))
        bad = i % 3 == 0
        rows.append((i, (text.upper().replace(" ", "!! ") if i % 2 else f"{text[:9]} " * 40) if bad else text, int(not bad)))
    rows += [(1000, None, 1), (1001, "", 0), (None, "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_quality_of_held_out_documents(spark):
    table = _labelled(spark)
    docs, labels = table.select("doc_id", "text", "quality").withColumnRenamed("quality", "score"), table.select("doc_id", "quality")
    judge = quality.learn(docs, labels.where("doc_id % 5 != 0"))
    rows = quality.scored(docs.withColumn("want", docs.score), judge).where("doc_id % 5 = 0 and doc_id < 1000").collect()
    assert sum((r.score >= quality.ACCEPTED) == (r.want == 1) for r in rows) >= 0.98 * len(rows)
    assert quality.scored(docs, judge).count() == table.count()


def test_quality_that_only_the_wording_shows(spark):
    rng = random.Random(6)
    plain = [f"{a}{b}" for a in ("ba", "ne", "ti", "so", "mu") for b in ("la", "re", "no", "ki")]
    kinds = (["river", "stone", "field"], ["prize", "click", "bonus"])  # words of equal shape, made up as good and bad ones
    rows = []
    for i in range(500):
        words = rng.choices(plain, k=60) + rng.choices(kinds[i % 2], k=6)
        rows.append((i, " ".join(rng.sample(words, len(words))), 1 - i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judge = quality.learn(docs, docs.where("doc_id % 5 != 0"))
    tried = quality.scored(docs.where("doc_id % 5 = 0"), judge).collect()
    good, bad = ([r.score for r in tried if r.quality == kind] for kind in (1, 0))
    assert sum(a > b for a in good for b in bad) > 0.97 * len(good) * len(bad)


def test_labels_held_out_change_no_score(spark, tmp_path):
    table = _labelled(spark).where("doc_id is not null")
    scores = []
    for name, flipped in (("as they are", "false"), ("flipped", "crc32(cast(doc_id as string)) % 5 = 0")):
        folder = tmp_path / name
        table.select("doc_id", "text").write.parquet(str(folder / "documents.parquet"))
        labels = table.selectExpr("doc_id", f"if({flipped}, 1 - quality, quality) quality")
        labels.write.parquet(str(folder / "labels.parquet"))
        scores.append({r.doc_id: (r.held_out, r.score) for r in document_quality(spark, str(folder)).collect()})
    assert scores[0] == scores[1]
    assert all(held_out == (crc32(str(i).encode()) % 5 == 0) for i, (held_out, _) in scores[0].items())


def test_without_both_kinds_of_labels_all_score_alike(spark):
    table = _labelled(spark)
    for condition, accepted in (("quality = 1", True), ("quality = 0", False), ("false", True)):
        judge = quality.learn(table.select("doc_id", "text"), table.where(condition))
        scores = {r.score >= quality.ACCEPTED for r in quality.scored(table.select("doc_id", "text"), judge).collect()}
        assert scores == {accepted}


def test_every_labelled_document_counts(spark):
    table = _labelled(spark).where("doc_id < 1000")
    docs = table.select("doc_id", "text")
    whole = quality.learn(docs, table, block=100)
    for left_out in (7, 300, 599):
        rest = quality.learn(docs, table.where(f"doc_id != {left_out}"), block=100)
        assert (rest.weights != whole.weights).any()
    rows = quality.scored(table, whole).collect()
    assert sum((r.score >= quality.ACCEPTED) == (r.quality == 1) for r in rows) >= 0.98 * len(rows)
