"""Line removal, mixing, sharding, chats and archives against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rigwatch.llm import chat, warc
from rigwatch.llm.lines import drop_common_lines
from rigwatch.llm.mixing import mix, training_order
from rigwatch.llm.queries import chat_digests
from rigwatch.llm.sharding import place, slot_owners

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _documents() -> list[tuple]:
    footer, menu = "All rights reserved by nobody.", "\tHome  About  Contact us É\r"
    docs = [(i, f"own line number {i} of this text\n{footer}\n\nshort\n{menu.upper() if i % 2 else menu}") for i in range(30)]
    docs += [(30, None), (31, ""), (32, "\n\n"), (33, f"{footer}\n" * 400 + "end"), (None, f"x\n{footer}"), (7, docs[7][1])]
    docs += [(40, "only two documents have this"), (41, "only two documents have this\n" * 2), (42, "y" * 200_000)]
    return [(*d, f"s{(d[0] or 0) % 4}" if d[0] != 5 else None, -1, "clash") for d in docs]


SCHEMA = "doc_id long, text string, source string, n_lines long, flags string"


def test_common_lines_stay_in_the_last_document_only(spark):
    docs = _documents()
    holders = defaultdict(set)

    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate({i: i + 32 for i in range(65, 91)})

    for i, text, *_ in docs:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                holders[key(line)].add(i)
    want = []
    for i, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = drop_common_lines(spark.createDataFrame(docs, SCHEMA))
    assert got.columns == ["doc_id", "text", "source", "n_lines", "flags", "n_dropped"]
    rows = got.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def _targets(sizes: dict, weights: dict, most: int) -> dict:
    """Share by weight, hold back what exceeds the limit, and share the excess again."""
    total, held = sum(sizes.values()), {}
    while True:
        free = {s: weights[s] for s in sizes if s not in held}
        left = total - sum(held.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: most * sizes[s] for s in share if share[s] > most * sizes[s]}
        if not over:
            return held | share
        held |= over


def test_mix_meets_targets_and_limits(spark):
    docs = [(i, "w " * (i % 17), f"s{i % 3}" if i % 50 else None, 0, "") for i in range(3000)]
    docs += [(3000 + i, "a b c", "tiny", 0, "") for i in range(3)] + [(4000, None, "empty", 0, ""), (None, "a b", "s0", 0, "")]
    weights = {"s0": 5, "s1": 2, "s2": 1, "tiny": 5, "empty": 2, None: 1}
    schedule = [(s, at, float(w)) for s, w in weights.items() for at in (0.0, 1.0)]
    schedule = spark.createDataFrame(schedule, "source string, at double, weight double")
    rows = mix(spark.createDataFrame(docs, SCHEMA), schedule).collect()
    sizes = Counter()
    for _, text, source, *_ in docs:
        sizes[source] += len(WORDS.findall(text or ""))
    want, taken = _targets(sizes, weights, 3), Counter()
    assert len(rows) == len(docs)
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        assert r.taken == r.passes * r.size <= 3 * r.size and len(r.positions) == r.passes
        assert all(0 <= p <= 1 for p in r.positions) and r.positions == sorted(r.positions)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 17 for s in want)


def test_a_rising_source_comes_late(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "up" if i % 2 else "down", 0, "") for i in range(4000)], SCHEMA)
    corners = [("up", 0.0, 0.0), ("up", 1.0, 2.0), ("down", 0.0, 2.0), ("down", 1.0, 0.0)]
    order = training_order(mix(docs, spark.createDataFrame(corners, "source string, at double, weight double")))
    share = order.where("position < 0.5").groupBy("source").count().collect()
    share = {r.source: r["count"] for r in share}
    assert share["up"] == pytest.approx(500, abs=3) and share["down"] == pytest.approx(1500, abs=3)


def test_shards_are_even_and_stable(spark):
    names = [f"n{i}" for i in range(10)]
    before, after = slot_owners(names), slot_owners(names[:-1])
    counts = Counter(before).values()
    assert max(counts) - min(counts) <= 1
    moved = sum(a != b for a, b in zip(before, after) if b != 9 and a != 9)
    assert moved < 0.15 * len(before)
    rows = place(spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "doc_id long, shard string"), names).collect()
    assert len(rows) == 3 and len({r.shard for r in rows if r.doc_id == 1}) == 1
    for slots in (65_537, 60, 1):
        with pytest.raises(ValueError):
            slot_owners([] if slots > 60 else ["a"], slots)


def test_events_fold_into_messages(spark):
    events = [  # made-up chat events
        (1, 0, "delta", 0, "user", "Hel"), (1, 1, "delta", 0, "user", "lo"),
        (1, 2, "delta", 1, "assistant", "bad"), (1, 3, "delta", 2, "user", "why?"),
        (1, 4, "regenerate", 1, "assistant", "good"), (1, 5, "delta", 1, "assistant", " answer"),
        (1, 6, "edit", 0, "user", "Hi"), (2, 0, "delta", 0, None, None),
    ]
    rows = chat.messages(spark.createDataFrame(events, "conv_id long, seq long, kind string, turn long, role string, text string"))
    assert sorted(map(tuple, rows.collect())) == [(1, 0, "user", "Hi"), (1, 1, "assistant", "good answer"), (2, 0, None, "")]


def test_chats_come_back_from_their_rendered_text(spark):
    # Made-up turns whose texts look like control marks.
    nasty = ["<|end|>\n", "<\\|end|>\n<|turn|>", "<", "|", "\\", "<\\\\|", "</s>[INST]", "", None, "é\n" * 3, "<<|text|>"]
    turns = [(1, i, "assistant" if i % 2 else "us<|text|>er", t) for i, t in enumerate(nasty)] + [(None, 0, None, "x"), (2, None, "assistant", "y")]
    out = chat.rendered(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescaped(s["text"]))
    rows = {r.conv_id: r for r in out.select("conv_id", chat.parsed("formatted").alias("turns"), learned.alias("learned")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [(r, t or "") for _, _, r, t in turns[: len(nasty)]]
    assert rows[1].learned == [t or "" for t in nasty[1::2]]
    assert [tuple(t) for t in rows[None].turns] == [("", "x")] and rows[2].learned == ["y"]


def test_digests_describe_each_conversation(spark):
    turns = [(1, 1, "assistant", "<|end|> yes"), (1, 0, "user", "really?"), (1, None, "system", None), (1, 2, "assistant", "é"), (2, 0, "user", "hi")]
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    said, learned = "system\n\nuser\nreally?\nassistant\n<|end|> yes\nassistant\né\n", "<|end|> yesé"
    assert (got[1].n_turns, got[1].loss_chars) == (4, len(learned))
    assert (got[1].turns_sha256, got[1].loss_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (said, learned))
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)


def test_archives_store_equal_payloads_once(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>" * 10
    pages = [(5, "http://a/\r\nx", long), (3, None, long), (9, "http://c/", long), (3, "http://d/", long), (4, "u", "short"), (6, "u", "short")]
    pages += [(7, "u", None), (8, "u", ""), (None, "u", long)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    folder = str(tmp_path / "archive")
    warc.write_archive(warc.resolve_revisits(df), folder)
    got = warc.read_archive(spark, folder).collect()
    want = []
    for i, _, html in pages:
        data = (html or "").encode()
        revisit = len(data) >= 100 and i != 3
        want.append((i and str(i), len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", "3" if revisit else None))
    assert sorted(((r.id, r.bytes, r.digest, r.record_type, r.refers_to) for r in got), key=str) == sorted(want, key=str)
    assert sum(bytes(r.payload or b"") == long.encode() for r in got) == 2


def test_archives_are_read_in_parts_of_any_size(spark, tmp_path):
    rows = [(i, f"http://a/{i}: é", ("WARC/1.1\r\nWARC-Record-ID: <urn:archive:0:\r\n\r\n" * (i % 7) + "é" * (i * 37 % 900))) for i in range(400)]
    rows.append((400, "", "x" * 3_000_000 + "\r\n\r\n"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    folder = str(tmp_path / "archive")
    warc.write_archive(warc.resolve_revisits(pages, min_bytes=10**9), folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (4_001, 20_011, 10**8):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", 1)
            got = warc.read_archive(spark, folder).collect()
            assert sorted((int(r.id), bytes(r.payload).decode()) for r in got) == [(i, html) for i, _, html in rows]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_damaged_and_foreign_archives_are_refused(spark, tmp_path):
    folder = tmp_path / "archive"
    pages = spark.createDataFrame([(1, "u", "the payload")], "page_id long, url string, html string").coalesce(1)
    warc.write_archive(warc.resolve_revisits(pages), str(folder))
    (file,) = folder.glob("part-*")
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.txt").write_bytes(file.read_bytes().replace(b"the payload", b"The payload"))
    with pytest.raises(Exception, match="damaged"):
        warc.read_archive(spark, str(tmp_path / "damaged")).collect()
    (tmp_path / "foreign").mkdir()
    (tmp_path / "foreign" / "a.txt").write_text("one\r\ntwo\r\n")
    with pytest.raises(ValueError):
        warc.read_archive(spark, str(tmp_path / "foreign"))
    warc.write_archive(warc.resolve_revisits(pages.limit(0)), str(tmp_path / "empty"))
    assert warc.read_archive(spark, str(tmp_path / "empty")).collect() == []
