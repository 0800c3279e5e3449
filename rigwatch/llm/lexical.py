"""The best documents for each of a set of short texts, by the words they share.

An automaton (Aho-Corasick) of all the texts' terms scans each document once and
counts every term at the same time, so documents need no index. A first scan
counts the documents that hold each term, a second one scores.

The automaton and what it leads to are sent to all tasks. Their size is bounded: items
are scanned for in blocks, each with a bounded number of terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from math import log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.session import landed

#: Terms, counted once per item, that one automaton leads to on average.
BLOCK = 500_000
#: Candidates that a task gathers before it keeps only the best of each item.
HELD = 200_000

# Terms are runs of digits, letters and everything beyond ASCII. As bytes, all else becomes a blank, A-Z lower case.
_TERMS = bytes(i + 32 if 65 <= i <= 90 else i if chr(i).isalnum() or i > 127 else 32 for i in range(256))


def terms(text: str | None) -> list[bytes]:
    """The text's terms in order, in UTF-8."""
    return (text or "").encode().translate(_TERMS).split()


def ranked(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: the item, ``rank`` (from 1), the document and ``score``.

    A term weighs more, the fewer documents hold it; further occurrences in a
    document add less and less, and less in long documents. Scores are whole numbers,
    the same in each run. Documents that share no weighty term with an item are
    left out, ties go to the smaller ID.

    Item rows that are equal count once; the texts of several rows with one ID
    count as one text. Items without an ID or without terms get no rows. Document rows are ranked one by one, also if
    they repeat an ID. Documents without an ID are counted but never returned.
    """
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("item is not null").distinct()
    item_type, id_type = asked.schema["item"].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    found = asked.mapInArrow(_item_terms, f"item {item_type}, term binary, n bigint")
    found = landed(found.groupBy("item", "term").agg(F.sum("n").alias("n")), "item-terms")
    blocks = -(-found.count() // BLOCK)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    best = docs.sparkSession.createDataFrame([], f"item {item_type}, id {id_type}, score bigint")
    for block in range(blocks):
        own = found.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            best = best.unionByName(_search(texts, own, k, id_type, item_type))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    best = best.withColumn("rank", place).where(F.col("rank") <= k)
    return best.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            counts = Counter(terms(batch.column("text")[row].as_py()))
            item = batch.column("item").take(pa.array([row] * len(counts), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [item, pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["item", "term", "n"]
            )


def _search(texts: DataFrame, own: pa.Table, k: int, id_type: str, item_type: str) -> DataFrame:
    """The best documents for the items whose terms ``own`` lists."""
    items = own["item"].combine_chunks().dictionary_encode()
    words = own["term"].combine_chunks().dictionary_encode()
    held, item, n = np.asarray(words.indices), np.asarray(items.indices), np.asarray(own["n"], np.int64)
    order = np.argsort(held, kind="stable")
    # The items of term t, and how often each holds it, lie from starts[t] to starts[t + 1].
    starts, item, n = np.searchsorted(held[order], np.arange(len(words.dictionary) + 1)), item[order], n[order]
    # Blanks guard both ends of a term. Latin-1 shows the automaton each byte as one character.
    guarded = [f" {t.decode('latin-1')} " for t in words.dictionary.to_pylist()]

    def counted() -> Callable[[str | None], tuple[int, np.ndarray, np.ndarray]]:
        """Build the automaton; the result counts a text's terms, and lists those known with their occurrences."""
        machine = ahocorasick.Automaton()
        for at, word in enumerate(guarded):
            machine.add_word(word, at)
        machine.make_automaton()

        def count(text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
            found = terms(text)
            hits = machine.iter(f" {b' '.join(found).decode('latin-1')} ") if guarded and found else ()
            counts = Counter(map(itemgetter(1), hits))
            return len(found), np.fromiter(counts, np.int64, len(counts)), np.fromiter(counts.values(), np.int64, len(counts))

        return count

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents per term; then, as terms -1 and -2, documents with any term and terms of all documents."""
        count, df = counted(), np.zeros(len(guarded) + 2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                length, known, _ = count(text.as_py())
                df[known] += 1
                df[-1] += length > 0
                df[-2] += length
        at = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(np.where(at < len(guarded), at, at - len(df))), pa.array(df[at])], names=["term", "n"])

    totals = texts.select("text").mapInArrow(holders, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    df = np.zeros(len(guarded) + 2, np.int64)
    df[np.asarray(totals["term"])] = np.asarray(totals["n"])
    n_docs, n_terms = int(df[-1]), int(df[-2])
    weight = np.array([int(1000 * log((2 * n_docs + 2) / (2 * int(x) + 1))) for x in df[:-2]], np.int64)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This task's best documents for each item."""
        count, least = counted(), np.ones(len(items.dictionary), np.int64)
        kept, size, limit = [], 0, HELD
        for batch in batches:
            ids = np.asarray(batch.column("id"))
            ids = ids.astype(str) if ids.dtype == object else ids
            for row, text in enumerate(batch.column("text")):
                length, known, times = count(text.as_py())
                if not len(known):
                    continue
                gain = weight[known] * (1_000_000_000 * times // (1000 * times + 12 * (75 + 25 * length * n_docs // n_terms)))
                spread = starts[known + 1] - starts[known]
                at = np.arange(spread.sum()) + np.repeat(starts[known] - np.cumsum(spread) + spread, spread)
                score = np.zeros(len(least), np.int64)
                np.add.at(score, item[at], np.repeat(gain, spread) * n[at])
                good = np.flatnonzero(score >= least)
                kept.append((good, score[good], np.repeat(ids[row : row + 1], len(good))))
                size += len(good)
                if size > limit:
                    kept = [_best(kept, k, least)]
                    size = len(kept[0][0])
                    limit = size + HELD
        if size:
            at, score, ids = _best(kept, k, least)
            yield pa.RecordBatch.from_arrays(
                [items.dictionary.take(pa.array(at)), pa.array(ids), pa.array(score)], names=["item", "id", "score"]
            )

    return texts.where("id is not null").mapInArrow(scored, f"item {item_type}, id {id_type}, score bigint")


def _best(kept: list[tuple], k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` of each item by score and ID; ``least`` learns what a further document must reach."""
    at, score, ids = (np.concatenate(column) for column in zip(*kept))
    order = np.lexsort((ids, -score, at))
    at, score, ids = at[order], score[order], ids[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    least[at[place == k - 1]] = score[place == k - 1]
    return at[place < k], score[place < k], ids[place < k]
