"""A text quality score learned from preferences between documents.

Two labelled documents of different quality are a preference. The chance that
one is preferred is the logistic function of the difference of their scores,
which are linear in features of the text. Fitted on pairs, the score ranks all
documents; a quantile of the labelled scores says where acceptance starts.

Every labelled document takes part. They are dealt to blocks, each block is fitted
by itself, and the mean of the blocks' weights is the judge's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.session import landed

#: A document is accepted from this score on.
ACCEPTED = 0.3
_CLASSES = [range(65, 91), range(97, 123), range(48, 58), range(128, 256), b"!?", b"#$%&*^~<>{}[]\\", b"|=_+/", b".,;:", b"\n"]


#: Numbers that stand for words, and for pairs of neighbouring words, by a hash.
_WORDS, _PAIRS = 192, 64
#: How much wording counts beside shape when weights are fitted.
_WORDING = 0.3


def features(text: str) -> np.ndarray:
    """The text's shape (kinds of characters, how much words vary and repeat) and its wording (hashed words and pairs)."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = (_KINDS @ counts) / max(1, len(data))
    words = data.split()
    n = max(1, len(words))
    varied = log(1 + len(set(words))) / log(1 + n)
    again = sum(map(eq, words, words[1:])) / n
    letters = shares[0] / max(1e-9, shares[0] + shares[1])
    shape = [varied, varied**4, again, again**0.5, letters, letters**0.5, log(n), len(data) / n / 10, float(not words)]
    lower = data.lower().split()
    names = np.fromiter(map(crc32, lower), np.int64, len(lower))
    pairs = (names[:-1] * 31 + names[1:]) % _PAIRS + _WORDS
    wording = np.bincount(np.concatenate([names % _WORDS, pairs]), minlength=_WORDS + _PAIRS)
    return np.concatenate([shares, np.sqrt(shares), shape, np.sqrt(wording / n)]).astype(np.float32)


_KINDS = np.array([[float(b in kind) for b in range(256)] for kind in _CLASSES])


@dataclass(frozen=True)
class Judge:
    """Weights of the features, and the weighted sum from which a document is accepted."""

    weights: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of features."""
        raw = (rows * self.weights).sum(axis=1) - self.start + log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(raw, -700, 700)))


def fitted(rows: np.ndarray, good: np.ndarray, rounds: int = 4, seed: int = 3) -> np.ndarray:
    """Weights learned from pairs of a good and a bad document, in each round every document in at least one."""
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    scale[-_WORDS - _PAIRS :] /= _WORDING
    x = (rows - mean) / scale
    rng = np.random.default_rng(seed)
    size = max(good.sum(), (~good).sum())
    drawn = [[np.resize(rng.permutation(np.flatnonzero(kind)), size) for kind in (good, ~good)] for _ in range(rounds)]
    gap = np.concatenate([x[liked] - x[other] for liked, other in drawn])
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton's method on the logistic loss with a small penalty
        chance = 1 / (1 + np.exp(-np.clip(gap @ weights, -500, 500)))
        slope = gap.T @ (1 - chance) / len(gap) - 1e-3 * weights
        curve = (gap * (chance * (1 - chance))[:, None]).T @ gap / len(gap) + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def _fit_block(block: pa.Table) -> pa.Table:
    good = np.asarray(block["quality"]) == 1
    rows = np.asarray(block["features"].combine_chunks().flatten()).reshape(len(good), -1)
    order = np.lexsort((good, np.asarray(block["place"])))  # rows arrive in any order
    weights = fitted(rows[order], good[order]) if good.any() and not good.all() else None
    return pa.table({"block": block["block"][:1], "weights": pa.array([weights], pa.list_(pa.float64()))})


def learn(
    docs: DataFrame, labels: DataFrame, block: int = 4_000, id_col: str = "doc_id", text_col: str = "text"
) -> Judge:
    """Fit a judge on all labelled documents, about ``block`` of them at a time.

    ``labels`` has the ID and ``quality`` (1 good, 0 bad; rows with other values
    are left out). With labels of one kind only there is no preference: all documents
    then score alike, and are accepted if that kind is good or there are no labels.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col("quality").cast("int").alias("quality"))
    known = known.where("quality in (0, 1) and id is not null").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = dict(texts.select("id").join(known, "id").groupBy("quality").count().collect())
    good, bad = counts.get(1, 0), counts.get(0, 0)
    width = len(features(""))
    if not good or not bad:
        return Judge(np.zeros(width), 1.0 if bad else 0.0)

    # A rare kind goes to several blocks, so that each has some documents of both.
    blocks = -(-(good + bad) // block)
    copies = [min(blocks, -(-_LEAST * blocks // n)) for n in (bad, good)]
    turns = F.sequence(F.lit(0), F.when(F.col("quality") == 1, copies[1]).otherwise(copies[0]) - 1)
    place = F.xxhash64("id")
    dealt = known.select("id", "quality", place.alias("place"), F.explode(turns).alias("turn"))
    dealt = dealt.withColumn("block", F.pmod(F.col("place") + F.col("turn"), F.lit(blocks))).drop("turn")
    # Features are shorter than texts, so they are what is moved.
    measured = texts.mapInArrow(_measured, f"id {texts.schema['id'].dataType.simpleString()}, features array<float>")
    fits = measured.join(dealt, "id").groupBy("block").applyInArrow(_fit_block, "block long, weights array<double>")
    each = fits.where("weights is not null").select(F.posexplode("weights").alias("at", "weight"), "block")
    # Added up in one order, so that runs agree to the last bit.
    sums = each.groupBy("at").agg(F.array_sort(F.collect_list("weight")).alias("w")).select(
        "at", F.aggregate("w", F.lit(0.0), lambda a, w: a + w) / F.size("w")
    )
    weights = np.array([w for _, w in sorted(sums.collect())])

    score = landed(scored(texts, Judge(weights, 0.0), raw=True).select("id", "score").join(known, "id"), "scores")
    # The highest score among as many of the lowest as there are bad documents, and the next one.
    last = score.agg(F.percentile_approx("score", (bad - 0.5) / (good + bad), 100_000)).first()[0]
    following = score.where(F.col("score") > last).agg(F.min("score")).first()[0]
    return Judge(weights, last if following is None else (last + following) / 2)


#: Documents of each kind that a block has at least, about.
_LEAST = 50


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t.as_py() or "") for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(pa.float32()))], names=["id", "features"])


def scored(docs: DataFrame, judge: Judge, text_col: str = "text", raw: bool = False) -> DataFrame:
    """Add ``score``, replacing a column of that name. A null text scores as an empty one.

    With ``raw`` the score is the weighted sum of the features.
    """
    rest = docs.drop("score")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rest.schema)}, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = np.array([features(t.as_py() or "") for t in batch.column(text_col)])
                scores = (rows * judge.weights).sum(axis=1) if raw else judge.score(rows)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"]
                )

    return rest.mapInArrow(run, schema)
