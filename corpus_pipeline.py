"""From raw documents to training tokens.

``run`` keeps documents of good quality, removes lines that many documents
share, keeps one of each group of near-duplicates, mixes the sources, and
encodes the texts in training order. Every stage is written as Parquet before the
next one reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm import bpe, lines, minhash, mixing, quality
from rigwatch.llm.queries import by_name, default_tokenizer
from rigwatch.session import landed


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the judge learned from the table ``labels`` accepts."""
    judge = quality.learn(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    return quality.scored(docs, judge).where(F.col("score") >= quality.ACCEPTED).select(docs.columns)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that at least three share in all but one of them."""
    kept = lines.drop_common_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return kept.select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return minhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, one row for each time."""
    mixed = mixing.mix(docs, by_name(docs.select("source"), [5, 2, 1]))
    return mixed.withColumn("positions", F.explode("positions")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token IDs, as often as it is trained on, in training order by ``position``.

    A table's rows have no order once it is written, so the order is worked out
    here again, from the mix itself. Each document is encoded once.
    """
    due = landed(mixing.replayed(docs), "due")
    name = F.struct("doc_id", "source", "positions").alias("doc_id")
    tokens = landed(bpe.encoded(due.select(name, "text"), default_tokenizer()), "encoded")
    rows = tokens.select("doc_id.*", "tokens").withColumn("positions", F.explode("positions"))
    rows = rows.withColumnRenamed("positions", "position").orderBy("position", "source", "doc_id")
    return rows.select("doc_id", "tokens", "position")


STAGES = [
    ("quality", accept_quality),
    ("common lines", remove_common_lines),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
