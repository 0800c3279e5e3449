"""Each operator applied to whole stored tables; every function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.llm import article, bpe, chat, lattice, lexical, lines, minhash, mixing, neighbours, quality, sharding, warc
from rigwatch.session import landed, work_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return minhash.near_duplicates(_read(spark, folder, "documents"), words=3, percent=85)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The one of 64 shards on which each document is stored."""
    docs = _read(spark, folder, "documents").select("doc_id")
    return sharding.place(docs, [f"shard-{i:03d}" for i in range(64)])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1, 5, 2, 1 and so on by name."""
    docs = _read(spark, folder, "documents")
    mixed = mixing.mix(docs, by_name(docs.select("source"), [5, 2, 1]))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def by_name(sources: DataFrame, weights: list[float]) -> DataFrame:
    """A constant schedule in which sources in order of name (null last) have ``weights`` in turn."""
    names = sources.distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))))
    corners = F.explode(F.array(F.lit(0.0), F.lit(1.0)))
    return names.select("source", turn.cast("double").alias("weight")).select("source", "weight", corners.alias("at"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Render conversations given as one row per turn, and describe what is read back from the texts."""
    rows = conversations.select("conv_id", "turn", "role", "text")
    # Rows may repeat a turn, so each row is a message of its own.
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = rows.withColumn("turn", F.row_number().over(order))
    events = events.select("*", F.col("turn").alias("seq"), F.lit("delta").alias("kind"))
    texts = landed(chat.rendered(chat.messages(events)), "chats")

    turns = chat.parsed("formatted")
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.filter("segments", lambda s: s["loss"])
    learned = F.array_join(F.transform(learned, lambda s: chat.unescaped(s["text"])), "")
    return texts.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that at least three share."""
    kept = lines.drop_common_lines(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive of all pages, read back from its files."""
    archive = work_dir(spark, "archive")
    warc.write_archive(warc.resolve_revisits(_read(spark, folder, "pages")), archive)
    return warc.read_archive(spark, archive).select(
        F.col("id").cast("long").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens and of the text they decode to."""
    return bpe.round_trip(_read(spark, folder, "documents"), default_tokenizer())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from four fifths of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    judge = quality.learn(docs, labels.where(~held_out))
    accepted = (F.col("score") >= quality.ACCEPTED).cast("int")
    texts = quality.scored(docs.select("doc_id", "text"), judge)
    return texts.select("doc_id", held_out.alias("held_out"), "score", accepted.alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = _read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with one label and a cosine of at least 0.93."""
    return lattice.near_vectors(_read(spark, folder, "embeddings"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return lexical.ranked(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    texts = article.main_texts(_read(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
