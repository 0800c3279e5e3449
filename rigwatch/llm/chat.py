"""Chat logs to training text: messages rebuilt from events, then rendered with a loss mask.

A rendered turn is ``<|turn|>role<|text|>text<|end|>`` and a line break. Inside roles and
texts, each ``<`` before a ``|`` (or before backslashes and a ``|``) gets one
more backslash behind it, so no text can hold a mark, and taking one away gives
the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def messages(events: DataFrame) -> DataFrame:
    """Fold an event log into its final messages.

    ``events`` has ``conv_id``, ``seq``, ``kind``, ``turn``, ``role`` and
    ``text``. In the order of ``seq``, kind "delta" appends text to a turn,
    "edit" replaces the turn's text, and "regenerate" replaces it and removes all
    later turns. Other kinds count as deltas, a null text as empty. The turn's role is
    that of its last live event. Events that share a ``seq`` apply in the order
    of kind, role and text; an event logged twice applies twice.

    Returns ``conv_id``, ``turn``, ``role`` and ``text``. The text of one turn is
    gathered in one task; the rest of a conversation is not.
    """
    resets = F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))
    cuts = events.groupBy("conv_id", "turn").agg(
        F.max(resets).alias("cut"), F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("restart")
    )
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    cuts = cuts.select(
        F.col("conv_id").alias("conv"),
        F.col("turn").alias("at"),
        F.greatest(F.col("cut"), F.max("restart").over(before)).alias("cut"),
    )
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & F.col("turn").eqNullSafe(F.col("at"))
    live = events.join(cuts, same).where(F.col("cut").isNull() | (F.col("seq") >= F.col("cut")))
    part = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    folded = live.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return folded.select(
        "conv_id",
        "turn",
        F.element_at("parts", -1)["role"].alias("role"),
        F.array_join(F.col("parts.text"), "").alias("text"),
    )


def rendered(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One training text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns that share
    a number are ordered by role and text, and a null role or text is empty.
    Returns ``conv_id``, ``segments`` (pieces of text, each with ``loss``: whether
    the model learns to write it, true for texts of the role ``learn``) and
    ``formatted`` (the pieces joined).
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    folded = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column) -> Column:
        head = F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(t["text"]).alias("text"), (t["role"] == learn).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    out = folded.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return out.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def parsed(formatted: str) -> Column:
    """The turns of a rendered text, as an array of ``role`` and ``text``."""
    body = F.filter(F.split(F.col(formatted), r"<\|end\|>\n"), lambda x: x != "")

    def turn(x: Column) -> Column:
        halves = F.split(F.substring(x, len(TURN) + 1, 2**31 - 1), r"<\|text\|>", 2)
        return F.struct(unescaped(halves[0]).alias("role"), unescaped(halves[1]).alias("text"))

    return F.transform(body, turn)
