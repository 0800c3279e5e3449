"""Lines that many documents repeat, such as menus, licences and footers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.session import landed

WHITE_SPACE = " \t\n\x0b\f\r"


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents from all but one of them.

    Lines end at ``\\n``. Two lines are the same if they are equal after ASCII
    white space at both ends is dropped and A-Z lower-cased; those shorter than
    ``min_chars`` always stay. The document with the largest ID keeps its copies.

    Returns every row and column of ``docs`` with the text rewritten, and
    ``n_lines`` (before) and ``n_dropped``, which replace columns of those names.
    A null or empty text is one empty line. Rows that repeat an ID count as one
    document. Rows without an ID don't count, and lose the lines that others share.

    Only hashes of lines are shuffled to count documents; texts move once, to
    meet the list of their dropped lines.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("mark")
    )
    lines = rows.select("id", "mark", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.select("id", "mark", "at", line_key("line").alias("key")).where(F.char_length("key") >= min_chars)
    # Two independent 64-bit hashes: one alone collides among some billions of lines.
    lines = lines.select("id", "mark", "at", F.xxhash64("key").alias("h"), F.xxhash64(F.lit(1), "key").alias("g"))
    lines = landed(lines, "lines")
    common = (
        lines.groupBy("h", "g")
        .agg(F.count_distinct("id").alias("n_docs"), F.max("id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    common = landed(common.select("h", "g", "keeper"), "common-lines")
    dropped = lines.join(common, ["h", "g"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    dropped = dropped.groupBy("id", "mark").agg(F.sort_array(F.collect_set("at")).alias("gone"))
    dropped = dropped.select(
        F.col("id").alias("of"), F.col("mark").alias("marked"), F.size("gone").alias("n_gone"), _flags("gone").alias("flags")
    )
    joined = rows.join(dropped, F.col("id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("marked")), "left")
    kept = F.filter(F.split("text", "\n"), lambda _, i: F.coalesce(F.get("flags", i), F.lit("0")) == "0")
    new = {
        text_col: F.when(F.col("flags").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        "n_lines": F.size(F.split("text", "\n")).cast("long"),
        "n_dropped": F.coalesce("n_gone", F.lit(0)).cast("long"),
    }
    old = [F.col(f"row.`{c}`").alias(c) if c not in new else new.pop(c).alias(c) for c in docs.columns]
    return joined.select(*old, *(value.alias(name) for name, value in new.items()))


def line_key(line: str) -> Column:
    """What two lines must share to count as the same."""
    bare = F.btrim(F.col(line), F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def _flags(gone: str) -> Column:
    """An array with "1" at each sorted position of ``gone`` and "0" between, so that a line's fate is one lookup."""
    before = F.concat(F.array(F.lit(-1)), F.col(gone))
    steps = F.zip_with(
        gone, F.slice(before, 1, F.size(gone)), lambda at, last: F.concat(F.repeat(F.lit("0"), at - last - 1), F.lit("1"))
    )
    return F.split(F.array_join(steps, ""), "")
