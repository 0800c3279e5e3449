"""Web archives (WARC 1.1) that store each payload once.

Pages with equal payloads are found by digest. One of them is written as a
response with its payload, the others as revisits that refer to it.

Every record starts with its ID, which names the archive by a random number. No
payload can hold that start by accident, so Spark's text reader can cut files
into records wherever a task begins, and a task reads one record at a time.
"""

from __future__ import annotations

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.session import landed

END = "\r\n\r\n"
START = "WARC/1.1\r\nWARC-Record-ID: "
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 100
) -> DataFrame:
    """Describe the record of each page: ``id``, ``url``, ``payload``, ``bytes``, ``digest``, ``refers_to``, ``refers_to_url``.

    Among pages with the same payload of at least ``min_bytes`` bytes, the one
    with the smallest ID is the original (all rows with that ID, if it repeats);
    ``refers_to`` is null for it and for pages with other payloads. A null
    payload counts as empty. Pages without an ID are never referred to.

    Only IDs and digests are shuffled to find the originals.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    heads = rows.where((F.col("bytes") >= min_bytes) & F.col("id").isNotNull())
    originals = heads.groupBy("digest").agg(F.min(F.struct("id", "url")).alias("original"), F.count("*").alias("n"))
    originals = landed(originals.where("n > 1").select("digest", "original"), "originals")
    found = rows.join(originals, "digest", "left")
    revisits = F.coalesce(F.col("original.id") != F.col("id"), F.col("original").isNotNull())
    return found.select(
        "id",
        "url",
        "payload",
        "bytes",
        "digest",
        F.when(revisits, F.col("original.id")).alias("refers_to"),
        F.when(revisits, F.col("original.url")).alias("refers_to_url"),
    )


def write_archive(records: DataFrame, folder: str, date: datetime | None = None, per_file: int = 5_000) -> None:
    """Write resolved records below ``folder``, at most ``per_file`` to a file.

    ``date`` is the capture's time, by default now. A record is one string, so
    Spark's text writer serves any file system it knows.
    """
    archive = f"<urn:archive:{uuid.uuid4().hex}:"
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END)
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    headers = F.concat_ws(
        "\r\n",
        F.concat(F.lit(START + archive), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.lit(f"WARC-Date: {when}"),
        F.concat(F.lit("WARC-Target-URI: "), _one_line("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit(f"WARC-Refers-To: {archive}"), F.col("refers_to"), F.lit(">")),
        F.concat(F.lit("WARC-Refers-To-Target-URI: "), _one_line("refers_to_url")),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    text = records.select(F.concat(headers, F.lit(END), block).alias("value"))
    text.write.option("lineSep", END).option("maxRecordsPerFile", per_file).text(folder)


def _one_line(url: str):
    return F.regexp_replace(F.col(url), r"\s", "%20")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records that ``write_archive`` wrote below ``folder``, whatever their payloads hold.

    Returns ``id``, ``record_type``, ``url``, ``bytes`` and ``digest`` (of the
    full payload; a revisit's are those its headers state), ``refers_to`` and
    ``payload`` (null for a revisit). A response whose payload doesn't match its
    digest raises an error.
    """
    first = spark.read.option("lineSep", "\r\n").text(folder).take(2)  # a file's first lines
    archive = re.match(r"<urn:archive:\w+:", first[1].value.partition(": ")[2]) if len(first) == 2 else None
    if first and not archive:
        raise ValueError(f"{folder} holds no archive that this module wrote")
    start = START + (archive[0] if archive else "")
    records = spark.read.option("lineSep", start).text(folder).where("value != ''")  # nothing precedes the first

    upto = F.substring_index("value", END, 2)  # both headers
    head = F.substring_index("value", END, 1)
    size = F.octet_length("value") - F.octet_length(upto) - 2 * len(END)
    payload = F.col("value").cast("binary").substr(F.octet_length(upto) + len(END) + 1, size)
    fields = F.str_to_map(head, F.lit("\r\n"), F.lit(": "))
    rows = records.select(
        _given(F.substring_index(head, ">\r\n", 1)).alias("id"),
        fields.alias("fields"),
        F.regexp_extract(upto, r"Content-Length: (\d+)$", 1).cast("long").alias("stated"),
        F.when(fields["WARC-Type"] == "response", payload).alias("payload"),
    )
    stated = F.regexp_replace(F.col("fields")["WARC-Payload-Digest"], "^sha256:", "")
    found = F.coalesce(F.sha2("payload", 256), stated)
    damaged = F.raise_error(F.concat(F.lit("the payload of this record is damaged: "), F.coalesce("id", F.lit("")))).cast("string")
    original = F.col("fields")["WARC-Refers-To"]
    return rows.select(
        "id",
        F.col("fields")["WARC-Type"].alias("record_type"),
        F.col("fields")["WARC-Target-URI"].alias("url"),
        F.coalesce(F.octet_length("payload").cast("long"), "stated").alias("bytes"),
        F.when(found == stated, found).otherwise(damaged).alias("digest"),
        F.regexp_replace(original, "^<urn:archive:[^:]*:|>$", "").alias("refers_to"),
        "payload",
    )


def _given(text: Column) -> Column:
    return F.when(text != "", text)
