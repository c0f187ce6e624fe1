"""Deduplicated WARC archives: each payload is stored once in a response record, and duplicates become revisit records.

Only headers are shuffled by payload digest. Each revisit is then joined to its original response: on write to
reference it in the revisit's headers, and on read to recover the metadata of the omitted payload.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    format_string,
    instr,
    isnull,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha2,
    struct,
    substr,
    when,
)

from bidloom.llm.joins import join_lookup
from bidloom.llm.text import or_empty
from bidloom.llm.warc_files import read_records, write_records
from bidloom.session import materialize

MIN_REVISIT_BYTES = 100

# The profile that WARC 1.1 defines for a revisit whose payload has been seen before.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_HEADER_END = b"\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to new archives, and return the number written.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the smallest id is written as a response
    and the rest as revisits; smaller payloads are always responses. Records are dated ``captured_at`` (default: now).

    Null html becomes an empty payload, and a null url becomes ``about:blank``. Line breaks in a url are
    percent-encoded. Null ids sort last. Rows that match on all three columns produce identical records, and other
    columns are ignored. No archive is written for empty input.
    """
    url = regexp_replace(
        regexp_replace(coalesce("url", lit("about:blank")), "\r", "%0D"), "\n", "%0A"
    )
    captures = pages.select(
        "page_id", url.alias("url"), or_empty("html").cast("binary").alias("payload")
    )
    captures = captures.withColumn("digest", sha2("payload", 256))

    earliest = F.min(struct(isnull("page_id"), "page_id", "url")).alias("earliest")
    dedup_candidates = captures.where(length("payload") >= min_revisit_bytes)
    digest_groups = dedup_candidates.groupBy("digest").agg(
        earliest, count("*").alias("n")
    )
    originals = digest_groups.where("n > 1").select(
        "digest",
        _record_id("earliest.page_id", "earliest.url").alias("original_id"),
        col("earliest.url").alias("original_url"),
    )
    resolved = join_lookup(captures, originals, "digest").withColumn(
        "record_id", _record_id("page_id", "url")
    )
    return write_records(
        _build_records(resolved, captured_at or datetime.now(UTC)), folder
    )


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records as stored in the archives in ``folder``. Revisits have a null ``payload``."""
    header, block = col("headers"), col("block")
    # ISO 8859-1 has one character per byte, so positions in the decoded text are byte positions in the block.
    payload_start = instr(decode(block, "ISO-8859-1"), _HTTP_HEADER_END.decode()) + len(
        _HTTP_HEADER_END
    )
    return (
        read_records(spark, folder)
        .where(header["warc-type"].isin("response", "revisit"))
        .select(
            header["page-id"].cast("long").alias("page_id"),
            header["warc-target-uri"].alias("url"),
            header["warc-type"].alias("record_type"),
            header["warc-record-id"].alias("record_id"),
            header["warc-refers-to"].alias("original_id"),
            when(header["warc-type"] == "response", substr(block, payload_start)).alias(
                "payload"
            ),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.

    Size and SHA-256 are computed from the stored payload. For a revisit they come from the referenced response, and
    ``refers_to`` is that response's page id. All three are null if the response is missing from ``captures``.
    """
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    headers = materialize(captures.withColumns(payload_cols).drop("payload"))
    responses = headers.where("record_type = 'response'")
    revisits = headers.where("record_type = 'revisit'").drop(*payload_cols)
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    originals = originals.join(
        revisits.select("original_id").distinct(), "original_id"
    ).distinct()
    resolved = join_lookup(revisits, originals, "original_id").unionByName(
        responses, allowMissingColumns=True
    )
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to", "url")


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a deterministic name-based UUID, so retried tasks and tasks that reference the record get the same id."""
    md5_hex = md5(
        concat_ws(" ", "digest", or_empty(col(page_id_col).cast("string")), url_col)
    )
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_records(resolved: DataFrame, captured_at: datetime) -> DataFrame:
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = col("original_id") != col("record_id")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original_url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    return resolved.select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )
