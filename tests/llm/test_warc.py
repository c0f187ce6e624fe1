import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from bidloom.llm.warc import archive_pages, read_captures, resolve_revisits
from tests.llm.corpus import collect_by_id

COLUMNS = "page_id long, url string, html string"
# These payloads and the URL containing line breaks are synthetic test data that mimic WARC syntax.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00😀" * 10
PAGES = [
    (9, "http://a.example/9", WARC_LIKE_PAYLOAD),
    (3, "http://a.example/3\r\nWARC-Type: forged", WARC_LIKE_PAYLOAD),
    (None, "http://a.example/none", WARC_LIKE_PAYLOAD),
    (10, None, "é" * 50),
    (11, None, "é" * 50),
    (12, "http://a.example/12", "x" * 99),
    (13, "http://a.example/13", "x" * 99),
    (14, "http://a.example/14", None),
    (15, "http://a.example/15", ""),
    (16, "http://a.example/16", "long page " * 600_000),
]
REVISITS = {9: 3, None: 3, 11: 10}


def test_pages_round_trip_and_duplicates_refer_to_lowest_id(
    spark, tmp_path, either_size
):
    archive_dir = str(tmp_path / "crawl 100%")
    pages_df = spark.createDataFrame(PAGES, COLUMNS).withColumns(
        {"digest": lit(1), "payload": lit(1)}
    )
    assert archive_pages(pages_df, archive_dir) == len(PAGES)
    stored = collect_by_id(read_captures(spark, archive_dir), "page_id")
    resolved = collect_by_id(
        resolve_revisits(read_captures(spark, archive_dir)), "page_id"
    )
    assert (
        len(resolved) == len(PAGES)
        and stored[3].url == "http://a.example/3%0D%0AWARC-Type: forged"
    )
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in REVISITS else "response"
        digest = hashlib.sha256(payload).hexdigest()
        assert resolved[page_id][1:5] == (
            len(payload),
            digest,
            record_type,
            REVISITS.get(page_id),
        )
        assert stored[page_id].payload == (None if page_id in REVISITS else payload)


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "http://a.example/", "y" * 100), (2, "http://b.example/", "y" * 100)],
        COLUMNS,
    )
    archive_pages(
        pages_df.coalesce(1), str(tmp_path), datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
    )
    (archive,) = tmp_path.iterdir()
    decoder = zlib.decompressobj(wbits=31)
    response = decoder.decompress(archive.read_bytes()).decode()
    revisit = gzip.decompress(decoder.unused_data).decode()
    header, block = response.split("\r\n\r\n", 1)
    assert (
        header.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
        and "WARC-Date: 2025-01-02T03:04:05Z" in header
    )
    assert header.endswith(f"Content-Length: {len(block) - 4}") and block.endswith(
        "y" * 100 + "\r\n\r\n"
    )
    record_id = re.search("WARC-Record-ID: (<urn:uuid:[0-9a-f-]{36}>)", header)[1]
    assert (
        f"WARC-Refers-To: {record_id}\r\nWARC-Refers-To-Target-URI: http://a.example/\r\n"
        in revisit
    )
    assert "yy" not in revisit

    with pytest.raises(FileExistsError):
        archive_pages(pages_df, str(tmp_path))


def test_duplicate_rows_each_produce_a_record(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([PAGES[0], PAGES[1]] * 2, COLUMNS), str(tmp_path)
    )
    resolved = (
        resolve_revisits(read_captures(spark, str(tmp_path)))
        .orderBy("page_id")
        .collect()
    )
    assert [(row.page_id, row.refers_to) for row in resolved] == [
        (3, None),
        (3, None),
        (9, 3),
        (9, 3),
    ]


def test_truncated_record_raises(spark, tmp_path):
    # This record is deliberately truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    )
    with pytest.raises(PythonException, match="does not end where its length says"):
        read_captures(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        archive_pages(spark.createDataFrame([], COLUMNS), str(tmp_path / "none")) == 0
    )
    assert (
        resolve_revisits(read_captures(spark, str(tmp_path / "none"))).collect() == []
    )
