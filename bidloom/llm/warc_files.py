"""Read and write WARC 1.1 archives in parallel. Each record is a row with a ``headers`` map and a binary ``block``.

Each record is a separate gzip member, as archive tools expect. Tasks stream the files through Arrow filesystems
(local or mounted, HDFS, S3, GCS), so archives do not need to fit in memory.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bidloom.functions.numeric import total
from bidloom.llm.arrays import CHUNK_BYTES, iter_chunks
from bidloom.sources.files import names_in, qualify_path

RECORD_SCHEMA = "headers map<string, string>, block binary"

_ARROW_RECORD_SCHEMA = pa.schema(
    {"headers": pa.map_(pa.string(), pa.string()), "block": pa.binary()}
)
_SUFFIX = ".warc.gz"
_RECORD_END = b"\r\n\r\n"
_GZIP_LEVEL = 3


def write_records(records_df: DataFrame, output_dir: str) -> int:
    """Write one archive per partition to a directory with no existing archives, and return the record count.

    Adds ``Content-Length`` and omits null headers. Each task writes to a temporary file and renames it on completion.
    A retried task overwrites its own archive, so executor loss does not produce duplicate records.
    """
    spark = records_df.sparkSession
    if any(name.endswith(_SUFFIX) for name in names_in(spark, output_dir)):
        raise FileExistsError(f"{output_dir} already holds archives")
    output_uri = qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches, "block")
        if (first_chunk := next(chunks, None)) is None:
            return
        fs, path = _resolve_filesystem(output_uri)
        fs.create_dir(path)
        temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
        record_count = 0
        with fs.open_output_stream(temp_path, compression=None) as archive:
            for chunk in chain([first_chunk], chunks):
                archive.write(
                    b"".join(
                        map(
                            _encode_gzip_member,
                            chunk["headers"].to_pylist(),
                            chunk["block"].to_pylist(),
                        )
                    )
                )
                record_count += chunk.num_rows
        fs.move(
            temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}{_SUFFIX}"
        )
        yield pa.record_batch({"written": [record_count]})

    return (
        records_df.select("headers", "block")
        .mapInArrow(write_partition, "written long")
        .agg(total(col("written")))
        .first()[0]
    )


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all records from a directory's ``*.warc.gz`` files, lowercasing header names. Fails on corrupt archives."""
    if not any(name.endswith(_SUFFIX) for name in names_in(spark, input_dir)):
        return spark.createDataFrame([], RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, path = _resolve_filesystem(uri)
            with fs.open_input_stream(path, compression="gzip") as stream:
                yield from _batch_records(
                    _parse_records(io.BufferedReader(stream, CHUNK_BYTES), uri)
                )

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(input_dir)
    )
    return files_df.select("path").mapInArrow(read_partition, RECORD_SCHEMA)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _encode_gzip_member(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers if value is not None
    )
    header_bytes = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return gzip.compress(header_bytes + block + _RECORD_END, _GZIP_LEVEL, mtime=0)


def _parse_records(
    archive: BinaryIO, uri: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while version_line := archive.readline():
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"{uri} has no record where one should start")
        header_lines = iter(lambda: archive.readline().strip(), b"")
        fields = (line.decode(errors="replace").partition(":") for line in header_lines)
        headers = {name.lower(): value.strip() for name, _, value in fields}
        block = archive.read(int(headers.get("content-length", 0)))
        if archive.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"{uri} has a record that does not end where its length says"
            )
        yield headers, block


def _batch_records(
    records: Iterator[tuple[dict[str, str], bytes]],
) -> Iterator[pa.RecordBatch]:
    rows, estimated_bytes = [], 0
    for headers, block in records:
        rows.append({"headers": headers, "block": block})
        estimated_bytes += len(block) + 64 * len(headers)
        if estimated_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORD_SCHEMA)
            rows, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORD_SCHEMA)
