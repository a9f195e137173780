"""Read and write standard WARC files, the import and export format of a content-addressed archive."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, substring

from eddyline.llm.warc import BLANK_LINE, LINE_END

_BLANK_LINE = BLANK_LINE.encode()
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_BATCH_BYTES = 8 << 20


def write_warc_files(
    records: DataFrame, location: str, compression: str = "gzip", per_file: int = 10_000
) -> None:
    """Write the ``record`` column to a new directory as WARC files of at most ``per_file`` records.

    Spark's text writer commits the files, so it also chooses their names. Each compressed file is a single gzip member.
    """
    unterminated = substring(
        "record", lit(1), octet_length("record") - len(BLANK_LINE)
    ).cast("string")
    writer = records.select(unterminated).write.option("maxRecordsPerFile", per_file)
    writer.text(location, compression=compression, lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, location: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record, with ``head`` and ``payload`` columns.

    A task holds one raw file in memory and decompresses it record by record. A truncated or malformed file fails
    the read.
    """
    files_df = spark.read.format("binaryFile").load(location).select("path", "content")
    return files_df.mapInArrow(_parse_warc_batches, "head binary, payload binary")


def _parse_warc_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            data = content.as_py()
            stream = (
                gzip.open(io.BytesIO(data))
                if data.startswith(_GZIP_MAGIC)
                else io.BytesIO(data)
            )
            for head, payload in _split_records(stream, path.as_py()):
                records.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _split_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while header.startswith(b"WARC/") and (line := stream.readline()):
            header += line
            if line == LINE_END.encode():
                break
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"{path} has a malformed WARC record before byte {stream.tell()}"
            )
        http_header, separator, payload = (
            block.partition(_BLANK_LINE)
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else (b"", b"", block)
        )
        yield header + http_header + separator, payload
