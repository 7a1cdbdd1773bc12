"""Read and write WARC 1.1 archives on any file system that Spark supports.

A record consists of a `headers` map and a content `block`. Each record is a separate gzip member,
as required by tools that seek to individual records.
"""

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, concat_ws, lit, replace

from tillwatch.sources import storage
from tillwatch.sources.files import require_input

RECORDS_PER_ARCHIVE = 10_000

_LINE_END = "\r\n"
_HEADER_WHITESPACE = " \t"

# A gzip member ends with a four-byte size whose last byte is zero below 16 MiB. Spark's text writer
# can therefore supply that byte as the line separator, and its commit protocol handles executor loss.
_GZIP_MEMBER_BYTES = 1 << 23
_LAST_BYTE = "\0"

_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {"headers": pa.map_(pa.string(), pa.string()), "block": pa.binary()}
)


def encode_headers(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Encode WARC or HTTP headers as bytes, omitting nulls and percent-encoding line breaks."""
    lines = []
    for name, value in fields.items():
        value = value.cast("string")
        for line_break, escape in (("\r", "%0D"), ("\n", "%0A")):
            value = replace(value, lit(line_break), lit(escape))
        lines.append(concat(lit(f"{name}: "), value))
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END)).cast("binary")


def write_archives(
    df: DataFrame,
    path: str,
    headers: Mapping[str, Column],
    block: Column,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record per row to `*.warc.gz` files. The output directory must not exist yet."""

    @arrow_udf("binary")
    def compress_records(records: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_record(record.as_py())[:-1] for record in records], pa.binary()
        )

    header_bytes = encode_headers(
        "WARC/1.1", {**headers, "Content-Length": F.length(block)}
    )
    record = concat(header_bytes, block, lit(2 * _LINE_END).cast("binary"))
    writer = df.select(compress_records(record).cast("string")).write
    writer.option("maxRecordsPerFile", records_per_archive).text(
        path, "none", _LAST_BYTE
    )
    for file in storage.glob(df.sparkSession, f"{path}/part-*.txt"):
        storage.move(df.sparkSession, file, f"{file.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read `*.warc` and `*.warc.gz` records as `headers` (with lower-cased names) and `block`.

    Each task holds one archive and a few megabytes of its records in memory at a time. A corrupt
    or truncated archive fails the job instead of silently dropping records.
    """
    require_input(spark, path)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    schema = "headers map<string, string>, block binary"
    return files.select("path", "content").mapInArrow(_read_archive_batches, schema)


def _compress_record(record: bytes) -> bytes:
    chunks = (
        record[start : start + _GZIP_MEMBER_BYTES]
        for start in range(0, len(record), _GZIP_MEMBER_BYTES)
    )
    return b"".join(zlib.compress(chunk, level=1, wbits=31) for chunk in chunks)


def _read_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = pa.BufferReader(content.as_buffer())
            if path.endswith(".gz"):
                stream = gzip.GzipFile(fileobj=stream)
            for headers, block in _parse_records(io.BufferedReader(stream), path):
                rows.append({"headers": list(headers.items()), "block": block})
                if (
                    buffered_bytes := buffered_bytes + len(block) + 64 * len(headers)
                ) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    for first_line in stream:
        if first_line.isspace():
            continue
        headers = _parse_headers(stream)
        length = headers.get("content-length", "")
        if not (first_line.startswith(b"WARC/") and length.isdigit()):
            raise ValueError(f"{path} holds something other than WARC records.")
        if len(block := stream.read(int(length))) < int(length):
            raise ValueError(f"{path} ends inside a record.")
        yield headers, block


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next empty line. Indented lines continue the previous field."""
    headers, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in _HEADER_WHITESPACE:
            value = f"{headers[name]} {line.lstrip(_HEADER_WHITESPACE)}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
        headers[name] = value.strip(_HEADER_WHITESPACE)
    return headers
