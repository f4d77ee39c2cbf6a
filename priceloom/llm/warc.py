"""Read and write WARC archives (ISO 28500) on any file system that Spark supports.

I/O goes through Spark's text source, which preserves the raw bytes. Files use the normal commit
protocol, so failed tasks leave no partial output. Compressed archives are streamed, so a task
holds one batch of records in memory regardless of archive size.
"""

import gzip
import io
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from priceloom.sources.folders import Folder

ARCHIVE_MEGABYTES = 256

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "other_fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "is_intact": pa.bool_(),
    }
)

_MEGABYTE = 1024 * 1024
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MEMBER_BYTES = 8 * _MEGABYTE


def warc_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize header fields and a binary content block as a WARC record, omitting null fields."""
    fields = {**fields, "Content-Length": F.length(block).cast("string")}
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, F.lit(_DOUBLE_CRLF), block, F.lit(_DOUBLE_CRLF))


def write_archives(
    records: DataFrame, path: str, megabytes: int = ARCHIVE_MEGABYTES
) -> None:
    """Write `.warc.gz` files of up to roughly `megabytes` to a new folder, gzipped per record.

    `records` must have a single column of `warc_record` arrays. No array is split across files.
    """
    chunks = records.toDF("records").mapInArrow(_compress_batches, "value binary")
    writer = chunks.select(F.col("value").cast("string")).write
    writer = writer.option("maxRecordsPerFile", megabytes)
    writer.text(path, compression="none", lineSep="\0")
    folder = Folder(records.sparkSession, path)
    for name in folder.names("part-*.txt"):
        (folder / name).move_onto(folder / f"{name.removesuffix('.txt')}.warc.gz")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files at `path` into one `RECORD_SCHEMA` row per record.

    HTTP blocks are split into `http_head` and `payload`, which keeps its original encoding. Other
    blocks go entirely into `payload`. `other_fields` holds the remaining headers, keyed by
    lowercase name. Records that are truncated or have an incorrect length are returned with
    `is_intact` set to false, and parsing resumes at the next version line. An uncompressed archive
    must fit in a single task's memory.
    """
    gzip_df = spark.read.text(
        path, lineSep=_DOUBLE_CRLF.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.warc")
    archive_path = F.col("_metadata.file_path")
    chunk = F.col("value").cast("binary")
    chunks = gzip_df.select(
        archive_path, F.concat(chunk, F.lit(_DOUBLE_CRLF)).alias("piece")
    )
    chunks = chunks.union(uncompressed_df.select(archive_path, chunk))
    return chunks.mapInArrow(_parse_batches, from_arrow_schema(RECORD_SCHEMA))


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield gzip members in chunks of about 1 MB, dropping the last byte of each chunk.

    That byte is the most significant byte of the gzip size field, so it is always zero here. The
    text writer must end each row with a separator, so a NUL separator restores it.
    """
    groups = (group for batch in batches for group in batch[0].to_pylist() if group)
    members = (b"".join(map(_gzip_record, group)) for group in groups)
    for chunk in _batch_by_size(
        ((len(member), member) for member in members), _MEGABYTE
    ):
        yield pa.record_batch({"value": [b"".join(chunk)[:-1]]})


def _gzip_record(record: bytes) -> bytes:
    chunks = (
        record[i : i + _GZIP_MEMBER_BYTES]
        for i in range(0, len(record), _GZIP_MEMBER_BYTES)
    )
    return b"".join(gzip.compress(chunk, compresslevel=1, mtime=0) for chunk in chunks)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for archive_path, archive_rows in groupby(rows, itemgetter(0)):
        stream = io.BufferedReader(
            _ConcatenatedStream(map(itemgetter(1), archive_rows))
        )
        for records in _batch_by_size(
            _parse_records(archive_path, stream), 4 * _MEGABYTE
        ):
            yield pa.record_batch(list(zip(*records)), schema=RECORD_SCHEMA)


def _parse_records(
    archive_path: str, stream: io.BufferedReader
) -> Iterator[tuple[int, tuple]]:
    """Yield a `(size, row)` pair for each record in the stream."""
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        fields = _read_header_fields(stream)
        headers = dict(fields)
        length = headers.pop("content-length", "")
        block = _read_in_chunks(stream, int(length) if length.isdecimal() else 0)
        is_intact = (
            length.isdecimal() and stream.readline() == b"\r\n" == stream.readline()
        )

        http_head, payload = None, block
        if headers.get("content-type", "").startswith("application/http"):
            head_bytes, _, payload = block.partition(_DOUBLE_CRLF)
            http_head = head_bytes.decode(errors="replace")
        headers.pop("warc-concurrent-to", None)
        row = (
            archive_path,
            headers.pop("warc-type", None),
            headers.pop("warc-record-id", None),
            [value for name, value in fields if name == "warc-concurrent-to"],
            headers.pop("warc-refers-to", None),
            headers.pop("warc-target-uri", None),
            list(headers.items()),
            http_head,
            payload,
            is_intact,
        )
        yield len(line) + len(block) + sum(len(value) for _, value in fields), row


def _read_header_fields(stream: io.BufferedReader) -> list[tuple[str, str]]:
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t" and fields:
            name, value = fields.pop()
            fields.append((name, f"{value} {line.strip()}"))
        else:
            name, _, value = line.partition(":")
            fields.append((name.lower(), value.strip()))
    return fields


def _read_in_chunks(stream: io.BufferedReader, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _MEGABYTE))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _batch_by_size(
    sized_items: Iterable[tuple[int, object]], target_size: int
) -> Iterator[list]:
    batch, total_size = [], 0
    for size, item in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._rest = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size
