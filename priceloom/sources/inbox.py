"""Batch and streaming readers for files delivered to inbox folders.

An extract file named `<file_id>_<yyyyMMddTHHmmss.SSSSSS>.json` encodes its ID and UTC delivery
timestamp; `run-<file_id>.json` encodes only its ID. Any other file is identified by its path and
modification time, so a `latest.json` that is overwritten daily is a new delivery each day; such
files load oldest first. Files without a timestamp in their name are timestamped at load time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from priceloom.sources.folders import input_files

_TIMESTAMPED_FILE_PATTERN = (
    r"/(-?\d+)_(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d\.\d{6})\.json\z"
)
_RUN_FILE_PATTERN = r"/run-(-?\d+)\.json\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Read the extract files at a path or glob.

    Returns file_id, file_path, loaded_at, written_at and file_text. `file_text` is null if the
    file is not valid UTF-8. `written_at` is null if the file name encodes an ID.
    """
    files = _read_binary_files(spark, path)
    return _to_inbox_rows(
        files.unionByName(_find_empty_files(files), allowMissingColumns=True)
    )


def read_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `read_inbox` rows for zero-byte files, without opening any files."""
    files = _read_binary_files(spark, path)
    empty_files = files.limit(0).unionByName(
        _find_empty_files(files), allowMissingColumns=True
    )
    return _to_inbox_rows(empty_files)


def read_inbox_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the extract files arriving in a folder, with the same schema as `read_inbox`.

    Spark reads each path only once, so files must be fully written before being moved in, and
    must have a new name. A zero-byte file triggers a micro-batch but does not appear in it; see
    `read_empty_files`.
    """
    reader = (
        _file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return _to_inbox_rows(_with_uri(reader.load(path)))


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in a folder or its subfolders, oldest file first.

    Each file must contain all columns; partition values are not inferred from folder names.
    """
    return _file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def _file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # By default, Spark ignores files over a week older than the newest file it has seen.
    return spark.readStream.options(
        recursiveFileLookup="true", maxFileAge="36500d", **rate_limit
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return _with_uri(spark.read.load(path, "binaryFile", recursiveFileLookup="true"))


def _with_uri(files: DataFrame) -> DataFrame:
    return files.withColumn("path", F.col("_metadata.file_path"))


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists but does not scan, so that they can be reported."""
    listed = input_files(files)
    scanned = files.select(_normalize_uri(F.col("path")).alias("scanned"))
    return listed.join(
        scanned, _normalize_uri(F.col("path")) == F.col("scanned"), "left_anti"
    )


def _normalize_uri(uri: Column) -> Column:
    return F.regexp_replace(uri, ":/+", ":/")


def _to_inbox_rows(files: DataFrame) -> DataFrame:
    def extract_group(group: int, dtype: str) -> Column:
        return F.regexp_extract("path", _TIMESTAMPED_FILE_PATTERN, group).try_cast(
            dtype
        )

    year_to_minute = (extract_group(group, "int") for group in range(2, 7))
    parsed_id = F.coalesce(
        extract_group(1, "long"),
        F.regexp_extract("path", _RUN_FILE_PATTERN, 1).try_cast("long"),
    )
    return files.select(
        F.coalesce(parsed_id, F.xxhash64("path", "modificationTime")).alias("file_id"),
        F.col("path").alias("file_path"),
        F.try_make_timestamp_ntz(
            *year_to_minute, extract_group(7, "decimal(8,6)")
        ).alias("loaded_at"),
        F.when(parsed_id.isNull(), F.col("modificationTime")).alias("written_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("file_text"),
    )
