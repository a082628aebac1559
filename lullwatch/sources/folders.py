"""Read and write folders as DataFrames with one row per file.

JSON arrays, quoted lists and workbooks are not splittable, so the unit of parallelism is
the file.
"""

import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    instr,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from lullwatch.session import clone_session
from lullwatch.sources import storage

# File parse statuses.
LOADED = "loaded"
EMPTY = "empty"
MALFORMED = "malformed"
SKIPPED = "skipped"

# By default a file stream silently skips files over a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_SCHEMA = "file_path string, file_bytes binary"

# Names that Spark's file sources treat as hidden, or that Hadoop cannot open.
_SPARK_SKIPPED_PATH_PATTERN = r"(^|/)[._]|:|\._COPYING_$"
# In-progress uploads, temporary files, checksums and marker files. These are never data.
_NON_DATA_PATH_PATTERN = (
    r"\._COPYING_$|(^|/)(_temporary/|_SUCCESS$|\.[^/]*\.(crc|tmp)$)"
)
_LISTING_SCHEMA = "file_path string, file_size bigint, modified_ns bigint"


def read_files(
    spark: SparkSession, folder: str, suffix: str = "", recursive: bool = True
) -> DataFrame:
    """Read every file whose name ends in `suffix` as a relative `file_path` and `file_bytes`.

    A path to a single file is treated as a folder containing only that file.
    """
    folder = storage.qualify_path(spark, folder)
    if storage.is_file(folder):
        file_df = spark.read.format("binaryFile").load(_escape_glob(folder))
        name = substring_index("path", "/", -1)
        return file_df.select(
            name.alias("file_path"), col("content").alias("file_bytes")
        )
    skipped_df = fetch_files(
        folder, list_skipped_files(spark, folder, suffix, recursive)
    )
    return _scan(spark.read, folder, suffix, recursive).union(skipped_df)


def stream_files(
    spark: SparkSession,
    folder: str,
    suffix: str = "",
    recursive: bool = True,
    **options: str,
) -> DataFrame:
    """Stream files as they arrive. Unlike `read_files`, this omits those in `list_skipped_files`."""
    # By default Spark starts one task per new file, just to get its size.
    parallelism = str(spark.sparkContext.defaultParallelism)
    spark = clone_session(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
    reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS | options)
    return _scan(reader, storage.qualify_path(spark, folder), suffix, recursive)


def list_files(
    spark: SparkSession, folder: str, suffix: str = "", recursive: bool = True
) -> DataFrame:
    """List each file's `file_path`, `file_size` and `modified_ns` in a single executor task."""
    folder = storage.qualify_path(spark, folder)

    def list_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            {
                "file_path": name,
                "file_size": info.size,
                "modified_ns": info.mtime_ns or 0,
            }
            for name, info in storage.list_folder(folder, recursive)
            if info.is_file
            and name.endswith(suffix)
            and not re.search(_NON_DATA_PATH_PATTERN, name)
        )
        return (pa.RecordBatch.from_pylist(batch) for batch in batched(files, 10_000))

    return spark.range(1, numPartitions=1).mapInArrow(list_batches, _LISTING_SCHEMA)


def list_skipped_files(
    spark: SparkSession, folder: str, suffix: str = "", recursive: bool = True
) -> DataFrame:
    """List the files Spark's sources skip: empty files and those with hidden or unsupported names.

    A zero-byte export is an error that must be reported, so it cannot be silently ignored.
    """
    is_skipped = (col("file_size") == 0) | col("file_path").rlike(
        _SPARK_SKIPPED_PATH_PATTERN
    )
    return list_files(spark, folder, suffix, recursive).filter(is_skipped)


def fetch_files(folder: str, listing_df: DataFrame) -> DataFrame:
    """Read the listed files in parallel on the executors, as `file_path` and `file_bytes`."""
    spark = listing_df.sparkSession
    folder = storage.qualify_path(spark, folder)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file_path"].to_pylist():
                content = storage.read_file(folder, name)
                yield pa.record_batch({"file_path": [name], "file_bytes": [content]})

    num_partitions = spark.sparkContext.defaultParallelism
    return (
        listing_df.select("file_path")
        .repartition(num_partitions, "file_path")
        .mapInArrow(read_batches, _FILE_SCHEMA)
    )


def decode_text_files(files_df: DataFrame) -> DataFrame:
    """Decode each file's content as UTF-8 into `file_text`."""
    return files_df.select(
        "file_path", col("file_bytes").cast("string").alias("file_text")
    )


def write_files(files_df: DataFrame, folder: str) -> str:
    """Write each row's `file_bytes` or `file_text` to its `file_path` under `folder`."""
    folder = storage.qualify_path(files_df.sparkSession, folder)
    content_col = "file_bytes" if "file_bytes" in files_df.columns else "file_text"

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch["file_path"], batch[content_col], strict=True):
                with storage.publish_file(folder, name.as_py()) as stream:
                    stream.write(data.as_buffer())
            yield batch.select(["file_path"])

    storage.make_folder(folder)
    written_df = files_df.select(
        "file_path", col(content_col).cast("binary")
    ).mapInArrow(write_batches, "file_path string")
    written_df.write.format("noop").mode("append").save()
    return folder


def _scan(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    suffix: str,
    recursive: bool,
) -> DataFrame:
    # Recursive lookup disables partition discovery on subfolders. Filters on `_metadata`
    # are applied to the file listing, so excluded files are never opened.
    binary_reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    prefix = storage.resolve_filesystem(folder)[1].rstrip("/") + "/"
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = substr(path, instr(path, prefix) + len(prefix))
    path_filter = relative_path.endswith(suffix) & ~relative_path.rlike(
        _SPARK_SKIPPED_PATH_PATTERN
    )
    return (
        binary_reader.load(_escape_glob(folder))
        .filter(
            path_filter if recursive else path_filter & ~relative_path.contains("/")
        )
        .select(relative_path.alias("file_path"), col("content").alias("file_bytes"))
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))
