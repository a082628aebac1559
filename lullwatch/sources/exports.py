"""Read and parse JSON export files, each containing one array of run records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, exists, inline_outer, isnull, size, when
from pyspark.sql.types import ArrayType, StructType

from lullwatch.functions.json_text import parse_document
from lullwatch.functions.times import ISO, parse_formats
from lullwatch.operators.normalize import normalize
from lullwatch.schemas import RAW_RECORD_SCHEMA, RUN_COLUMNS
from lullwatch.sources.folders import (
    EMPTY,
    LOADED,
    MALFORMED,
    SKIPPED,
    decode_text_files,
    read_files,
)

EXPORT_SUFFIX = ".json"


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export files in `folder` (non-recursively) as `file_path` and `file_text`."""
    return decode_text_files(read_files(spark, folder, EXPORT_SUFFIX, recursive=False))


def parse_export_records(files_df: DataFrame) -> DataFrame:
    """Return one row per raw record, with the file's other columns and parse status (`verdict`).

    A file with no records produces a single row of nulls, so one pass over the text yields both
    the data and the status of every file. Files are never partially loaded.
    """
    path = col("file_path")
    records = col("records")
    is_export = path.endswith(EXPORT_SUFFIX) & ~path.contains("/")
    parse_status = (
        when(~is_export, SKIPPED)
        .when(records.isNull() | exists(records, isnull), MALFORMED)
        .when(size(records) == 0, EMPTY)
        .otherwise(LOADED)
    )
    passthrough_cols = [name for name in files_df.columns if name != "file_text"]
    return (
        files_df.select(
            *passthrough_cols,
            when(is_export, _parse_json_records(col("file_text"))).alias("records")
        )
        .withColumn("verdict", parse_status)
        .select(
            *passthrough_cols,
            "verdict",
            inline_outer(when(col("verdict") == LOADED, records))
        )
    )


def export_entries(
    files_df: DataFrame, time_formats: Sequence[str] = (ISO,)
) -> DataFrame:
    """Run `parse_export_records` and flatten the records to the seven collect table columns."""
    return flatten_records(parse_export_records(files_df), time_formats)


def flatten_records(
    records_df: DataFrame, time_formats: Sequence[str] = (ISO,)
) -> DataFrame:
    passthrough_cols = [
        name for name in records_df.columns if name not in RAW_RECORD_SCHEMA.names
    ]
    return normalize(records_df, keep=passthrough_cols, time_formats=time_formats)


def find_export_errors(
    records_df: DataFrame, time_formats: Sequence[str] = (ISO,)
) -> DataFrame:
    """Report the errors in the output of `parse_export_records`.

    The result has `file_path`, `problem`, `time_text` and `record_count`. A malformed file gets one
    'malformed_file' row; other files get a 'bad_time' row per distinct unparseable timestamp.
    Null or empty timestamps are not errors.
    """
    time_text = col("updated_at")
    is_malformed = col("verdict") == MALFORMED
    error_type = when(is_malformed, "malformed_file").otherwise("bad_time")
    return (
        records_df.filter(
            is_malformed
            | (time_text != "") & parse_formats(time_text, time_formats).isNull()
        )
        .groupBy("file_path", error_type.alias("problem"), time_text.alias("time_text"))
        .agg(count(time_text).alias("record_count"))
    )


def select_loaded_runs(entries_df: DataFrame) -> DataFrame:
    """Select the loaded runs from `export_entries`, each with its source `file_path`."""
    return entries_df.filter(col("verdict") == LOADED).select(*RUN_COLUMNS, "file_path")


def _parse_json_records(text: Column) -> Column:
    """Parse a complete JSON array of records. Fields of the wrong type become null."""
    return parse_document(
        text, ArrayType(RAW_RECORD_SCHEMA), outline=ArrayType(StructType())
    )
