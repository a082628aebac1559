"""Parquet streaming sources and helpers for replaying stored tables as streams."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import StructType

from lullwatch.functions.times import epoch_micros, from_epoch_micros
from lullwatch.operators.normalize import union_batches
from lullwatch.sources.folders import UNLIMITED_FILE_AGE_OPTIONS, write_files
from lullwatch.sources.scratch import new_scratch_path
from lullwatch.streaming.ingest import ExportIngest
from lullwatch.streaming.job import StreamJob


class Feed(NamedTuple):
    """A stored table with its arrival timestamp column and declared schema."""

    rows: DataFrame
    arrival: str
    schema: StructType


def read_feed(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files from a folder. Use `maxBytesPerTrigger` to limit micro-batch size."""
    return (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE_OPTIONS | options)
        .parquet(folder)
    )


def replay(job: StreamJob, feeds: Sequence[Feed], num_batches: int = 3) -> DataFrame:
    """Backfill a new job from stored history, in arrival order, and return its result.

    The job is stopped after every batch and resumed from its checkpoint.
    """
    batch_filter = _build_time_range_filter(
        [(feed.rows, feed.arrival) for feed in feeds], num_batches
    )
    landing_paths = [new_scratch_path(job.spark, "feed") for _ in feeds]
    for batch_index in range(num_batches):
        streams = []
        for feed, landing_path in zip(feeds, landing_paths, strict=True):
            batch_df = feed.rows.filter(batch_filter(feed.arrival, batch_index))
            # Write the first file even if empty to trigger the batch that creates the job's tables.
            if batch_index == 0 or not batch_df.isEmpty():
                batch_df.write.mode("append").parquet(landing_path)
            streams.append(read_feed(job.spark, landing_path, feed.schema))
        job.start(*streams).awaitTermination()
    return job.result()


def replay_exports(
    job: ExportIngest, files: DataFrame, num_batches: int = 3
) -> DataFrame:
    """Backfill like `replay`, restoring archived export files to the job's landing folder."""
    batch_filter = _build_time_range_filter([(files, "exported_at")], num_batches)
    for batch_index in range(num_batches):
        write_files(files.filter(batch_filter("exported_at", batch_index)), job.landing)
        job.start().awaitTermination()
    return job.result()


def _build_time_range_filter(
    tables: Sequence[tuple[DataFrame, str]], num_ranges: int
) -> Callable[[str, int], Column]:
    """Split the tables' overall arrival time span into `num_ranges` zero-indexed ranges.

    Returns a function that builds a plain range predicate on a column, which allows pushdown.
    """
    arrival_times = union_batches(
        *[df.select(col(arrival_col).alias("at")) for df, arrival_col in tables]
    )
    min_micros, max_micros = arrival_times.select(
        zeroifnull(epoch_micros(F.min("at"))), zeroifnull(epoch_micros(F.max("at")))
    ).first()
    range_micros = (max_micros - min_micros) // num_ranges + 1

    def is_in_range(arrival_col: str, index: int) -> Column:
        start, end = (
            from_epoch_micros(lit(min_micros + n * range_micros))
            for n in (index, index + 1)
        )
        return (col(arrival_col) >= start) & (col(arrival_col) < end)

    return is_in_range
