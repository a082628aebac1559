"""Streaming ingestion jobs for the collect table."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, coalesce, col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from lullwatch.functions.times import truncate_to_week
from lullwatch.operators.normalize import union_batches
from lullwatch.plans.loading import Delivery
from lullwatch.scale.joins import join_lookup, join_salted
from lullwatch.scale.tuning import merge_duplicates
from lullwatch.schemas import RUN_COLUMNS
from lullwatch.sources.exports import EXPORT_SUFFIX, export_entries, select_loaded_runs
from lullwatch.sources.folders import (
    decode_text_files,
    fetch_files,
    list_skipped_files,
    stream_files,
)
from lullwatch.sources.scratch import materialize, releasing_scratch
from lullwatch.sources.storage import join_path
from lullwatch.sources.tables import empty_frame
from lullwatch.streaming.job import StreamJob

# Partition of the collect table that tracks the files already loaded by `sweep`.
_SWEPT = "swept"


class ExportIngest(StreamJob):
    """Watch a landing folder and append each new JSON export to the collect table exactly once.

    Files must land atomically, e.g. by a rename from `.json.tmp`. Spark's file source skips empty
    files and names that start with `_` or `.`. `sweep` loads those on every start and, when using
    `run`, every `sweep_seconds`, regardless of whether other files arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        sweep_seconds: float = 3600,
        **source_options: str,
    ):
        super().__init__(spark, folder)
        self.landing = landing
        self.sweep_seconds = sweep_seconds
        self.source_options = source_options
        self.delivery = Delivery(spark, join_path(folder, "collects"))
        self._writing = Lock()

    def start(self, every: str | None = None) -> StreamingQuery:
        self.sweep()
        return super().start(every=every)

    def run(self, every: str | None = None) -> None:
        """Start the query and await termination, periodically loading files that Spark skips."""
        query = self.start(every)
        while not query.awaitTermination(self.sweep_seconds):
            self.sweep()

    def transform(self) -> DataFrame:
        files = stream_files(
            self.spark, self.landing, EXPORT_SUFFIX, False, **self.source_options
        )
        return export_entries(decode_text_files(files), self.time_formats)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._writing:
            self.delivery.table.append(batch_df, batch_id)

    def sweep(self) -> None:
        """Load new files that Spark skips, committing their runs and paths in one atomic write."""
        table = self.delivery.table
        with self._writing, releasing_scratch(self.spark):
            skipped_files = list_skipped_files(
                self.spark, self.landing, EXPORT_SUFFIX, recursive=False
            )
            new_files = skipped_files.join(
                table.read([_SWEPT], like=skipped_files), "file_path", "left_anti"
            )
            new_files = materialize(
                new_files.select("file_path", lit(_SWEPT).alias("verdict")), "swept"
            )
            if not new_files.isEmpty():
                files = decode_text_files(fetch_files(self.landing, new_files))
                table.append(
                    union_batches(export_entries(files, self.time_formats), new_files)
                )

    def result(self) -> DataFrame:
        if not self.delivery.table.exists():
            return select_loaded_runs(empty_frame(self.spark, self.transform().schema))
        return self.delivery.rows()


class DistinctCollects(StreamJob):
    """Deduplicate run versions, regardless of how late the duplicates arrive.

    With unbounded lateness, `dropDuplicates` would keep a copy of the whole table in the state
    store, so this job deduplicates against the output table. Duplicates share a timestamp, so a
    batch is compared only with its own week partitions. Hashes are compared first, and only stored
    runs with a matching hash are included with the batch in the single full-row shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.collects = self.table("collects", partition_by="week")

    def transform(self, raw_df: DataFrame) -> DataFrame:
        week = coalesce(
            truncate_to_week(col("updated_at")).cast("string"), lit("undated")
        )
        return self.runs_of(raw_df).withColumn("week", week)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        weeks = [row.week for row in batch_df.select("week").distinct().collect()]
        run_hash = xxhash64(*RUN_COLUMNS).alias("run_hash")
        # Runs from the same territory are similar, so clustering them improves compression.
        sort_columns = ["week", "territory_uid", "updated_at"]
        columns = list(dict.fromkeys([*sort_columns, *RUN_COLUMNS]))
        runs = batch_df.select(*columns, lit(True).alias("is_new"))
        if stored_weeks := sorted(set(weeks) & set(self.collects.partitions())):
            existing_df = self.collects.read(stored_weeks).select("*", run_hash)
            batch_hashes = (
                batch_df.filter(col("week").isin(stored_weeks))
                .select(run_hash)
                .distinct()
            )
            matched_hashes = join_lookup(
                existing_df.select("run_hash"), batch_hashes, "run_hash", "left_semi"
            )
            matched_runs = join_salted(
                existing_df,
                materialize(matched_hashes, "repeats"),
                "run_hash",
                "left_semi",
            )
            runs = runs.union(matched_runs.select(*columns, lit(False)))
        new_runs = (
            merge_duplicates(runs, is_new=bool_and)
            .filter("is_new")
            .select(batch_df.columns)
        )
        self.collects.append(new_runs.sortWithinPartitions(sort_columns), batch_id)

    def result(self) -> DataFrame:
        return self.collects.read().drop("week")
