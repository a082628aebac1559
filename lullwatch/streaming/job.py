"""Base class for streaming jobs: output directory, checkpointing and the foreachBatch sink."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lullwatch.functions.times import ISO
from lullwatch.operators.normalize import normalize
from lullwatch.sources.scratch import materialize, releasing_scratch
from lullwatch.sources.storage import join_path
from lullwatch.sources.tables import Table


class StreamJob(ABC):
    """A streaming job that stores its output tables and their checkpoint under `folder`.

    After a restart, Spark replays the uncommitted micro-batch with the same batch ID. `store`
    passes that ID to every table it writes, so each table applies the batch exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.time_formats = (ISO,)

    def with_time_formats(self, *time_formats: str) -> Self:
        """Set the formats used to parse `updated_at`; see `times.parse_format`."""
        self.time_formats = time_formats
        return self

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval `every`, or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.folder, "checkpoint"))
            .foreachBatch(self._store_computed)
            .trigger(**trigger)
            .start()
        )

    def runs_of(self, raw_df: DataFrame, *extra_columns: str) -> DataFrame:
        return normalize(raw_df, keep=extra_columns, time_formats=self.time_formats)

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, join_path(self.folder, name), partition_by)

    def _store_computed(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the whole batch once, even if the tables have already committed it:
        # Spark only commits a batch's state after the batch is fully consumed.
        with releasing_scratch(self.spark):
            self.store(materialize(batch_df, "batch"), batch_id)
