"""Access to the tables in a data directory, and the dates used by the standard reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lullwatch.operators.normalize import normalize
from lullwatch.sources.folders import write_files
from lullwatch.sources.lookups import parse_departments
from lullwatch.sources.scratch import new_scratch_path
from lullwatch.sources.storage import join_path

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 4, 30)
REPORT_DATE = date(2024, 5, 1)
# Models train on data available before this timestamp, and incremental jobs resume from it.
CUTOFF = datetime(2024, 4, 1)


class Dataset:
    """A directory with one `<name>.parquet` per table. The README describes the tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(join_path(self.folder, f"{name}.parquet"))

    def runs(self, *extra_columns: str) -> DataFrame:
        """Return the normalized collect table, plus any extra raw columns such as `infos.stats`."""
        return normalize(self.table("raw_collects"), keep=extra_columns)

    def departments(self) -> DataFrame:
        return parse_departments(self.table("department_files"))

    def restored(self, name: str) -> str:
        """Extract the files in a `*_files` table to a new scratch directory and return its path."""
        return write_files(self.table(name), new_scratch_path(self.spark, name))

    def output(self) -> str:
        """Return a new scratch path for a job's output."""
        return new_scratch_path(self.spark, "output")
