"""Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new one, so a job that fails midway
leaves nothing to read. Here every write goes to a new subfolder and is committed by replacing a
small pointer file. Readers see either the old or the new snapshot, a job can read a table while
overwriting it, and data files are never deleted. A table supports only one writer at a time.
"""

import json
from collections.abc import Iterable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from lullwatch.session import default_setting
from lullwatch.sources.storage import (
    join_path,
    list_folder,
    publish_file,
    qualify_path,
    read_file,
)

_POINTER_FILE = "_current.json"
_PARTITION = "partition"
_VERSION, _REMOVED = "_version", "_removed"
# Number of folders in one tier that are compacted into a single folder of the next tier.
_FOLDERS_PER_TIER = 8
# By default a task sorts all its rows by partition before writing. With concurrent writers it
# streams them, and falls back to sorting the remaining rows after reaching this many partitions.
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters", "8"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


class Table:
    """A Parquet table, optionally partitioned by a non-null column for partition overwrites.

    Each write takes an optional `batch` ID. Writing the same batch again is a no-op, which makes
    retries of incremental loads and streaming sinks idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.partition_by = partition_by

    def exists(self) -> bool:
        return "schema" in self._pointer()

    def last_batch(self) -> int | None:
        return self._pointer()["batch"]

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(self._pointer()["folders"])

    def read(
        self,
        partitions: Iterable | None = None,
        like: DataFrame | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition or by the keys in `matching`.

        If the table does not exist and `like` is given, return an empty DataFrame with its schema.
        """
        pointer = self._pointer()
        if "schema" not in pointer:
            if like is None:
                raise FileNotFoundError(f"No table at {self.path}")
            return empty_frame(self.spark, like.schema)
        selected = (
            pointer["folders"] if partitions is None else set(map(str, partitions))
        )
        folders = [
            name
            for value in sorted(selected)
            for name in pointer["folders"].get(value, [])
        ]
        df = self._scan(pointer, folders)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(df.columns)
        if not pointer.get("keys"):
            return df
        is_removed = col(_REMOVED).eqNullSafe(True)
        return (
            _get_latest_versions(df, pointer["keys"])
            .filter(~is_removed)
            .drop(_VERSION, _REMOVED)
        )

    def replace(self, rows: DataFrame, batch: int | None = None) -> "Table":
        """Overwrite the entire table with `rows`."""
        return self._write(rows, batch, dropped=self.partitions())

    def append(self, rows: DataFrame, batch: int | None = None) -> "Table":
        """Append rows, compacting small folders as they accumulate to keep the folder count low."""
        return self._write(rows, batch, dropped=[])

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable, batch: int | None = None
    ) -> "Table":
        """Overwrite the given partitions with `rows`; any that receive no rows become empty."""
        return self._write(rows, batch, dropped=[str(value) for value in partitions])

    def upsert(
        self,
        rows: DataFrame,
        keys: list[str],
        batch: int,
        removed: DataFrame | None = None,
    ) -> "Table":
        """Upsert `rows` by `keys` and delete the keys in `removed`.

        Uses merge-on-read: only the changes are written, reads select the latest version of each
        key, and compaction discards older versions.
        """
        changes = rows.withColumn(_REMOVED, lit(False))
        if removed is not None:
            tombstones = removed.select(*keys, lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn(_VERSION, lit(batch).cast("bigint"))
        return self._write(changes, batch, dropped=[], keys=keys)

    def superseded(self) -> list[str]:
        """List unreferenced subfolders for a retention policy to clean up."""
        current = self._pointer()["folders"].values()
        referenced = {folder.split("/")[0] for folders in current for folder in folders}
        return [
            join_path(self.path, name)
            for name, _ in list_folder(self.path)
            if name.startswith("write-") and name not in referenced
        ]

    def _write(
        self,
        rows: DataFrame,
        batch: int | None,
        dropped: list[str],
        keys: list[str] | None = None,
    ) -> "Table":
        pointer = self._pointer()
        if batch is not None and pointer["batch"] is not None:
            if batch == pointer["batch"]:
                return self
            if batch < pointer["batch"]:
                raise ValueError(
                    f"{self.path} is at batch {pointer['batch']}, past batch {batch}"
                )
        for value in dropped:
            pointer["folders"].pop(value, None)
        if pointer["folders"] and pointer.get("keys") not in (None, keys):
            raise ValueError(f"{self.path} only takes upserts by {pointer['keys']}")
        pointer["keys"] = keys
        for value, folder in self._write_files(rows).items():
            pointer["folders"].setdefault(value, []).append(folder)
        pointer["schema"] = rows.schema.jsonValue()
        for folders in pointer["folders"].values():
            self._compact(pointer, folders)
        if batch is not None:
            pointer["batch"] = batch
        with publish_file(self.path, _POINTER_FILE) as stream:
            stream.write(json.dumps(pointer).encode())
        return self

    def _compact(self, pointer: dict, folders: list[str]) -> None:
        """Compact the latest folders while they fill a tier, rewriting each row once per tier."""
        latest = slice(-_FOLDERS_PER_TIER, None)
        while (
            len(folders) >= _FOLDERS_PER_TIER
            and len(set(map(_compaction_level, folders[latest]))) == 1
        ):
            df = self._scan(pointer, folders[latest])
            keys = pointer["keys"]
            df = _get_latest_versions(df, keys) if keys else df.hint("rebalance")
            folders[latest] = self._write_files(
                df, _compaction_level(folders[-1]) + 1
            ).values()

    def _scan(self, pointer: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(pointer["schema"])
        if not folders:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(join_path(self.path, name) for name in folders)
        )

    def _write_files(self, rows: DataFrame, tier: int = 0) -> dict[str, str]:
        """Write to a new subfolder and return a mapping of partition value to relative path."""
        name = f"write-{'merged-' * tier}{uuid4().hex}"
        folder = join_path(self.path, name)
        if not self.partition_by:
            rows.write.parquet(folder)
            return {"": name}
        partitioned_df = rows.withColumn(_PARTITION, col(f"`{self.partition_by}`"))
        with default_setting(partitioned_df.sparkSession, *_CONCURRENT_WRITERS_SETTING):
            partitioned_df.write.partitionBy(_PARTITION).parquet(folder)
        return {
            unquote(entry.removeprefix(f"{_PARTITION}=")): join_path(name, entry)
            for entry, _ in list_folder(folder)
            if entry.startswith(f"{_PARTITION}=")
        }

    def _pointer(self) -> dict:
        try:
            return json.loads(read_file(self.path, _POINTER_FILE))
        except FileNotFoundError:
            return {"folders": {}, "batch": None}


def _compaction_level(folder: str) -> int:
    return folder.split("/")[0].count("merged-")


def _get_latest_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    version_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc(_VERSION)))
    return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")
