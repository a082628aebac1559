"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lullwatch.sources.storage import join_path, resolve_filesystem, qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the folder that the cluster names in `spark.checkpoint.dir`."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _local_scratch_root()
    return join_path(
        root, f"lullwatch-{spark.conf.get('spark.app.id')}", f"{label}-{uuid4().hex}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to a scratch table.

    Reading the Parquet back also gives Spark accurate size statistics for join planning, and lets
    every consumer prune columns.
    """
    folder = new_scratch_path(df.sparkSession, label)
    df.write.parquet(folder)
    _scoped_scratch_paths.get([]).append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables `materialize` created in the block. Intended for repeated work."""
    token = _scoped_scratch_paths.set(scratch_paths := [])
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scratch_paths:
            filesystem, fs_path = resolve_filesystem(qualify_path(spark, folder))
            with suppress(FileNotFoundError):
                filesystem.delete_dir(fs_path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitioning and row order."""
    spark_context = df.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(new_scratch_path(df.sparkSession, "checkpoints"))
    return df.checkpoint()


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="lullwatch-")
