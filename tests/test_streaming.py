"""Test that streaming results match batch results in any arrival order and after mid-batch failures."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from lullwatch.schemas import RAW_COLLECT_SCHEMA
from lullwatch.streaming.alerts import AlertRecoveries, StoppedCandidates
from lullwatch.streaming.ingest import DistinctCollects, ExportIngest
from lullwatch.streaming.totals import (
    DailyDepartmentTotals,
    LatestCollects,
    RetryBursts,
)
from tests.support import assert_same_rows, failing_write, make_df, settings

# Query name -> (job class, getter for the last table the job writes in a micro-batch).
JOBS = {
    "stream_stopped_candidates": (StoppedCandidates, lambda job: job.tracker.alerts),
    "stream_latest_collect": (LatestCollects, lambda job: job.status),
    "stream_distinct_collects": (DistinctCollects, lambda job: job.collects),
    "stream_daily_department_totals": (DailyDepartmentTotals, lambda job: job.totals),
    "stream_retry_bursts": (RetryBursts, lambda job: job.bursts),
    "stream_alert_recoveries": (AlertRecoveries, lambda job: job.recoveries),
}


def run_after_a_failure(job, table, streams) -> None:
    with failing_write(table), pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        job.start(*streams).awaitTermination()
    job.start(*streams).awaitTermination()


def run_with_a_lost_commit(job, streams, monkeypatch) -> None:
    """Fail after a micro-batch is written but before Spark commits it, then restart to replay it."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(job, "store", store_then_fail)
        job.start(*streams).awaitTermination()
    job.start(*streams).awaitTermination()


def assert_small_incremental_write(spark, job, folder, prepare_streams) -> None:
    """Assert that a one-row batch writes few rows regardless of table size and leaves no temp data."""
    files_before = set((folder / "job").rglob("*.parquet"))
    new_rows = [
        (10**9, "FRCOMM01007", "2024-03-01", None, None, None, datetime(2024, 5, 1))
    ]
    make_df(spark, new_rows, RAW_COLLECT_SCHEMA).write.mode("append").parquet(
        str(folder / "raw_collects")
    )
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(folder / "scratch")}):
            job.start(*prepare_streams(-1)).awaitTermination()
    new_files = set((folder / "job").rglob("*.parquet")) - files_before
    assert sum(pq.read_metadata(path).num_rows for path in new_files) <= 4
    assert (folder / "scratch").exists() and not list(
        (folder / "scratch").rglob("part-*")
    )


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = ExportIngest(spark, str(landing_dir), str(tmp_path / "job"))
    for run_id, mtime in enumerate([1_700_000_000, 1_600_000_000]):
        (landing_dir / f"{run_id}.json").write_text(f'[{{"id": {run_id}}}]')
        os.utime(landing_dir / f"{run_id}.json", (mtime, mtime))
        job.start().awaitTermination()
    assert_same_rows(job.result().select("id"), [(0,), (1,)])


def test_hidden_file_arriving_alone_and_last_is_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for run_id, filename in enumerate(["a.json", "_b.json", "c.json._COPYING_"]):
        (landing_dir / filename).write_text(f'[{{"id": {run_id}}}]')
        job = ExportIngest(spark, str(landing_dir), str(tmp_path / "job"))
        job.run()
    assert_same_rows(job.result().select("id"), [(0,), (1,)])
