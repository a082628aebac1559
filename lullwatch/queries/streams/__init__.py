"""Streaming jobs, backfilled from the stored tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.queries.dataset import Dataset
from lullwatch.schemas import ALERT_REVIEW_SCHEMA, RAW_COLLECT_SCHEMA
from lullwatch.streaming.alerts import AlertRecoveries, StoppedCandidates
from lullwatch.streaming.feeds import Feed, replay, replay_exports
from lullwatch.streaming.ingest import DistinctCollects, ExportIngest
from lullwatch.streaming.totals import (
    DailyDepartmentTotals,
    LatestCollects,
    RetryBursts,
)


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each JSON export to the collect table on arrival, exactly once."""
    data = Dataset(spark, data_dir)
    job = ExportIngest(spark, landing=data.output(), folder=data.output())
    return replay_exports(job, data.table("export_files"))


def stream_stopped_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the alert list as runs arrive, retracting alerts on recovery."""
    data = Dataset(spark, data_dir)
    return replay(StoppedCandidates(spark, data.output()), [_raw_collects_feed(data)])


def stream_latest_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a status table with each territory's latest run and running totals."""
    data = Dataset(spark, data_dir)
    return replay(LatestCollects(spark, data.output()), [_raw_collects_feed(data)])


def stream_distinct_collects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs from overlapping exports."""
    data = Dataset(spark, data_dir)
    return replay(DistinctCollects(spark, data.output()), [_raw_collects_feed(data)])


def stream_daily_department_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per department, separating out very late runs."""
    data = Dataset(spark, data_dir)
    return replay(
        DailyDepartmentTotals(spark, data.output(), data.departments()),
        [_raw_collects_feed(data)],
    )


def stream_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect scrapers stuck in restart loops."""
    data = Dataset(spark, data_dir)
    return replay(RetryBursts(spark, data.output()), [_raw_collects_feed(data)])


def stream_alert_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sent alerts with incoming runs to detect recovered scrapers."""
    data = Dataset(spark, data_dir)
    alerts = Feed(data.table("alert_reviews"), "reported_at", ALERT_REVIEW_SCHEMA)
    return replay(
        AlertRecoveries(spark, data.output()), [alerts, _raw_collects_feed(data)]
    )


def _raw_collects_feed(data: Dataset) -> Feed:
    return Feed(data.table("raw_collects"), "exported_at", RAW_COLLECT_SCHEMA)
