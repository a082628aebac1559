"""Streaming jobs that raise and retract alerts and track recoveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from lullwatch.functions.runs import is_productive
from lullwatch.functions.times import days, period_number
from lullwatch.operators.detector import DEFAULT_THRESHOLDS, Thresholds
from lullwatch.operators.normalize import (
    filter_dated_runs,
    union_batches,
    filter_runs_with_territory,
)
from lullwatch.operators.reviews import merge_recoveries, find_recoveries
from lullwatch.operators.stages import filter_by_territories
from lullwatch.plans.alert_tracker import AlertTracker
from lullwatch.sources.scratch import materialize
from lullwatch.streaming.job import StreamJob

_ALERT_COLUMNS = ["review_id", "territory_uid", "reported_at"]
_RUN_COLUMNS = ["territory_uid", "updated_at", "item_scraped_count"]


class StoppedCandidates(StreamJob):
    """Update the list of stopped territories on every micro-batch, allowing unbounded lateness."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, folder)
        self.tracker = AlertTracker(spark, folder, thresholds)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return self.runs_of(raw_df).select(*_RUN_COLUMNS, "id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tracker.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.tracker.alerts.read()


class AlertRecoveries(StreamJob):
    """Track which sent alerts were followed by a productive run within `period_days`.

    Either side may arrive first and lateness is unbounded, so a stream-stream join could never
    evict state and would emit every matching pair. Both sides are instead stored in time buckets
    of `period_days`. An alert can only match runs in its own bucket or the next one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_days: float = DEFAULT_THRESHOLDS.silent_days,
    ):
        super().__init__(spark, folder)
        self.period_days = period_days
        self.recoveries = self.table("recoveries")
        self._events = self.table("events", partition_by="block")

    def transform(self, reviews: DataFrame, raw_df: DataFrame) -> DataFrame:
        alerts = filter_runs_with_territory(reviews).select(_ALERT_COLUMNS)
        runs = filter_dated_runs(self.runs_of(raw_df).filter(is_productive())).select(
            _RUN_COLUMNS
        )
        bucket = period_number(
            coalesce("reported_at", "updated_at"), days(self.period_days)
        )
        return union_batches(alerts, runs).withColumn("block", bucket)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_alert = col("reported_at").isNotNull()
        self._events.append(batch_df, batch_id)
        batch_buckets = batch_df.select(is_alert, "block").distinct().collect()
        alert_buckets = {bucket for alert, bucket in batch_buckets if alert}
        run_buckets = {bucket for alert, bucket in batch_buckets if not alert}
        affected_buckets = (
            alert_buckets | run_buckets | {bucket - 1 for bucket in run_buckets}
        )
        alerts = filter_by_territories(
            self._events.read(affected_buckets).filter(is_alert), batch_df
        )
        # Reprocessing a run is idempotent because recoveries are merged with min and max.
        stored_events = self._events.read(
            alert_buckets | {bucket + 1 for bucket in alert_buckets}
        )
        runs = batch_df.union(
            filter_by_territories(stored_events, batch_df.filter(is_alert))
        )
        updates_df = find_recoveries(
            alerts.select(_ALERT_COLUMNS), runs.select(_RUN_COLUMNS), self.period_days
        )
        updates_df = materialize(updates_df, "recoveries")
        keys = ["review_id", "territory_uid"]
        existing_df = self.recoveries.read(
            like=updates_df, matching=updates_df.select(keys)
        )
        self.recoveries.upsert(
            merge_recoveries(existing_df.union(updates_df)), keys, batch_id
        )

    def result(self) -> DataFrame:
        return self.recoveries.read()
