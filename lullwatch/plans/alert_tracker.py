"""Update alerts incrementally from new runs, without rescanning the full history.

A territory's last productive run only moves forward in time, even with late or out-of-order data,
so an earlier empty run can never start a silent streak again. The only state required is the
territory summary plus the timestamp and ID of each empty run after that point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lullwatch.functions.runs import get_recency_time
from lullwatch.operators import detector
from lullwatch.operators.detector import DEFAULT_THRESHOLDS, Thresholds
from lullwatch.operators.replay import diff_alerts
from lullwatch.scale.tuning import aggregate_records
from lullwatch.sources.scratch import materialize, releasing_scratch
from lullwatch.sources.storage import join_path
from lullwatch.sources.tables import Table

_KEY = ["territory_uid"]
_SILENT_RUN = ["territory_uid", "updated_at", "id", "item_scraped_count"]

# Silent runs are appended. Every N loads, the table is rewritten to prune streaks that have ended.
_PRUNE_INTERVAL = 20


class AlertTracker:
    """Maintain the `alerts` table, the `changes` log and their underlying state tables."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        self.thresholds = thresholds
        self.alerts = Table(spark, join_path(folder, "alerts"))
        self.changes = Table(spark, join_path(folder, "changes"))
        self._summary = Table(spark, join_path(folder, "summary"))
        self._silent_runs = Table(spark, join_path(folder, "silent_runs"))

    def apply(self, runs: DataFrame, load: int) -> None:
        """Process one load of runs. Load numbers must be increasing.

        Writes are idempotent: each table records its last load and skips it on retry, so repeating
        an interrupted call completes it. Only territories in the load are recomputed and written.
        """
        if self.alerts.last_batch() == load:
            return
        with releasing_scratch(runs.sparkSession):
            batch_summary = materialize(detector.summarize(runs), "load-summary")
            affected_keys = batch_summary.select(_KEY)
            summary = self._merged_summary(batch_summary, load)
            self._store_silent_runs(runs.select(_SILENT_RUN), summary, load)
            alerts = materialize(self._current_alerts(summary), "alerts")
            previous_alerts = self.alerts.read(like=alerts, matching=affected_keys)
            changes = diff_alerts(previous_alerts, alerts)
            self.changes.append(
                changes.withColumn("load", lit(load).cast("bigint")), load
            )
            cleared_alerts = self.changes_of(load).filter(
                col("new_silent_since").isNull()
            )
            self.alerts.upsert(alerts, _KEY, load, removed=cleared_alerts)

    def changes_of(self, load: int) -> DataFrame:
        """Return the alerts raised, cleared or moved by the given load."""
        return self.changes.read().filter(col("load") == load).drop("load")

    def _merged_summary(self, batch_summary: DataFrame, load: int) -> DataFrame:
        """Upsert and return the full-history summaries of the territories in this load."""
        summary = batch_summary
        if self._summary.exists():
            summary = self._summary.read(matching=batch_summary.select(_KEY))
            if self._summary.last_batch() != load:
                merge_exprs = [
                    agg_expr.alias(name)
                    for name, agg_expr in detector.summary_merge_aggregates().items()
                ]
                summary = aggregate_records(
                    summary.union(batch_summary), _KEY, *merge_exprs
                )
            summary = materialize(summary, "summary")
        self._summary.upsert(summary, _KEY, load)
        return summary

    def _store_silent_runs(
        self, runs: DataFrame, summary: DataFrame, load: int
    ) -> None:
        write = self._silent_runs.append
        if load % _PRUNE_INTERVAL == 0 and self._silent_runs.exists():
            write = self._silent_runs.replace
            summary = self._summary.read()
            runs = self._silent_runs.read().union(runs)
        write(detector.silent_runs(runs, summary).select(_SILENT_RUN), load)

    def _current_alerts(self, summary: DataFrame) -> DataFrame:
        silent_territories = summary.filter(detector.went_quiet(self.thresholds))
        silent_since = col("start.updated_at")
        last_run_at = col("last_run_at")
        return (
            detector.silent_runs(self._silent_runs.read(), silent_territories)
            .groupBy("territory_uid", get_recency_time("latest").alias("last_run_at"))
            .agg(detector.silence_start())
            .filter(
                detector.lasted(silent_since, last_run_at, self.thresholds.silent_days)
            )
            .select(
                "territory_uid",
                "start.id",
                silent_since.alias("silent_since"),
                last_run_at,
            )
        )
