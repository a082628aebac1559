"""Queries for the stopped-scraper detector, its intermediate stages and historical replays."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lullwatch.functions.times import timestamp_literal
from lullwatch.operators import detector, health, stages
from lullwatch.operators.reconcile import reconcile
from lullwatch.operators.stages import Stages
from lullwatch.plans import stage_tables
from lullwatch.plans.alert_tracker import AlertTracker
from lullwatch.plans.upkeep import backfill_alerts
from lullwatch.queries.dataset import CUTOFF, FIRST_DAY, LAST_DAY, Dataset
from lullwatch.sources.scratch import materialize


def stopped_collect_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously active territories silent for 12 days, and when each silence began."""
    return detector.find_candidates(Dataset(spark, data_dir).runs())


def write_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector on the exports, write its ten stage tables and return their sizes."""
    data = Dataset(spark, data_dir)
    return stage_tables.write_stage_tables(
        spark, data.restored("export_files"), data.output()
    )


def filter_min_collects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of territories that meet the minimum run count."""
    return _build_stages(spark, data_dir).sufficient()


def latest_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run for each territory."""
    return detector.get_latest_runs(Dataset(spark, data_dir).runs())


def pair_with_last_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each run with the timestamp and item count of its territory's latest run."""
    return _build_stages(spark, data_dir).pairs()


def interval_to_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run pairs with the interval to the latest run, in microseconds."""
    return (
        _build_stages(spark, data_dir).pairs().select("*", detector.interval_to_last())
    )


def flag_is_stopped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the run pairs where the territory's latest run was empty."""
    return _build_stages(spark, data_dir).pairs().select("*", detector.is_stopped())


def flag_was_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the runs that scraped more than 9 items."""
    return Dataset(spark, data_dir).runs().select("*", detector.was_active())


def processed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run pairs with all three indicator columns."""
    return _build_stages(spark, data_dir).indicators()


def sheet_style_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three indicators using spreadsheet formula semantics."""
    return _build_stages(spark, data_dir).sheet_indicators()


def sort_collects_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the collect table by territory and timestamp, both descending, and add row numbers."""
    return stages.sort_for_review(Dataset(spark, data_dir).runs())


def filter_currently_stopped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full run history of territories whose latest run was empty."""
    return _build_stages(spark, data_dir).currently_stopped()


def reverse_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add running item totals, newest run first, to the runs of currently stopped territories."""
    return _build_stages(spark, data_dir).running_totals()


def ever_active_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently stopped territories that were active at least once."""
    return _build_stages(spark, data_dir).ever_active_territories()


def semi_join_ever_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-join the runs with the stopped territories that were previously active."""
    pipeline = _build_stages(spark, data_dir)
    return stages.filter_by_territories(
        pipeline.runs, pipeline.ever_active_territories()
    )


def ever_active_collects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs with indicators and running totals for stopped, previously active territories."""
    return _build_stages(spark, data_dir).ever_active_collects()


def filter_silent_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs in a current silent streak that meet the 12-day threshold, for any territory."""
    return stages.keep_silent_streak(_build_stages(spark, data_dir).running_totals())


def silent_streak_collects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of `filter_silent_streak` for previously active territories only."""
    return _build_stages(spark, data_dir).silent_streak()


def furthest_silent_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first run of each candidate's silent streak, using the running-total stages."""
    running_totals = _build_stages(spark, data_dir).ever_active_collects()
    return detector.get_earliest_runs(stages.keep_silent_streak(running_totals))


def reconcile_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the spreadsheet and code implementations of the stages."""
    return reconcile(
        Stages.shared(materialize(Dataset(spark, data_dir).runs(), "runs"))
    )


def incremental_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the alerts as of the cutoff, load later runs incrementally and return the changes."""
    data = Dataset(spark, data_dir)
    runs = data.runs("exported_at")
    state_dir = data.output()
    is_before_cutoff = col("exported_at") < timestamp_literal(CUTOFF)
    AlertTracker(spark, state_dir).apply(runs.filter(is_before_cutoff), load=1)
    resumed_tracker = AlertTracker(spark, state_dir)
    resumed_tracker.apply(runs.filter(~is_before_cutoff), load=2)
    return resumed_tracker.changes_of(2)


def weekly_candidate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the alert list as of each past Monday."""
    data = Dataset(spark, data_dir)
    days = (FIRST_DAY + timedelta(n + 1) for n in range((LAST_DAY - FIRST_DAY).days))
    mondays = [day for day in days if day.weekday() == 0]
    return backfill_alerts(data.runs(), mondays, data.output())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the alert count to the three thresholds."""
    return health.threshold_sweep(Dataset(spark, data_dir).runs())


def _build_stages(spark: SparkSession, data_dir: str) -> Stages:
    return Stages(Dataset(spark, data_dir).runs())
