"""Replay the detector at multiple historical points in time.

Runs are pre-aggregated to one row per territory and period, so each window partition holds at
most one row per requested cutoff or day, regardless of how many runs a territory has.
"""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from lullwatch.functions.runs import get_recency_count, recency, get_recency_time
from lullwatch.functions.territories import get_department_group
from lullwatch.operators import detector
from lullwatch.operators.detector import DEFAULT_THRESHOLDS, Thresholds
from lullwatch.operators.normalize import filter_dated_runs
from lullwatch.scale.tuning import aggregate_records, integer_array
from lullwatch.sources.scratch import materialize


def replay_alerts_at_cutoffs(
    runs: DataFrame,
    cutoffs: Sequence[date],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the alerts as of the start of each cutoff date, using only earlier runs.

    Each run is assigned to the period ending at the next cutoff. Period summaries are then merged
    cumulatively, which avoids reprocessing the runs for every cutoff.
    """
    if not cutoffs:
        raise ValueError("Give at least one cutoff")
    cutoffs = sorted(set(cutoffs))
    cutoff_array = lit(cutoffs)
    run_day = col("updated_at").cast("date")
    offsets = [(cutoff - cutoffs[0]).days for cutoff in cutoffs]
    period_by_offset = integer_array(
        bisect_right(offsets, offset) for offset in range(offsets[-1])
    )
    period = zeroifnull(get(period_by_offset, datediff(run_day, lit(cutoffs[0])))).cast(
        "int"
    )
    runs_with_period = (
        filter_dated_runs(runs)
        .filter(run_day < cutoffs[-1])
        .withColumn("period", period)
    )
    period_summary = materialize(
        detector.summarize(runs_with_period, "period"), "period-summary"
    )
    candidate_periods = period_summary.filter(
        zeroifnull(get_recency_count("latest")) == 0
    )
    silence_starts = (
        detector.silent_runs(runs_with_period, candidate_periods, "period")
        .groupBy("territory_uid", "period")
        .agg(detector.silence_start())
    )
    territory_window = Window.partitionBy("territory_uid").orderBy("period")
    # Periods with the same last productive run belong to the same silent streak.
    streak_window = Window.partitionBy("territory_uid", "last_productive").orderBy(
        "period"
    )
    states = (
        period_summary.join(silence_starts, ["territory_uid", "period"], "left")
        .withColumn(
            "next_period", lead("period", default=len(cutoffs)).over(territory_window)
        )
        .withColumns(
            {
                name: agg_expr.over(territory_window)
                for name, agg_expr in detector.summary_merge_aggregates().items()
            }
        )
        .withColumn("start", F.min("start").over(streak_window))
    )
    silent_since = col("start.updated_at")
    last_run_at = get_recency_time("latest")
    applicable_cutoffs = F.slice(
        cutoff_array, col("period") + 1, col("next_period") - col("period")
    )
    return states.filter(
        detector.went_quiet(thresholds)
        & detector.lasted(silent_since, last_run_at, thresholds.silent_days)
    ).select(
        explode(applicable_cutoffs).alias("cutoff"),
        "territory_uid",
        "start.id",
        silent_since.alias("silent_since"),
        last_run_at.alias("last_run_at"),
    )


def diff_alerts(old_alerts: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """Return the alerts that were 'raised', 'cleared' or 'moved' between two snapshots."""
    old_since = col("old_silent_since")
    new_since = col("new_silent_since")
    old_df = old_alerts.select(
        "territory_uid", col("silent_since").alias("old_silent_since")
    )
    new_df = new_alerts.select(
        "territory_uid", col("silent_since").alias("new_silent_since")
    )
    change_kind = (
        when(old_since.isNull(), "raised")
        .when(new_since.isNull(), "cleared")
        .otherwise("moved")
    )
    return (
        old_df.join(new_df, "territory_uid", "full")
        .filter(~old_since.eqNullSafe(new_since))
        .select("territory_uid", change_kind.alias("change_kind"), old_since, new_since)
    )


def daily_stopped_counts(runs: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count known territories, stopped territories and those that ran, per day and department.

    A territory is stopped if its latest run was empty, and its state is forward-filled over days
    without a run. A cumulative sum of state changes avoids generating a row per territory and day.
    """
    if first_day > last_day:
        raise ValueError(f"{first_day} lies after {last_day}")
    run_day = col("updated_at").cast("date")
    clamped_day = greatest(run_day, lit(first_day))
    states = aggregate_records(
        filter_dated_runs(runs)
        .filter(run_day <= last_day)
        .withColumn("run_day", clamped_day),
        ["territory_uid", "run_day"],
        F.max(recency()).alias("latest"),
    ).withColumn("stopped", get_recency_count("latest").eqNullSafe(0).cast("int"))
    territory_window = Window.partitionBy("territory_uid").orderBy("run_day")
    daily_changes = (
        states.withColumn("before", lag("stopped").over(territory_window))
        .groupBy(
            get_department_group(col("territory_uid")).alias("department"), "run_day"
        )
        .agg(
            count_if(isnull("before")).alias("newly_known"),
            F.sum(col("stopped") - zeroifnull("before")).alias("newly_stopped"),
            count_if(get_recency_time("latest").cast("date") >= first_day).alias("ran"),
        )
    )
    department_window = Window.partitionBy("department").orderBy("run_day")
    cumulative_counts = daily_changes.select(
        "department",
        "run_day",
        "ran",
        F.sum("newly_known").over(department_window).alias("known_count"),
        F.sum("newly_stopped").over(department_window).alias("stopped_count"),
        coalesce(
            date_sub(lead("run_day").over(department_window), 1), lit(last_day)
        ).alias("until"),
    )
    return cumulative_counts.select(
        "*", explode(sequence("run_day", "until")).alias("day")
    ).select(
        col("day").alias("run_day"),
        "department",
        "known_count",
        "stopped_count",
        when(col("day") == col("run_day"), col("ran")).otherwise(0).alias("ran_count"),
    )
