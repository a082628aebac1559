"""Detect territories that used to yield documents but have returned none for days.

A silence is the sequence of empty runs after a territory's last productive run. Item counts are
never negative, so it can be detected without a sort or window function:

1. `summarize` aggregates the runs to one row per territory;
2. the empty runs of potentially stopped territories are joined to that row and aggregated again.

Both steps use map-side partial aggregation, so they tolerate any skew across territories.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from lullwatch.functions.runs import (
    get_recency_count,
    is_empty,
    is_productive,
    newest_first,
    nulls_last,
    recency,
    tie_breakers,
    get_recency_time,
)
from lullwatch.functions.times import days, micros_between
from lullwatch.operators.normalize import filter_dated_runs, filter_runs_with_territory
from lullwatch.scale.joins import join_salted, join_summary
from lullwatch.scale.tuning import aggregate_records
from lullwatch.schemas import RUN_COLUMNS
from lullwatch.sources.scratch import materialize


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for classifying a territory as stopped."""

    min_runs: int = 2
    """Minimum number of runs with a non-null id."""
    active_above: int = 9
    """At least one run must have scraped more items than this."""
    silent_days: float = 12
    """Minimum number of days from the first empty run of the silence to the latest run."""


DEFAULT_THRESHOLDS = Thresholds()


def summarize(runs: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate run history to one row per territory with the metrics the detector needs.

    `latest` and `last_productive` are `recency` values.
    """
    return aggregate_records(
        filter_runs_with_territory(runs).withColumn("_recency", recency()),
        ["territory_uid", *extra_keys],
        count("*").alias("run_count"),
        count("id").alias("id_count"),
        F.max("item_scraped_count").alias("best_count"),
        F.max("_recency").alias("latest"),
        F.max(when(is_productive(), col("_recency"))).alias("last_productive"),
    )


def summary_merge_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that merge partial summaries into a full summary."""
    return {
        "run_count": F.sum("run_count"),
        "id_count": F.sum("id_count"),
        "best_count": F.max("best_count"),
        "latest": F.max("latest"),
        "last_productive": F.max("last_productive"),
    }


def has_history(thresholds: Thresholds) -> Column:
    """Check whether a summary row has enough runs, including at least one with a timestamp."""
    return (col("id_count") >= thresholds.min_runs) & get_recency_time(
        "latest"
    ).isNotNull()


def ends_empty(thresholds: Thresholds) -> Column:
    """Check whether a summary row has enough history and its latest run was empty."""
    return has_history(thresholds) & (get_recency_count("latest") == 0)


def went_quiet(thresholds: Thresholds) -> Column:
    """Check whether a summary row ends empty and was once active, ignoring silence duration."""
    return ends_empty(thresholds) & (col("best_count") > thresholds.active_above)


def lasted(start: Column, end: Column, silent_days: float) -> Column:
    """Check whether an interval spans at least `silent_days` of elapsed time, not calendar days."""
    return micros_between(start, end) >= days(silent_days)


def silent_runs(runs: DataFrame, summary: DataFrame, *extra_keys: str) -> DataFrame:
    """Return dated empty runs with no later productive run, with their territory's `latest`."""
    empty_runs = filter_dated_runs(runs.filter(is_empty()))
    join_keys = ["territory_uid", *extra_keys]
    recency_summary = summary.select(
        *join_keys, "latest", "last_productive", "run_count"
    )
    return join_summary(empty_runs, recency_summary, join_keys, "run_count").filter(
        col("last_productive").isNull() | (recency() > col("last_productive"))
    )


def silence_start() -> Column:
    """Aggregate silent runs to a `start` struct with the earliest run's `updated_at` and `id`."""
    return F.min(struct("updated_at", *nulls_last("id"))).alias("start")


def get_earliest_runs(runs: DataFrame) -> DataFrame:
    """Return the full row of each territory's earliest run. Expects dated runs."""
    return _get_first_runs(runs, [col("updated_at"), *tie_breakers()])


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the full row of each territory's latest dated run.

    Selecting a full row requires a sort but finding the latest timestamp does not, so only runs at
    that timestamp are sorted. They are matched on a hash key, and the sort resolves any collisions.
    """
    runs = filter_runs_with_territory(runs)
    join_key = xxhash64("territory_uid", "updated_at").alias("_moment")
    latest_times = runs.groupBy("territory_uid").agg(
        F.max("updated_at").alias("updated_at")
    )
    latest_keys = materialize(latest_times.select(join_key), "newest-times")
    matched_runs = join_salted(
        runs.select("*", join_key), latest_keys, "_moment", "left_semi"
    )
    latest_runs = _get_first_runs(matched_runs.drop("_moment"), newest_first())
    return latest_runs.filter(col("updated_at").isNotNull())


def with_last_run(runs_with_summary: DataFrame, *keep: str) -> DataFrame:
    """Select `RUN_COLUMNS`, the time and item count of the territory's latest run, and `keep`."""
    return runs_with_summary.select(
        *RUN_COLUMNS,
        get_recency_time("latest").alias("updated_at_last"),
        get_recency_count("latest").alias("item_scraped_count_last"),
        *keep,
    )


def interval_to_last() -> Column:
    """Return the microseconds from this run to the territory's latest, or null if undated."""
    return micros_between(col("updated_at"), col("updated_at_last")).alias("interval")


def is_stopped() -> Column:
    """Check whether the territory's latest run was empty. Never null."""
    return col("item_scraped_count_last").eqNullSafe(0).alias("is_stopped")


def was_active(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Check whether this run scraped enough items to show that the scraper worked. Never null."""
    is_active = col("item_scraped_count") > thresholds.active_above
    return coalesce(is_active, lit(False)).alias("was_active")


def with_indicators(
    runs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add `interval`, `is_stopped` and `was_active` to the output of `with_last_run`."""
    return runs.select("*", interval_to_last(), is_stopped(), was_active(thresholds))


def find_long_silent_runs(
    runs: DataFrame, summary: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return stopped territories' silent runs at least `silent_days` before their latest run."""
    silent = with_last_run(silent_runs(runs, summary.filter(went_quiet(thresholds))))
    is_old_enough = lasted(
        col("updated_at"), col("updated_at_last"), thresholds.silent_days
    )
    zero_item_total = lit(0).cast("bigint").alias("sum_scrapped")
    return with_indicators(silent.filter(is_old_enough), thresholds).select(
        "*", zero_item_total
    )


def find_candidates(
    runs: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Return the first run of each stopped territory's silence, with its indicators.

    If a `summary` of the full history is provided, `runs` only needs to contain the silent runs.
    """
    summary = summarize(runs) if summary is None else summary
    return get_earliest_runs(find_long_silent_runs(runs, summary, thresholds))


def _get_first_runs(runs: DataFrame, order: list[Column]) -> DataFrame:
    value_columns = [name for name in runs.columns if name != "territory_uid"]
    # Build the structs inside the aggregate; precomputing them would double each sorted row's size.
    first_run = min_by(struct(*value_columns), struct(*order)).alias("run")
    aggregated = aggregate_records(runs, ["territory_uid"], first_run)
    return aggregated.select("territory_uid", "run.*").select(runs.columns)
