"""Time-series analysis of each territory's run history.

Order-dependent operations use `Timeline` so that no single task has to hold an entire territory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    product,
    struct,
    when,
)

from lullwatch.functions.runs import is_empty, is_productive, newest_first, total_items
from lullwatch.functions.times import (
    HOUR,
    days,
    timestamp_literal,
    micros_between,
    add_micros,
    whole_days_between,
)
from lullwatch.operators.detector import DEFAULT_THRESHOLDS, lasted
from lullwatch.operators.normalize import filter_dated_runs
from lullwatch.scale.joins import join_lookup, join_skewed
from lullwatch.scale.ranking import exact_medians
from lullwatch.scale.timeline import Timeline, lag, running_sum
from lullwatch.sources.scratch import materialize

_TERRITORY_KEY = ["territory_uid"]


def silence_episodes(
    runs: DataFrame, long_days: float = DEFAULT_THRESHOLDS.silent_days
) -> DataFrame:
    """Group consecutive empty runs into episodes, each with its recovery time, if any."""
    time = col("updated_at")
    count = col("item_scraped_count")
    valid_runs = (
        filter_dated_runs(runs)
        .filter(count.isNotNull())
        .select("territory_uid", time, "id", count)
    )
    oldest_first = [time, bitwise_not("id"), -count]
    # Productive runs inherit the preceding episode's number; the first one marks its recovery.
    return (
        Timeline.of(valid_runs, _TERRITORY_KEY, oldest_first, sample_from=runs)
        .with_stretch_number("episode_no", is_empty(), only=is_empty())
        .rows.filter(col("episode_no") > 0)
        .groupBy("territory_uid", "episode_no")
        .agg(
            F.min(time).alias("started_at"),
            F.max(when(is_empty(), time)).alias("last_empty_at"),
            count_if(is_empty()).alias("run_count"),
            F.min(when(is_productive(), time)).alias("recovered_at"),
        )
        .withColumn(
            "is_long", lasted(col("started_at"), col("last_empty_at"), long_days)
        )
    )


def estimate_recovery_curve(episodes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability that a silence lasts longer than each number of days."""
    duration = whole_days_between(
        col("started_at"), coalesce("recovered_at", "last_empty_at")
    )
    duration_counts = episodes.groupBy(duration.cast("int").alias("silent_days")).agg(
        F.count("recovered_at").alias("recovered"),
        count_if(isnull("recovered_at")).alias("still_open"),
    )
    # Unpartitioned windows are safe here: there is one row per duration in days at any data volume.
    at_risk = F.sum(col("recovered") + col("still_open")).over(
        Window.orderBy(desc("silent_days"))
    )
    survival = product(1 - col("recovered") / col("at_risk")).over(
        Window.orderBy("silent_days")
    )
    return duration_counts.select(
        "silent_days", at_risk.alias("at_risk"), "recovered", "still_open"
    ).withColumn("survival", survival)


def overdue_territories(
    runs: DataFrame,
    as_of: datetime,
    idle_days: float = DEFAULT_THRESHOLDS.silent_days,
    gap_factor: float = 3,
) -> DataFrame:
    """Find territories idle for at least `idle_days` and over `gap_factor` times their median gap.

    Only territories that meet the idle threshold have their runs sorted.
    """
    time = col("updated_at")
    as_of_time = timestamp_literal(as_of)
    run_times = (
        filter_dated_runs(runs).filter(time < as_of_time).select("territory_uid", time)
    )
    idle = materialize(
        run_times.groupBy("territory_uid")
        .agg(F.max(time).alias("last_run_at"))
        .withColumn("idle", micros_between(col("last_run_at"), as_of_time))
        .filter(col("idle") >= days(idle_days)),
        "idle",
    )
    idle_runs = join_lookup(
        run_times, idle.select(_TERRITORY_KEY), _TERRITORY_KEY, "left_semi", runs
    )
    gaps = (
        Timeline.of(idle_runs, _TERRITORY_KEY, [time])
        .with_measures(before=lag(time))
        .rows.select("territory_uid", micros_between(col("before"), time).alias("gap"))
        .filter(col("gap") > 0)
    )
    return (
        exact_medians(gaps, _TERRITORY_KEY, "gap")
        .join(idle, "territory_uid")
        .filter((col("value_count") >= 2) & (col("idle") > gap_factor * col("median")))
        .select(
            "territory_uid",
            "last_run_at",
            (col("median") / HOUR).alias("usual_gap_hours"),
            (col("idle") / HOUR).alias("idle_hours"),
        )
    )


def yield_drops(
    runs: DataFrame,
    recent_days: float = DEFAULT_THRESHOLDS.silent_days,
    active_above: int = DEFAULT_THRESHOLDS.active_above,
    max_yield_ratio: float = 0.25,
    min_runs: int = DEFAULT_THRESHOLDS.min_runs,
) -> DataFrame:
    """Find territories whose median item count per productive run has recently dropped sharply."""
    latest_times = runs.groupBy("territory_uid").agg(
        F.max("updated_at").alias("last_run_at")
    )
    age = micros_between(col("updated_at"), col("last_run_at"))
    productive = filter_dated_runs(runs.filter(is_productive()))
    productive = join_lookup(
        productive, latest_times, _TERRITORY_KEY, sample_from=runs
    ).withColumn("side", when(age < days(recent_days), "recent").otherwise("earlier"))
    period_stats = (
        exact_medians(productive, ["territory_uid", "side"], "item_scraped_count")
        .groupBy("territory_uid")
        .pivot("side", ["earlier", "recent"])
        .agg(F.max("value_count").alias("runs"), F.max("median").alias("median"))
    )
    return period_stats.filter(
        (col("earlier_runs") >= min_runs)
        & (col("recent_runs") >= min_runs)
        & (col("earlier_median") > active_above)
        & (col("recent_median") <= max_yield_ratio * col("earlier_median"))
    )


def compute_rolling_totals(
    runs: DataFrame, period_days: float = DEFAULT_THRESHOLDS.silent_days
) -> DataFrame:
    """Compute trailing totals of runs, empty runs and items per territory and run timestamp.

    Each run is added at its timestamp and subtracted one period later, so a running sum gives
    the totals in linear time. A sliding window frame would re-aggregate the entire period
    for every row.
    """
    time, sign = col("updated_at"), col("sign")
    metrics = {
        "run_count": lit(1),
        "empty_count": is_empty().cast("int"),
        "item_total": col("item_scraped_count"),
    }
    expiry = add_micros(time, days(period_days))

    def to_events(df: DataFrame) -> DataFrame:
        projected = df.select("territory_uid", time, "item_scraped_count")
        signed = projected.withColumn("sign", explode(lit([1, -1])))
        return signed.withColumn("updated_at", when(sign > 0, time).otherwise(expiry))

    # Expirations sort before additions at the same timestamp, so the max is the final total.
    return (
        Timeline.of(
            to_events(filter_dated_runs(runs)),
            _TERRITORY_KEY,
            [time, sign],
            sample_from=to_events(runs),
        )
        .with_measures(
            **{name: running_sum(sign * metric) for name, metric in metrics.items()}
        )
        .rows.filter(sign > 0)
        .groupBy("territory_uid", "updated_at")
        .agg(*[F.max(name).alias(name) for name in metrics])
    )


def finish_reason_transitions(runs: DataFrame) -> DataFrame:
    """Count finish reason transitions between consecutive runs, and how many end in an empty run."""
    reason = coalesce("finish_reason", lit("unknown"))
    outcome = struct(reason.alias("reason"), is_empty().alias("empty"))
    # Runs are sorted newest first, so `lag` returns the chronologically next run.
    transitions = (
        Timeline.of(
            filter_dated_runs(runs), _TERRITORY_KEY, newest_first(), sample_from=runs
        )
        .with_measures(later=lag(outcome))
        .rows.filter(col("later").isNotNull())
        .groupBy(reason.alias("from_reason"), col("later.reason").alias("to_reason"))
        .agg(
            F.count("*").alias("transition_count"),
            count_if("later.empty").alias("empty_count"),
        )
    )
    transitions = materialize(transitions, "transitions")
    totals = transitions.groupBy("from_reason").agg(
        F.sum("transition_count").alias("leaving")
    )
    return (
        join_skewed(transitions, totals, "from_reason")
        .withColumn("share", col("transition_count") / col("leaving"))
        .drop("leaving")
    )


def website_history(runs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each territory's URL, with run and item totals per version."""
    time = col("updated_at")
    website = col("website")
    website_runs = filter_dated_runs(runs.filter(website != "")).select(
        "territory_uid", time, website, "item_scraped_count"
    )
    versions = (
        Timeline.of(website_runs, _TERRITORY_KEY, [time, website], sample_from=runs)
        .with_stretch_number("version_no", website)
        .rows.groupBy("territory_uid", "version_no", "website")
        .agg(
            F.min(time).alias("valid_from"),
            F.count("*").alias("run_count"),
            total_items().alias("item_total"),
        )
    )
    versions = materialize(versions, "website-versions")
    next_versions = versions.select(
        "territory_uid",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(next_versions, ["territory_uid", "version_no"], "left").select(
        "territory_uid",
        "version_no",
        "website",
        "valid_from",
        "valid_to",
        "run_count",
        "item_total",
    )
