"""Territory health classification and the summaries derived from it."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    inline_outer,
    length,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lullwatch.functions.runs import get_recency_count, get_recency_time
from lullwatch.functions.territories import (
    EPCI_PREFIX,
    TOWN_PREFIX,
    extract_territory_code,
    get_department_group,
    extract_territory_type,
)
from lullwatch.functions.times import whole_days_between
from lullwatch.operators import detector
from lullwatch.operators.detector import DEFAULT_THRESHOLDS, Thresholds
from lullwatch.operators.report import with_department_name
from lullwatch.scale.joins import join_skewed
from lullwatch.scale.timeline import Timeline, row_number
from lullwatch.sources.scratch import materialize

ALL = "ALL"


def build_territory_profiles(runs: DataFrame) -> DataFrame:
    """Build the territory summary with `silent_since`, independent of any threshold.

    `silent_since` is the start of the current silence; it is null unless the latest run was empty.
    """
    summary = materialize(detector.summarize(runs), "summary")
    silent_runs = detector.silent_runs(
        runs, summary.filter(get_recency_count("latest") == 0)
    )
    starts = silent_runs.groupBy("territory_uid").agg(
        F.min("updated_at").alias("silent_since")
    )
    return summary.join(starts, "territory_uid", "left")


def is_candidate(thresholds: Thresholds) -> Column:
    """Check whether a profile row meets the detector's alert criteria. Never null."""
    is_long_silence = detector.lasted(
        col("silent_since"), get_recency_time("latest"), thresholds.silent_days
    )
    return coalesce(detector.went_quiet(thresholds) & is_long_silence, lit(False))


def classify_territory_health(
    runs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Assign each territory a health state that explains why it is or is not on the alert list."""
    health = (
        when(~detector.has_history(thresholds), "too_few_runs")
        .when(get_recency_count("latest").isNull(), "unknown")
        .when(get_recency_count("latest") > 0, "producing")
        .when(col("best_count") <= thresholds.active_above, "never_active")
        .when(is_candidate(thresholds), "stopped")
        .otherwise("watch")
    )
    return build_territory_profiles(runs).select(
        "territory_uid",
        health.alias("health"),
        "run_count",
        "best_count",
        get_recency_time("latest").alias("last_run_at"),
        get_recency_time("last_productive").alias("last_productive_at"),
    )


def roll_up_by_department(health: DataFrame, departments: DataFrame) -> DataFrame:
    """Count territories and runs by department and state, labeling subtotals and totals 'ALL'."""
    totals = (
        health.withColumn("department", get_department_group(col("territory_uid")))
        .cube("department", "health")
        .agg(count("*").alias("territory_count"), F.sum("run_count").alias("run_count"))
        .fillna(ALL, ["department", "health"])
    )
    # Each department has one row per state plus a subtotal row, so the max is the subtotal.
    department_total = F.max("territory_count").over(Window.partitionBy("department"))
    department_code = when(length("department") <= 2, col("department"))
    return with_department_name(totals, departments, department_code).select(
        "department",
        "health",
        "department_name",
        "territory_count",
        "run_count",
        (col("territory_count") / department_total).alias("share"),
    )


def compute_epci_silence_share(health: DataFrame, territories: DataFrame) -> DataFrame:
    """Count monitored and stopped towns per inter-municipal body (EPCI), with the stopped share."""
    health = materialize(health.select("territory_uid", "health"), "health")

    def get_stopped_flags(
        territory_type: str, code_column: str, flag_column: str
    ) -> DataFrame:
        uid = col("territory_uid")
        return health.filter(extract_territory_type(uid) == territory_type).select(
            extract_territory_code(uid).alias(code_column),
            (col("health") == "stopped").alias(flag_column),
        )

    members = (
        territories.dropna(subset=["code_epci"])
        .select("code_epci", "code_commune")
        .distinct()
    )
    counts = (
        join_skewed(
            members,
            get_stopped_flags(TOWN_PREFIX, "code_commune", "stopped"),
            "code_commune",
            "left",
        )
        .groupBy("code_epci")
        .agg(
            count("code_commune").alias("member_count"),
            count("stopped").alias("monitored_count"),
            count_if("stopped").alias("stopped_count"),
        )
    )
    names = territories.groupBy(col("code_commune").alias("code_epci")).agg(
        F.min("nom_commune").alias("body_name")
    )
    return (
        counts.join(names, "code_epci", "left")
        .join(
            get_stopped_flags(EPCI_PREFIX, "code_epci", "body_stopped"),
            "code_epci",
            "left",
        )
        .select(
            "code_epci",
            "body_name",
            "member_count",
            "monitored_count",
            "stopped_count",
            try_divide("stopped_count", "monitored_count").alias("stopped_share"),
            coalesce("body_stopped", lit(False)).alias("body_stopped"),
        )
    )


def threshold_sweep(
    runs: DataFrame,
    min_runs: Sequence[int] = (2, 10, 30),
    active_above: Sequence[int] = (0, 9, 49),
    silent_days: Sequence[int] = (3, 7, 12, 30),
    baseline: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count alerts per threshold combination, and those gained and lost relative to `baseline`.

    Runs are profiled once, regardless of the grid size. Territories that pass the same
    thresholds are pre-aggregated into buckets before any combination is evaluated.
    """
    grid = {
        "min_runs": (col("id_count"), min_runs),
        "active_above": (col("best_count") - 1, active_above),
        "silent_days": (
            whole_days_between(col("silent_since"), get_recency_time("latest")),
            silent_days,
        ),
    }
    highest_passed = [
        array_max(array(*[when(metric >= cutoff, cutoff) for cutoff in cutoffs])).alias(
            name
        )
        for name, (metric, cutoffs) in grid.items()
    ]
    buckets = (
        build_territory_profiles(runs)
        .groupBy(
            struct(*highest_passed).alias("passed"),
            is_candidate(baseline).alias("usual"),
        )
        .count()
    )
    # The bucket count is bounded by the size of the parameter grid, so the list stays small.
    collected = buckets.agg(
        collect_list(struct("passed", "usual", "count")).alias("classes")
    )
    combinations = array(
        *[
            struct(
                *[
                    lit(value).alias(name)
                    for name, value in zip(grid, values, strict=True)
                ]
            )
            for values in product(min_runs, active_above, silent_days)
        ]
    )
    is_detected = lit(True)
    for name in grid:
        is_detected &= coalesce(col("passed")[name] >= col(name), lit(False))

    def count_territories_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        collected.select(inline(combinations), "classes")
        .select(*grid, inline_outer("classes"))
        .groupBy(*grid)
        .agg(
            count_territories_where(is_detected).alias("candidate_count"),
            count_territories_where(is_detected & ~col("usual")).alias("gained"),
            count_territories_where(~is_detected & col("usual")).alias("lost"),
        )
    )


def sample_by_health(
    health: DataFrame, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of exactly `fraction` of each state's territories, rounded up.

    The sample depends only on the seed and uids, so it is reproducible across runs and clusters.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    states = materialize(
        health.select("territory_uid", "health", "run_count"), "health"
    )
    quota = lit(0)
    # Collects one row per health state. Treat the fraction as an exact decimal so 0.1 of 30 is 3.
    for state, stratum_size in states.groupBy("health").count().collect():
        sample_size = ceil(Fraction(str(fraction)) * stratum_size)
        quota = when(col("health") == state, sample_size).otherwise(quota)
    sample_hash = xxhash64(lit(seed), "territory_uid")
    return (
        Timeline.of(states, ["health"], [sample_hash, "territory_uid"])
        .with_measures(place=row_number())
        .rows.filter(col("place") <= quota)
        .select(states.columns)
    )
