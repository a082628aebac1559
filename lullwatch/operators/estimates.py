"""Fleet-wide metrics computed from compact, mergeable sketches and aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from lullwatch.functions.runs import extract_host, is_empty, is_productive
from lullwatch.functions.territories import get_department_group
from lullwatch.operators.detector import DEFAULT_THRESHOLDS
from lullwatch.operators.normalize import filter_dated_runs, filter_runs_with_territory

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Distinct counts are exact up to 2 ** 14 and have a standard error of 0.8% above that.
_SKETCH_BITS = 14


def estimate_item_quantiles(
    runs: DataFrame, active_above: int = DEFAULT_THRESHOLDS.active_above
) -> DataFrame:
    """Estimate p50, p90 and p99 item counts of productive runs, per department and for 'ALL'."""
    item_count = col("item_scraped_count")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        item_count, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_runs_with_territory(runs)
        .filter(is_productive())
        .select(
            get_department_group(col("territory_uid")).alias("department"), item_count
        )
        .rollup("department")
        .agg(
            count("*").alias("run_count"),
            count_if(item_count > active_above).alias("active_count"),
            estimates.alias("values"),
        )
        .select(
            coalesce("department", lit("ALL")).alias("department"),
            "run_count",
            "active_count",
            *[col("values")[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def estimate_productive_territories(
    runs: DataFrame, period_days: int = 12
) -> DataFrame:
    """Estimate the distinct count of productive territories per day and over a trailing window.

    Builds one theta sketch per day and unions the sketches in each window. A theta sketch
    retains the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    # Hash the uid because sketches ignore the empty string, which is a valid territory uid.
    uid_hash = xxhash64("territory_uid")
    daily_sketches = (
        filter_dated_runs(runs.filter(is_productive()))
        .groupBy(col("updated_at").cast("date").alias("day"))
        .agg(
            count("*").alias("runs"),
            theta_sketch_agg(uid_hash, _SKETCH_BITS).alias("sketch"),
        )
    )
    window_end_dates = sequence("day", date_add("day", period_days - 1))
    is_same_day = col("day") == col("run_day")
    return (
        daily_sketches.withColumn("run_day", explode(window_end_dates))
        .groupBy("run_day")
        .agg(
            F.max(when(is_same_day, col("runs"))).alias("run_count"),
            F.max(when(is_same_day, theta_sketch_estimate("sketch"))).alias(
                "day_territories"
            ),
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "trailing_territories"
            ),
        )
        .filter(col("run_count").isNotNull())
    )


def find_frequent_empty_hosts(runs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the hosts that account for at least `min_share` of the empty runs with a host.

    Counts are exact, since the aggregation by host combines map-side and is already small.
    """
    host_counts = (
        runs.filter(is_empty())
        .groupBy(extract_host(col("website")).alias("host"))
        .agg(count("*").alias("empty_runs"))
        .filter(col("host").isNotNull())
    )
    total_empty = host_counts.agg(F.sum("empty_runs")).scalar()
    return host_counts.withColumn("total_empty", total_empty).filter(
        col("empty_runs") / col("total_empty") >= min_share
    )
