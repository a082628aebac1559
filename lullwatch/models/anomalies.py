"""Detect anomalous runs by scoring each one against its territory's baseline."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from lullwatch.functions.runs import elapsed_micros, response_count, parse_unsigned_int
from lullwatch.functions.times import SECOND
from lullwatch.scale.joins import join_lookup
from lullwatch.sources.scratch import materialize

# Weight, in runs, used to shrink a territory's variance towards the fleet average, so that
# a short or constant history does not make every small change look extreme.
_FLEET_PRIOR_WEIGHT = 4
_MIN_VARIANCE = 1e-4


def score_runs(runs: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return one row per run with each signal's z-score against the territory's baseline.

    The signals are log item count, log duration and error response rate. The baseline is
    leave-one-out, so an outlier cannot mask itself by shifting the mean. If the territory has no
    other runs, the fleet baseline is used. `score` is the Euclidean norm of the three z-scores,
    and `main_signal` names the largest in magnitude. `runs` must include the `stats` column.
    """
    stats = col("stats")
    error_count = response_count(stats, 4) + response_count(stats, 5)
    signals = {
        "items": log1p("item_scraped_count"),
        "duration": log1p(elapsed_micros(stats) / SECOND),
        "errors": try_divide(
            error_count,
            greatest(
                parse_unsigned_int(stats["downloader/request_count"]), error_count
            ),
        ),
    }
    run_cols = ["id", "territory_uid", "updated_at", "item_scraped_count"]
    run_signals = materialize(
        runs.withColumns(signals).select(*run_cols, *signals), "run-signals"
    )
    baseline_aggs = [_habit(name).alias(f"{name}_habit") for name in signals]
    baselines = materialize(
        run_signals.groupBy("territory_uid").agg(*baseline_aggs), "habits"
    )
    fleet_baselines = baselines.select(
        [_fleet_baseline(col(f"{name}_habit")) for name in signals]
    ).first()
    z_scores = {
        f"{name}_z": _z_score(col(name), col(f"{name}_habit"), fleet_baseline)
        for name, fleet_baseline in zip(signals, fleet_baselines, strict=True)
    }
    score = sqrt(sum(zeroifnull(name) ** 2 for name in z_scores))
    main_signal = greatest(
        *[
            struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("name"))
            for name in signals
        ]
    )
    return (
        join_lookup(run_signals, baselines, "territory_uid", "left")
        .withColumns(z_scores)
        .select(
            *run_cols,
            *z_scores,
            score.alias("score"),
            when(score > 0, main_signal["name"]).alias("main_signal"),
            (score > threshold).alias("is_unusual"),
        )
    )


def _habit(name: str) -> Column:
    count = F.count(name)
    return struct(
        count.alias("n"),
        avg(name).alias("mean"),
        (var_pop(name) * count).alias("squares"),
    )


def _fleet_baseline(baseline: Column) -> Column:
    """Aggregate the mean across territories and the within- and between-territory variances."""
    return struct(
        zeroifnull(avg(baseline["mean"])).alias("mean"),
        zeroifnull(avg(try_divide(baseline["squares"], baseline["n"] - 1))).alias(
            "within"
        ),
        zeroifnull(var_pop(baseline["mean"])).alias("between"),
    )


def _z_score(value: Column, baseline: Column, fleet_baseline: Row) -> Column:
    count = baseline["n"]
    deviation = value - baseline["mean"]
    within_var = max(fleet_baseline.within, _MIN_VARIANCE)
    # Leave-one-out correction: remove this run's contribution to the mean and sum of squares.
    correction = try_divide(count, count - 1)
    sum_squares = greatest(baseline["squares"] - correction * deviation**2, lit(0.0))
    variance = (sum_squares + _FLEET_PRIOR_WEIGHT * within_var) / (
        count - 2 + _FLEET_PRIOR_WEIGHT
    )
    fleet_z_score = (value - fleet_baseline.mean) / (
        within_var + fleet_baseline.between
    ) ** 0.5
    return when(count > 1, deviation * sqrt(correction / variance)).otherwise(
        fleet_z_score
    )
