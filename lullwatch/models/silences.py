"""Predict whether territories whose latest run was empty will keep returning no items."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from lullwatch.functions.runs import get_recency_count, is_productive, recency
from lullwatch.functions.times import days, timestamp_literal, period_number, add_micros
from lullwatch.models import evidence
from lullwatch.models.fitting import feature_array, fit_probability
from lullwatch.operators.detector import DEFAULT_THRESHOLDS
from lullwatch.operators.normalize import filter_dated_runs
from lullwatch.scale.tuning import aggregate_records
from lullwatch.sources.scratch import materialize


def predict_lasting_silence(
    runs: DataFrame,
    cutoff: datetime,
    period_days: float = DEFAULT_THRESHOLDS.silent_days,
    train_periods: int = 6,
) -> DataFrame:
    """Predict `p_lasting` for each territory whose latest run before the cutoff was empty.

    `lasted` is the actual outcome over the following period, if known. The model is trained on
    `train_periods` earlier snapshots, one period apart, whose outcomes are all observed before
    the cutoff. `runs` must include the `stats` column.
    """
    examples = materialize(
        _build_examples(runs, cutoff, days(period_days), train_periods), "silence-cases"
    )
    train_df = examples.filter((col("moment") < 0) & col("outcome").isNotNull())
    return examples.filter(col("moment") == 0).select(
        "territory_uid",
        col("outcome").alias("lasted"),
        fit_probability(train_df).alias("p_lasting"),
    )


def _build_examples(
    runs: DataFrame, cutoff: datetime, period_micros: int, train_periods: int
) -> DataFrame:
    """Build features and outcome per territory and `moment` (0 = cutoff, -1 = a period earlier)."""
    updated_at = col("updated_at")
    cutoff_ts = timestamp_literal(cutoff)
    period = col("period")
    # Bucket older history into one period to cap window partitions at `train_periods` + 2 rows.
    period_stats = (
        filter_dated_runs(runs)
        .filter(updated_at < add_micros(cutoff_ts, period_micros))
        .select(
            "territory_uid",
            greatest(
                period_number(updated_at, period_micros, cutoff_ts),
                lit(-train_periods - 1),
            ).alias("period"),
            when(is_productive(), updated_at).alias("productive_at"),
            recency().alias("recency"),
            evidence.extract_signals().alias("run"),
        )
        .transform(
            aggregate_records,
            ["territory_uid", "period"],
            F.max("productive_at").alias("productive_at"),
            F.max(struct("recency", "run")).alias("latest"),
            struct(
                *[F.sum(f"run.{name}").alias(name) for name in evidence.SIGNALS]
            ).alias("own"),
        )
    )
    window = Window.partitionBy("territory_uid").orderBy(period)
    running_totals = [
        F.sum(f"own.{name}").over(window).alias(name) for name in evidence.SIGNALS
    ]
    snapshots = period_stats.withColumns(
        {
            "overall": struct(*running_totals),
            "productive_at": F.max("productive_at").over(window),
            "next": lead(struct(period, "own")).over(window),
        }
    )
    snapshot_idx = col("moment")
    next_sums = col("next.own")
    has_outcome = (snapshot_idx == col("next.period")) & (
        next_sums["empty"] + next_sums["productive"] > 0
    )
    recent = col("own").getField
    overall = col("overall").getField
    features = (
        evidence.build_failure_features("latest", col("latest.run").getField, overall)
        | evidence.build_failure_features("recent", recent, overall)
        | evidence.build_baseline_features(
            recent,
            overall,
            col("productive_at"),
            add_micros(cutoff_ts, snapshot_idx * period_micros),
        )
    )
    return (
        snapshots.filter((period < 0) & (get_recency_count("latest.recency") == 0))
        .withColumn("moment", explode(sequence(period + 1, zeroifnull("next.period"))))
        .select(
            "territory_uid",
            snapshot_idx,
            when(has_outcome, next_sums["productive"] == 0).alias("outcome"),
            feature_array(features.values()),
        )
    )
