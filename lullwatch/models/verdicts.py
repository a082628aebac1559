"""Score alerts by the probability that the scraper is broken."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, struct, when

from lullwatch.functions.runs import is_productive
from lullwatch.functions.times import days, timestamp_literal, add_micros
from lullwatch.models import evidence
from lullwatch.models.fitting import feature_array, fit_probability
from lullwatch.operators.detector import DEFAULT_THRESHOLDS
from lullwatch.operators.normalize import union_batches
from lullwatch.operators.reviews import verdict_label
from lullwatch.operators.stages import filter_by_territories
from lullwatch.scale.timeline import Timeline, running_max, running_sum
from lullwatch.sources.scratch import materialize


def predict_verdicts(
    reviews: DataFrame, runs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict `p_broken` for alerts sent at or after the cutoff, training on verdicts before it.

    `runs` must include `stats` and `exported_at`. Features are point-in-time correct: they use
    only the runs exported by the time the alert was sent, and never any reviewer input.
    """
    cutoff_ts = timestamp_literal(cutoff)
    label = col("label")
    alerts = reviews.select(
        "review_id", "territory_uid", "reported_at", "reviewed_at", verdict_label()
    )
    alerts = materialize(
        alerts.join(_build_features(reviews, runs), "review_id"), "alert-features"
    )
    is_train = (
        (col("reported_at") < cutoff_ts)
        & (col("reviewed_at") < cutoff_ts)
        & label.isNotNull()
    )
    p_broken = fit_probability(
        alerts.filter(is_train).withColumn("outcome", label == "broken")
    )
    return alerts.filter(col("reported_at") >= cutoff_ts).select(
        "review_id", "territory_uid", label, p_broken.alias("p_broken")
    )


def _build_features(reviews: DataFrame, runs: DataFrame) -> DataFrame:
    """Build features from the territory's running sums at alert time and one period earlier."""
    reported_at = col("reported_at")
    is_current = col("reading") == 1
    export_signals = (
        filter_by_territories(runs, reviews)
        .select(
            "territory_uid",
            col("exported_at").alias("at"),
            when(is_productive(), col("updated_at")).alias("productive_at"),
            evidence.extract_signals().alias("run"),
        )
        .groupBy("territory_uid", "at")
        .agg(
            F.max("productive_at").alias("productive_at"),
            *[F.sum(f"run.{name}").alias(name) for name in evidence.SIGNALS],
        )
    )
    snapshot_times = array(
        add_micros(reported_at, -days(DEFAULT_THRESHOLDS.silent_days)), reported_at
    )
    snapshot_events = reviews.select(
        "review_id", "territory_uid", posexplode(snapshot_times).alias("reading", "at")
    )
    events = materialize(
        union_batches(export_signals, snapshot_events), "alert-evidence"
    )
    sums = struct("at", "productive_at", *evidence.SIGNALS)
    snapshots = (
        Timeline.of(events, ["territory_uid"], ["at", "reading"])
        .with_measures(
            productive_at=running_max(col("productive_at")),
            **{name: running_sum(col(name)) for name in evidence.SIGNALS},
        )
        .rows.filter(col("reading").isNotNull())
        .groupBy("review_id")
        .agg(
            F.max(when(is_current, sums)).alias("now"),
            F.max(when(~is_current, sums)).alias("then"),
        )
    )
    current, previous = col("now"), col("then")

    def recent_sum(name: str) -> Column:
        return current[name] - previous[name]

    features = evidence.build_failure_features(
        "recent", recent_sum, current.getField
    ) | evidence.build_baseline_features(
        recent_sum, current.getField, current["productive_at"], current["at"]
    )
    return snapshots.select("review_id", feature_array(features.values()))
