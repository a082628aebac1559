"""Match sent alerts with the runs before and after them.

To avoid a pairwise join, alerts and runs are unioned into one timeline per territory. Each alert
reads a running aggregate of the runs, so the work is linear in both inputs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, lower, struct, trim, when

from lullwatch.functions.runs import (
    get_recency_count,
    is_productive,
    recency,
    get_recency_time,
)
from lullwatch.functions.times import (
    HOUR,
    days,
    epoch_micros,
    micros_between,
    period_number,
)
from lullwatch.operators.detector import DEFAULT_THRESHOLDS
from lullwatch.operators.normalize import (
    filter_dated_runs,
    union_batches,
    filter_runs_with_territory,
)
from lullwatch.operators.stages import filter_by_territories
from lullwatch.scale.timeline import Timeline, running_max, running_min
from lullwatch.sources.scratch import materialize


def verdict_label() -> Column:
    """Normalize the manually entered verdict to 'broken' or 'quiet', or null if it is neither."""
    normalized = lower(trim("verdict"))
    return when(normalized.isin("broken", "quiet"), normalized).alias("label")


def review_outcomes(reviews: DataFrame, runs: DataFrame) -> DataFrame:
    """Match each alert to the last run before it was sent and the first productive run after."""
    run_events = filter_by_territories(filter_dated_runs(runs), reviews).select(
        "territory_uid", col("updated_at").alias("at"), recency().alias("run")
    )
    alert_events = reviews.select(
        "territory_uid", col("reported_at").alias("at"), "review_id", verdict_label()
    )
    events = materialize(union_batches(run_events, alert_events), "review-events")
    event_time = col("at")
    is_alert = col("review_id").isNotNull()
    # In both sort directions, a run with the same timestamp as an alert counts as earlier.
    alerts_with_prior_run = (
        Timeline.of(events, ["territory_uid"], [event_time, is_alert])
        .with_measures(prior=running_max(col("run")))
        .rows.filter(is_alert)
    )
    alerts_and_productive_runs = events.filter(
        is_alert | (get_recency_count("run") > 0)
    )
    alerts_with_recovery = (
        Timeline.of(
            alerts_and_productive_runs,
            ["territory_uid"],
            [-epoch_micros(event_time), ~is_alert],
        )
        .with_measures(recovered_at=running_min(get_recency_time("run")))
        .rows.filter(is_alert)
    )
    return alerts_with_prior_run.join(
        alerts_with_recovery.select("review_id", "recovered_at"), "review_id"
    ).select(
        "review_id",
        "territory_uid",
        "label",
        get_recency_time("prior").alias("prior_run_at"),
        get_recency_count("prior").alias("prior_count"),
        "recovered_at",
        (micros_between(event_time, col("recovered_at")) / HOUR).alias(
            "hours_to_recover"
        ),
    )


def find_recoveries(
    alerts: DataFrame,
    runs: DataFrame,
    period_days: float = DEFAULT_THRESHOLDS.silent_days,
) -> DataFrame:
    """Return the first recovery time and maximum item count within `period_days` after each alert.

    Alerts with no productive run in that window are omitted.

    Min and max are not invertible, so values cannot be removed from them as a window slides.
    Instead, time is split into blocks of the window length, making each window a suffix of one
    block plus a prefix of the next. Each block is scanned once backward and once forward, and
    each alert combines one value from each scan.
    """
    period_micros = days(period_days)

    def build_scan_key(
        block: Column, is_forward: bool, sort_key: Column, tiebreaker: int
    ) -> Column:
        return struct(
            block.alias("block"),
            lit(is_forward).alias("forwards"),
            sort_key.alias("step"),
            lit(tiebreaker).alias("tie"),
        )

    run_time = col("updated_at")
    alert_time = col("reported_at")
    run_scan_keys = array(
        build_scan_key(
            period_number(run_time, period_micros), False, -epoch_micros(run_time), 0
        ),
        build_scan_key(
            period_number(run_time, period_micros), True, epoch_micros(run_time), 0
        ),
    )
    # The tiebreakers exclude runs at the alert timestamp and include runs at the window end.
    alert_scan_keys = array(
        build_scan_key(
            period_number(alert_time, period_micros),
            False,
            -epoch_micros(alert_time),
            -1,
        ),
        build_scan_key(
            period_number(alert_time, period_micros) + 1,
            True,
            epoch_micros(alert_time) + period_micros,
            1,
        ),
    )
    productive_runs = filter_by_territories(
        filter_dated_runs(runs.filter(is_productive())), alerts
    )
    scan_events = materialize(
        union_batches(
            productive_runs.select(
                "territory_uid", run_time, "item_scraped_count", inline(run_scan_keys)
            ),
            filter_runs_with_territory(alerts).select(
                "territory_uid", "review_id", inline(alert_scan_keys)
            ),
        ),
        "recovery-visits",
    )
    partial_recoveries = (
        Timeline.of(
            scan_events, ["territory_uid", "block", "forwards"], ["step", "tie"]
        )
        .with_measures(
            recovered_at=running_min(run_time),
            best_count=running_max(col("item_scraped_count")),
        )
        .rows.dropna(subset=["review_id", "recovered_at"])
    )
    return merge_recoveries(partial_recoveries)


def merge_recoveries(recoveries: DataFrame) -> DataFrame:
    """Merge partial recovery results into one row per alert. Duplicates have no effect."""
    return recoveries.groupBy("review_id", "territory_uid").agg(
        F.min("recovered_at").alias("recovered_at"),
        F.max("best_count").alias("best_count"),
    )
