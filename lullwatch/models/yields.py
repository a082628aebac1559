"""Forecast the item count per productive run for each territory."""

from datetime import datetime, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    struct,
    tanh,
    when,
    zeroifnull,
)

from lullwatch.functions.runs import is_productive
from lullwatch.functions.times import timestamp_literal
from lullwatch.models.fitting import vectorize_features, feature_array, linear_score
from lullwatch.operators.normalize import filter_dated_runs
from lullwatch.sources.scratch import materialize


def forecast_yield(
    runs: DataFrame, cutoff: datetime, horizon_days: int = 30
) -> DataFrame:
    """Forecast `expected_items` per productive run after the cutoff, alongside `actual_items`.

    The forecast is the territory's recent level plus a learned correction for trend, dispersion
    and sparse history. The correction is fitted across all territories, one horizon earlier.
    Regularization decreases as the training set grows; with no training data, the correction is 0.
    """
    horizon = timedelta(days=horizon_days)
    snapshots = materialize(
        filter_dated_runs(runs.filter(is_productive()))
        .groupBy("territory_uid")
        .agg(
            _aggregate_at_cutoff(cutoff - horizon, horizon).alias("past"),
            _aggregate_at_cutoff(cutoff, horizon).alias("now"),
        ),
        "yield-levels",
    )
    previous, current = (
        _with_features(snapshots.select("territory_uid", f"{name}.*"))
        for name in ("past", "now")
    )
    train_df = previous.select(
        "features", (log1p("actual_items") - col("level")).alias("label")
    ).dropna()
    correction = lit(0.0)
    if train_count := train_df.count():
        ridge = LinearRegression(
            solver="normal", regParam=1 / train_count, standardization=False
        )
        correction = linear_score(ridge.fit(vectorize_features(train_df)))
    forecast = greatest(expm1(col("level") + correction), lit(1.0))
    return current.select(
        "territory_uid", "actual_items", forecast.alias("expected_items")
    )


def _aggregate_at_cutoff(cutoff: datetime, horizon: timedelta) -> Column:
    """Aggregate a territory's mean item counts over several time windows around the cutoff."""
    updated_at = col("updated_at")
    item_count = col("item_scraped_count")

    def items_between(start: datetime, end: datetime) -> Column:
        return when(
            (updated_at >= timestamp_literal(start))
            & (updated_at < timestamp_literal(end)),
            item_count,
        )

    items_before_cutoff = when(updated_at < timestamp_literal(cutoff), item_count)
    return struct(
        avg(items_between(cutoff, cutoff + horizon)).alias("actual_items"),
        count(items_before_cutoff).alias("run_count"),
        log1p(avg(items_before_cutoff)).alias("long"),
        log1p(avg(items_between(cutoff - horizon, cutoff))).alias("medium"),
        log1p(avg(items_between(cutoff - horizon / 3, cutoff))).alias("short"),
        avg(log1p(items_between(cutoff - horizon, cutoff))).alias("typical"),
    )


def _with_features(snapshot: DataFrame) -> DataFrame:
    level = coalesce("medium", "long")
    trend = zeroifnull(col("short") - level)
    drift = col("long") - level
    # Small differences between windows are noise and large ones are level shifts; the cubic terms
    # let the model treat them differently.
    features = [
        trend,
        tanh(trend) ** 3,
        drift,
        tanh(drift) ** 3,
        col("typical") - level,
        1 / col("run_count"),
    ]
    return snapshot.filter(col("run_count") > 0).select(
        "*", level.alias("level"), feature_array(features)
    )
