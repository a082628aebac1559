"""Diagnostics that help explain why each stopped territory went silent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, struct, when

from lullwatch.functions.runs import (
    is_empty,
    is_productive,
    newest_first,
    response_count,
)
from lullwatch.scale.joins import join_lookup


def diagnose(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate's last productive run, URL change flag and errors during the silence.

    `runs` must include `stats`. Aggregating by finish reason and then by territory finds the
    most frequent reason in the same pass as the other metrics.
    """
    alert_columns = ("territory_uid", "silent_since", "silent_website")
    stopped = candidates.select("territory_uid", "updated_at", "website").toDF(
        *alert_columns
    )
    is_silent = is_empty() & (col("updated_at") >= col("silent_since"))
    is_dated_productive = is_productive() & col("updated_at").isNotNull()
    error_classes = {"client_errors": 4, "server_errors": 5}
    run_diagnostics = join_lookup(runs, stopped, "territory_uid").select(
        *alert_columns,
        is_silent.alias("silent"),
        when(is_silent, col("finish_reason")).alias("reason"),
        when(is_dated_productive, struct(*newest_first(), "updated_at")).alias(
            "fruitful"
        ),
        *[
            when(is_silent, response_count(col("stats"), status_class))
            .otherwise(0)
            .alias(name)
            for name, status_class in error_classes.items()
        ],
    )
    aggs = [
        F.min("fruitful").alias("fruitful"),
        *[F.sum(c).alias(c) for c in error_classes],
    ]
    by_frequency = when(
        col("reason").isNotNull(), struct(-col("silent_runs"), "reason")
    )
    return (
        run_diagnostics.groupBy(*alert_columns, "reason")
        .agg(count_if("silent").alias("silent_runs"), *aggs)
        .groupBy(*alert_columns)
        .agg(
            min_by("reason", by_frequency).alias("top_reason"),
            F.sum("silent_runs").alias("silent_runs"),
            *aggs,
        )
        .select(
            "territory_uid",
            "silent_since",
            col("fruitful.updated_at").alias("last_productive_at"),
            col("fruitful.website").alias("last_productive_website"),
            (col("fruitful.website") != col("silent_website")).alias("website_changed"),
            "silent_runs",
            "top_reason",
            *error_classes,
        )
    )
