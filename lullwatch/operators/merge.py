"""Idempotent merges of incoming batches into stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from lullwatch.functions.runs import nulls_last
from lullwatch.functions.times import epoch_micros
from lullwatch.operators.normalize import filter_runs_with_territory
from lullwatch.scale.tuning import merge_duplicates
from lullwatch.schemas import RUN_COLUMNS


def merge_runs(
    stored: DataFrame, incoming: DataFrame, layout: Column | None = None
) -> DataFrame:
    """Upsert runs by id, returning the latest version of each with its `merge_action`.

    An incoming version replaces a stored one only if it is strictly newer. Both sides share one
    ordering, so a single aggregation replaces two deduplications and a full outer join. Runs with
    a null id are dropped.

    If `layout`, a partition expression derived from the id, is provided, the same shuffle also
    prepares the runs for writing to a table partitioned by it.
    """
    versions = (
        stored.select(*RUN_COLUMNS, lit(False).alias("is_incoming"))
        .union(incoming.select(*RUN_COLUMNS, lit(True)))
        .filter(col("id").isNotNull())
    )
    precedence = struct(
        *nulls_last(-epoch_micros(col("updated_at"))),
        "is_incoming",
        *nulls_last(
            "item_scraped_count", "website", "finish_reason", "status", "territory_uid"
        ),
        "updated_at",
    )
    action = when(col("is_new"), "inserted").when(col("is_incoming"), "updated")
    ranked = versions.select("id", "is_incoming", precedence).toDF(
        "id", "is_new", "version"
    )
    agg_funcs = {"version": F.min, "is_new": bool_and}
    if layout is None:
        latest = ranked.groupBy("id").agg(
            *[func(c).alias(c) for c, func in agg_funcs.items()]
        )
    else:
        latest = merge_duplicates(
            ranked.select(layout.alias("_layout"), "*"), **agg_funcs
        )
    return latest.select("id", "is_new", "version.*").select(
        *RUN_COLUMNS, action.otherwise("kept").alias("merge_action")
    )


def merge_territories(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert territory names by code, preferring the latest incoming file over the stored name.

    Files are ordered by `file_path`. If a source has several names for a code, the minimum is used.
    """
    name = col("nom_commune")
    source = col("file_path")
    combined = incoming.select("code_commune", "nom_commune", "file_path").unionByName(
        stored.select("code_commune", "nom_commune"), allowMissingColumns=True
    )
    merged = (
        combined.dropna(subset=["code_commune", "nom_commune"])
        .groupBy("code_commune", "file_path")
        .agg(F.min(name).alias("nom_commune"))
        .groupBy("code_commune")
        .agg(
            max_by(name, struct(source)).alias("nom_commune"),
            F.min(when(source.isNull(), name)).alias("old_name"),
        )
    )
    old_name = col("old_name")
    action = when(old_name.isNull(), "inserted").when(name != old_name, "renamed")
    return merged.withColumn("merge_action", action.otherwise("kept"))


def build_sheet_from_reviews(reviews: DataFrame) -> DataFrame:
    """Build the alert sheet from past reviews, using each territory's latest reviewer input."""
    review_order = when(
        col("reviewed_at").isNotNull(), struct("reviewed_at", "review_id")
    )
    return (
        filter_runs_with_territory(reviews)
        .groupBy("territory_uid")
        .agg(
            count("*").alias("times_reported"),
            F.min("reported_at").alias("first_reported_at"),
            max_by(struct("alert_ref", "verdict"), review_order).alias("typed"),
        )
        .select("territory_uid", "times_reported", "first_reported_at", "typed.*")
    )


def merge_alert_sheet(sheet: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge the current candidates into the alert sheet, preserving reviewer input.

    An alert is 'new' until it has been reported, then 'open', and 'cleared' once its territory
    is no longer a candidate. Alerts that clear without any report or reviewer input are dropped.
    """
    review_cols = ("times_reported", "first_reported_at", "alert_ref", "verdict")
    reported = sheet.filter(
        (col("times_reported") > 0) | coalesce("alert_ref", "verdict").isNotNull()
    )
    stopped = candidates.select(
        "territory_uid", col("updated_at").alias("silent_since"), "website"
    )
    state = (
        when(col("silent_since").isNull(), "cleared")
        .when(col("times_reported") > 0, "open")
        .otherwise("new")
    )
    return (
        reported.select("territory_uid", *review_cols)
        .join(stopped, "territory_uid", "full")
        .fillna({"times_reported": 0})
        .select(
            "territory_uid",
            state.alias("alert_state"),
            "silent_since",
            "website",
            *review_cols,
        )
    )
