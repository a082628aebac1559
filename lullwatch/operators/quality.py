"""Data quality checks for invalid records, late arrivals, duplicates and coverage gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    struct,
    when,
)

from lullwatch.functions.runs import item_count
from lullwatch.functions.territories import extract_territory_code
from lullwatch.functions.times import HOUR, micros_between, truncate_to_week, parse_utc
from lullwatch.operators.normalize import filter_dated_runs, filter_runs_with_territory
from lullwatch.scale.joins import join_lookup, join_skewed
from lullwatch.scale.timeline import Timeline, running_max
from lullwatch.schemas import RAW_RECORD_SCHEMA, require_schema
from lullwatch.sources.scratch import materialize


def with_rejection_reasons(raw: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of failed validation rules; empty for valid records."""
    require_schema(raw, RAW_RECORD_SCHEMA)
    uid = col("territory_uid")
    stats = col("infos.stats")
    rules = {
        "no_id": col("id").isNull(),
        "bad_uid": uid.isNull() | ~uid.rlike(r"\A[A-Z]{6}[A-Z0-9]+\z"),
        "bad_time": parse_utc(col("updated_at")).isNull(),
        "no_stats": stats.isNull(),
        "bad_count": item_count(stats).isNull(),
    }
    violations = [when(condition, name) for name, condition in rules.items()]
    return raw.withColumn("reasons", concat_ws(",", *violations))


def audit_exports(entries: DataFrame) -> DataFrame:
    """Report each export file's verdict and its total, incomplete and previously seen records.

    `entries` is the output of `sources.exports.export_entries`, with each file's `exported_at`.
    """
    is_loaded = col("verdict") == "loaded"
    is_incomplete = (
        col("id").isNull() | col("territory_uid").isNull() | isnull("updated_at")
    )
    delivery_order = struct("exported_at", "file_path")
    # Read twice below; materializing these few columns is much cheaper than re-parsing the JSON.
    entries = materialize(
        entries.select(
            "file_path",
            "exported_at",
            "verdict",
            "id",
            "updated_at",
            is_incomplete.alias("incomplete"),
        ),
        "export-entries",
    )
    duplicate_ids = (
        entries.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(delivery_order).alias("first_delivery"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_lookup(entries, duplicate_ids, "id", "left")
        .groupBy("file_path", "verdict")
        .agg(
            count_if(is_loaded).alias("record_count"),
            count_if(is_loaded & col("incomplete")).alias("incomplete_count"),
            count_if(col("first_delivery") < delivery_order).alias("seen_before_count"),
            F.min("updated_at").alias("first_run_at"),
            F.max("updated_at").alias("last_run_at"),
        )
    )


def profile_stats_keys(raw: DataFrame) -> DataFrame:
    """Profile how often each stats key is present, null or numeric, per export week.

    Exposes schema drift: a counter that disappears or changes type is otherwise silently read as 0.
    """
    weekly_stats = raw.select(
        truncate_to_week(col("exported_at")).alias("week"), "infos.stats"
    )
    raw_value = col("text")
    numeric_value = when(
        raw_value.rlike(r"\A\d{1,12}(?:\.\d+)?\z"), raw_value.cast("double")
    )
    profile = (
        weekly_stats.select("week", explode("stats").alias("stat_key", "text"))
        .withColumn("number", numeric_value)
        .groupBy("week", "stat_key")
        .agg(
            count("*").alias("entry_count"),
            count_if(raw_value.isNull()).alias("null_count"),
            count("number").alias("numeric_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            avg("number").alias("mean_value"),
        )
    )
    return join_skewed(profile, weekly_stats.groupBy("week").count(), "week").select(
        "week",
        "stat_key",
        "entry_count",
        (col("entry_count") / col("count")).alias("presence"),
        "null_count",
        "numeric_count",
        "min_value",
        "max_value",
        "mean_value",
    )


def export_lateness(runs: DataFrame, late_hours: float = 48) -> DataFrame:
    """Count runs per export day that arrived late or out of order within their territory.

    Runs within an export are sorted oldest first, so a running maximum later than a run's own
    timestamp can only come from an earlier export.
    """
    event_time = col("updated_at")
    arrivals = filter_dated_runs(runs).select(
        "territory_uid", "exported_at", "updated_at"
    )
    delay = micros_between(event_time, col("exported_at"))
    return (
        Timeline.of(
            arrivals, ["territory_uid"], ["exported_at", "updated_at"], sample_from=runs
        )
        .with_measures(newest_seen=running_max(event_time))
        .rows.groupBy(col("exported_at").cast("date").alias("export_day"))
        .agg(
            count("*").alias("run_count"),
            count_if(delay > late_hours * HOUR).alias("late_count"),
            count_if(col("newest_seen") > event_time).alias("out_of_order_count"),
            (F.max(delay) / HOUR).alias("max_delay_hours"),
        )
    )


def territory_coverage(runs: DataFrame, territories: DataFrame) -> DataFrame:
    """Find codes that are in `territories` but never scraped, or scraped but missing from it."""
    runs_per_code = (
        filter_runs_with_territory(runs)
        .groupBy(extract_territory_code(col("territory_uid")).alias("code_commune"))
        .agg(count("*").alias("run_count"), F.max("updated_at").alias("last_run_at"))
    )
    names = (
        territories.filter(col("code_commune").isNotNull())
        .groupBy("code_commune")
        .agg(F.min("nom_commune").alias("nom_commune"), count("*").alias("line_count"))
    )
    gap = when(isnull("run_count"), "never_collected").when(
        isnull("line_count"), "unlisted"
    )
    return (
        runs_per_code.join(names, "code_commune", "full")
        .select(
            "code_commune", gap.alias("gap"), "nom_commune", "run_count", "last_run_at"
        )
        .filter(col("gap").isNotNull())
        .fillna({"run_count": 0})
    )
