"""Flatten raw, nested run records into the collect table. No operation here triggers a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from lullwatch.functions.runs import finish_reason, item_count
from lullwatch.functions.times import ISO, parse_formats
from lullwatch.scale.tuning import prevent_filter_pushdown
from lullwatch.schemas import RAW_RECORD_SCHEMA, RUN_COLUMNS, require_schema


def normalize(
    raw: DataFrame,
    strict: bool = False,
    keep: Sequence[str | Column] = (),
    time_formats: Sequence[str] = (ISO,),
) -> DataFrame:
    """Flatten each raw record into a run with `RUN_COLUMNS` followed by the columns in `keep`.

    Rows are neither filtered nor deduplicated. Timestamps matching none of the `time_formats`
    become null. If `strict` is set, a non-empty unparseable timestamp fails the job instead.
    """
    require_schema(raw, RAW_RECORD_SCHEMA)
    raw_time = col("updated_at")
    stats = col("infos.stats")
    parsed_time = parse_formats(raw_time, time_formats)
    if strict:
        parse_error = raise_error(concat(lit("Unreadable updated_at: "), raw_time))
        parsed_time = coalesce(parsed_time, when(raw_time != "", parse_error))
    flattened = raw.withColumns(
        {
            "updated_at": parsed_time,
            "item_scraped_count": item_count(stats),
            "finish_reason": finish_reason(stats),
        }
    )
    return flattened.select(*RUN_COLUMNS, *keep)


def select_collect_columns(df: DataFrame) -> DataFrame:
    """Select the `RUN_COLUMNS` present in `df`, in schema order."""
    return df.select([name for name in RUN_COLUMNS if name in df.columns])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def filter_runs_with_territory(runs: DataFrame) -> DataFrame:
    """Keep runs with a non-null `territory_uid`."""
    return runs.filter(col("territory_uid").isNotNull())


def filter_dated_runs(runs: DataFrame) -> DataFrame:
    """Keep runs with a non-null `territory_uid` and `updated_at`."""
    return prevent_filter_pushdown(
        filter_runs_with_territory(runs), "updated_at"
    ).filter(col("updated_at").isNotNull())
