"""Column expressions for scraper runs: stats parsing, host extraction and sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    lit,
    lower,
    map_contains_key,
    map_keys,
    nullif,
    regexp_extract,
    struct,
    when,
)

from lullwatch.functions.times import SECOND, epoch_micros

_RESPONSE_KEY_PREFIX = "downloader/response_status_count/"


def parse_unsigned_int(text: Column, max_digits: int = 12) -> Column:
    """Parse `text` as a bigint if it consists of 1 to `max_digits` ASCII digits, else null."""
    return when(text.rlike(rf"\A\d{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def item_count(stats: Column) -> Column:
    """Return the item count: 0 if missing (scrapers omit zero counts), null if null or invalid."""
    key = "item_scraped_count"
    return when(map_contains_key(stats, key), parse_unsigned_int(stats[key])).otherwise(
        0
    )


def finish_reason(stats: Column) -> Column:
    """Return the finish reason, or the string '0' if the key is missing. Nulls are preserved."""
    key = "finish_reason"
    return when(map_contains_key(stats, key), stats[key]).otherwise("0")


def elapsed_micros(stats: Column) -> Column:
    """Return the exact run duration in microseconds, or null if it is not a plain decimal."""
    seconds = stats["elapsed_time_seconds"]
    micros = (seconds.try_cast("decimal(12,6)") * SECOND).cast("bigint")
    return when(seconds.rlike(r"\A\d{1,6}(\.\d{1,6})?\z"), micros)


def response_count(stats: Column, status_class: int) -> Column:
    """Count the responses in an HTTP status class, such as 4 for 4xx. Never returns null."""
    prefix = f"{_RESPONSE_KEY_PREFIX}{status_class}"
    zero = lit(0).cast("bigint")

    def add_count(acc: Column, key: Column) -> Column:
        # Check the prefix first to skip the regex for most keys.
        in_class = key.startswith(prefix) & key.rlike(rf"\A{prefix}\d\d\z")
        return when(
            in_class, acc + coalesce(parse_unsigned_int(stats[key]), zero)
        ).otherwise(acc)

    return coalesce(aggregate(map_keys(stats), zero, add_count), zero)


def extract_host(website: Column) -> Column:
    """Extract the lowercase host from a URL, or null if it has no scheme or an empty host."""
    return nullif(lower(regexp_extract(website, r"://([^/:?#]*)", 1)), lit(""))


def is_empty() -> Column:
    """Check whether the run scraped no items. A null count is neither empty nor productive."""
    return col("item_scraped_count") == 0


def is_productive() -> Column:
    """Check whether the run scraped at least one item."""
    return col("item_scraped_count") > 0


def total_items() -> Column:
    """Sum the non-null item counts in an aggregation, returning 0 if there are none."""
    return coalesce(F.sum("item_scraped_count"), lit(0))


def nulls_last(*columns: str | Column) -> list[Column]:
    """Return sort keys that order each column ascending with nulls last.

    Unlike `asc_nulls_last`, these are plain values, so they can go into a struct for `min_by`.
    """
    columns = [col(column) if isinstance(column, str) else column for column in columns]
    return [key for column in columns for key in (column.isNull(), column)]


def tie_breakers() -> list[Column]:
    """Return ascending sort keys that order runs with the same timestamp deterministically."""
    return nulls_last("id", "item_scraped_count", "website", "finish_reason", "status")


def newest_first() -> list[Column]:
    """Return ascending sort keys that order runs newest first, with null timestamps last."""
    return [*nulls_last(-epoch_micros(col("updated_at"))), *tie_breakers()]


def recency() -> Column:
    """Return a compact struct that is greatest for the run ranked first by `newest_first`.

    Tie-breakers after the item count cannot change the selected count, so they are omitted to
    keep long string columns out of scans and shuffles. Read the fields with `get_recency_time`
    and `get_recency_count`.
    """
    return struct(
        col("updated_at"),
        bitwise_not("id").alias("inverted_id"),
        (-col("item_scraped_count")).alias("negated_count"),
    )


def get_recency_time(recency_column: str) -> Column:
    """Extract the timestamp from a `recency` struct column."""
    return col(recency_column)["updated_at"]


def get_recency_count(recency_column: str) -> Column:
    """Extract the item count from a `recency` struct column."""
    return -col(recency_column)["negated_count"]
