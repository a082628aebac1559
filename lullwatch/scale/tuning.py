"""Workarounds for inefficient Spark query plans. None of them affects results."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, from_json, lit, xxhash64

from lullwatch.scale.hot_keys import find_split_points, is_hot_key


def prevent_filter_pushdown(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing expensive derived columns.

    Spark pushes a predicate below the projection that defines its column by inlining the whole
    expression. It does not push one through a generator, even one that yields a single row.
    """
    for column in columns:
        rows = rows.withColumn(column, explode_outer(array(column)))
    return rows


def aggregate_records(
    rows: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(...)` for aggregates with struct or string buffers, such as `min_by`.

    Spark uses sort-based aggregation for these, and its fast prefix comparison only covers a key's
    first eight bytes. UIDs and paths share long prefixes, so their hash is the first grouping key.
    """
    return (
        rows.groupBy(xxhash64(*keys).alias("_prefix"), *keys)
        .agg(*aggregates)
        .drop("_prefix")
    )


def merge_duplicates(
    rows: DataFrame, **merge_funcs: Callable[[str], Column]
) -> DataFrame:
    """Deduplicate rows with mostly unique keys. Columns without a merge function form the key.

    Map-side aggregation saves very little on such data, and repartitioning it for a partitioned
    table would take a second shuffle. Here one shuffle both groups and range-partitions the rows.
    Only hot keys are pre-aggregated, so a merge function must accept its own output, as `min`
    does. `rows` is read several times.
    """
    keys = [name for name in rows.columns if name not in merge_funcs]
    aggregates = [
        merge_func(name).alias(name) for name, merge_func in merge_funcs.items()
    ]
    if split_points := find_split_points(rows, keys):
        is_hot = is_hot_key(split_points, keys)
        rows = rows.filter(~is_hot).unionByName(
            rows.filter(is_hot).groupBy(keys).agg(*aggregates)
        )
    return rows.repartitionByRange(*keys).groupBy(keys).agg(*aggregates)


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant array of any length. `lit` would make one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")
