"""Detect hot keys (groups too large for one task) using a bounded sample.

Detection only affects load balancing, never the results.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    rand,
    row_number,
    struct,
    substring,
    to_json,
    xxhash64,
    zeroifnull,
)

# Session config: groups with fewer rows than this are never worth splitting.
HOT_GROUP_SETTING = "spark.lullwatch.minHotGroupRows"
_MIN_HOT_GROUP_ROWS = 50_000

# Hard limit on the number of split points. This bounds the sample size, the rows collected
# to the driver, and any data broadcast or replicated per slice.
MAX_SPLIT_POINTS = 32_768
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
# Split points can fall anywhere, so string sort keys are truncated to bound their size in bytes.
_MAX_SPLIT_POINT_CHARS = 256
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class SplitPoint(NamedTuple):
    """A slice boundary within a hot group, with its group and sort keys serialized as JSON."""

    group_hash: int
    position: str


class GroupSizes(NamedTuple):
    """The total row count and a placeholder for each split point that the hot groups need."""

    total: int
    cuts: list[SplitPoint]


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    total_rows: int | None = None,
) -> list[SplitPoint]:
    """Return sorted points that evenly split each group larger than an average shuffle partition.

    Pass `total_rows` to avoid counting the rows.
    """
    total_rows = df.count() if total_rows is None else total_rows
    threshold = _hot_group_threshold(df, total_rows)
    if total_rows <= threshold:
        return []
    fraction = min(1.0, _SLICES_PER_PARTITION * _SAMPLES_PER_SLICE / threshold)
    step = max(1, round(threshold * fraction / _SLICES_PER_PARTITION))
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    order_by = [
        (
            substring(key, 1, _MAX_SPLIT_POINT_CHARS).alias(key)
            if key in string_cols
            else key
        )
        for key in order_by
    ]
    group_window = Window.partitionBy("group_hash").orderBy("position")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_points_df = (
        # Unlike `sample`, a filter is pushed down to the scan, so only sampled rows are parsed.
        df.filter(rand(seed=0) < fraction)
        .select(
            _group_hash(keys).alias("group_hash"),
            struct(*keys, *order_by).alias("position"),
        )
        .withColumn("place", row_number().over(group_window))
        .withColumn("sampled", count("*").over(unbounded_window))
        .filter((col("sampled") > threshold * fraction) & (col("place") % step == 0))
        .orderBy("position")
        .limit(MAX_SPLIT_POINTS)
        .select("group_hash", to_json("position", _JSON_TIMESTAMP_OPTIONS))
    )
    return [SplitPoint(*row) for row in split_points_df.collect()]


def collect_group_sizes(
    groups_df: DataFrame, keys: Sequence[str], size_col: str
) -> GroupSizes:
    """Find the hot groups from the precomputed row counts in `size_col`."""
    total_rows, max_size = groups_df.select(
        zeroifnull(F.sum(size_col)), zeroifnull(F.max(size_col))
    ).first()
    threshold = _hot_group_threshold(groups_df, total_rows)
    split_points = []
    if max_size > threshold:
        hot_groups_df = groups_df.filter(col(size_col) > threshold).select(
            _group_hash(keys), size_col
        )
        for group_hash, row_count in hot_groups_df.collect():
            split_points += [SplitPoint(group_hash, "")] * int(
                _SLICES_PER_PARTITION * row_count / threshold
            )
    return GroupSizes(total_rows, split_points)


def is_hot_key(split_points: Sequence[SplitPoint], keys: Sequence[str]) -> Column:
    """Return a predicate that matches rows whose group has a split point."""
    return _group_hash(keys).isin({point.group_hash for point in split_points})


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)


def _hot_group_threshold(df: DataFrame, total_rows: int) -> float:
    conf = df.sparkSession.conf
    min_hot_rows = int(conf.get(HOT_GROUP_SETTING, str(_MIN_HOT_GROUP_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    return max(
        min_hot_rows,
        total_rows / min(num_partitions, MAX_SPLIT_POINTS // _SLICES_PER_PARTITION),
    )
