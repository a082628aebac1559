"""Exact row numbers and medians without moving a whole table or group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
    xxhash64,
)

from lullwatch.scale.timeline import Timeline, group_sum, running_sum
from lullwatch.scale.tuning import integer_array
from lullwatch.sources.scratch import checkpoint, materialize


def sort_with_position(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort `df` globally and add a 1-based row number as the first column.

    Both take a single range shuffle. Each row is checkpointed with its index within its partition,
    then offset by the sizes of the preceding partitions. A random tiebreaker spreads duplicate
    rows across partitions. It is generated in a fixed row order, so retries are deterministic.
    """
    sorted_df = checkpoint(
        df.sortWithinPartitions(xxhash64(*df.columns))
        .withColumn("_lot", rand())
        .orderBy(*order_by, "_lot")
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_place"),
        )
    )
    # One row per shuffle partition.
    partition_stats = (
        sorted_df.groupBy("_range").agg(count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (max(partition_stats, default=[0])[0] + 1)
    next_position = 1
    for partition_id, row_count, first_row_id in sorted(partition_stats):
        offsets[partition_id] = next_position - first_row_id
        next_position += row_count
    offset = integer_array(offsets)[col("_range")]
    return sorted_df.select((col("_place") + offset).alias(output_col), *df.columns)


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `value_count` and `median` per group, averaging the middle two for even counts.

    Spark's built-in exact median holds all of a group's distinct values in one task's memory. This
    builds a histogram instead and finds the median from its cumulative counts.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    histogram_df = materialize(
        non_null_df.groupBy(*keys, value_col).count(), "histogram"
    )
    frequency = col("count")
    ranked_df = (
        Timeline.of(histogram_df, keys, [value_col])
        .with_measures(through=running_sum(frequency), value_count=group_sum(frequency))
        .rows
    )
    cumulative_count = col("through")
    value_count = col("value_count")
    middle_df = ranked_df.filter(
        (2 * cumulative_count >= value_count)
        & (2 * (cumulative_count - frequency) <= value_count)
    )
    return middle_df.groupBy(*keys, "value_count").agg(avg(value_col).alias("median"))
