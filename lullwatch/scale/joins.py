"""Joins between a large, skewed table and a table with few rows per key."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lullwatch.scale.hot_keys import (
    SplitPoint,
    find_split_points,
    collect_group_sizes,
    is_hot_key,
)
from lullwatch.sources.scratch import materialize

_KEY_HASH = "_key_hash"
_SALT = "_salt"
# Maximum decoded size of a broadcast lookup, as a multiple of the broadcast threshold.
_MAX_EXPANSION = 8
# Estimates below this fraction of the threshold are not worth running a job to verify.
_MIN_TRUSTED_FRACTION = 0.01
_BYTES_PER_ROW, _BYTES_PER_COLUMN = 32, 8


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run `join_salted` with a lookup that is probably small, such as an aggregate of `df`.

    Spark can only estimate its size, and would shuffle all of `df` before runtime statistics are
    available. A lookup that looks too large to broadcast is materialized to get its actual size.
    """
    if _estimated_bytes(lookup_df) > _broadcast_threshold(lookup_df):
        lookup_df = materialize(lookup_df, "lookup")
    return join_salted(df, lookup_df, keys, how, sample_from)


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Inner join to an aggregate whose `size_col` holds the row count per key.

    Like `join_lookup`, but those counts identify hot keys, so `df` is neither counted nor sampled.
    """
    if _estimated_bytes(summary_df) > _broadcast_threshold(summary_df):
        summary_df = materialize(summary_df, "lookup")
    if not _fits_broadcast(summary_df):
        split_points = collect_group_sizes(summary_df, keys, size_col).cuts
        return _join_with_split_points(
            split_points, df, summary_df.drop(size_col), list(keys), "inner"
        )
    return _restore_column_order(
        df.join(broadcast(summary_df.drop(size_col)), list(keys)), df
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that spreads each hot key across tasks.

    A lookup that is small both on disk and in memory is broadcast, and `df` is not shuffled.
    Otherwise both sides are shuffled, and the hot keys found in `df` (or in the cheaper
    `sample_from`) are salted. The salt is derived from the input partition ID, so it is stable
    across task retries and also distributes duplicate rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if _fits_broadcast(lookup_df):
        return _restore_column_order(df.join(broadcast(lookup_df), keys, how), df)
    split_points = find_split_points(df if sample_from is None else sample_from, keys)
    return _join_with_split_points(split_points, df, lookup_df, keys, how)


def _join_with_split_points(
    split_points: list[SplitPoint],
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
) -> DataFrame:
    if _estimated_bytes(lookup_df) <= _broadcast_threshold(lookup_df):
        # Force a sort-merge join, or Spark would broadcast the lookup based on its size estimate.
        lookup_df = lookup_df.hint("merge")
    if split_points:
        num_salts = when(
            is_hot_key(split_points, keys), max(Counter(split_points).values()) + 1
        ).otherwise(1)
        df = df.withColumn(_SALT, spark_partition_id() % num_salts)
        lookup_df = lookup_df.withColumn(
            _SALT, explode(sequence(lit(0), num_salts - 1))
        )
        keys.append(_SALT)
    return join_skewed(df, lookup_df, keys, how).drop(_SALT)


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Build a lazy equi-join that lets adaptive query execution (AQE) split hot keys of `df`.

    There is no broadcast hint: Spark broadcasts `lookup_df` only if it is small enough. Otherwise
    AQE can split a skewed join partition, but only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Joining a DataFrame to its own aggregate,
    or grouping on the join key afterwards, silently breaks those conditions.
    Adding the key's hash to the join columns restores both, at the cost of an extra shuffle of
    the small side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = xxhash64(*keys)
    joined_df = df.withColumn(_KEY_HASH, key_hash).join(
        lookup_df.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return _restore_column_order(joined_df.drop(_KEY_HASH), df)


def _restore_column_order(joined_df: DataFrame, left_df: DataFrame) -> DataFrame:
    """Restore the left side's column order, since Spark moves join keys to the front."""
    return joined_df.select(*dict.fromkeys([*left_df.columns, *joined_df.columns]))


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether both the estimated and decoded sizes of `df` are small enough to broadcast.

    Spark's estimate is based on compressed file size, and repetitive data such as workbook cells
    can be a hundred times larger in memory.
    """
    estimate = _estimated_bytes(df)
    threshold = _broadcast_threshold(df)
    if estimate > threshold:
        return False
    return (
        estimate <= _MIN_TRUSTED_FRACTION * threshold
        or _decoded_bytes(df) <= _MAX_EXPANSION * threshold
    )


def _decoded_bytes(df: DataFrame) -> int:
    """Return the approximate in-memory size of `df`, measured on the executors."""
    overhead = _BYTES_PER_ROW + _BYTES_PER_COLUMN * len(df.columns)
    row_bytes = octet_length(struct("*").cast("string")) + overhead
    return df.select(zeroifnull(F.sum(row_bytes))).first()[0]


def _estimated_bytes(df: DataFrame) -> float:
    spark = df.sparkSession
    # Spark drops the temp view for {rows} afterwards. Without the filter, that would uncache `df`.
    plan = (
        spark.sql("EXPLAIN COST SELECT * FROM {rows}", rows=df.filter("true"))
        .collect()[0]
        .plan
    )
    size_match = re.search(r"sizeInBytes=([\d.E+]+ \w+)", plan)
    return _parse_byte_size(size_match[1]) if size_match else float("inf")


def _broadcast_threshold(df: DataFrame) -> float:
    return _parse_byte_size(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def _parse_byte_size(size: str) -> float:
    """Convert a Spark size string, such as '256k', '10MB' or '1.5 GiB', to bytes."""
    number, unit = re.fullmatch(
        r"(.*\d) ?([kmgtpe]?)i?b?", size.strip().lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit)
