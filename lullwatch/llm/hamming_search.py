"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing.

Each code is split into m segments of 16 bits, each with its own hash table. Every step increases
one segment's search radius by one bit. A code not yet seen after s steps differs from the query by
more than the radius in every segment, so its Hamming distance is at least s. A query therefore
terminates as soon as its k-th verified distance is below s (Norouzi, Punjani and Fleet, "Fast Exact
Search in Hamming Space with Multi-Index Hashing", 2014).

Spark partitions the codes into shards and the queries into blocks, both of bounded size. Every
block is searched against every shard, and the per-shard results are merged into a global top k.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    get,
    length,
    lit,
    lpad,
    nanvl,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from lullwatch.llm import texts
from lullwatch.sources.scratch import materialize

_SEGMENT_VALUES = 1 << 16
# Number of probes or candidate segments that a task holds in memory at once.
_WORKING_SET = 1 << 20
# A hit packs the distance (high bits) and code position (low bits), so hits sort in rank order.
_POSITION_BITS = 32
_NO_HIT = np.iinfo(np.int64).max
_HIT_SCHEMA = "query_id long, neighbour_id long, distance int"


def binarize_vector(vector_col: str) -> Column:
    """Encode a vector as a binary code with one bit per component, set if it is positive.

    Null and NaN components are encoded as 0, and the last byte is zero-padded.
    """

    def encode_byte(start: Column) -> Column:
        signs = (nanvl(get(vector_col, start + bit), lit(0)) > 0 for bit in range(8))
        value = sum(
            when(sign, 128 >> bit).otherwise(0) for bit, sign in enumerate(signs)
        )
        return lpad(F.hex(value), 2, "0")

    starts = sequence(lit(0), size(vector_col) - 1, lit(8))
    return when(
        size(vector_col) > 0, unhex(array_join(transform(starts, encode_byte), ""))
    )


def find_nearest_codes(
    queries: DataFrame, codes: DataFrame, k: int = 10, block_rows: int = _SEGMENT_VALUES
) -> DataFrame:
    """Return the `k` nearest codes per query: `query_id`, `rank`, `neighbour_id` and `distance`.

    Both inputs have an integer `vec_id` and a binary `code`; other columns are ignored. Ties are
    broken by smallest id, and a query present in `codes` matches itself. Only codes of equal length
    are compared, so a query returns fewer than `k` rows if there are too few such codes.
    Rows with a null id or a null or empty code are dropped, and duplicate rows are removed. Codes
    sharing an id are separate neighbours; queries sharing an id share one ranking. If either input
    is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Only the k smallest ids per code can ever be returned. Spark applies this limit in each
    # task before the shuffle, so a hot key never causes partition skew.
    duplicate_rank = row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    codes = (
        _filter_valid_codes(codes)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k)
        .drop("copy")
    )
    codes = materialize(codes, "codes")
    queries = materialize(_filter_valid_codes(queries), "queries")

    num_shards = max(1, ceil(codes.count() / block_rows))
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(ceil(queries.count() / block_rows), ceil(parallelism / num_shards))
    arrow_schema = texts.ddl_to_arrow_schema(_HIT_SCHEMA)

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not query_block.num_rows or not shard.num_rows:
            return arrow_schema.empty_table()
        shard = shard.sort_by("vec_id")
        hits = MultiIndex(_split_into_segments(shard)).search(
            _split_into_segments(query_block), min(k, shard.num_rows)
        )
        distances, positions = np.divmod(hits.ravel(), 1 << _POSITION_BITS)
        query_ids = np.repeat(query_block["vec_id"].to_numpy(), hits.shape[1])
        return pa.table(
            [query_ids, shard["vec_id"].take(positions), distances], schema=arrow_schema
        )

    group_keys = "shard", "block", "width"
    grouped_queries = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy(*group_keys)
    grouped_codes = _partition_and_replicate(
        codes, "shard", num_shards, "block", num_blocks
    ).groupBy(*group_keys)
    rank_window = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (
        grouped_queries.cogroup(grouped_codes)
        .applyInArrow(search_shard, _HIT_SCHEMA)
        .select(
            "query_id",
            row_number().over(rank_window).alias("rank"),
            "neighbour_id",
            "distance",
        )
        .filter(col("rank") <= k)
    )


class MultiIndex:
    """Index of a shard's codes (rows of 16-bit segments), one direct-address table per segment."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._members = [np.argsort(segment, kind="stable") for segment in codes.T]
        self._sizes = [
            np.bincount(segment, minlength=_SEGMENT_VALUES) for segment in codes.T
        ]
        self._starts = [texts.sizes_to_offsets(sizes) for sizes in self._sizes]

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the top `k` hits for each query, nearest first."""
        top_hits = np.full((len(queries), k), _NO_HIT)
        popcounts = np.bitwise_count(np.arange(_SEGMENT_VALUES))
        step = 0
        while len(
            active_queries := np.flatnonzero(top_hits[:, -1] >> _POSITION_BITS >= step)
        ):
            radius, segment = divmod(step, queries.shape[1])
            flip_masks = np.flatnonzero(popcounts == radius)
            num_probes = len(active_queries) * len(flip_masks)
            for batch in np.array_split(active_queries, num_probes // _WORKING_SET + 1):
                buckets = queries[batch, segment, None] ^ flip_masks
                sizes = self._sizes[segment][buckets].sum(axis=1)
                for start, end in texts.split_by_size(
                    sizes * queries.shape[1], _WORKING_SET
                ):
                    sub_batch = batch[start:end]
                    top_hits[sub_batch] = self._improved(
                        top_hits[sub_batch],
                        queries[sub_batch],
                        segment,
                        buckets[start:end],
                    )
            step += 1
        return top_hits

    def _improved(
        self,
        top_hits: np.ndarray,
        queries: np.ndarray,
        segment: int,
        buckets: np.ndarray,
    ) -> np.ndarray:
        """Verify the codes in each query's row of `buckets` and merge them into its top hits."""
        sizes = self._sizes[segment][buckets]
        member_indices = texts.concat_ranges(
            self._starts[segment][buckets].ravel(), sizes.ravel()
        )
        positions = self._members[segment][member_indices]
        query_indices = np.repeat(np.arange(len(queries)), sizes.sum(axis=1))
        segment_distances = np.bitwise_count(
            self._codes[positions] ^ queries[query_indices]
        )
        hits = (
            segment_distances.sum(axis=1, dtype=np.int64) << _POSITION_BITS | positions
        )
        better_indices = np.flatnonzero(hits < top_hits[query_indices, -1])

        hits = np.concatenate([top_hits.ravel(), hits[better_indices]])
        query_indices = np.concatenate(
            [
                np.repeat(np.arange(len(top_hits)), top_hits.shape[1]),
                query_indices[better_indices],
            ]
        )
        order = np.lexsort((hits, query_indices))
        hits = hits[order]
        query_indices = query_indices[order]
        is_distinct = (np.diff(hits, prepend=-1) != 0) | (
            np.diff(query_indices, prepend=-1) != 0
        )
        keep_mask = is_distinct | (hits == _NO_HIT)
        starts = np.searchsorted(query_indices[keep_mask], np.arange(len(top_hits)))
        return hits[keep_mask][starts[:, None] + np.arange(top_hits.shape[1])]


def _filter_valid_codes(rows: DataFrame) -> DataFrame:
    rows = rows.select(col("vec_id").cast("long"), "code").distinct()
    return rows.filter(col("vec_id").isNotNull() & (length("code") > 0))


def _partition_and_replicate(
    rows: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash rows into `num_partitions` and replicate them to every partition of the other side."""
    return rows.select(
        "vec_id",
        "code",
        length("code").alias("width"),
        pmod(xxhash64("vec_id", "code"), lit(num_partitions))
        .cast("int")
        .alias(partition_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )


def _split_into_segments(rows: pa.Table) -> np.ndarray:
    codes = texts.get_bytes_and_offsets(rows["code"])[0].reshape(rows.num_rows, -1)
    return np.pad(codes, [(0, 0), (0, codes.shape[1] % 2)]).view(np.uint16)
