"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is the list of all documents, sorted by a different rotation of the MinHash signature.
A document's candidates are the neighbours with which it has the longest common prefix. The depth
adapts to each region: it is the longest prefix that still leaves enough neighbours, so the number
of candidates per document stays bounded even in a large cluster of near duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from lullwatch.llm import texts
from lullwatch.llm.shingle_sets import SYMBOL_BYTES, JaccardThreshold
from lullwatch.scale.joins import join_skewed


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest over MinHash signatures.

    A region is an LSH bucket: the documents in one tree that share a prefix of `min_depth` values.
    Two documents of similarity s share no region with probability (1 - s ** min_depth) ** trees.
    With the defaults, that is 3 in a million at 0.8, and 7 in a billion at 0.85.
    """

    trees: int = 32
    min_depth: int = 5
    max_depth: int = 32
    neighbours: int = 8

    @property
    def hashes(self) -> int:
        return self.trees * self.min_depth

    def regions(self, nodes: DataFrame) -> DataFrame:
        """Return `tree`, `region`, `node` and `crowded` for each member of a multi-node region.

        A region is `crowded` if it has more than `neighbours + 1` members. In any other region,
        all members are each other's neighbours.
        """
        tree_id = explode(sequence(lit(0), lit(self.trees - 1)))
        region = xxhash64("tree", self._path(self.min_depth)).alias("region")
        entries = nodes.withColumn("tree", tree_id).select("tree", region, "node")
        multi_node_regions = entries.groupBy("region").count().filter(col("count") > 1)
        is_crowded = (col("count") > self.neighbours + 1).alias("crowded")
        return join_skewed(
            entries, multi_node_regions.select("region", is_crowded), "region"
        )

    def candidates(
        self, regions: DataFrame, nodes: DataFrame, threshold: JaccardThreshold
    ) -> DataFrame:
        """Return the distinct neighbour pairs (`a`, `b`) that pass the parity and size filters."""
        entries = regions.join(nodes, "node").select(
            "region",
            "crowded",
            self._path(self.max_depth).alias("path"),
            "node",
            "size",
            "parity",
        )
        # Let crowded regions span partitions to avoid skew; every other region stays in one.
        secondary_key = when(col("crowded"), struct("path", "node"))
        sorted_entries = entries.repartitionByRange("region", secondary_key)
        sorted_entries = sorted_entries.sortWithinPartitions("region", "path", "node")
        pairs = texts.map_batches(
            sorted_entries,
            lambda batches: self._scan(batches, threshold),
            "a long, b long",
        )
        return pairs.distinct()

    def neighbours_in(self, regions: np.ndarray, paths: np.ndarray) -> Iterator[tuple]:
        """Yield (left, right) index arrays for the neighbour pairs among sorted entries."""
        window_size = self.neighbours
        matches_next = (paths[1:] == paths[:-1]) & (regions[1:] == regions[:-1])[
            :, None
        ]
        adjacent_lcp = np.pad(
            np.logical_and.accumulate(matches_next, axis=1).sum(axis=1),
            (0, window_size),
        )
        # lcp[i, d] is the length of the longest common prefix of entries i and i + 1 + d.
        lcp = np.minimum.accumulate(_sliding_windows(adjacent_lcp, window_size), axis=1)
        # The longest prefix that an entry still shares with a full set of neighbours.
        depths = _sliding_windows(
            np.pad(lcp[:, -1], (window_size, 0)), window_size + 1
        ).max(axis=1)
        depths = depths.clip(self.min_depth)
        for distance, prefix_lengths in enumerate(lcp.T, 1):
            left_indices = np.flatnonzero(
                prefix_lengths >= np.minimum(depths, np.roll(depths, -distance))
            )
            yield left_indices, left_indices + distance

    def _scan(
        self, batches: Iterator[pa.RecordBatch], threshold: JaccardThreshold
    ) -> Iterator[tuple]:
        previous_tail = []
        for batch in batches:
            rows = pa.concat_batches([*previous_tail, batch])
            previous_tail = [rows[-self.neighbours :]]
            nodes = rows["node"].to_numpy()
            sizes = rows["size"].to_numpy()
            parity = (
                rows["parity"]
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(len(nodes), -1)
            )
            paths = (
                texts.get_bytes_and_offsets(rows["path"])[0]
                .view(f"u{SYMBOL_BYTES}")
                .reshape(len(nodes), -1)
            )
            for a, b in self.neighbours_in(rows["region"].to_numpy(), paths):
                min_difference = np.bitwise_count(parity[a] ^ parity[b]).sum(
                    axis=1, dtype=np.int64
                )
                min_difference = np.maximum(min_difference, np.abs(sizes[a] - sizes[b]))
                is_candidate = threshold.allows(min_difference, sizes[a] + sizes[b])
                yield tuple(
                    np.sort([nodes[a][is_candidate], nodes[b][is_candidate]], axis=0)
                )

    def _path(self, depth: int) -> Column:
        """Return up to `depth` signature values from the offset of `tree`, wrapping around."""
        start = col("tree") * (self.min_depth * SYMBOL_BYTES) + 1
        length = min(depth, self.hashes) * SYMBOL_BYTES
        return substring(concat("signature", "signature"), start, length)


def _sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(values, width)
