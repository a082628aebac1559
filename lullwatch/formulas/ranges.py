"""Aggregate cell ranges without joining each range to every cell it contains.

A filled-down `=SUM(E$2:E9)` would make that join quadratic. Instead, each column is pre-aggregated
in aligned blocks of 1, 16, 256, ... rows, and a range is the union of a few dozen blocks per column.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    explode,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from lullwatch.functions.cells import parse_finite_number
from lullwatch.scale.joins import join_lookup, join_salted

# Block size grows by a factor of 2 ** 4 per level, so five levels cover a sheet.
_BITS_PER_LEVEL = 4
_NUM_LEVELS = 5

_COLUMN_KEY = ["file_path", "target_sheet", "target_col"]
_BLOCK_KEY = [*_COLUMN_KEY, "level", "block"]
_MERGE_AGGREGATES = {
    "total": F.sum,
    "numbers": F.sum,
    "filled": F.sum,
    "least": F.min,
    "greatest": F.max,
    "error": F.min,
    "waiting": F.sum,
    "failed": bool_or,
}


def summarize_ranges(
    ranges: DataFrame, keys: Sequence[str], grid: DataFrame
) -> DataFrame:
    """Compute each range's sum, counts, min, max, error value, pending count and failure flag.

    `ranges` has `keys`, `target_sheet` and the bounds `top`, `bottom`, `left` and `right`. `grid`
    has one row per cell, located by `target_sheet`, `target_col` and `target_row`.
    """
    column_ranges = ranges.withColumn("target_col", explode(sequence("left", "right")))
    number = when(col("value_type") == "number", parse_finite_number(col("cell_value")))
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()]
    block_ids = [
        shiftright(col("target_row") - 1, _BITS_PER_LEVEL * level)
        for level in range(_NUM_LEVELS)
    ]
    block_stats = (
        join_lookup(
            grid, column_ranges.select(_COLUMN_KEY).distinct(), _COLUMN_KEY, "left_semi"
        )
        .select(
            *_COLUMN_KEY,
            posexplode(array(*block_ids)).alias("level", "block"),
            *[number.alias(name) for name in ("total", "least", "greatest")],
            number.isNotNull().cast("int").alias("numbers"),
            col("cell_value").isNotNull().cast("int").alias("filled"),
            when(col("value_type") == "error", col("cell_value")).alias("error"),
            col("waiting").cast("int").alias("waiting"),
            "failed",
        )
        .groupBy(_BLOCK_KEY)
        .agg(*agg_exprs)
    )
    covering_blocks = [
        _covering_blocks_at_level(level, col("top") - 1, col("bottom"))
        for level in range(_NUM_LEVELS)
    ]
    range_blocks = column_ranges.select(
        "*", posexplode(array(*covering_blocks)).alias("level", "blocks")
    )
    range_blocks = range_blocks.withColumn("block", explode("blocks")).drop("blocks")
    return (
        join_salted(range_blocks, block_stats, _BLOCK_KEY, "left")
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


class PendingBlockIndex:
    """Per-column segment tree over a tile's formulas, in aligned blocks of 2, 4, 8, ... formulas.

    `halves` maps each block to its two children, which are smaller blocks or cell addresses.
    Blocks are built on demand when a range is queried.
    """

    def __init__(self, positions: dict[str, tuple[int, int]]):
        self.halves: dict[tuple, list] = {}
        self._columns: dict[int, list[tuple[int, str]]] = {}
        for address, (column, row) in sorted(positions.items(), key=itemgetter(1)):
            self._columns.setdefault(column, []).append((row, address))

    def cover(self, top: int, bottom: int, left: int, right: int) -> Iterator[tuple]:
        """Yield (block, size) pairs covering the tile's formulas within a range."""
        for column, cells in self._columns.items():
            if left <= column <= right:
                start = bisect_left(cells, top, key=itemgetter(0))
                stop = bisect_right(cells, bottom, key=itemgetter(0))
                while start < stop:
                    size = min(
                        1 << (stop - start).bit_length() - 1, start & -start or stop
                    )
                    yield self._block(column, start, size), size
                    start += size

    def _block(self, column: int, start: int, size: int) -> str | tuple:
        if size == 1:
            return self._columns[column][start][1]
        if (block := (column, start, size)) not in self.halves:
            child_offsets = start, start + size // 2
            self.halves[block] = [
                self._block(column, offset, size // 2) for offset in child_offsets
            ]
        return block


def _covering_blocks_at_level(level: int, start: Column, stop: Column) -> Column:
    """Return the blocks at `level` contained in rows [start, stop) whose parents are not."""

    def get_block_bounds(level: int) -> tuple[Column, Column]:
        shift = _BITS_PER_LEVEL * level
        return shiftright(start + (1 << shift) - 1, shift), shiftright(stop, shift)

    def build_sequence(low: Column, high: Column) -> Column:
        return when(low < high, sequence(low, high - 1)).otherwise(array())

    low, high = get_block_bounds(level)
    if level == _NUM_LEVELS - 1:
        return build_sequence(low, high)
    parent_low, parent_high = (
        shiftleft(bound, _BITS_PER_LEVEL) for bound in get_block_bounds(level + 1)
    )
    edge_blocks = concat(
        build_sequence(low, parent_low), build_sequence(parent_high, high)
    )
    return when(parent_low < parent_high, edge_blocks).otherwise(
        build_sequence(low, high)
    )
