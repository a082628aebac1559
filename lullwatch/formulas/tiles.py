"""Partition formulas into tiles (fixed-size rectangles of cells) for evaluation.

Most formulas depend on nearby cells. Resolving those references within a tile avoids a join per
reference, and the fixed tile size prevents a huge sheet from being processed by a single task.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, shiftleft
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lullwatch.scale.ranking import sort_with_position

TILE_ROWS = 8_192
TILE_COLUMNS = 32

_TILE_KEY = ("file_path", "sheet", "tile")
_RESULTS_PER_BATCH = 10_000


def tile_of_cell(tile_rows: int = TILE_ROWS) -> Column:
    """Return a cell's tile id within its sheet."""
    row_index = floor(col("row_num") / tile_rows)
    col_index = floor(col("col_num") / TILE_COLUMNS)
    return (shiftleft(row_index, 32) + col_index).alias("tile")


def pack_into_tiles(formulas: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Assign each formula a `tile` in sort order, filling every tile to capacity.

    Formulas with cross-tile dependencies usually form a few long columns. With dense packing, a
    million-row column crosses four or five tile boundaries instead of 128.
    """
    sort_columns = [col(name) for name in ("file_path", "sheet", "row_num", "col_num")]
    ranked = sort_with_position(formulas, sort_columns, "tile")
    return ranked.withColumn("tile", floor(col("tile") / (tile_rows * TILE_COLUMNS)))


def map_tiles(
    operands: DataFrame,
    evaluator: Callable[[dict[str, list[dict]]], dict[str, dict]],
    columns: str,
) -> DataFrame:
    """Apply `evaluator` to each tile, reducing one row per operand to one row per formula.

    `evaluator` receives a tile's operand rows grouped by formula `address`, and returns the values
    of the declared `columns`, keyed by address.
    """
    schema = StructType.fromDDL(
        f"file_path string, sheet string, address string, {columns}"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (path, sheet, _), tile in groupby(rows, itemgetter(*_TILE_KEY)):
            formulas = {
                key: list(group) for key, group in groupby(tile, itemgetter("address"))
            }
            for address, values in evaluator(formulas).items():
                yield {"file_path": path, "sheet": sheet, "address": address, **values}

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_results(batches), _RESULTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        operands.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "address")
        .mapInArrow(evaluate_partition, schema)
    )


def topological_sort(
    dependencies: Mapping[Hashable, Iterable[Hashable]],
) -> Iterator[Hashable]:
    """Yield a tile's formulas in dependency order, skipping any in or dependent on a cycle."""
    sorter = TopologicalSorter(
        {
            key: [dep for dep in deps if dep in dependencies]
            for key, deps in dependencies.items()
        }
    )
    with suppress(CycleError):
        sorter.prepare()
    while ready := sorter.get_ready():
        yield from ready
        sorter.done(*ready)
