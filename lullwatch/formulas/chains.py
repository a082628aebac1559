"""Evaluate arbitrarily deep chains of additions and subtractions, such as running totals.

Each pass evaluates, per tile, all formulas whose dependencies can be resolved, and propagates the
results to dependent tiles. Every formula sums its own operands from left to right, so results are
bitwise identical regardless of tile boundaries.

Tables with one row per formula use sort-merge joins. They compress so well that Spark would
otherwise underestimate their size and broadcast them.
"""

from math import isfinite
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    substr,
    when,
)

from lullwatch.formulas.tiles import (
    TILE_ROWS,
    topological_sort,
    map_tiles,
    pack_into_tiles,
    tile_of_cell,
)
from lullwatch.functions.cells import ADDRESS, CELL_KEY, numeric_value
from lullwatch.scale.joins import join_lookup, join_salted
from lullwatch.sources.scratch import materialize

_CHAIN_PATTERN = rf"\A={ADDRESS}(?:[+-]{ADDRESS})*+\z"
_RESULT_SCHEMA = (
    "row_num int, col_num int, number_value double, depth int, waiting boolean"
)
_FAILED_RESULT = {"number_value": None, "depth": None, "waiting": False}
_PENDING_RESULT = _FAILED_RESULT | {"waiting": True}
_TARGET_KEY = ["file_path", "sheet", "target"]


def evaluate_chains(cells: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Compute `number_value` and `depth` for formulas containing only cell references, + and -.

    Cached results are ignored and blank cells count as 0. Both columns are null if an operand is
    neither a number nor a chain formula, or if there is a circular reference. Nulls propagate to
    all dependent formulas.
    """
    is_pending = col("waiting")
    operands = _extract_operands(cells)
    tiled = operands.withColumn("tile", tile_of_cell(tile_rows))
    results = materialize(map_tiles(tiled, _evaluate_tile, _RESULT_SCHEMA), "chains")
    if not results.filter(is_pending).isEmpty():
        packed = pack_into_tiles(results.filter(is_pending), tile_rows).select(
            *CELL_KEY, "tile"
        )
        operands = operands.join(packed.hint("merge"), list(CELL_KEY))
        operands = materialize(operands, "chain-operands")
        results = results.filter(~is_pending).union(
            _resolve_dependencies(operands, results)
        )
    return results.select(*CELL_KEY, "number_value", "depth")


def _extract_operands(cells: DataFrame) -> DataFrame:
    """Return one row per operand with its `sign` and a `number` or `link` (neither if invalid)."""
    formula, term = col("formula"), col("term")
    terms = regexp_extract_all(formula, lit(f"[=+-]{ADDRESS}"), 0)
    references = (
        cells.filter(formula.rlike(_CHAIN_PATTERN))
        .select(
            *CELL_KEY, "row_num", "col_num", posexplode(terms).alias("place", "term")
        )
        .withColumn("sign", when(term.startswith("-"), -1.0).otherwise(1.0))
        .withColumn("target", substr(term, lit(2)))
        .drop("term")
    )
    content = struct(
        when(formula.isNull(), numeric_value()).alias("number"),
        formula.rlike(_CHAIN_PATTERN).alias("is_chain"),
    )
    targets = cells.select(*CELL_KEY, content).toDF(*_TARGET_KEY, "cell")
    return join_salted(references, targets, _TARGET_KEY, "left").select(
        *references.columns,
        when(isnull("cell"), 0.0).otherwise(col("cell.number")).alias("number"),
        when(col("cell.is_chain"), col("target")).alias("link"),
    )


def _resolve_dependencies(operands: DataFrame, initial_results: DataFrame) -> DataFrame:
    """Propagate values until convergence; formulas still pending then depend on a cycle."""
    is_pending = col("waiting")

    def get_resolved_values(results: DataFrame) -> DataFrame:
        value = struct("number_value", "depth", "waiting")
        return (
            results.filter(~is_pending)
            .select(*CELL_KEY, value)
            .toDF(*_TARGET_KEY, "handed")
        )

    target_keys = operands.select(_TARGET_KEY).distinct().hint("merge")
    initial_values = materialize(
        get_resolved_values(initial_results).join(
            target_keys, _TARGET_KEY, "left_semi"
        ),
        "anchors",
    )
    results = initial_results.filter(is_pending)
    previous_count = None
    pending_count = results.count()
    while pending_count not in (0, previous_count):
        pending_operands = operands.join(
            results.filter(is_pending).hint("merge"), list(CELL_KEY), "left_semi"
        )
        pending_operands = join_lookup(
            pending_operands,
            initial_values.union(get_resolved_values(results)),
            _TARGET_KEY,
            "left",
            operands,
        )
        evaluated = map_tiles(pending_operands, _evaluate_tile, _RESULT_SCHEMA)
        results = materialize(results.filter(~is_pending).union(evaluated), "chains")
        previous_count = pending_count
        pending_count = results.filter(is_pending).count()
    return results


def _evaluate_tile(formulas: dict[str, list[dict]]) -> dict[str, dict]:
    results = dict.fromkeys(formulas, _FAILED_RESULT)
    dependencies = {
        address: [row["link"] for row in rows] for address, rows in formulas.items()
    }
    for address in topological_sort(dependencies):
        results[address] = _sum_operands(
            sorted(formulas[address], key=itemgetter("place")), results
        )
    return {address: rows[0] | results[address] for address, rows in formulas.items()}


def _sum_operands(operands: list[dict], results: dict[str, dict]) -> dict:
    total, depth = 0.0, 0
    for operand in operands:
        result = {"number_value": operand["number"], "depth": 0, "waiting": False}
        if operand["link"] is not None:
            result = (
                results.get(operand["link"]) or operand.get("handed") or _PENDING_RESULT
            )
        if result["number_value"] is None:
            return _PENDING_RESULT if result["waiting"] else _FAILED_RESULT
        total += operand["sign"] * result["number_value"]
        depth = max(depth, result["depth"] + 1)
    return (
        {"number_value": total, "depth": depth, "waiting": False}
        if isfinite(total)
        else _FAILED_RESULT
    )
