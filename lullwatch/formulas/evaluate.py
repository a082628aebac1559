"""Evaluate formulas with no cached result, including functions, ranges and cross-sheet references.

The two fill-down patterns, indicators and sum chains, are handled first by specialized evaluators.
For the rest, each pass joins pending formulas to the cells they reference, aggregates their ranges,
and evaluates every ready formula per tile. References and ranges within a tile resolve in the same
pass; a pending dependency in another sheet or tile requires an extra pass.
When a pass makes no progress, the remaining formulas depend on a circular reference.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from lullwatch.formulas import scalar
from lullwatch.formulas.chains import evaluate_chains
from lullwatch.formulas.ranges import PendingBlockIndex, summarize_ranges
from lullwatch.formulas.tiles import (
    TILE_ROWS,
    topological_sort,
    map_tiles,
    pack_into_tiles,
    tile_of_cell,
)
from lullwatch.functions.addresses import MAX_ROWS, OPERAND, STRING_LITERAL
from lullwatch.functions.cells import (
    CELL_KEY,
    effective_value,
    parse_finite_number,
    is_finite,
    format_cell_number,
)
from lullwatch.operators.cells import check_indicator_formulas, with_values
from lullwatch.operators.normalize import union_batches
from lullwatch.scale.joins import join_lookup, join_salted
from lullwatch.sources.scratch import materialize

_FORMULA_COLUMNS = [*CELL_KEY, "row_num", "col_num", "formula"]
_RESULT_SCHEMA = (
    "row_num int, col_num int, formula string, "
    "value_type string, cell_value string, warning string, waiting boolean, number double"
)
_TARGET_SHEET_KEY = ["file_path", "target_sheet"]
_BOUND_COLUMNS = ["top", "bottom", "left", "right"]
_CIRCULAR_REFERENCE_WARNING = "depends on a circle of formulas"
_VALUE_TYPES = {
    float: "number",
    str: "text",
    bool: "boolean",
    scalar.SheetError: "error",
}


def evaluate_missing(
    cells: DataFrame, tile_rows: int = TILE_ROWS, only: Column | None = None
) -> DataFrame:
    """Return `value_type`, `cell_value` and `warning` for each formula without a cached result.

    Operands use their effective value, so cached results are trusted. Errors such as #DIV/0! are
    treated as values. A formula that cannot be evaluated gets a null value and a warning.

    `only` is an optional predicate on `sheet` and `address`. If set, only matching formulas are
    returned, and evaluation of a workbook stops as soon as they are resolved.
    """
    is_pending = col("waiting")
    is_requested = lit(True) if only is None else only
    initial_state = cells.select(
        *_FORMULA_COLUMNS,
        "value_type",
        effective_value().alias("cell_value"),
        lit(None).cast("string").alias("warning"),
        (col("formula").isNotNull() & col("cached").isNull()).alias("waiting"),
    )
    known_cells, results = initial_state.filter(~is_pending), initial_state.filter(
        is_pending
    )
    shape_evaluators = [
        check_indicator_formulas,
        partial(evaluate_chains, tile_rows=tile_rows),
    ]
    previous_count = None
    while True:
        pending_count, requested_count = (
            results.filter(is_pending)
            .select(count("*"), count_if(is_requested))
            .first()
        )
        if requested_count == 0 or pending_count == previous_count:
            break
        active_results = results
        inactive_results = results.limit(0)
        if only is not None or previous_count is not None:
            # Filter to active workbooks: few contain a requested formula or need multiple passes.
            active_workbooks = (
                results.filter(is_pending & is_requested).select("file_path").distinct()
            )
            known_cells = materialize(
                join_lookup(known_cells, active_workbooks, "file_path", "semi"), "cells"
            )
            active_results, inactive_results = (
                join_lookup(results, active_workbooks, "file_path", how)
                for how in ("semi", "anti")
            )
        pending = active_results.filter(is_pending)
        unchanged = active_results.filter(~is_pending).union(inactive_results)
        grid = known_cells.union(active_results)
        if shape_evaluators:
            evaluated = _apply_shape_evaluator(pending, grid, shape_evaluators.pop(0))
        else:
            if previous_count is None:
                pending = pending.withColumn("tile", tile_of_cell(tile_rows))
            else:
                pending = pack_into_tiles(pending, tile_rows)
            previous_count = pending_count
            evaluated = map_tiles(
                _resolve_operands(pending, grid), _evaluate_tile, _RESULT_SCHEMA
            )
        formatted_value = coalesce(format_cell_number(col("number")), "cell_value")
        evaluated = evaluated.withColumn("cell_value", formatted_value).select(
            unchanged.columns
        )
        results = materialize(unchanged.union(evaluated), "formula-results")
    return results.filter(is_requested).select(
        *CELL_KEY,
        "formula",
        "value_type",
        "cell_value",
        when(is_pending, _CIRCULAR_REFERENCE_WARNING)
        .otherwise(col("warning"))
        .alias("warning"),
    )


def fill_missing_results(cells: DataFrame, only: Column | None = None) -> DataFrame:
    """Fill in missing `cached` results, as if the workbooks had been recalculated and saved.

    Filled cells have `resolution` 'computed'. Formulas that cannot be evaluated get a `warning`.
    """
    results = evaluate_missing(cells, only=only).select(
        *CELL_KEY,
        col("value_type").alias("result_type"),
        col("cell_value").alias("result"),
        "warning",
    )
    filled = cells.join(results, list(CELL_KEY), "left").withColumns(
        {
            "cached": coalesce("cached", "result"),
            "value_type": coalesce("result_type", "value_type"),
        }
    )
    source = when(col("result").isNotNull(), "computed").otherwise(col("resolution"))
    resolved = with_values(filled.select(*cells.columns, "warning", "result"))
    return resolved.withColumn("resolution", source).drop("result")


def _apply_shape_evaluator(
    formulas: DataFrame, cells: DataFrame, evaluator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run the evaluator for one formula pattern and join its results to `formulas`."""
    current_cells = cells.withColumns(
        {
            "literal": col("cell_value"),
            "formula": when(col("waiting"), col("formula")),
            "cached": lit(None).cast("string"),
        }
    )
    results = evaluator(current_cells)
    number = when(is_finite(col("number_value")), col("number_value"))
    text = (
        col("text_value")
        if "text_value" in results.columns
        else lit(None).cast("string")
    )
    value_type = when(number.isNotNull(), "number").when(text.isNotNull(), "text")
    return formulas.join(results, list(CELL_KEY), "left").withColumns(
        {
            "value_type": value_type,
            "cell_value": text,
            "number": number,
            "waiting": value_type.isNull(),
        }
    )


def _resolve_operands(formulas: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per formula and distinct `operand`, with the operand's value and status."""
    grid = cells.select(
        "file_path",
        lower("sheet").alias("target_sheet"),
        col("col_num").alias("target_col"),
        col("row_num").alias("target_row"),
        col("address").alias("target"),
        "value_type",
        "cell_value",
        "waiting",
        col("warning").isNotNull().alias("failed"),
    )
    sheet_widths = grid.groupBy(_TARGET_SHEET_KEY).agg(
        F.max("target_col").alias("sheet_width")
    )
    references = join_lookup(
        _extract_references(formulas), sheet_widths, _TARGET_SHEET_KEY, "left"
    )
    is_same_sheet = col("target_sheet") == lower("sheet")
    is_range = coalesce(col("target").contains(":"), lit(False))
    cell_refs = join_salted(
        references.filter(~is_range), grid, [*_TARGET_SHEET_KEY, "target"], "left"
    )
    cell_refs = cell_refs.select(
        *references.columns,
        when(is_same_sheet, col("target")).alias("link"),
        "value_type",
        "cell_value",
        when(
            col("value_type") == "number", parse_finite_number(col("cell_value"))
        ).alias("number"),
        "waiting",
        "failed",
    )
    range_refs = _with_bounds(references.filter(is_range))
    range_stats = summarize_ranges(range_refs, range_refs.columns, grid)
    range_stats = range_stats.fillna(
        0, ["total", "numbers", "filled", "waiting"]
    ).select(
        *references.columns,
        struct(*scalar.Span._fields).alias("span"),
        when(is_same_sheet & (col("waiting") > 0), array(*_BOUND_COLUMNS)).alias(
            "bounds"
        ),
        col("waiting").alias("waiting_cells"),
        (col("waiting") > 0).alias("waiting"),
        "failed",
    )
    return union_batches(cell_refs, range_stats).drop("target_sheet", "target")


def _extract_references(formulas: DataFrame) -> DataFrame:
    """Extract each formula's operands and split them into lowercase `target_sheet` and `target`."""
    matches = regexp_extract_all("formula", lit(f"{STRING_LITERAL}|({OPERAND})"), 1)
    operand = col("operand")
    sheet_name = replace(
        regexp_extract(operand, r"(?s)\A('?)(.*)\1!", 2), lit("''"), lit("'")
    )
    return formulas.select(
        *_FORMULA_COLUMNS,
        "tile",
        explode_outer(array_distinct(array_remove(matches, ""))).alias("operand"),
    ).withColumns(
        {
            "target_sheet": lower(
                when(operand.contains("!"), sheet_name).otherwise(col("sheet"))
            ),
            "target": replace(substring_index(operand, "!", -1), lit("$")),
        }
    )


def _with_bounds(ranges: DataFrame) -> DataFrame:
    def parse_column(corner: Column) -> Column:
        letters = lpad(regexp_extract(corner, "[A-Z]+", 0), 3, "@")
        return sum(
            (F.ascii(substring(letters, 3 - i, 1)) - ord("@")) * 26**i for i in range(3)
        )

    def parse_row(corner: Column, default: int) -> Column:
        number = regexp_extract(corner, "[0-9]+", 0).try_cast("int")
        return greatest(coalesce(number, lit(default)), lit(1))

    first, last = (substring_index("target", ":", end) for end in (1, -1))
    rows = (parse_row(first, 1), parse_row(last, MAX_ROWS))
    columns = (parse_column(first), parse_column(last))
    sheet_width = zeroifnull("sheet_width")
    return ranges.withColumns(
        {
            "top": least(*rows),
            "bottom": greatest(*rows),
            "left": least(*columns),
            "right": greatest(least(*columns), least(greatest(*columns), sheet_width)),
        }
    )


def _evaluate_tile(formulas: dict[str, list[dict]]) -> dict[str, dict]:
    results = dict.fromkeys(
        formulas, {"warning": _CIRCULAR_REFERENCE_WARNING, "waiting": False}
    )
    dependencies = {
        address: [row["link"] for row in rows] for address, rows in formulas.items()
    }
    block_index = PendingBlockIndex(
        {key: (r["col_num"], r["row_num"]) for key, (r, *_) in formulas.items()}
    )
    for address, rows in formulas.items():
        for row in (row for row in rows if row["bounds"]):
            covering_blocks = dict(block_index.cover(*row["bounds"]))
            if sum(covering_blocks.values()) == row["waiting_cells"]:
                row["parts"] = list(covering_blocks)
                dependencies[address] += covering_blocks

    def resolve_operand(row: dict) -> dict:
        if "parts" in row:
            return row | _merged(
                [row | {"waiting": False}, *map(results.get, row["parts"])]
            )
        return row | results.get(row["link"], {})

    for key in topological_sort(dependencies | block_index.halves):
        if key in formulas:
            results[key] = _evaluate_formula(list(map(resolve_operand, formulas[key])))
        else:
            results[key] = _merged(
                [results[child] for child in block_index.halves[key]]
            )
    return {
        address: {name: rows[0][name] for name in _FORMULA_COLUMNS} | results[address]
        for address, rows in formulas.items()
    }


def _merged(partial_results: list[dict]) -> dict:
    """Merge partial results into the result for a whole range."""
    flags = {
        flag: any(result.get(flag) for result in partial_results)
        for flag in ("waiting", "failed")
    }
    if any(flags.values()):
        return flags
    return flags | {
        "span": scalar.merged_span(
            list(map(_get_operand_value, partial_results)), tolerant=True
        )
    }


def _evaluate_formula(rows: list[dict]) -> dict:
    """Evaluate one formula, returning operand-row fields so dependents can use the result."""
    operands = [row for row in rows if row["operand"]]
    try:
        if not all(row["sheet_width"] for row in operands):
            raise scalar.Unsupported("names a sheet that is missing or empty")
        if any(row["failed"] for row in operands):
            raise scalar.Unsupported("depends on a formula that could not be computed")
        if any(row["waiting"] for row in operands):
            return {"waiting": True}
        value = scalar.evaluate(
            rows[0]["formula"], {r["operand"]: _get_operand_value(r) for r in operands}
        )
    except scalar.Unsupported as exc:
        return {"warning": str(exc), "failed": True, "waiting": False}
    return {
        "value_type": _VALUE_TYPES[type(value)],
        "cell_value": str(value).upper() if isinstance(value, bool) else str(value),
        "number": value if isinstance(value, float) else None,
        "waiting": False,
    }


def _get_operand_value(operand: dict) -> scalar.Value:
    if span := operand.get("span"):
        return scalar.Span(**span) if isinstance(span, dict) else span
    text = operand["cell_value"]
    if text is not None and operand["value_type"] == "error":
        return scalar.SheetError(text)
    if text is not None and operand["value_type"] == "boolean":
        return text == "TRUE"
    return text if operand["number"] is None else operand["number"]
