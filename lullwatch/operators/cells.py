"""Query many workbooks at once using a long-format table with one row per cell.

A cell is identified by `file_path`, `sheet` and `address`. Operations are keyed by cell or by row,
so a very large sheet is distributed across many tasks.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    inline,
    isnull,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from lullwatch.functions.cells import (
    ADDRESS,
    CELL_KEY,
    effective_value,
    parse_finite_number,
    format_cell_boolean,
    numeric_value,
    resolution,
    serial_to_time,
)
from lullwatch.functions.runs import parse_unsigned_int
from lullwatch.operators.detector import DEFAULT_THRESHOLDS
from lullwatch.scale.joins import join_lookup, join_salted, join_skewed
from lullwatch.scale.tuning import aggregate_records
from lullwatch.schemas import RUN_COLUMNS

_SHEET_KEY = ["file_path", "sheet"]


class CellRequest(NamedTuple):
    """A cell to fetch from every workbook. `sheet` defaults to each workbook's active sheet."""

    address: str
    sheet: str | None = None


def with_values(cells: DataFrame) -> DataFrame:
    """Add each cell's effective `cell_value` and a `resolution` column identifying its source."""
    return cells.withColumns(
        {"cell_value": effective_value(), "resolution": resolution()}
    )


def may_be_requested(requests: Sequence[CellRequest]) -> Column:
    """Build a predicate matching any request's address and, if specified, its sheet."""
    predicates = (
        (col("address") == address)
        & (lit(True) if sheet is None else col("sheet") == sheet)
        for address, sheet in requests
    )
    return reduce(operator.or_, predicates, lit(False))


def lookup(cells: DataFrame, requests: Sequence[CellRequest]) -> DataFrame:
    """Return one row per workbook and request (numbered from 1); missing cells resolve as 'blank'.

    Recalculated cells keep their existing `resolution` and `warning`.
    """
    if not requests:
        raise ValueError("Give at least one request")
    active_sheet = F.min(when(col("is_active_sheet"), col("sheet")))
    request_structs = [
        struct(
            lit(request_no).alias("request_no"),
            coalesce(lit(request.sheet), "active").alias("sheet"),
            lit(request.address).alias("address"),
        )
        for request_no, request in enumerate(requests, start=1)
    ]
    candidates = cells.filter(may_be_requested(requests))
    candidates = (
        candidates if "resolution" in cells.columns else with_values(candidates)
    )
    optional_cols = {"warning"} & set(cells.columns)
    return (
        cells.groupBy("file_path")
        .agg(active_sheet.alias("active"))
        .select("file_path", inline(array(*request_structs)))
        .join(candidates, list(CELL_KEY), "left")
        .select(
            "file_path",
            "request_no",
            "sheet",
            "address",
            "cell_value",
            "resolution",
            *optional_cols,
        )
        .fillna({"resolution": "blank"})
    )


def check_indicator_formulas(
    cells: DataFrame,
    active_above: int = DEFAULT_THRESHOLDS.active_above,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Recompute the three indicator formulas and return those with an absent or stale cached value.

    Blank operands are treated as 0, as in a spreadsheet. Non-numeric operands give a null result.
    """
    formula = col("formula")
    cached = col("cached")
    is_difference = formula.rlike(rf"\A=\({ADDRESS}-{ADDRESS}\)\z")
    is_flag = formula.rlike(
        rf'\A=IF\({ADDRESS}(?:=0|>{active_above}), "TRUE", "FALSE"\)\z'
    )
    operands = regexp_extract_all(formula, lit(ADDRESS), 0)
    resolved = formulas = cells.filter(is_difference | is_flag).select(
        *CELL_KEY, formula, cached, operands.alias("operands")
    )
    operand_values = cells.select(
        *_SHEET_KEY,
        col("address").alias("operand"),
        struct(numeric_value().alias("number")).alias("cell"),
    )
    # A flag formula has a single operand, which is used as both `first` and `last`.
    for name, index in (("first", 1), ("last", -1)):
        operand = try_element_at("operands", lit(index))
        resolved, references = (
            df.withColumn("operand", operand) for df in (resolved, formulas)
        )
        resolved = (
            join_salted(
                resolved,
                operand_values,
                [*_SHEET_KEY, "operand"],
                "left",
                sample_from=references,
            )
            .withColumn(name, when(isnull("cell"), 0.0).otherwise(col("cell.number")))
            .drop("cell")
        )
    first = col("first")
    number = col("number_value")
    text = col("text_value")
    is_subtraction = formula.startswith("=(")
    flag_value = when(formula.contains(">"), first > active_above).otherwise(first == 0)
    within_tolerance = coalesce(
        F.abs(parse_finite_number(cached) - number) <= tolerance, lit(False)
    )
    is_stale = (number.isNotNull() & ~within_tolerance) | (text != cached)
    return (
        resolved.withColumn("number_value", when(is_subtraction, first - col("last")))
        .withColumn(
            "text_value",
            when(~is_subtraction & first.isNotNull(), format_cell_boolean(flag_value)),
        )
        .filter(cached.isNull() | is_stale)
        .select(
            *CELL_KEY,
            number,
            text,
            when(cached.isNull(), "absent").otherwise("stale").alias("cache_state"),
        )
    )


def find_fill_down_gaps(cells: DataFrame) -> DataFrame:
    """Find cells where a filled-down formula is 'missing', 'overwritten' or 'different'.

    A column counts as filled down if most of the sheet's data rows, and at least two, have the
    same formula after converting row numbers to relative offsets. `expected_formula` is that
    formula adjusted to the row of the gap.
    """
    row_regex = r"(?<=[A-Z])[0-9]+"
    formula, row = col("formula"), col("row")
    row_offsets = transform(
        regexp_extract_all(formula, lit(row_regex), 0),
        lambda digits: digits.try_cast("bigint") - row,
    )
    pattern = struct(
        split(formula, row_regex).alias("texts"), row_offsets.alias("distances")
    )
    expected_parts = zip_with(
        "usual.texts",
        "usual.distances",
        lambda text, offset: concat_ws("", text, row + offset),
    )
    data_cells = (
        cells.filter(col("address").rlike(rf"\A{ADDRESS}\z"))
        .select(
            *_SHEET_KEY,
            rtrim("address", lit("0123456789")).alias("column"),
            regexp_extract("address", row_regex, 0).try_cast("bigint").alias("row"),
            formula,
        )
        .filter(row > 1)
    )
    data_rows = data_cells.select(*_SHEET_KEY, row).distinct()
    row_counts = data_rows.groupBy(_SHEET_KEY).agg(count("*").alias("height"))
    pattern_count = col("count")
    patterns = (
        data_cells.filter(formula.isNotNull())
        .groupBy(*_SHEET_KEY, "column", pattern.alias("usual"))
        .count()
    )
    # Skip fully filled columns, which have no gaps. For the others, the join with the data rows
    # produces fewer than twice as many rows as the column has formulas.
    columns_with_gaps = (
        join_skewed(patterns.filter(pattern_count >= 2), row_counts, _SHEET_KEY)
        .filter((2 * pattern_count > col("height")) & (pattern_count < col("height")))
        .select(*_SHEET_KEY, "column", "usual")
    )
    problem = when(formula.isNull(), "overwritten").otherwise("different")
    return (
        join_lookup(data_rows, columns_with_gaps, _SHEET_KEY, sample_from=cells)
        .join(
            data_cells.withColumn("problem", problem),
            [*_SHEET_KEY, "column", "row"],
            "left",
        )
        .filter(~pattern.eqNullSafe(col("usual")))
        .select(
            *_SHEET_KEY,
            concat("column", row).alias("address"),
            "problem",
            formula,
            array_join(expected_parts, "").alias("expected_formula"),
        )
        .fillna({"problem": "missing"})
    )


def diff_revisions(
    cells: DataFrame, before_prefix: str = "sent/", after_prefix: str = "returned/"
) -> DataFrame:
    """Return cells whose formula or literal differs between copies of a workbook in two folders."""
    path = col("file_path")
    is_after = col("is_after")
    old = col("old_content")
    new = col("new_content")
    name_start = (
        when(path.startswith(after_prefix), len(after_prefix)).otherwise(
            len(before_prefix)
        )
        + 1
    )
    revisions = cells.filter(
        path.startswith(before_prefix) | path.startswith(after_prefix)
    ).select(
        substr(path, name_start).alias("workbook"),
        path.startswith(after_prefix).alias("is_after"),
        "sheet",
        "address",
        coalesce("formula", "literal").alias("content"),
    )
    in_both = (bool_or(is_after) & bool_or(~is_after)).alias("in_both")
    common_workbooks = (
        revisions.groupBy("workbook").agg(in_both).filter("in_both").select("workbook")
    )
    changes = aggregate_records(
        revisions,
        ["workbook", "sheet", "address"],
        F.max(when(~is_after, col("content"))).alias("old_content"),
        F.max(when(is_after, col("content"))).alias("new_content"),
    ).filter(~old.eqNullSafe(new))
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return join_lookup(
        changes, common_workbooks, "workbook", "left_semi", sample_from=revisions
    ).select("workbook", "sheet", "address", change_kind.alias("change_kind"), old, new)


def extract_sheet_records(
    cells: DataFrame, sheet: str, headers: Sequence[str]
) -> DataFrame:
    """Pivot the named sheet of every workbook into records, with a string column per header.

    Headers are matched in row 1 of each file, so column order may vary. If a header is
    duplicated, the leftmost column is used.
    """
    cell_values = cells.filter(col("sheet") == sheet).select(
        "file_path", "row_num", "col_num", "address", effective_value().alias("value")
    )
    header_positions = (
        cell_values.filter(col("row_num") == 1)
        .groupBy("file_path", "col_num")
        .agg(min_by("value", "address").alias("heading"))
        .filter(col("heading").isin(list(headers)))
        .groupBy("file_path", "heading")
        .agg(F.min("col_num").alias("col_num"))
    )
    fields = [
        min_by("value", when(col("heading") == name, col("address"))).alias(name)
        for name in headers
    ]
    data_cells = cell_values.filter(col("row_num") > 1)
    cells_with_headers = join_lookup(
        data_cells, header_positions, ["file_path", "col_num"], "left"
    )
    return aggregate_records(cells_with_headers, ["file_path", "row_num"], *fields)


def sheet_runs(
    cells: DataFrame, sheet: str = "collects", headers: Sequence[str] = RUN_COLUMNS
) -> DataFrame:
    """Extract run records from all workbooks, parsing the timestamp, id and item count columns."""
    typed_cols = {}
    for name in headers:
        if name.startswith("updated_at"):
            typed_cols[name] = serial_to_time(parse_finite_number(col(name)))
        elif name == "id" or name.startswith("item_scraped_count"):
            typed_cols[name] = parse_unsigned_int(col(name), max_digits=18)
    return extract_sheet_records(cells, sheet, headers).withColumns(typed_cols)
