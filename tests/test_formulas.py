import math
import random
import re
from functools import cache

import pytest

from lullwatch.formulas import evaluate
from lullwatch.formulas.chains import evaluate_chains
from lullwatch.formulas.evaluate import evaluate_missing
from lullwatch.operators.cells import (
    CellRequest,
    check_indicator_formulas,
    find_fill_down_gaps,
    lookup,
    may_be_requested,
)
from lullwatch.queries import workbooks
from tests.support import (
    CELLS_SCHEMA,
    assert_same_rows,
    cell,
    connect_duckdb,
    make_df,
    settings,
)


def evaluate_chains_recursively(cells: list[tuple]) -> list[tuple]:
    cells_by_key = {(row[0], row[1], row[3]): row[6:9] for row in cells}
    visiting = set()

    def is_chain(formula: str | None) -> bool:
        return bool(re.fullmatch(r"=[A-Z]+[0-9]+([+-][A-Z]+[0-9]+)*", formula or ""))

    @cache
    def evaluate_cell(key: tuple) -> tuple | None:
        value_type, literal, formula = cells_by_key.get(key, ("number", "0", None))
        if formula is None:
            is_finite_number = (
                value_type == "number" and literal and math.isfinite(float(literal))
            )
            return (float(literal), 0) if is_finite_number else None
        if key in visiting or not is_chain(formula):
            return None
        visiting.add(key)
        terms = [
            (sign, evaluate_cell((*key[:2], address)))
            for sign, address in re.findall(r"(\W)(\w+)", formula)
        ]
        visiting.remove(key)
        if not all(result for _, result in terms):
            return None
        total = sum(-number if sign == "-" else number for sign, (number, _) in terms)
        return total, 1 + max(depth for _, (_, depth) in terms)

    return [
        (*key, *(evaluate_cell(key) or (None, None)))
        for key in cells_by_key
        if is_chain(cells_by_key[key][2])
    ]


def test_stored_chains_match_recursive_reference(spark, data_dir):
    cells = (
        connect_duckdb(data_dir)
        .sql("SELECT * FROM workbook_cells ORDER BY row_num")
        .fetchall()
    )
    assert_same_rows(
        workbooks.evaluate_formula_chains(spark, data_dir),
        evaluate_chains_recursively(cells),
    )


@pytest.mark.parametrize("tile_rows", [4, 8192])
def test_chains_across_tiles_with_circular_references_and_invalid_operands(
    spark, tile_rows
):
    rng = random.Random(0)
    cells = [cell(f"A{row}", row % 7) for row in range(1, 600)]
    cells += [cell(f"B{row}", f"=A{row}-B{row - 1}") for row in range(1, 600)]
    cells += [cell(f"C{row}", f"=C{row % 37 + 1}+A1") for row in range(1, 38)]
    cells += [
        cell("D1", "=B599+C5"),
        cell("D2", "=B599-B599"),
        cell("D3", "=D3"),
        cell("D4", "text"),
    ]
    cells += [
        cell("D5", "=" + "+".join(f"B{row}" for row in range(9, 500, 7))),
        cell("D99", "=D5-A2"),
    ]
    for row in range(1, 90):
        terms = [
            rng.choice("AEE") + str(rng.randint(1, row + (row % 29 == 0)) - 1)
            for _ in range(3)
        ]
        cells.append(cell(f"E{row}", "={}+{}-{}".format(*terms) + "+D4" * (row == 70)))
    expected = evaluate_chains_recursively(cells)
    assert max(row[-1] or 0 for row in expected) == 600
    assert_same_rows(
        evaluate_chains(make_df(spark, cells, CELLS_SCHEMA), tile_rows), expected
    )


def test_evaluates_ranges_and_cross_sheet_references_and_reports_errors(spark):
    rng = random.Random(0)
    values_by_row = {
        row: rng.randrange(100) for row in rng.sample(range(1, 70_000), 900)
    }
    cells = [
        cell(f"AB{row}", value, sheet="It's long")
        for row, value in values_by_row.items()
    ]
    cells += [
        cell("AA5", "text", sheet="It's long"),
        cell("X1", "=1+1", cached=7),
        cell("X2", "#N/A"),
    ]
    cases = {
        "=X1*2": ("14", None),
        "=SUM(X1:X2)": ("#N/A", None),
        "=COUNTA('it''s LONG'!AA:AB)&\"B9\"": ("901B9", None),
        "=MAX('It''s long'!$AB:$AB)-MIN(Y1:Z9)": (
            str(max(values_by_row.values())),
            None,
        ),
        "=AVERAGE(Y1:Z9)": ("#DIV/0!", None),
        "=SUM(A1:A1)+A1": ("28", None),
        "=NOSUCH(1)": (None, "unknown function NOSUCH"),
        "=A7+1": (None, "depends on a formula that could not be computed"),
        "=A9": (None, "depends on a circle of formulas"),
        "=SUM(A10:A11)": (None, "depends on a circle of formulas"),
        "=A6>A1": ("TRUE", None),
        "=gone!A1": (None, "names a sheet that is missing or empty"),
    }
    for _ in range(150):
        bounds = [
            rng.choice([rng.choice(list(values_by_row)), 16 ** rng.randrange(5)])
            + rng.randrange(2)
            for _ in "ab"
        ]
        total = sum(
            value
            for row, value in values_by_row.items()
            if min(bounds) <= row <= max(bounds)
        )
        cases["=SUM('It''s long'!AA{}:AC{})".format(*bounds)] = (str(total), None)
    cells += [cell(f"A{row}", formula) for row, formula in enumerate(cases, start=1)]
    result_df = evaluate_missing(make_df(spark, cells, CELLS_SCHEMA), tile_rows=8)
    assert {
        row.formula: (row.cell_value, row.warning) for row in result_df.collect()
    } == cases


def test_computes_all_missing_results_in_stored_workbooks(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    cells_df = workbooks.read_workbook_values(spark, data_dir)
    results = {
        row[:3]: row
        for row in workbooks.evaluate_any_formula(spark, data_dir).collect()
    }
    unevaluated_df = cells_df.filter("resolution = 'unevaluated'").select(
        "file_path", "sheet", "address"
    )
    assert set(results) == set(unevaluated_df.collect())
    assert all(
        (row.cell_value is None) == (row.warning is not None)
        for row in results.values()
    )
    assert {row.warning for row in results.values()} <= {
        None,
        "depends on a circle of formulas",
    }
    # Cross-check against the two specialized evaluators, which compute the values independently.
    reference_rows = (
        check_indicator_formulas(cells_df)
        .unionByName(evaluate_chains(cells_df), True)
        .collect()
    )
    matched_pairs = [
        (results[row[:3]].cell_value, row)
        for row in reference_rows
        if row[:3] in results
    ]
    assert len(matched_pairs) > 0.9 * len(results)
    for value, reference in matched_pairs:
        if reference.number_value is not None:
            assert float(value) == pytest.approx(reference.number_value)
        elif reference.text_value is not None:
            assert value == reference.text_value


def test_fill_down_gaps_report_expected_formula(spark):
    formulas = {row: f"=(M{row - 1}+E{row})*E$2" for row in range(2, 12)}
    corrupted = formulas | {4: 17, 10: "=(M8+E10)*E$2"}
    cells = [
        cell(f"M{row}", content) for row, content in corrupted.items() if row != 11
    ]
    gaps_df = find_fill_down_gaps(
        make_df(spark, [*cells, cell("E11", 1)], CELLS_SCHEMA)
    )
    assert_same_rows(
        gaps_df.select("address", "problem", "expected_formula"),
        [
            ("M4", "overwritten", formulas[4]),
            ("M10", "different", formulas[10]),
            ("M11", "missing", formulas[11]),
        ],
    )


def test_running_total_across_hundreds_of_tiles(spark):
    cells = [cell(f"A{row}", f"={row}*2") for row in range(1, 2001)]
    cells += [cell(f"B{row}", f"=B{row - 1}+A{row}") for row in range(1, 2001)]
    result_df = evaluate_missing(
        make_df(spark, [*cells, cell("C1", "=MAX(B:B)/2")], CELLS_SCHEMA), tile_rows=8
    )
    values = {row.address: row.cell_value for row in result_df.collect()}
    assert all(values[f"B{row}"] == str(row * (row + 1)) for row in range(1, 2001))
    assert values["C1"] == "2001000"


def test_handles_skewed_cell_and_range_references(spark, eager_slicing):
    cells = [cell("Z1", 5), cell("Z2", 6)]
    for row in range(1, 301):
        cells += [cell(f"A{row}", row), cell(f"B{row}", f"=Z1+A{row}")]
        cells.append(cell(f"C{row}", f"=SUM(Z1:Z40)*B{row}"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = evaluate_missing(make_df(spark, cells, CELLS_SCHEMA).repartition(8))
        assert_same_rows(
            result_df.filter("address LIKE 'C%'").select("address", "cell_value"),
            [(f"C{row}", str(11 * (5 + row))) for row in range(1, 301)],
        )


@pytest.mark.parametrize("tile_rows", [4, 8192])
def test_tile_boundaries_do_not_affect_values_or_formatting(spark, tile_rows):
    row_numbers = range(8_180, 8_380)
    cells = [cell("B8178", 1), cell("B8179", 1), cell("M8179", 12_345_660)]
    for row in row_numbers:
        cells += [cell(f"A{row}", 1), cell(f"M{row}", f"=M{row - 1}+A{row}")]
        cells.append(cell(f"B{row}", f"=B{row - 1}+B{row - 2}-A{row}"))
    expected = [(f"B{row}", "1") for row in row_numbers]
    expected += [
        (f"M{row}", str(12_345_661 + offset)) for offset, row in enumerate(row_numbers)
    ]
    result_df = evaluate_missing(make_df(spark, cells, CELLS_SCHEMA), tile_rows)
    assert_same_rows(result_df.select("address", "cell_value"), expected)


@pytest.fixture
def interpreted(monkeypatch) -> list[set]:
    """Capture the addresses of the formulas sent to the general evaluator in each pass."""
    addresses_per_pass = []
    original_map_tiles = evaluate.map_tiles

    def map_tiles_spy(operands_df, *args):
        addresses_per_pass.append(
            {row.address for row in operands_df.select("address").collect()}
        )
        return original_map_tiles(operands_df, *args)

    monkeypatch.setattr(evaluate, "map_tiles", map_tiles_spy)
    return addresses_per_pass


def test_range_chain_takes_one_pass_and_known_patterns_skip_interpreter(
    spark, interpreted
):
    cells = [
        cell("M1", 1),
        cell("J1", "=(M1-A1)"),
        cell("K1", '=IF(M1=0, "TRUE", "FALSE")'),
    ]
    cells += [cell("L1", "=J1+M1"), cell("N1", "=SUM(J1:M1)&COUNTA(M2:XFD300)")]
    cells += [cell(f"M{row}", f"=MAX(M$1:M{row - 1})+1") for row in range(2, 202)]
    result_df = evaluate_missing(make_df(spark, cells, CELLS_SCHEMA)).select(
        "address", "cell_value"
    )
    expected_chain = [(f"M{row}", str(row)) for row in range(2, 202)] + [("N1", "4200")]
    assert_same_rows(
        result_df, [("J1", "1"), ("K1", "FALSE"), ("L1", "2"), *expected_chain]
    )
    assert interpreted == [{address for address, _ in expected_chain}]


def test_lookup_evaluates_only_required_formulas_and_reports_failures(
    spark, interpreted
):
    cells = [
        cell("A1", "=NOSUCH(1)", file="failing"),
        cell("A1", "=B1+B1", file="simple"),
    ]
    cells += [cell("Z9", "=2*3", file=name) for name in ("simple", "blank")]
    requests = [CellRequest("A1")]
    evaluated_df = evaluate.fill_missing_results(
        make_df(spark, cells, CELLS_SCHEMA), may_be_requested(requests)
    )
    assert_same_rows(
        lookup(evaluated_df, requests).select(
            "file_path", "cell_value", "resolution", "warning"
        ),
        [
            ("failing", None, "unevaluated", "unknown function NOSUCH"),
            ("simple", "0", "computed", None),
            ("blank", None, "blank", None),
        ],
    )
    assert interpreted == [{"A1"}]
