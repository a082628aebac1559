import zipfile
from contextlib import suppress
from datetime import datetime

import pytest
from pyspark.sql.functions import desc, lit

from lullwatch.functions.addresses import column_letters, column_number, shift_formula
from lullwatch.operators.reconcile import reconcile_pair_sheets
from lullwatch.plans.loading import load_workbooks
from lullwatch.queries import workbooks
from lullwatch.sources.folders import read_files
from lullwatch.sources.workbook_input import parse_workbooks
from lullwatch.sources.workbook_output import Sheet, write_workbooks
from tests.support import (
    CELLS_SCHEMA,
    assert_same_rows,
    cell,
    day,
    connect_duckdb,
    make_df,
    workbook,
    read_workbook_grid,
)


def test_workbook_parsing_matches_reference_reader(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = []
    for path, content in (
        connect_duckdb(data_dir)
        .sql("SELECT file_path, file_bytes FROM workbook_files")
        .fetchall()
    ):
        with suppress(zipfile.BadZipFile):
            for sheet, grid in read_workbook_grid(content).items():
                expected += [
                    (path, sheet, *coords, *cell_data)
                    for coords, cell_data in grid.items()
                ]
    converters = {
        "number": float,
        "boolean": lambda text: text == "TRUE",
        None: lambda _: None,
    }
    cells_df = workbooks.read_workbook_values(spark, data_dir)
    assert_same_rows(
        [
            (
                row.file_path,
                row.sheet,
                row.row_num,
                row.col_num,
                converters.get(row.value_type, str)(row.cell_value),
                row.formula,
            )
            for row in cells_df.collect()
        ],
        expected,
    )
    scanned_df = workbooks.scan_workbook_cells(spark, data_dir).filter(
        "verdict = 'loaded'"
    )
    assert_same_rows(
        scanned_df.select(cells_df.columns[:-2]),
        cells_df.drop("cell_value", "resolution"),
    )


def test_loads_all_cell_types_and_reports_malformed_workbooks(spark, tmp_path):
    values_xml = (
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c><v>1.50E+3</v></c><c r="D2" s="1"/>'
        '<c r="AA2" t="b"><v>1</v></c></row>'
        '<row><c t="e"><v>#N/A</v></c><c t="inlineStr"><is><t> a_x000D_&amp;\n</t></is></c>'
        '<c t="s"><v>0</v></c></row>'
    )
    formulas_xml = (
        '<row r="1"><c r="A1"><f t="shared" si="0" ref="A1:A2">B1+$B$1</f><v>0</v></c>'
        '<c r="B1" t="str"><f>""</f><v></v></c></row>'
        '<row r="2"><c r="A2"><f t="shared" si="0"/></c></row>'
    )
    shared_strings_xml = "<si><t/></si><si><r><t>in </t></r><r><t>pieces</t></r><rPh><t>hint</t></rPh></si>"
    valid_workbook = workbook(
        {"values": values_xml, "sums &amp; co": formulas_xml},
        shared_strings_xml,
        active=1,
    )
    # Every file except good.xlsx is intentionally malformed.
    files = {
        "good.xlsx": valid_workbook,
        "cut.xlsx": valid_workbook[:-40],
        "empty.xlsx": b"",
        "bad second sheet.xlsx": workbook(
            {"a": values_xml, "b": "<row>"}, shared_strings_xml
        ),
        "no sheets.xlsx": workbook({}),
        "lost string.xlsx": workbook({"a": values_xml}),
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    load_result = load_workbooks(spark, tmp_path / "in", tmp_path / "out")
    columns = [
        "sheet",
        "is_active_sheet",
        "address",
        "value_type",
        "formula",
        "cell_value",
        "resolution",
    ]
    assert_same_rows(
        load_result.rows().select(columns),
        [
            ("values", False, "A2", "text", None, "in pieces", "literal"),
            ("values", False, "B2", "number", None, "1.50E+3", "literal"),
            ("values", False, "AA2", "boolean", None, "TRUE", "literal"),
            ("values", False, "A3", "error", None, "#N/A", "literal"),
            ("values", False, "B3", "text", None, " a\r&\n", "literal"),
            ("values", False, "C3", "text", None, "", "literal"),
            ("sums & co", True, "A1", "number", "=B1+$B$1", "0", "cached"),
            ("sums & co", True, "B1", None, '=""', None, "unevaluated"),
            ("sums & co", True, "A2", None, "=B2+$B$1", None, "unevaluated"),
        ],
    )
    assert_same_rows(
        load_result.malformed_files(),
        [(name,) for name in files if name != "good.xlsx"],
    )


def test_long_sheets_split_across_files_and_text_round_trips(spark, tmp_path):
    texts = [
        "",
        " <a> & b ",
        "line\r\nbreak",
        "\x00\x01￾",
        "_x0041_x0042_",
        "=1+1",
        "😀",
        "x" * 50_000,
    ]
    df = make_df(spark, enumerate(texts), "n int, text string")
    sheets = [
        Sheet("all", df),
        Sheet("few", df.filter("n < 2")),
        Sheet("none", df.limit(0)),
    ]
    for max_rows in (2, 3):
        manifest_df = write_workbooks(
            sheets, lit("../a"), [desc("n")], tmp_path, max_rows=max_rows
        )
    assert_same_rows(
        manifest_df.select("sheet", "row_count"), [("all", 8), ("few", 2), ("none", 0)]
    )
    # The first run wrote a fourth file, which must not appear in the second run's output.
    current_dir = tmp_path / (tmp_path / "CURRENT.txt").read_text()
    file_names = sorted(
        (path.name for path in current_dir.iterdir()),
        key=lambda name: (len(name), name),
    )
    assert len(file_names) == 3
    assert manifest_df.first().file_path == str(current_dir / file_names[0])
    cells_df = parse_workbooks(read_files(spark, current_dir)).filter(
        "sheet = 'all' AND col_num = 2"
    )
    assert_same_rows(
        cells_df.filter("row_num > 1").select("file_path", "row_num", "literal"),
        [
            (file_names[index // 3], index % 3 + 2, text)
            for index, text in enumerate(reversed(texts))
        ],
    )


def test_detects_date_cells_by_number_format(spark):
    format_codes = [
        "dd/mm/yyyy",
        "[hh]:mm:ss",
        '0 "days"',
        "[Red]0\\d",
        "0;yyyy",
        '";"[$-F800]YY',
    ]
    number_formats = (
        f"<numFmt numFmtId='{n}' formatCode='{code}'/>"
        for n, code in enumerate(format_codes, 164)
    )
    cell_formats = (f"<xf numFmtId='{n}'/>" for n in (0, 14, 46, *range(164, 170)))
    styles_xml = f"<numFmts>{''.join(number_formats)}</numFmts><cellXfs>{''.join(cell_formats)}</cellXfs>"
    timestamps_by_serial = {
        "0.5": None,
        "1": datetime(1900, 1, 1),
        "59": datetime(1900, 2, 28),
        "61.00000001": datetime(1900, 3, 1, microsecond=1000),
        "2958465.5": datetime(9999, 12, 31, 12),
        "2958466": None,
        "1E+300": None,
    }
    style_cells_xml = "".join(
        f'<c s="{style}"><v>45352.25</v></c>' for style in range(9)
    )
    serial_cells_xml = "".join(
        f'<c s="1"><v>{serial}</v></c>' for serial in timestamps_by_serial
    )
    non_numeric_cells_xml = '<c s="1" t="str"><v>45352</v></c><c s="1"><f>A1</f></c>'
    sheets_1904 = {"s": '<row><c s="1"><f>1+1</f><v>2</v></c></row>'}
    sheets_1900 = {
        "s": f"<row>{style_cells_xml}</row><row>{serial_cells_xml}{non_numeric_cells_xml}</row>"
    }
    files = [
        ("a", workbook(sheets_1900, styles=styles_xml)),
        ("b", workbook(sheets_1904, styles=styles_xml, properties='date1904="1"')),
    ]
    cells_df = parse_workbooks(
        make_df(spark, files, "file_path string, file_bytes binary")
    )
    expected = [(address, datetime(2024, 3, 1, 6)) for address in ("B1", "D1", "I1")]
    expected += [
        (f"{column}2", timestamp)
        for column, timestamp in zip("ABCDEFG", timestamps_by_serial.values())
    ]
    dates_df = cells_df.filter("date_system IS NOT NULL").select("address", "cell_time")
    assert_same_rows(dates_df, [*expected, ("A1", datetime(1904, 1, 3))])


def test_reconciles_pairs_sheet_with_run_sheet_in_same_workbook(spark):
    def make_sheet_cells(
        file_path: str, sheet_name: str, rows: list[tuple]
    ) -> list[tuple]:
        header = "territory_uid", "id", "updated_at", "item_scraped_count"
        header += "updated_at_last", "item_scraped_count_last"
        return [
            cell(f"{column}{row_num}", value, sheet=sheet_name, file=file_path)
            for row_num, row in enumerate([header, *rows], start=1)
            for column, value in zip("ABCDEF", row)
        ]

    runs = [("T", 1, 45352, 25), ("T", 2, 45353, 0), ("lone", 3, 45352, 1)]
    pairs = [(*row, 45353, 0) for row in runs[:2]]
    cells = make_sheet_cells("right", "collects", runs) + make_sheet_cells(
        "right", "pairs", pairs[::-1]
    )
    cells += make_sheet_cells("wrong", "collects", runs) + make_sheet_cells(
        "wrong", "pairs", [pairs[0]] * 3
    )
    cells += make_sheet_cells("no pairs", "collects", [*runs, ("T", 4, 45360, 7)])
    assert_same_rows(
        reconcile_pair_sheets(make_df(spark, cells, CELLS_SCHEMA)),
        [
            ("wrong", "sheet", "T", 1, day(1), 25, day(2), 0, 2),
            ("wrong", "code", "T", 2, day(2), 0, day(2), 0, 1),
        ],
    )


def test_column_letters():
    assert [column_letters(n) for n in (1, 26, 27, 702, 703, 16384)] == [
        "A",
        "Z",
        "AA",
        "ZZ",
        "AAA",
        "XFD",
    ]
    assert all(column_number(column_letters(n)) == n for n in range(1, 16385))


@pytest.mark.parametrize(
    ("formula", "moved"),
    [
        ("A1+$A1+A$1+$A$1", "B3+$A3+B$1+$A$1"),
        ('LOG10(Z9)&"A1"', 'LOG10(AA11)&"A1"'),
        ("SUM(Q1!A1:B2,'A1 b'!C:$D)", "SUM(Q1!B3:C4,'A1 b'!D:$D)"),
    ],
)
def test_shift_formula_adjusts_only_relative_references(formula, moved):
    assert shift_formula(formula, rows=2, columns=1) == moved
