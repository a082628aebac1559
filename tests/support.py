"""Helpers for building small inputs and comparing results."""

import csv
import io
import math
import zipfile
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from xml.dom import minidom

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lullwatch.functions.addresses import split_address
from lullwatch.queries.catalog import load_sql_statements
from lullwatch.sources import tables

RUNS_SCHEMA = (
    "updated_at timestamp_ntz, website string, territory_uid string, id bigint, "
    "item_scraped_count bigint, finish_reason string, status string"
)
CELLS_SCHEMA = (
    "file_path string, sheet string, is_active_sheet boolean, address string, row_num int, "
    "col_num int, value_type string, literal string, formula string, cached string"
)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_write(table: tables.Table):
    """Make writes to the table fail at the publish step, after the data files are written."""
    original_publish = tables.publish_file

    def failing_publish(folder: str, name: str):
        if folder == table.path:
            raise OSError("stopped for the test")
        return original_publish(folder, name)

    with patch.object(tables, "publish_file", failing_publish):
        yield


def make_arrow_table(rows: Iterable[tuple], schema: str | StructType) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def day(day_number: float) -> datetime:
    """Convert a fractional day number to a timestamp, where day 1 is 2024-03-01 00:00."""
    return datetime(2024, 3, 1) + timedelta(days=day_number - 1)


def run(
    uid: str | None,
    run_id: int | None,
    run_time: float | datetime | None,
    item_count: int | None,
):
    updated_at = day(run_time) if isinstance(run_time, int | float) else run_time
    return (
        updated_at,
        "https://town.example/",
        uid,
        run_id,
        item_count,
        "finished",
        "success",
    )


def cell(
    address: str, content, cached=None, sheet: str = "data", file: str = "book.xlsx"
):
    """Build a cell table row. A leading "=" marks a formula and a leading "#" marks an error."""
    is_formula = isinstance(content, str) and content.startswith("=")
    value = cached if is_formula else content
    value_type = {bool: "boolean", int: "number", float: "number", str: "text"}.get(
        type(value)
    )
    text = (
        None
        if value is None
        else str(value).upper() if value_type == "boolean" else str(value)
    )
    if value_type == "text" and text.startswith("#"):
        value_type = "error"
    content_fields = (None, content, text) if is_formula else (text, None, None)
    return (
        file,
        sheet,
        sheet == "data",
        address,
        *split_address(address),
        value_type,
        *content_fields,
    )


def workbook(
    sheets: dict[str, str],
    shared_strings: str = "",
    active: int | None = None,
    styles: str = "",
    properties: str = "",
) -> bytes:
    """Build an XLSX file from raw XML for each sheet's rows and the shared strings.

    Sheet files are numbered in reverse, so a reader must resolve the relationships to find them.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships(*targets: tuple[str, str]) -> str:
        relationships = [
            f'<Relationship Id="r{index}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    sheet_paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name="{title}" r:id="r{index}"/>' for index, title in enumerate(sheets)
    )
    view_xml = (
        ""
        if active is None
        else f'<bookViews><workbookView activeTab="{active}"/></bookViews>'
    )
    members = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><workbookPr {properties}/>'
            f"{view_xml}<sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(
            *[("worksheet", sheet_path) for sheet_path in sheet_paths],
            ("sharedStrings", "/xl/texts.xml"),
            ("styles", "looks.xml"),
        ),
        "xl/looks.xml": f"<styleSheet {main_xmlns}>{styles}</styleSheet>",
        "xl/texts.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    for sheet_path, rows in zip(sheet_paths, sheets.values(), strict=True):
        members[f"xl/{sheet_path}"] = (
            f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in members.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def read_workbook_grid(content: bytes) -> dict[str, dict[tuple[int, int], tuple]]:
    """Parse XLSX into {sheet: {(row, column): (typed value, formula)}} as a minimal reference."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(member: str, tag: str) -> list:
        exists = member in archive.namelist()
        return (
            minidom.parseString(archive.read(member)).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    parsers = {
        "": float,
        "b": lambda raw: raw == "1",
        "s": lambda raw: shared_strings[int(raw)],
    }
    paths_by_rel_id = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    grids_by_sheet = {}
    for sheet in read_elements("xl/workbook.xml", "sheet"):
        grid = grids_by_sheet[sheet.getAttribute("name")] = {}
        for node in read_elements(paths_by_rel_id[sheet.getAttribute("r:id")], "c"):
            cell_type, raw, formula = (
                node.getAttribute("t"),
                get_text(node, "v"),
                get_text(node, "f"),
            )
            value = parsers.get(cell_type, str)(raw) if raw else None
            value = get_text(node, "t") if cell_type == "inlineStr" else value
            if formula or value is not None:
                grid[split_address(node.getAttribute("r"))] = (
                    value,
                    f"={formula}" if formula else None,
                )
    return grids_by_sheet


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_reference_sql(data_dir: Path, query_name: str) -> list[dict]:
    """Run a query's reference SQL in DuckDB and return the rows."""
    return (
        connect_duckdb(data_dir)
        .sql(load_sql_statements()[query_name])
        .to_arrow_table()
        .to_pylist()
    )


def read_listed_territories(data_dir: Path) -> list[tuple]:
    """Parse the territory files into (path, code, name) rows using the csv module."""
    rows = []
    for path, text in (
        connect_duckdb(data_dir)
        .sql("SELECT file_path, file_text FROM territory_files")
        .fetchall()
    ):
        lines = [
            line
            for line in csv.reader(io.StringIO(text, newline=""), delimiter="\t")
            if line
        ]
        if lines and {"code commune", "nom commune"} <= set(lines[0]):
            records = [dict(zip(lines[0], line, strict=False)) for line in lines[1:]]
            rows += [
                (path, r.get("code commune") or None, r.get("nom commune") or None)
                for r in records
            ]
    return rows


def reference_components(edges: Iterable[tuple]) -> list[set]:
    """Compute the connected components of a small graph by merging sets."""
    component_by_node = {}
    for a, b in edges:
        larger, smaller = sorted(
            (component_by_node.setdefault(n, {n}) for n in (a, b)),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*[column.to_pylist() for column in rows.columns], strict=True))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
