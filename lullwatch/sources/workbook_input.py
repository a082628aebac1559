"""Read XLSX files into a DataFrame with one row per cell. Each file is parsed in a single task."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched, takewhile
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema

from lullwatch.functions.addresses import column_letters, shift_formula, split_address
from lullwatch.functions.cells import date_cell_time, effective_value
from lullwatch.sources.folders import LOADED, MALFORMED

_ENTRY_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("sheet", pa.string()),
        ("is_active_sheet", pa.bool_()),
        ("address", pa.string()),
        ("row_num", pa.int32()),
        ("col_num", pa.int32()),
        ("value_type", pa.string()),
        ("literal", pa.string()),
        ("formula", pa.string()),
        ("cached", pa.string()),
        ("date_system", pa.int32()),
        ("verdict", pa.string()),
    ]
)
_CELLS_PER_BATCH = 50_000

# XLSX cell type codes; any other code is treated as text.
_VALUE_TYPES = {"n": "number", "b": "boolean", "e": "error"}
# IDs of the built-in date and time formats.
_DATE_FORMAT_IDS = {*range(14, 23), 45, 47}
_FORMAT_TOKEN_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|\\?.', re.DOTALL)
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_MALFORMED_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Return one row per cell containing a value or formula, with the file's status in `verdict`.

    A file that cannot be fully parsed yields one 'malformed' row with null cell fields. Numbers
    formatted as dates also get the workbook's `date_system` (1900 or 1904) and a `cell_time`.
    """
    cells = files.select("file_path", "file_bytes").mapInArrow(
        _decode_workbook_batches, from_arrow_schema(_ENTRY_SCHEMA)
    )
    date_system = col("date_system")
    cell_time = date_cell_time(effective_value().try_cast("double"), date_system)
    return cells.withColumn("cell_time", when(date_system.isNotNull(), cell_time))


def _decode_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["file_path"].to_pylist(), batch["file_bytes"], strict=True
        ):
            try:
                rows = (
                    (path, *cell, LOADED)
                    for cell in _parse_workbook_cells(content.as_py())
                )
                decoded = [
                    pa.record_batch(
                        list(zip(*chunk, strict=True)), schema=_ENTRY_SCHEMA
                    )
                    for chunk in batched(rows, _CELLS_PER_BATCH)
                ]
            except _MALFORMED_WORKBOOK_ERRORS:
                error_record = {"file_path": path, "verdict": MALFORMED}
                decoded = [pa.RecordBatch.from_pylist([error_record], _ENTRY_SCHEMA)]
            yield from decoded


def _parse_workbook_cells(content: bytes) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        parts = _read_relationships(archive, workbook_part)
        shared_strings = []
        if "sharedStrings" in parts:
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(archive, parts["sharedStrings"], "si")
            ]
        uses_1904_dates = {item.get("date1904") for item in workbook} & {"1", "true"}
        date_system_by_style = dict.fromkeys(
            _read_date_style_ids(archive, parts), 1904 if uses_1904_dates else 1900
        )
        view = workbook.find("{*}bookViews/{*}workbookView")
        sheets = workbook.findall("{*}sheets/{*}sheet")
        if not sheets:
            raise ValueError("the archive holds another kind of document")
        active_index = 0 if view is None else int(view.get("activeTab", 0))
        active_index = active_index if 0 <= active_index < len(sheets) else 0
        for index, sheet in enumerate(sheets):
            attributes = {
                _strip_namespace(name): value for name, value in sheet.items()
            }
            rows = _iter_elements(archive, parts[attributes["id"]], "row")
            for cell in _parse_sheet_cells(rows, shared_strings, date_system_by_style):
                yield attributes["name"], index == active_index, *cell


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths a part references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels_xml = archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    parts = {}
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(posixpath.join("/", folder, rel.attrib["Target"]))
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = (
            target[1:]
        )
    return parts


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream elements matching `tag` to avoid holding a large sheet's full XML tree in memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _strip_namespace(element.tag) == tag:
                yield element
                element.clear()


def _read_date_style_ids(
    archive: zipfile.ZipFile, parts: dict[str, str]
) -> Iterator[str]:
    """Yield the IDs of date-formatted cell styles, stopping silently if styles are malformed."""
    with suppress(*_MALFORMED_WORKBOOK_ERRORS):
        styles = ElementTree.fromstring(archive.read(parts["styles"]))
        formats = styles.iterfind("{*}numFmts/{*}numFmt")
        custom_formats = {
            int(item.attrib["numFmtId"]): item.attrib["formatCode"] for item in formats
        }
        for style_id, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")):
            format_id = int(style.get("numFmtId", 0))
            if (
                _is_date_format(custom_formats[format_id])
                if format_id in custom_formats
                else format_id in _DATE_FORMAT_IDS
            ):
                yield str(style_id)


def _is_date_format(format_code: str) -> bool:
    """Check whether a format's first section has a date or time token and is not a duration."""
    tokens = set(
        takewhile(
            lambda token: token != ";",
            _FORMAT_TOKEN_PATTERN.findall(format_code.lower()),
        )
    )
    is_duration = any(re.fullmatch(r"\[(h+|m+|s+)\]", token) for token in tokens)
    return not is_duration and not tokens.isdisjoint("dmyhs")


def _parse_sheet_cells(
    rows: Iterator[ElementTree.Element],
    shared_strings: list[str],
    date_system_by_style: dict[str, int],
) -> Iterator[tuple]:
    shared_formulas = {}
    row_num = 0
    for row in rows:
        # Rows and cells without an `r` attribute default to the next position.
        row_num = int(row.get("r", row_num + 1))
        col_num = 0
        for cell in row:
            col_num = (
                split_address(cell.attrib["r"])[1]
                if "r" in cell.attrib
                else col_num + 1
            )
            children = {_strip_namespace(element.tag): element for element in cell}
            type_code = cell.get("t", "n")
            value = _parse_cell_value(type_code, children, shared_strings)
            formula = None
            if "f" in children:
                formula = "=" + _resolve_formula(
                    children["f"], row_num, col_num, shared_formulas
                )
                value = value or None
            elif value is None:
                continue
            value_type = None if value is None else _VALUE_TYPES.get(type_code, "text")
            literal, cached = (None, value) if formula else (value, None)
            address = f"{column_letters(col_num)}{row_num}"
            date_system = (
                date_system_by_style.get(cell.get("s", "0"))
                if value_type == "number"
                else None
            )
            yield address, row_num, col_num, value_type, literal, formula, cached, date_system


def _parse_cell_value(
    type_code: str, children: dict[str, ElementTree.Element], shared_strings: list[str]
) -> str | None:
    if "is" in children:
        return _extract_text(children["is"])
    raw_value = children["v"].text if "v" in children else None
    if raw_value is None:
        return None
    if type_code == "s":
        return shared_strings[int(raw_value)]
    if type_code == "b":
        return "TRUE" if raw_value in ("1", "true") else "FALSE"
    return _unescape_text(raw_value)


def _resolve_formula(
    element: ElementTree.Element, row_num: int, col_num: int, shared_formulas: dict
) -> str:
    """Return a cell's formula, caching shared formulas and shifting their references on reuse."""
    text = element.text or ""
    shared_id = element.get("si")
    if text and shared_id is not None:
        shared_formulas[shared_id] = text, row_num, col_num
    elif shared_id in shared_formulas:
        text, anchor_row, anchor_col = shared_formulas[shared_id]
        return shift_formula(text, row_num - anchor_row, col_num - anchor_col)
    return text


def _extract_text(element: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    fragments = [
        (child.text if _strip_namespace(child.tag) == "t" else child.findtext("{*}t"))
        or ""
        for child in element
        if _strip_namespace(child.tag) in ("t", "r")
    ]
    return _unescape_text("".join(fragments))


def _unescape_text(text: str) -> str:
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]
