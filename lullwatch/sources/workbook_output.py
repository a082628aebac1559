"""Write DataFrames as XLSX files, one workbook per group and one sheet per DataFrame.

Spark sorts, numbers and serializes each sheet's rows to XML independently. The XML is shuffled by
workbook in compressed blocks, which a Python task only has to stream into a zip archive. A sheet
that exceeds the XLSX row limit continues in another workbook, so no single sort has to handle
more rows than one sheet can hold.
"""

import io
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple
from uuid import uuid4
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    split,
    struct,
    transform,
    when,
)

from lullwatch.functions.addresses import MAX_ROWS, column_letters
from lullwatch.functions.cells import time_to_serial
from lullwatch.operators.normalize import union_batches
from lullwatch.scale.joins import join_lookup
from lullwatch.scale.ranking import sort_with_position
from lullwatch.sources import storage
from lullwatch.sources.scratch import materialize

MAX_TITLE_LENGTH = 31
CURRENT_RUN_FILE = "CURRENT.txt"

_DEFAULT_WIDTH = 22
# Larger sheets use ZIP64 headers, which allow sizes over 2 GiB but are not supported everywhere.
_SMALL_SHEET_CHARS = 1 << 24
_ROWS_PER_BLOCK = 128
_BLOCK_CODEC = "zstd"
_BLOCK_SCHEMA = (
    "_group string, _part bigint, _sheet bigint, _block bigint, "
    "row_count bigint, size bigint, xml binary"
)
_BLOCKS_PER_BATCH = 256
_WRITE_RESULT_SCHEMA = (
    "group string, part bigint, file_path string, row_counts array<bigint>"
)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
# Style 0 is the default, and style 1 formats a number as a date and time.
_STYLES_XML = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="2"><xf/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>'
)


@dataclass(frozen=True)
class Sheet:
    """A DataFrame to write as a worksheet.

    `formulas` maps a column to a formula template with a `{row}` placeholder for the row number.
    The column's values are then stored as that formula's cached results.
    """

    title: str
    rows: DataFrame
    formulas: Mapping[str, str] = field(default_factory=dict)


class _ColumnSlot(NamedTuple):
    """An output column spec, shared by sheets that have the same column in the same position."""

    place: int
    name: str
    type_name: str
    formula: str


def write_workbooks(
    sheets: Sequence[Sheet],
    group: Column,
    order: Sequence[Column],
    folder: str,
    stem: str = "workbook",
    widths: Mapping[str, int] | None = None,
    max_rows: int = MAX_ROWS - 1,
    longest: Sheet | None = None,
) -> DataFrame:
    """Write a workbook for each value of the non-null string column `group`, sorted by `order`.

    Returns `group`, `sheet_no`, `sheet`, the `row_count` written and the first `file_path`. Each
    call writes to a new subfolder and records it in `CURRENT.txt` on completion, which isolates
    each run's output. File names are deterministic, so a retried task overwrites its own files.

    If one sheet has the most rows in every group, pass it as `longest` to skip counting the rest.
    """
    titles = [sheet.title[:MAX_TITLE_LENGTH] for sheet in sheets]
    if len({title.lower() for title in titles}) < len(titles):
        raise ValueError(
            f"Sheet titles must differ in their first {MAX_TITLE_LENGTH} characters"
        )
    layout = {
        title: {
            name: (widths or {}).get(name, _DEFAULT_WIDTH)
            for name in sheet.rows.columns
        }
        for title, sheet in zip(titles, sheets, strict=True)
    }
    df, slots = _union_sheets(sheets, group)
    folder = storage.qualify_path(df.sparkSession, folder)
    cells = [
        _cell_xml(slot, col(f"`{column}`")) for slot, column in sorted(slots.items())
    ]
    row_xml = concat_ws("", lit('<row r="'), "_row", lit('">'), *cells, lit("</row>"))
    run_id = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    storage.make_folder(storage.join_path(folder, run_id))
    write_partition = partial(
        _write_files, folder=storage.join_path(folder, run_id), stem=stem, layout=layout
    )
    order = [*order, *(col(f"`{column}`") for column in slots.values())]
    sizing_df = df if longest is None else _union_sheets([longest], group)[0]
    sheet_window = Window.partitionBy("_group", "_part", "_sheet").orderBy(*order)
    # An explicit partition count stops AQE from coalescing partitions by their compressed size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    write_results = materialize(
        _with_part(df, sizing_df, order, max_rows)
        .repartition(num_partitions, "_group", "_part", "_sheet")
        .withColumn("_row", (row_number().over(sheet_window) + 1).cast("string"))
        .sortWithinPartitions("_group", "_part", "_sheet", *order)
        .select("_group", "_part", "_sheet", row_xml.alias("xml"))
        .mapInArrow(_pack_rows, _BLOCK_SCHEMA)
        .repartition("_group", "_part")
        .sortWithinPartitions("_group", "_part", "_sheet", "_block")
        .mapInArrow(write_partition, _WRITE_RESULT_SCHEMA),
        "workbooks-written",
    )
    with storage.publish_file(folder, CURRENT_RUN_FILE) as stream:
        stream.write(run_id.encode())
    return (
        write_results.select("*", posexplode("row_counts").alias("index", "rows"))
        .groupBy(
            "group",
            (col("index") + 1).alias("sheet_no"),
            lit(titles)[col("index")].alias("sheet"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            min_by("file_path", "part").alias("file_path"),
        )
    )


def _union_sheets(
    sheets: Sequence[Sheet], group: Column
) -> tuple[DataFrame, dict[_ColumnSlot, str]]:
    """Return the union of all sheets and a mapping from each slot to its column name."""
    slots, sheet_dfs = {}, []
    for index, sheet in enumerate(sheets):
        columns = []
        for col_num, (name, type_name) in enumerate(sheet.rows.dtypes, start=1):
            slot = _ColumnSlot(col_num, name, type_name, sheet.formulas.get(name, ""))
            slots.setdefault(
                slot, f"_slot_{len(slots)}" if name in slots.values() else name
            )
            value = col(f"`{name}`")
            if slot.formula:
                # Formulas are written even for null results; the struct marks this sheet's rows.
                value = struct(value.alias("result"))
            columns.append(value.alias(slots[slot]))
        sheet_dfs.append(
            sheet.rows.select(
                group.alias("_group"), lit(index).alias("_sheet"), *columns
            )
        )
    return union_batches(*sheet_dfs), slots


def _with_part(
    df: DataFrame, sizing_df: DataFrame, order: Sequence[Column], max_rows: int
) -> DataFrame:
    """Add `_part`, each row's workbook index within its group, sorting only oversized groups."""
    sheet_keys = ["_group", "_sheet"]
    first_part = lit(0).cast("bigint")
    oversized_groups = (
        sizing_df.groupBy(sheet_keys).count().filter(col("count") > max_rows)
    )
    oversized_groups = materialize(oversized_groups.select("_group"), "overflowing")
    if oversized_groups.isEmpty():
        return df.withColumn("_part", first_part)
    oversized_df, single_part_df = (
        join_lookup(df, oversized_groups, "_group", how) for how in ("semi", "anti")
    )
    ranked_df = sort_with_position(
        oversized_df, [*map(col, sheet_keys), *order], "_position"
    )
    offsets_df = ranked_df.groupBy(sheet_keys).agg(F.min("_position").alias("_first"))
    part = call_function("div", col("_position") - col("_first"), lit(max_rows))
    multi_part_df = join_lookup(ranked_df, offsets_df, sheet_keys).select(
        *df.columns, part.alias("_part")
    )
    return multi_part_df.unionByName(single_part_df.withColumn("_part", first_part))


def _cell_xml(slot: _ColumnSlot, column: Column) -> Column:
    """Serialize a cell to XML, returning null for a blank cell."""
    value = column["result"] if slot.formula else column
    open_tag = "<v>"
    close_tag = "</v>"
    attributes = ""
    if slot.type_name == "timestamp_ntz":
        value = time_to_serial(value)
        attributes = ' s="1"'
    elif slot.type_name == "boolean":
        value, attributes = value.cast("int"), ' t="b"'
    elif not re.match(
        "tinyint|smallint|int$|bigint|float|double|decimal", slot.type_name
    ):
        value = _escape_xml(value.cast("string"))
        attributes = ' t="str"'
        if not slot.formula:
            open_tag = '<is><t xml:space="preserve">'
            close_tag = "</t></is>"
            attributes = ' t="inlineStr"'
    content = concat(lit(open_tag), value.cast("string"), lit(close_tag))
    prefix_template = f'<c r="{column_letters(slot.place)}{{row}}"{attributes}>'
    if slot.formula:
        prefix_template += f"<f>{escape(slot.formula.removeprefix('='))}</f>"
        content = coalesce(content, lit(""))
    prefix = call_function(
        "concat_ws", col("_row"), *map(lit, prefix_template.split("{row}"))
    )
    return when(column.isNotNull(), concat(prefix, content, lit("</c>")))


def _escape_xml(text: Column) -> Column:
    """Escape text for XML, encoding illegal characters with the XLSX `_xHHHH_` notation."""
    illegal_chars = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
    escape_prefix_pattern = r"_(?=x[0-9A-Fa-f]{4}_)"
    escaped = regexp_replace(text, escape_prefix_pattern, "_x005F_")
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        escaped = replace(escaped, lit(character), lit(entity))

    def escape_illegal_char(token: Column) -> Column:
        escape_sequence = format_string("_x%04X_", F.ascii(token))
        return when(token.rlike(illegal_chars), escape_sequence).otherwise(token)

    tokens = split(escaped, f"(?={illegal_chars})|(?<={illegal_chars})")
    needs_escaping = text.rlike(rf"[&<>\r{illegal_chars}]") | text.contains("_x")
    return when(
        needs_escaping, array_join(transform(tokens, escape_illegal_char), "")
    ).otherwise(text)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the XML of each sheet's consecutive rows into numbered, compressed blocks."""

    def iter_blocks() -> Iterator[dict]:
        for (group, part, sheet), sheet_rows in groupby(
            _iter_rows(batches), itemgetter(0, 1, 2)
        ):
            for block_index, rows in enumerate(
                batched(map(itemgetter(3), sheet_rows), _ROWS_PER_BLOCK)
            ):
                xml = "".join(rows).encode()
                yield {
                    "_group": group,
                    "_part": part,
                    "_sheet": sheet,
                    "_block": block_index,
                    "row_count": len(rows),
                    "size": len(xml),
                    "xml": pa.compress(xml, _BLOCK_CODEC, asbytes=True),
                }

    return (
        pa.RecordBatch.from_pylist(chunk)
        for chunk in batched(iter_blocks(), _BLOCKS_PER_BATCH)
    )


def _unpack_block(block: tuple) -> tuple[int, str]:
    """Return a block's row count and decompressed XML."""
    *_, row_count, size, xml = block
    return row_count, pa.decompress(xml, size, _BLOCK_CODEC, asbytes=True).decode()


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    stem: str,
    layout: dict[str, dict[str, int]],
) -> Iterator[pa.RecordBatch]:
    for (group, part), workbook_blocks in groupby(
        _iter_rows(batches), itemgetter(0, 1)
    ):
        name = _file_name(stem, group, part)
        row_counts = {}
        with (
            storage.publish_file(folder, name) as stream,
            zipfile.ZipFile(
                stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1
            ) as archive,
        ):
            for member, xml in _package_parts(list(layout)).items():
                archive.writestr(member, _XML_DECLARATION + xml)
            sheet_widths = list(layout.values())
            for index, blocks in groupby(workbook_blocks, itemgetter(2)):
                row_counts[index] = _write_sheet(
                    archive, index, sheet_widths[index], map(_unpack_block, blocks)
                )
            for index in sorted(set(range(len(sheet_widths))) - set(row_counts)):
                row_counts[index] = _write_sheet(
                    archive, index, sheet_widths[index], iter([])
                )
        yield pa.record_batch(
            {
                "group": [group],
                "part": [part],
                "file_path": [storage.join_path(folder, name)],
                "row_counts": [[count for _, count in sorted(row_counts.items())]],
            }
        )


def _file_name(stem: str, group: str, part: int) -> str:
    """Build a safe file name that is unique per group, even on case-insensitive file systems."""
    sanitized = re.sub(r"[^0-9A-Za-z]", "", group)
    label = (
        sanitized
        if sanitized == group.upper() == group != ""
        else f"{sanitized}_{group.encode().hex()}"
    )
    return f"{stem}-{label}{f'-part{part + 1}' if part else ''}.xlsx"


def _write_sheet(
    archive: zipfile.ZipFile,
    index: int,
    widths: dict[str, int],
    blocks: Iterator[tuple[int, str]],
) -> int:
    columns = "".join(
        f'<col min="{col_num}" max="{col_num}" width="{width}" customWidth="1"/>'
        for col_num, width in enumerate(widths.values(), start=1)
    )
    header = "".join(
        f'<c r="{column_letters(col_num)}1" t="inlineStr"><is><t>{escape(name)}</t></is></c>'
        for col_num, name in enumerate(widths, start=1)
    )
    total_rows = 0
    buffered_blocks = []
    buffered_chars = 0
    while buffered_chars <= _SMALL_SHEET_CHARS and (block := next(blocks, None)):
        buffered_blocks.append(block)
        buffered_chars += len(block[1])
    use_zip64 = buffered_chars > _SMALL_SHEET_CHARS
    member = archive.open(
        f"xl/worksheets/sheet{index + 1}.xml", "w", force_zip64=use_zip64
    )
    with io.TextIOWrapper(member, encoding="utf-8", newline="") as sheet:
        sheet.write(
            f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><cols>{columns}</cols>'
        )
        sheet.write(f'<sheetData><row r="1">{header}</row>')
        for row_count, xml in chain(buffered_blocks, blocks):
            sheet.write(xml)
            total_rows += row_count
        filter_range = f"A1:{column_letters(len(widths))}{total_rows + 1}"
        sheet.write(f'</sheetData><autoFilter ref="{filter_range}"/></worksheet>')
    return total_rows


def _package_parts(titles: list[str]) -> dict[str, str]:
    """Build the content types, relationships, workbook and styles XML, keyed by archive path."""
    sheet_paths = [
        f"worksheets/sheet{number}.xml" for number in range(1, len(titles) + 1)
    ]
    part_types = dict.fromkeys(sheet_paths, "worksheet") | {"styles.xml": "styles"}

    def build_relationships(targets: dict[str, str]) -> str:
        items = "".join(
            f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for number, (target, rel_type) in enumerate(targets.items(), start=1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{items}</Relationships>'

    media_types = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_MEDIA_TYPE}.{part_type}+xml"/>'
        for part, part_type in ({"workbook.xml": "sheet.main"} | part_types).items()
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(title)} sheetId="{number}" r:id="rId{number}"/>'
        for number, title in enumerate(titles, start=1)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
            'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="application/xml"/>{media_types}</Types>'
        ),
        "_rels/.rels": build_relationships({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(part_types),
        "xl/styles.xml": _STYLES_XML,
    }
