"""Generate a small synthetic dataset of edge cases that are rare in real data.

Values are drawn from small pools, so ties, duplicates, nulls and boundary values are common.
The data is skewed: one territory has a third of the runs, and one run is heavily duplicated.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from lullwatch.schemas import ALERT_REVIEW_SCHEMA, RAW_COLLECT_SCHEMA, RAW_RECORD_SCHEMA
from tests.support import CELLS_SCHEMA, make_arrow_table, cell, workbook

_UIDS = [
    *(
        f"FRCOMM{department}{town:03}"
        for department in ("01", "2A", "97")
        for town in range(22)
    ),
    *(f"FREPCI01000000{epci}" for epci in range(5)),
    *(
        "",
        "FRCOMM",
        "FRCOMM0",
        "frcomm01001",
        "FRCOMM01001 ",
        "FRCOMM/.x",
        "FRCOMM😀é1",
        "XXXXXX01002",
    ),
]
_CODES = [uid[6:] for uid in _UIDS[5:]] + ["55555", None]
_NAMES = [
    "Aubrac",
    "aubrac ",
    "Épinay",
    "Épinay",
    'Val "Haut"',
    "NA",
    "Deux\tMonts",
    None,
]
_BAD_TIMES = [
    *(None, "", "n/a", "2024", "2024-02-30", "2024-3-1", " 2024-03-01", "2024-03-01\n"),
    *("2024-03-01T24:00:00", "2024-03-01T10:00", "2024-03-01Z", "2024-03-01T10:00:60"),
]
_OTHER_TIMES = [
    *(
        "2024-03-01",
        "2024-03-01T11:00:00+01:00",
        "2024-03-31 02:30",
        "2024-03-01 24:00",
    ),
    *(
        f"2024-03-01T00:00:00{offset}"
        for offset in ("+1800", "-1801", "-0030", "+0160", "+01")
    ),
    *("20240229T235959Z", "20230229T000000Z", "20240301t100000z", "20240301T100060Z"),
    *("03/01/2024 10:00", "13/01/2024 10:00", "31/02/2024 10:00", "3/1/2024 10:00"),
]
_BAD_COUNTS = [None, "", "n/a", "-3", "+3", " 3", "3\n", "3.0", "٣", "1" * 13]
_START = datetime(2023, 12, 28)


def write(folder: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    raw_rows = _make_raw_collects(rng)
    text_file_schema = "file_path string, file_text string"
    tables = {
        "raw_collects": (raw_rows, RAW_COLLECT_SCHEMA),
        "export_files": (
            _make_export_files(rng, raw_rows),
            f"{text_file_schema}, exported_at timestamp_ntz",
        ),
        "territories": (
            [
                (rng.choice(_CODES), rng.choice(_NAMES), rng.choice(_CODES[-16:]), "01")
                for _ in range(150)
            ],
            "code_commune string, nom_commune string, code_epci string, code_departement string",
        ),
        "territory_files": (_make_territory_files(rng), text_file_schema),
        "department_files": (
            [
                (
                    "a.json",
                    '{"01": "First", "2A": "Corse", "971": "Isle", "": "Nowhere"}',
                ),
                (
                    "b.json",
                    '{"01": "Early", "2A": 5, "01": "A\\u00efn ", "0": null, "EPCI": "Odd"}',
                ),
                ("c.json", '[{"01": "Not an object"}]'),
                ("d.json", '{"01": "Cut off"'),
            ],
            text_file_schema,
        ),
        "alert_reviews": (
            [_make_review(rng, index) for index in range(240)],
            ALERT_REVIEW_SCHEMA,
        ),
        "workbook_cells": (_make_cells(rng), CELLS_SCHEMA),
        "workbook_files": (
            [
                (
                    "a/ok.xlsx",
                    workbook({"s": "<row><c><v>2</v></c><c><f>A1*3</f></c></row>"}),
                ),
                ("a/cut.xlsx", workbook({"s": "<row/>"})[:200]),
                ("empty.xlsx", b""),
            ],
            "file_path string, file_bytes binary",
        ),
        "run_audits": (
            enumerate(_BAD_TIMES + _OTHER_TIMES),
            "audit_id bigint, checked_at string",
        ),
    }
    tables["tally_files"] = tables["workbook_files"]
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    return folder


def _moment(rng: random.Random) -> datetime:
    offset = rng.choice(
        [0, 0, 0, 1, -1, 1_800_000_000, 1_800_000_001, 3_600_000_000, 9_000_000_000]
    )
    return _START + timedelta(days=2 * rng.randrange(65), microseconds=offset)


def _format_random_timestamp(rng: random.Random, timestamp: datetime) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(_BAD_TIMES)
    return rng.choice(
        [
            timestamp.isoformat().removesuffix("T00:00:00"),
            timestamp.isoformat(" ") + "Z",
            timestamp.isoformat(timespec="microseconds") + "999",
            (timestamp + timedelta(hours=5, minutes=30)).isoformat() + "+05:30",
            (timestamp - timedelta(minutes=45)).isoformat() + "-00:45",
        ]
    )


def _make_stats(rng: random.Random, item_count: int) -> dict:
    optional_stats = {
        "finish_reason": rng.choice(
            ["finished", "finished", "shutdown", "Zed", "unknown", None]
        ),
        "elapsed_time_seconds": rng.choice(
            ["1800", "0.000001", "172800.5", "0", "1e3", "7.", None]
        ),
        "downloader/request_count": str(item_count + rng.randrange(9)),
        "downloader/response_status_count/404": rng.choice(["1", "7", "x", None]),
        "downloader/response_status_count/503": "2",
        "downloader/response_status_count/4040": "100",
        "Item_Scraped_Count": "77",
    }
    stats = {key: value for key, value in optional_stats.items() if rng.random() < 0.7}
    if rng.random() < 0.08:
        stats["item_scraped_count"] = rng.choice(_BAD_COUNTS)
    elif item_count or rng.random() < 0.3:
        stats["item_scraped_count"] = rng.choice(["{}", "00{}"]).format(item_count)
    return stats


def _make_raw_collects(rng: random.Random) -> list[tuple]:
    rows = []
    for index, uid in enumerate([*_UIDS, None]):
        change_point = _START + timedelta(days=rng.randrange(30, 135))
        counts_before = rng.choice([[0, 3, 9], [0, 9, 10], [0, 40, 49, 50], [40, 44]])
        counts_after = rng.choice([[0], [0], [0], [0, 1, 10, 11]])
        hosts = [f"h{index}.example", f"H{index + (index % 9 > 0)}.Example:80"]
        urls = [
            f"https://{host}/{path}" for host in hosts for path in ("", "?next=ftp://x")
        ]
        for _ in range(1000 if index == 0 else rng.choice([1, 2, 3, 12, 40, 60])):
            timestamp = _moment(rng)
            stats = _make_stats(
                rng,
                rng.choice(counts_before if timestamp < change_point else counts_after),
            )
            delay_days = rng.choice([-1, 1, 1, 1, 2, 3, 7, 8, 30])
            rows.append(
                (
                    None if rng.random() < 0.1 else rng.randrange(-5, 900),
                    uid,
                    _format_random_timestamp(rng, timestamp),
                    rng.choice(
                        [*urls, urls[0], urls[0], None, "", "bare.example", "http:///"]
                    ),
                    rng.choice(["success", "failed", "FAILED", None]),
                    (
                        rng.choice([None, {"stats": None}])
                        if rng.random() < 0.04
                        else {"stats": stats}
                    ),
                    datetime(timestamp.year, timestamp.month, timestamp.day)
                    + timedelta(days=delay_days),
                )
            )
    # Towns that share a portal with frequent outages and whose item counts drop in the final days.
    for town in range(5):
        for day in range(40):
            timestamp = _START + timedelta(days=day)
            stats = _make_stats(rng, rng.choice([0, 0, 40 if day < 28 else 8 + town]))
            url = rng.choice(["https://portal.example/a", "HTTP://Portal.Example#b"])
            rows.append(
                (
                    day,
                    f"FRCOMM03{town}",
                    timestamp.isoformat(),
                    url,
                    None,
                    {"stats": stats},
                    timestamp,
                )
            )
    rows += rng.sample(rows, 100)
    rows += [
        (
            7,
            _UIDS[0],
            "2024-01-15",
            None,
            None,
            {"stats": {"item_scraped_count": "12"}},
            _START,
        )
    ] * 400
    rng.shuffle(rows)
    return rows


def _make_export_files(rng: random.Random, raw_rows: list[tuple]) -> list[tuple]:
    def make_record(row: tuple) -> dict:
        fields = dict(zip(RAW_RECORD_SCHEMA.names, row, strict=False)) | {
            "extra": [{"id": 1}]
        }
        if rng.random() < 0.3:
            fields["updated_at"] = _format_random_timestamp(
                rng, _moment(rng) - timedelta(days=100 * rng.randrange(2))
            )
        if rng.random() < 0.1:
            name = rng.choice(["id", "infos"])
            fields[name] = rng.choice(
                ["12", 1.5, True, [1], 10**20, 1000, {"stats": "none"}]
            )
        sampled_fields = [item for item in fields.items() if rng.random() < 0.98]
        return dict(rng.sample(sampled_fields, len(sampled_fields)))

    file_contents = {
        f"batch {index}+%.json": json.dumps(
            [make_record(row) for row in raw_rows[index::24]], indent=index % 2
        )
        for index in range(12)
    }
    single_record_json = json.dumps([make_record(raw_rows[0])])
    file_contents |= {
        "copy.json": file_contents["batch 0+%.json"],
        "_hidden.json": single_record_json,
        "at 10:30.json": single_record_json,
        "upper.JSON": single_record_json,
        "draft.json.tmp": single_record_json,
        "day=1/nested.json": single_record_json,
        "none.json": " [ ] ",
        "blank.json": "",
        "cut.json": single_record_json[:-1],
        "trailing.json": single_record_json + "]",
        "twice.json": f"{single_record_json},{single_record_json}",
        "object.json": single_record_json[1:-1],
        "mixed.json": single_record_json[:-1] + ", 3]",
        "null inside.json": single_record_json[:-1] + ", null]",
        "reopened.json": '[{"id":1}]],"x":[1',
        "quotes.json": "[{'id': 1}]",
    }
    return [
        (name, text, _START + timedelta(days=rng.randrange(4)))
        for name, text in file_contents.items()
    ]


def _make_territory_files(rng: random.Random) -> list[tuple]:
    def format_field(value: str | None) -> str:
        if value and ("\t" in value or '"' in value or rng.random() < 0.2):
            return '"' + value.replace('"', '""') + '"'
        return value or ""

    files = [("empty.tsv", ""), ("no name.tsv", "code commune\n01001\n")]
    for index in range(6):
        header = rng.sample(["code commune", "nom commune", "note"], 3)
        pools = {
            "code commune": _CODES,
            "nom commune": _NAMES,
            "note": ["two\nlines\t", None],
        }
        lines = [
            [format_field(rng.choice(pools[name])) for name in header][
                : rng.choice([0, 2, 3, 3, 3, 3])
            ]
            for _ in range(40)
        ]
        text = rng.choice(["\n", "\r\n"]).join(map("\t".join, [[], header, *lines]))
        files.append((f"list_{index}.tsv", text))
    return files


def _make_review(rng: random.Random, review_id: int) -> tuple:
    return (
        review_id,
        (
            _UIDS[0]
            if review_id % 3 == 0
            else rng.choice([*_UIDS[:50], "FRCOMM55555", None])
        ),
        _moment(rng),
        rng.choice(["", f"A-{review_id}", None]),
        rng.choice([_START, _START + timedelta(days=1), _moment(rng), None]),
        rng.choice(["broken", " Broken ", "quiet", "QUIET", "quiet\t", "?", None]),
        None,
    )


def _make_cells(rng: random.Random) -> list[tuple]:
    values = [
        0,
        9,
        10,
        2.5,
        45000.123456,
        100001,
        "12",
        "text",
        True,
        "#N/A",
        float("inf"),
        None,
    ]
    headers = [
        "updated_at",
        "id",
        "id",
        "item_scraped_count",
        "website",
        "status",
        "Status",
        None,
    ]
    formula_templates = {
        "J": "=(H{row}-A{row})",
        "K": '=IF(I{row}=0, "TRUE", "FALSE")',
        "L": '=IF(E{row}>9, "TRUE", "FALSE")',
        "M": "=M{above}+N{row}-N{above}",
    }
    rows = []
    for file in (
        "sent/a",
        "returned/a",
        "sent/b/c",
        "returned/b/c",
        "sent/alone",
        "other/a",
    ):
        for sheet in ("data", "pairs", "collects"):
            contents = {f"{column}1": rng.choice(headers) for column in "AEHIN"}
            for row in rng.sample(range(2, 16), 13):
                contents |= {f"{column}{row}": rng.choice(values) for column in "AEHI"}
                contents[f"N{row}"] = row
                for column, formula in formula_templates.items():
                    referenced_row = row + (rng.random() < 0.1)
                    is_hardcoded = rng.random() < 0.1
                    contents[f"{column}{row}"] = (
                        3
                        if is_hardcoded
                        else formula.format(
                            row=referenced_row, above=referenced_row - 1
                        )
                    )
            rows += [
                cell(
                    address,
                    content,
                    rng.choice([None, 0, 1.0, "TRUE", "FALSE"]),
                    sheet,
                    file,
                )
                for address, content in contents.items()
                if rng.random() < 0.9
            ]
    return rows
