"""Test the JSON and TSV readers against Python's standard library parsers."""

import csv
import io
import json
import random
from collections import defaultdict

import pytest

from lullwatch.operators.health import compute_epci_silence_share
from lullwatch.plans.loading import (
    ExportRules,
    ExportValidationError,
    load_exports,
    load_territory_lists,
)
from lullwatch.plans.upkeep import TerritoryStore
from lullwatch.queries import reporting
from lullwatch.queries.dataset import Dataset
from lullwatch.sources.exports import parse_export_records
from lullwatch.sources.lookups import parse_territory_lists
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    read_listed_territories,
    to_tuples,
)

FILES_SCHEMA = "file_path string, file_text string"


def test_malformed_json_detection_matches_json_module(spark):
    # Synthetic records, fuzzed with single-character mutations.
    records = [
        {"id": 1, "infos": {"stats": {"n": 2.5, "m": [True, None]}}, "status": 'a"b'},
        {"id": "7", "x": {"y": [{}]}, "infos": {"stats": 4}, "status": "c"},
        {"id": 30},
    ]
    rng, texts = random.Random(0), set()
    while len(texts) < 4000:
        text = json.dumps(rng.sample(records, rng.randint(1, 3)))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"[]{},:\"'0 e\\\n"])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    files = [(f"{index}.json", text) for index, text in enumerate(sorted(texts))]

    def build_expected_rows(path: str, text: str) -> list[tuple]:
        try:
            payload = json.loads(text)
        except ValueError:
            payload = None
        if not isinstance(payload, list) or not all(
            isinstance(item, dict) for item in payload
        ):
            return [(path, "malformed", None)]
        ids = [
            item.get("id") if type(item.get("id")) is int else None for item in payload
        ]
        return [(path, "loaded", run_id) for run_id in ids] or [(path, "empty", None)]

    parsed_df = parse_export_records(make_df(spark, files, FILES_SCHEMA)).select(
        "file_path", "verdict", "id"
    )
    assert_same_rows(
        parsed_df, [row for file in files for row in build_expected_rows(*file)]
    )


def test_malformed_exports_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "collects"
    landing_dir.mkdir()
    for name, text in {
        "a.json": '[{"id": 1}, {}]',
        "b.json": "[{",
        "c.json": "",
        "d.txt": "?",
    }.items():
        (landing_dir / name).write_text(text)
    for _ in range(2):
        load_result = load_exports(spark, landing_dir, output_dir)
    with pytest.raises(ExportValidationError, match="b.json, c.json"):
        load_exports(spark, landing_dir, output_dir, ExportRules(strict=True))
    assert_same_rows(
        load_result.rows().select("id", "file_path"), [(1, "a.json"), (None, "a.json")]
    )
    assert_same_rows(load_result.malformed_files(), [("b.json",), ("c.json",)])


def test_territory_list_parsing_matches_csv_module(spark, data_dir):
    assert_same_rows(
        reporting.scan_territories_tsv(spark, data_dir),
        read_listed_territories(data_dir),
    )


def test_quoted_tsv_fields_round_trip(spark):
    rng = random.Random(0)
    rows = [
        tuple(
            "".join(
                rng.choices(
                    ['"', "\t", "\n", "\r\n", " ", "é", "0"], k=rng.randint(1, 6)
                )
            )
            for _ in "ab"
        )
        for _ in range(500)
    ]
    rows.append(("long", 'x"' * 200_000))
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t").writerows(
        [("code commune", "nom commune"), *rows]
    )
    parsed_df = parse_territory_lists(
        make_df(spark, [("f", buffer.getvalue())], FILES_SCHEMA)
    )
    assert_same_rows(parsed_df.select("code_commune", "nom_commune"), rows)


def test_preserves_quotes_that_do_not_enclose_a_field(spark):
    text = '﻿nom commune\tcode commune\n"Le" Pont\t1\n5" wide\t"2\n'
    parsed_df = parse_territory_lists(make_df(spark, [("f", text)], FILES_SCHEMA))
    assert_same_rows(
        parsed_df.select("code_commune", "nom_commune"),
        [("1", '"Le" Pont'), ('"2', '5" wide')],
    )


def test_lists_missing_required_columns_are_reported_as_malformed(
    spark, awkward_dir, tmp_path
):
    lists_dir = Dataset(spark, awkward_dir).restored("territory_files")
    malformed_df = load_territory_lists(spark, lists_dir, tmp_path).malformed_files()
    assert_same_rows(malformed_df, [("empty.tsv",), ("no name.tsv",)])


def test_refresh_territories_upserts_latest_names(spark, data_dir):
    existing_by_code = defaultdict(list)
    incoming_by_code = defaultdict(list)
    for code, name in (
        connect_duckdb(data_dir)
        .sql("SELECT code_commune, nom_commune FROM territories")
        .fetchall()
    ):
        if code is not None and name is not None:
            existing_by_code[code].append(name)
    for path, code, name in read_listed_territories(data_dir):
        if code is not None and name is not None:
            incoming_by_code[code].append((path, name))
    expected = []
    for code in {*existing_by_code, *incoming_by_code}:
        old_name = min(existing_by_code[code], default=None)
        new_name = min(
            (
                name
                for path, name in incoming_by_code[code]
                if path == max(incoming_by_code[code])[0]
            ),
            default=old_name,
        )
        expected.append(
            (
                code,
                new_name,
                old_name,
                (
                    "inserted"
                    if old_name is None
                    else "kept" if new_name == old_name else "renamed"
                ),
            )
        )
    assert_same_rows(reporting.refresh_territories(spark, data_dir), expected)


def test_merge_lists_is_idempotent(spark, awkward_dir, tmp_path):
    lists_dir = Dataset(spark, awkward_dir).restored("territory_files")
    store = TerritoryStore(spark, tmp_path)
    first_merge_rows = to_tuples(store.merge_lists(lists_dir))
    second_merge_df = store.merge_lists(lists_dir)
    assert_same_rows(
        second_merge_df,
        [(code, name, name, "kept") for code, name, *_ in first_merge_rows],
    )


def test_merge_lists_preserves_epci_membership_and_ignores_partial_uploads(
    spark, tmp_path
):
    lists_dir = tmp_path / "lists"
    header = "code commune\tnom commune\n"
    lists_dir.mkdir()
    (lists_dir / "a.tsv").write_text(f"{header}01001\tAubrac\n01002\tNew\n")
    for ignored_file in ("b.tsv._COPYING_", ".a.tsv.crc", "_SUCCESS", ".0123abcd.tmp"):
        (lists_dir / ignored_file).write_text(f"{header}01001\tAub\n01009\tCut")
    store = TerritoryStore(spark, tmp_path / "store")
    initial_rows = [
        ("01001", "Old", "200", "01"),
        ("01003", None, "200", "01"),
        ("200", "B", None, "01"),
    ]
    schema = "code_commune string, nom_commune string, code_epci string, code_departement string"
    store.territories.replace(make_df(spark, initial_rows, schema))
    store.merge_lists(str(lists_dir))
    expected = [
        ("01001", "Aubrac", "200", "01"),
        ("01002", "New", None, None),
        *initial_rows[1:],
    ]
    assert_same_rows(store.territories.read(), expected)
    health_df = make_df(
        spark, [("FRCOMM01001", "stopped")], "territory_uid string, health string"
    )
    [epci_row] = compute_epci_silence_share(
        health_df, store.territories.read()
    ).collect()
    assert (epci_row.member_count, epci_row.stopped_count) == (2, 1)
