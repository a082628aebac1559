import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lullwatch.llm import queries
from lullwatch.llm.license_templates import TEMPLATES, Template
from lullwatch.llm.licenses import TemplateIndex, align, scan_licenses, winnow
from tests.llm.samples import EDGE_CASE_ROWS, documents, text
from tests.support import assert_same_rows

INDEX = TemplateIndex(TEMPLATES, min_coverage=0.7)
WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def plain(template: Template) -> str:
    return template.text.replace("{", "").replace("}", "")


def scan(content: str) -> list[tuple]:
    [matches] = INDEX.scan(pa.array([content]))
    return [
        (license, coverage, content[start:end])
        for license, coverage, start, end in matches
    ]


def test_each_template_matches_only_its_own_license():
    for template in TEMPLATES:
        license_text = plain(template).upper().rstrip(".")
        matches = scan(f"é🙂 {text(1, 40)}\n{license_text}\n{text(2, 9)}")
        assert matches == [(template.license, 1, license_text)]


def test_edited_license_matches_with_partial_coverage():
    words = (
        next(plain(template) for template in TEMPLATES if template.license == "MIT")
        .replace("/", " ")
        .split()
    )
    edited = [
        *words[:10],
        "changed",
        *words[11:30],
        "two",
        "more",
        *words[30:50],
        *words[53:],
    ]
    assert scan(" * ".join(edited))[0][:2] == ("MIT", (len(words) - 4) / len(words))


@pytest.mark.parametrize(
    "value",
    [
        "Released under the Beer License.",
        "Licensed under the Apache License, Version 1.1",
        "All rights are reserved for later",
        "Permission is hereby granted, free of charge, to park here.",
    ],
)
def test_similar_wording_produces_no_false_positives(value):
    assert scan(value) == []


@given(WORDS, st.integers(1, 5))
def test_winnowing_selects_minimum_of_every_window(hashes, window_size):
    positions = set(winnow(np.array(hashes), window_size))
    for start in range(max(1, len(hashes) - window_size + 1)):
        in_window = positions & set(range(start, start + window_size))
        assert min(hashes[pos] for pos in in_window) == min(
            hashes[start : start + window_size]
        )


@given(WORDS, WORDS)
def test_wide_band_alignment_matches_full_smith_waterman(template, words):
    dp_table = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        diagonal = dp_table[i, j] + (2 if template[i] == words[j] else -1)
        dp_table[i + 1, j + 1] = max(
            0, diagonal, dp_table[i, j + 1] - 1, dp_table[i + 1, j] - 1
        )
    score, pairs = align(template, np.array(words), range(-12, 13))
    assert score == dp_table.max() and all(
        template[i] == words[j] for i, j in pairs.items()
    )


def test_scan_handles_edge_cases_and_repeated_notices(spark):
    prefix = f"{text(1, 50_000)} "
    notices = (
        "Released under the MIT License. All rights reserved. All rights reserved."
    )
    offset = len(prefix)
    matches = [("MIT", 1.0, offset, offset + 30)]
    matches += [
        ("All-rights-reserved", 1.0, offset + n, offset + n + 19) for n in (32, 53)
    ]
    rows = scan_licenses(
        documents(spark, [*EDGE_CASE_ROWS, (1, prefix + notices)])
    ).collect()
    expected = [(doc_id, [], []) for doc_id, _ in EDGE_CASE_ROWS]
    assert_same_rows(rows, [*expected, (1, ["All-rights-reserved", "MIT"], matches)])
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_index_prefers_first_duplicate_and_rejects_short_templates():
    index = TemplateIndex(
        [Template("b", "free for all"), Template("a", "Free for all!")], 1
    )
    assert index.scan(pa.array(["free for all"])) == [[("b", 1, 0, 12)]]
    with pytest.raises(ValueError, match="3 words"):
        TemplateIndex([Template("c", "public domain")], 1)


def test_query_matches_substring_search(spark, data_root):
    markers = {
        "Apache License": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0",
    }
    markers |= {"MIT License": "MIT", "All rights reserved": "All-rights-reserved"}
    expected = [
        (
            row.doc_id,
            sorted(name for marker, name in markers.items() if marker in row.text),
        )
        for row in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()
    ]
    licenses_df = queries.document_licenses(spark, f"{data_root}/sf0.01")
    assert_same_rows(licenses_df.select("doc_id", "licenses"), expected)
