import random
import re
from collections import Counter
from math import ceil, log1p

import numpy as np
import pytest

from lullwatch.llm import decontamination, queries
from lullwatch.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_words, text
from tests.support import assert_same_rows, make_df, to_tuples

ITEMS_SCHEMA = "item_id long, text string"


def shingles(value: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", value.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(docs: list[tuple], items: list[tuple]) -> dict[tuple, float]:
    """Score all document-item pairs by IDF-weighted shingle containment and keep scores >= 0.8."""
    item_shingles = {item_id: shingles(value) for item_id, value in items}
    item_frequency = Counter(
        shingle for shingle_set in item_shingles.values() for shingle in shingle_set
    )

    def sum_idf(shingle_set: set) -> int:
        return sum(
            ceil(1000 * log1p(len(items) / item_frequency[shingle]))
            for shingle in shingle_set
        )

    shingled_docs = ((doc_id, shingles(value)) for doc_id, value in docs)
    scores = {
        (d, i): sum_idf(item_shingles[i] & doc_shingles) / sum_idf(item_shingles[i])
        for d, doc_shingles in shingled_docs
        for i in item_shingles
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def test_fingerprints_are_the_bitwise_majority_of_each_window(spark):
    rng = np.random.default_rng(0)
    rows = [(n, rng.integers(-(2**63), 2**63, n).tolist()) for n in (0, 3, 4, 17, 70)]
    rows.append((99, [-1] * 40))
    expected = []
    for key, features in rows:
        bits = np.unpackbits(np.array(features, ">i8").view(np.uint8)).reshape(-1, 64)
        for tile_size in (1, 2, 4, 8):
            for start in range(0, len(features) - 4 * tile_size + 1, tile_size):
                majority = (
                    bits[start : start + 4 * tile_size].sum(axis=0) > 2 * tile_size
                )
                expected.append(
                    (key, tile_size, start, np.packbits(majority).view(">i8").item())
                )
    features = make_df(spark, rows, "key int, features array<long>")
    assert_same_rows(
        decontamination.compute_window_fingerprints(features, [1, 2, 4, 8]), expected
    )


@pytest.mark.parametrize(
    ("radius", "max_broadcast_rows"), [(0, 10**6), (6, 0), (9, 10**6)]
)
def test_join_finds_all_fingerprints_within_hamming_radius(
    spark, radius, max_broadcast_rows
):
    rng = random.Random(radius)
    originals = [rng.getrandbits(64) for _ in range(40)]
    perturbed = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), radius + i % 2))
        for value in originals
        for i in range(50)
    ]
    input_dfs = (
        make_df(
            spark,
            [(4, value - 2**63) for value in values],
            "tile int, fingerprint long",
        )
        for values in (perturbed, originals)
    )
    matches_df = decontamination.join_within_radius(
        *input_dfs, radius, max_broadcast_rows
    )
    assert set(to_tuples(matches_df.select("fingerprint", "near"))) == {
        (a - 2**63, b - 2**63)
        for a in perturbed
        for b in originals
        if (a ^ b).bit_count() <= radius
    }


def test_finds_all_exact_copies_and_most_near_duplicates(spark):
    rng = random.Random(0)
    lengths = [5, 9, 10, 19, 20, 39, 40, 300, *range(30, 70, 2)]
    items = [(n, text(5000 + n, length)) for n, length in enumerate(lengths)]
    items += [(100 + n, f"{text(77, 30)} {text(n, 12)}") for n in range(5)]

    def add_padding(words: list[str]) -> str:
        prefix, suffix = (
            generate_words(rng.getrandbits(32), rng.randrange(20)) for _ in range(2)
        )
        return " ".join([*prefix, *words, *suffix])

    copies = []
    near_duplicates = [add_padding(generate_words(77, 30))]
    for _, value in items:
        copies += [add_padding(value.split()) for _ in range(8)] + [
            value.upper().replace(" ", ",\n")
        ]
        for num_deleted, inserted_words in [
            (1, ["changed"]),
            (1, []),
            (0, ["inserted"]),
        ] * 3:
            words = value.split()
            position = rng.randrange(len(words))
            words[position : position + num_deleted] = inserted_words
            near_duplicates.append(add_padding(words))
    docs = list(enumerate(copies + near_duplicates))
    leaks = find_leaks(
        documents(spark, docs), make_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    actual = {(r.doc_id, r.item_id): r.similarity for r in leaks}
    expected = brute_force(docs, items)
    assert actual.items() <= expected.items()
    assert {doc_id for doc_id, _ in actual} >= set(range(len(copies)))
    assert len(actual) - len(copies) >= 0.9 * (len(expected) - len(copies)) > 100


def test_edge_case_rows_are_flagged_independently(spark):
    item = text(1, 25)
    cjk_text = "これは空白のない試験問題の文章です"
    items = [
        (7, item),
        (7, item),
        (3, item.upper()),
        (None, text(2, 12)),
        (8, cjk_text),
    ]
    items += [(4, None), (5, ""), (6, "a row that comes")]
    contaminated_rows = [
        (1, f"{text(9, 50_000)} {item} {text(8, 9)} {item}"),
        (None, item),
        (907, text(2, 12)),
        (2, f"前置き{cjk_text}。{item}"),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    benchmark_df = documents(spark, items, ITEMS_SCHEMA)
    expected = [
        (doc_id, False, 0, None, None, None) for doc_id, _ in EDGE_CASE_ROWS
    ] + [
        (1, True, 1, 3, 1.0, 50_000),
        (None, True, 1, 3, 1.0, 0),
        (907, True, 1, None, 1.0, 0),
        (2, True, 2, 3, 1.0, 3 + len(cjk_text)),
    ]
    assert_same_rows(flag_contamination(docs_df, benchmark_df), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df, documents(spark, EDGE_CASE_ROWS))


def test_handles_empty_inputs(spark):
    single_row, no_rows = [(1, text(1, 25))], []
    assert flag_contamination(
        documents(spark, no_rows), make_df(spark, single_row, ITEMS_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, single_row), make_df(spark, no_rows, ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_contaminated_documents_query_matches_brute_force(spark, data_root):
    docs, items = (
        to_tuples(
            spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet").select(key, "text")
        )
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    flagged_df = queries.contaminated_documents(spark, f"{data_root}/sf0.01").filter(
        "contaminated"
    )
    expected = {doc_id for doc_id, _ in brute_force(docs, items)}
    assert {row.doc_id for row in flagged_df.collect()} == expected != set()
