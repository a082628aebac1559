import random
from itertools import combinations

import numpy as np

from lullwatch.llm import queries
from lullwatch.llm.lsh_forest import LSHForest
from lullwatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_words, text
from tests.support import assert_same_rows, connect_duckdb, reference_components


def brute_force(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    def get_shingles(content: str | None) -> set:
        words = (content or "").encode().lower().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(content)) for doc_id, content in rows]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if None not in (a, b)
        and (n := len(x & y))
        and 100 * n >= threshold_pct * (len(x) + len(y) - n)
    ]
    component_ids = {
        node: min(component)
        for component in reference_components(edges)
        for node in component
    }
    return [
        (n, len(shingles), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = [f"w{n}" for n in range(200)]
    rows = [
        # A Jaccard similarity of 16/20 is exactly at the 0.8 threshold; 15/19 is below it.
        (1, " ".join(words[:24])),
        (2, " ".join(words[:20])),
        (3, " ".join(words[30:53])),
        (4, " ".join(words[30:49])),
        # Transitive chain: adjacent documents are near-duplicates, but the first and last are not.
        *[(40 - n, " ".join(words[60 + 4 * n : 110 + 4 * n])) for n in range(20)],
        (5, "Few  Words"),
        (6, "few\nwords"),
        (7, "É"),
        (8, "é"),
        (9, text(905, 59_000)),
        (10, "a row without any id"),
        (11, "one id"),
        (11, "two texts"),
        (12, "two texts"),
        *EDGE_CASE_ROWS,
    ]
    expected = brute_force(rows, 80)
    component_ids = {row[0]: row[2] for row in expected}
    assert [component_ids[n] for n in (2, 4, 40, 6, 8, 905, 902, 12)] == [
        1,
        4,
        21,
        5,
        8,
        9,
        902,
        11,
    ]
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_dense_near_duplicate_clusters_match_brute_force(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        words = generate_words(1, 100)
        for pos in rng.sample(range(100), rng.choice([1, 2, 2, 2, 3])):
            words[pos] = f"own{doc_id}"
        rows.append((doc_id, " ".join(words)))
    rows += [(doc_id, rows[7][1]) for doc_id in range(400, 600)]
    expected = brute_force(rows, 85)
    assert 50 < len({row[2] for row in expected}) < 350
    # With a single neighbour and small slices, most edges must be found over several exact passes.
    settings = {"forest": LSHForest(neighbours=1), "slice_nodes": 8}
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), 0.85, **settings), expected
    )


def test_lsh_prefix_depth_adapts_to_bucket_size():
    forest = LSHForest(min_depth=1, neighbours=2)
    paths = np.array([[1, 1, 1], [1, 1, 2], [1, 1, 3], [1, 2, 1], [1, 2, 2], [1, 2, 3]])
    paths = np.vstack([paths, [[2, 1, 1], [2, 2, 2], [2, 3, 3], [3, 3, 3]]])
    pairs = {
        pair
        for batch in forest.neighbours_in(paths[:, 0], paths)
        for pair in zip(*batch)
    }
    assert pairs == {
        pair for start in (0, 3, 6) for pair in combinations(range(start, start + 3), 2)
    }


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [
        (3, text(1, 80)),
        (2, text(1, 79)),
        (4, text(2, 80)),
        (5, None),
        (None, text(1, 80)),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == documents(spark, []).columns
    assert_same_rows(deduplicated_df, documents(spark, rows[1:]))


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_root):
    expected = (
        connect_duckdb(data_root / "sf0.01")
        .sql(queries.DUPLICATE_GROUPS_SQL)
        .fetchall()
    )
    assert_same_rows(queries.duplicate_groups(spark, f"{data_root}/sf0.01"), expected)
