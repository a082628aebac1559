import random

import numpy as np
import pytest

from lullwatch.llm import hamming_search, queries
from lullwatch.llm.hamming_search import MultiIndex, find_nearest_codes, binarize_vector
from tests.llm.samples import documents
from tests.support import assert_same_rows, make_df, to_tuples

CODES_SCHEMA = "vec_id long, code binary"


def brute_force(query_codes: list[tuple], codes: list[tuple], k: int) -> list[tuple]:
    query_codes, codes = (
        {(n, c) for n, c in rows if n is not None and c}
        for rows in (query_codes, codes)
    )
    result = []
    for query_id, query in query_codes:
        ranked = sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), vec_id)
            for vec_id, code in codes
            if len(code) == len(query)
        )
        result += [
            (query_id, rank, *hit[::-1]) for rank, hit in enumerate(ranked[:k], 1)
        ]
    return result


@pytest.mark.parametrize("block_rows", [40, 65_536])
def test_nearest_codes_match_brute_force(spark, block_rows):
    rng = random.Random(1)
    codes = [(n, rng.randbytes(8)) for n in range(300)]
    codes += [(n, codes[0][1]) for n in range(300, 450)]
    codes += [(n, rng.randbytes(3)) for n in range(450, 500)]
    codes += [
        (500, b"\x00" * 32),
        (505, b"\xff" * 32),
        codes[5],
        (510, None),
        (515, b""),
    ]
    query_codes = [row for row in codes if row[0] % 5 == 0] + [
        (None, codes[1][1]),
        (999, b"\x01"),
    ]
    codes.append((None, codes[1][1]))
    input_dfs = (documents(spark, rows, CODES_SCHEMA) for rows in (query_codes, codes))
    assert_same_rows(
        find_nearest_codes(*input_dfs, 7, block_rows),
        brute_force(query_codes, codes, 7),
    )


def test_search_stops_when_radius_reaches_kth_distance(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 1 << 16, (500, 4), np.uint16)
    codes[1] = codes[0] ^ np.uint16([1, 1, 0, 0])
    index, calls = MultiIndex(codes), []
    original_method = index._improved
    monkeypatch.setattr(
        index, "_improved", lambda *args: calls.append(1) or original_method(*args)
    )
    assert index.search(codes[:1], 2).tolist() == [[0, 2 << 32 | 1]]
    assert len(calls) == 3


def test_small_working_set_does_not_affect_results(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 1 << 16, (200, 2), np.uint16)
    expected = MultiIndex(codes).search(codes[:9], 3)
    monkeypatch.setattr(hamming_search, "_WORKING_SET", 50)
    assert (MultiIndex(codes).search(codes[:9], 3) == expected).all()


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], CODES_SCHEMA)
    single_row_df = make_df(spark, [(1, b"ab")], CODES_SCHEMA)
    assert (
        find_nearest_codes(empty_df, single_row_df).isEmpty()
        and find_nearest_codes(single_row_df, empty_df).isEmpty()
    )


def test_binarize_vector_sets_bits_for_positive_values(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0],),
        ([],),
        (None,),
    ]
    codes_df = make_df(spark, vectors, "vector array<float>").select(
        binarize_vector("vector")
    )
    assert to_tuples(codes_df) == [(b"\x84\x80",), (None,), (None,)]


def test_nearest_embeddings_query_matches_brute_force(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").collect()
    codes = [
        (row.vec_id, np.packbits(np.array(row.embedding) > 0).tobytes()) for row in rows
    ]
    expected = brute_force([row for row in codes if row[0] % 20 == 0], codes, 10)
    assert_same_rows(queries.nearest_embeddings(spark, f"{data_root}/sf0.01"), expected)
