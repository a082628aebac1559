import json
import os
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lullwatch.llm import bpe, queries
from tests.llm.samples import EDGE_CASE_ROWS, documents, text
from tests.support import assert_same_rows, make_df, to_tuples

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "aaa",
        "ΟΔΟΣ",
    ],
    *" \n\t\r\x1c\x85\xa0  　᠎​́e!1İ한",
]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=10
).map("".join)


@cache
def both(file: str) -> tuple[bpe.Codec, Tokenizer]:
    return bpe.Codec(file), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], file))
    )


@pytest.mark.parametrize("file", [WORDS, BYTES])
@given(values=st.lists(EDGE_CASE_TEXT, max_size=8))
@settings(deadline=None, max_examples=200)
def test_encode_and_decode_match_reference_tokenizer(file, values):
    codec, reference = both(file)
    ids = codec.encoder()(pa.array(values, pa.string()))
    expected = [
        reference.encode(value, add_special_tokens=False).ids for value in values
    ]
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids, False) for token_ids in expected
    ]


def test_no_token_spans_a_forced_boundary():
    codec, reference = both(BYTES)
    word = text(1, 300, "abcdefghijklmnopqrstuvwxyz").replace(" ", "")
    boundaries = set(
        np.flatnonzero(codec.forced_boundaries(np.frombuffer(word.encode(), np.uint8)))
    )
    assert len(boundaries) > 50 and boundaries <= {
        start for start, _ in reference.encode(word).offsets
    }


def test_cache_overflow_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 1_000)
    codec, reference = both(WORDS)
    encoder = codec.encoder()
    for value in (text(seed % 2, 50) for seed in range(4)):
        assert encoder(pa.array([value])).to_pylist() == [reference.encode(value).ids]


def test_edge_case_rows_round_trip(spark):
    codec, _ = both(BYTES)
    decoded_df = bpe.decode(bpe.encode(documents(spark, EDGE_CASE_ROWS), codec), codec)
    assert_same_rows(
        decoded_df, [(doc_id, value or "") for doc_id, value in EDGE_CASE_ROWS]
    )
    assert bpe.round_trip(documents(spark, []), codec).isEmpty()


def test_decode_handles_nulls_unknown_ids_and_incomplete_utf8(spark):
    codec, reference = both(BYTES)
    a_id = reference.token_to_id("a")
    lead_byte_id = reference.token_to_id("Ã")
    rows = [(1, None), (2, [a_id, None, -5, 10**6, a_id]), (3, [lead_byte_id])]
    decoded_df = bpe.decode(make_df(spark, rows, "doc_id long, ids array<long>"), codec)
    assert_same_rows(decoded_df, [(1, ""), (2, "aa"), (3, "�")])


def test_rejects_unsupported_tokenizer_settings(tmp_path):
    spec = json.loads(both(BYTES)[1].to_str())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="add_prefix_space"):
        bpe.Codec("other.json", str(tmp_path))


def test_token_digests_match_reference_tokenizer(spark, data_root):
    reference, expected = both(WORDS)[1], []
    docs_df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(
        "doc_id", "text"
    )
    for doc_id, value in to_tuples(docs_df):
        ids = reference.encode(value, add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), reference.decode(ids, False).encode()
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert_same_rows(queries.token_digests(spark, f"{data_root}/sf0.001"), expected)
