import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from lullwatch.llm import texts
from tests.support import to_tuples

TEXTS = st.lists(st.text("ab é\n\x0b\xa0🙂", max_size=12), max_size=6)


def group_words_by_text(words: texts.Words) -> list[list[str]]:
    return texts.lists(words.offsets, words.vocabulary.take(words.ids)).to_pylist()


@given(TEXTS)
@settings(deadline=None)
def test_words_and_spans_match_regex_tokenization(values):
    words = texts.split_words(pa.array(["skipped", *values])[1:])
    matches_by_text = [
        list(re.finditer(r"[^\x20\x09-\x0D]+", value)) for value in values
    ]
    assert group_words_by_text(words) == [
        [match[0] for match in matches] for matches in matches_by_text
    ]
    assert list(zip(words.starts, words.ends)) == [
        m.span() for matches in matches_by_text for m in matches
    ]


@given(TEXTS)
@settings(deadline=None)
def test_split_words_with_gaps_is_lossless(values):
    words = texts.split_words(pa.array(values, pa.string()), with_gaps=True)
    assert ["".join(tokens) for tokens in group_words_by_text(words)] == values


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(values, width):
    words = texts.split_words(pa.array(values, pa.string()))
    shingles = [
        tuple(doc[i : i + width])
        for doc in group_words_by_text(words)
        for i in range(len(doc))
    ]
    hashes = words.shingles(width).tolist()
    assert (
        len(set(shingles))
        == len(set(hashes))
        == len(set(zip(shingles, hashes, strict=True)))
    )


def test_chunking_preserves_all_rows_without_splitting_texts():
    values = ["aaa", "", "bb", "c" * 50, "d", ""]
    chunks = texts.iter_chunks([pa.record_batch([values], ["text"])], chunk_bytes=4)
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        values[:3],
        values[3:4],
        ["d"],
        [""],
    ]


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert to_tuples(invalid_df.select(texts.sanitize_text())) == [("a�b",)]
