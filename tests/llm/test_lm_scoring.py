from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lullwatch.llm import lm_scoring, queries
from lullwatch.llm.backoff_automaton import END_TOKEN, Automaton, Grams
from lullwatch.llm.lm_scoring import score_documents
from tests.llm.samples import EDGE_CASE_ROWS, documents, text
from tests.support import assert_same_rows, to_tuples


def brute_force(rows: list[tuple], is_train, order: int, prior: float) -> list[tuple]:
    """Compute reference scores from raw n-gram counts. None marks the start and end of a text."""
    tokens = [
        (None, *(content or "").encode().lower().split(), None) for _, content in rows
    ]
    ngrams = [
        [doc[max(0, end - order) : end] for end in range(2, len(doc) + 1)]
        for doc in tokens
    ]
    train_ngrams = [
        ngram
        for (doc_id, _), doc in zip(rows, ngrams)
        if is_train(doc_id)
        for ngram in doc
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    total = len(train_ngrams) + 0.1 * (sum(len(ngram) == 1 for ngram in counts) + 1)

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / total
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    return [
        (
            *(
                doc_id,
                is_train(doc_id),
                len(doc),
                sum(ngram[-1:] in counts for ngram in doc),
            ),
            len(train_ngrams),
            sum(log10(probability(ngram[-1:])) for ngram in doc),
            sum(log10(probability(ngram)) for ngram in doc),
        )
        for (doc_id, _), doc in zip(rows, ngrams)
    ]


@pytest.mark.parametrize(
    ("order", "block_tokens"), [(1, 10**6), (2, 3000), (4, 10**6), (4, 3000)]
)
def test_scores_match_brute_force(spark, order, block_tokens):
    rows = [
        (n, " ".join(text(n % 150, n % 90, "abAÉé"))) for n in range(200)
    ] + EDGE_CASE_ROWS
    is_train = col("doc_id") % 3 != 0
    expected = brute_force(rows, lambda n: n is not None and n % 3 != 0, order, 5.0)
    scores_df = score_documents(
        documents(spark, rows), is_train, order, 5.0, block_tokens
    )
    assert_same_rows(scores_df, expected)


def test_next_token_probabilities_sum_to_one():
    train_tokens = [1, 2, 3, END_TOKEN, 1, 2, 1, 2, END_TOKEN]
    tokens = np.array(
        train_tokens
        + [token for last in range(4) for token in (1, 2, last, END_TOKEN)],
        np.int32,
    )
    ngrams = Grams.of(tokens, 3)
    counts = np.append(0, ngrams.counts(np.arange(len(tokens)) < len(train_tokens)))
    log_probs = Automaton(
        ngrams, counts, counts[1:5] / len(train_tokens), prior=2.0
    ).traverse(tokens)
    assert (10 ** log_probs[len(train_tokens) + 2 :: 4]).sum() == pytest.approx(1)


@given(st.lists(st.integers(0, 2**62)))
def test_varint_encoding_round_trips(numbers):
    offsets = np.array([0, len(numbers) // 2, len(numbers)])
    encoded = lm_scoring._encode_varints(np.array(numbers, np.int64), offsets)
    assert lm_scoring._decode_varints(encoded).tolist() == numbers


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(documents(spark, []), lit(True)).isEmpty()
    untrained_scores_df = score_documents(documents(spark, [(1, "a b")]), lit(False))
    assert_same_rows(untrained_scores_df, [(1, False, 3, 0, 0, 0.0, 0.0)])


def test_query_matches_brute_force_and_beats_unigram_baseline_on_holdout(
    spark, data_root
):
    docs_df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(
        "doc_id", "text"
    )
    expected = brute_force(
        to_tuples(docs_df), lambda n: crc32(b"%d" % n) % 10 != 0, 2, 1_000.0
    )
    rows = queries.document_probabilities(spark, f"{data_root}/sf0.001").collect()
    assert_same_rows(rows, [(row[0], not row[1], *row[2:]) for row in expected])
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
