from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from lullwatch.llm import language, queries
from lullwatch.llm.texts import sizes_to_offsets
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_ROWS, documents, text

# Synthetic languages: two with overlapping Latin alphabets and one with a Cyrillic alphabet.
LETTERS = {"aa": "abcdefghijklmnop", "bb": "mnopqrstuvwxyzé", "cc": "абвгдежзик"}
LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, text(n, 200, LETTERS[lang]), lang) for lang in LETTERS for n in range(30)
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS] + [
        (1, None, "aa"),
        (2, "123", "bb"),
    ]
    return language.fit(documents(spark, rows, LABELLED_DOCS_SCHEMA))


@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 4),
    st.integers(0, 999),
)
@settings(deadline=None)
def test_viterbi_finds_optimal_path(lengths, penalty, seed):
    offsets = sizes_to_offsets(np.array(lengths))
    scores = (
        np.random.default_rng(seed).integers(-4, 4, (3, offsets[-1])).astype(np.float32)
    )
    span_starts, labels = language.decode_viterbi_spans(scores, offsets, penalty)
    decoded_path = np.repeat(labels, np.diff(span_starts, append=offsets[-1]))
    for start, end in pairwise(offsets):
        path_scores = {
            path: sum(scores[label, start + i] for i, label in enumerate(path))
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        assert path_scores[tuple(decoded_path[start:end])] == max(path_scores.values())


def test_multilingual_text_is_labelled_per_span(model):
    parts = [
        f"{text(1, 60)} abcdef",
        f"zyxwvu {text(2, 30, LETTERS['bb'])}",
        "где же жизни",
    ]
    full_text = ". ".join(parts)
    primary_lang, score, confidence, spans = model.label(pa.array([full_text]))
    actual = [
        (full_text[span["start"] : span["end"]], span["lang"])
        for span in spans[0].as_py()
    ]
    assert actual == list(zip(parts, LETTERS))
    assert (
        primary_lang.to_pylist() == ["aa"]
        and 0.5 < score[0] < 0.8
        and confidence[0] > 0.99
    )


def test_single_loanword_does_not_trigger_language_switch(model):
    spans = model.label(pa.array([f"{text(1, 30)} xyz {text(2, 30)}"]))[3]
    assert [span["lang"] for span in spans[0].as_py()] == ["aa"]


def test_edge_case_rows_are_labelled_or_undetermined(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, "́"), (2, "ελληνικά μόνο")])
    rows = language.identify_languages(docs_df, model).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {key for key, value in predictions.items() if value == ("und", 0)} == {
        1,
        900,
        901,
        902,
        903,
    }
    assert predictions[905] == ("aa", 1) and predictions[906] == ("bb", 1)
    assert predictions[2] == ("aa", 0)


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    mixed_text = (
        f"{text(1, 40)} {text(2, 30, LETTERS['bb'])} {text(2, 30, LETTERS['cc'])}"
    )
    rows = [
        (1, mixed_text),
        (2, text(2, 9, LETTERS["cc"])),
        (3, "ελληνικά μόνο"),
        (4, None),
        (5, "42"),
    ]
    docs_df = documents(spark, rows)
    filtered_df = language.filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and {
        row.doc_id for row in filtered_df.collect()
    } == {1, 2}
    cyrillic_df = language.filter_by_language(docs_df, model, languages=["cc"])
    assert [row.doc_id for row in cyrillic_df.collect()] == [2]


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], LABELLED_DOCS_SCHEMA)
    model = language.fit(empty_df)
    assert language.identify_languages(empty_df, model).isEmpty()
    assert model.label(pa.array(["some words"]))[0].to_pylist() == ["und"]
    assert language.filter_by_language(
        documents(spark, EDGE_CASE_ROWS), model
    ).isEmpty()


def test_held_out_accuracy_exceeds_threshold(spark, data_root):
    predictions_df = queries.document_languages(spark, f"{data_root}/sf0.01").filter(
        "held_out"
    )
    ground_truth_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    assert (
        predictions_df.join(ground_truth_df, "doc_id").agg(avg(is_correct)).first()[0]
        > 0.98
    )
