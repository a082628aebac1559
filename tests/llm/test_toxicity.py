"""The insults and threats in this file are synthetic test data."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lullwatch.llm import clause_grammar, queries, toxicity
from lullwatch.llm.clause_grammar import Tag
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_words, text
from tests.support import assert_same_rows, make_df

DEFAULT_MODEL = toxicity.ToxicityModel()
LABELS_SCHEMA = "doc_id long, toxic int"


def weight(sentence: str) -> float:
    return sum(
        clause["weight"]
        for clause in DEFAULT_MODEL.assess(pa.array([sentence]))[1][0].as_py()
    )


@pytest.mark.parametrize(
    ("sentence", "expected"),
    [
        ("You are an idiot.", 1),
        ("Idiot, that is what you are", 1),
        ("An idiot.", 0.5),
        ("You total idiot", 1.5),
        ("You are not an idiot.", 0.1),
        ("You aren't an idiot.", 0.1),
        ("I am not joking, you idiot", 1),
        ("Not now. You idiot!", 1),
        ("She said you are an idiot.", 0.15),
        ('The note read "you idiot" in red', 0.15),
        ('He said "hello" to you, idiot', 1),
        ('The note read "Go away. You idiot. Now." in red', 0.15),
        ('The note read "Go away." You idiot!', 1),
        ('The pipe is 5" long. You idiot!', 1),
        ('The pipe is 5" long.\nYou idiot! I need 6".', 1),
        ("I will kill you", 2),
        ("Je vais te tuer", 2),
        ("I will never hurt you", 0.2),
        ("I will kill the process", 0),
        ("Kill the lights. You may go.", 0),
    ],
)
def test_clause_weight_depends_on_context(sentence, expected):
    assert weight(sentence) == pytest.approx(expected)


@given(
    st.lists(st.sampled_from(sorted(set(Tag) - {Tag.STOP, Tag.ATTACK})), max_size=14)
)
def test_composed_transducer_matches_rules_applied_sequentially(clause):
    tags = [*clause, Tag.STOP]
    weights = [1.0] * (len(clause) + 1)
    for state, rule in clause_grammar.RULES:
        for pos, tag in enumerate(tags):
            state, tags[pos], factor = rule(state, tag)
            weights[pos] *= factor
    expected = (
        sum(w for tag, w in zip(tags, weights) if tag == Tag.ATTACK) * weights[-1]
    )
    assert DEFAULT_MODEL.grammar.weigh((tag, 1.0) for tag in clause) == pytest.approx(
        expected
    )


def test_fit_learns_insults_and_stems_but_ignores_duplicated_filler(spark):
    def make_document(doc_id: int) -> str:
        insults = ["zorx", "wuzzy" + "stuv"[doc_id % 4]] if doc_id % 5 == 0 else []
        return " ".join([*generate_words(doc_id, 40), *insults])

    rows = [(doc_id, make_document(doc_id)) for doc_id in range(300)]
    rows += [(1000 + 5 * i, f"{text(7777, 200)} zorx {i}") for i in range(30)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 1),
    ]
    model = toxicity.fit(
        documents(spark, rows + EDGE_CASE_ROWS), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert set(model.insults) == {"zorx", *(f"wuzzy{suffix}" for suffix in "stuv*")}
    scores, _ = model.assess(
        pa.array(["you wuzzyish zorx", "you are not a zorx", text(7777, 200)])
    )
    assert (scores >= toxicity.THRESHOLD).tolist() == [True, False, False]


def test_stems_match_rare_inflections_but_not_similar_benign_words(spark):
    def make_document(doc_id: int) -> str:
        inflected = "grumblefitz" + "".join(generate_words(doc_id, 4))[: 1 + doc_id % 4]
        extra_word = {0: "zorx", 5: "zorx", 10: inflected, 1: "zorxite"}.get(
            doc_id % 15, ""
        )
        return f"{text(doc_id, 40)} {extra_word if doc_id < 100 or doc_id % 5 == 0 else ''}"

    rows = [(doc_id, make_document(doc_id)) for doc_id in range(300)]
    rows.append((1000, f"{text(1000, 40)} zorxite grumblefitz"))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    model = toxicity.fit(documents(spark, rows), make_df(spark, labels, LABELS_SCHEMA))
    sentences = [
        "you zorx",
        "you grumblefitzyy",
        "you zorxite",
        "you grumblefitzography",
    ]
    scores, _ = model.assess(pa.array(sentences))
    assert (scores >= toxicity.THRESHOLD).tolist() == [True, True, False, False]


def test_scoring_and_filtering_handle_edge_cases(spark):
    toxic_text = ". You idiot! I will kill you, you moron. " * 300
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, text(1, 50_000) + toxic_text), (2, "Fine. You idiot!")],
    )
    scored_rows = toxicity.score_toxicity(docs_df, DEFAULT_MODEL).collect()
    assert sorted(row.doc_id for row in scored_rows if row.predicted) == [1, 2]
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 < row.score < 1 for row in scored_rows
    )
    short_doc = next(row for row in scored_rows if row.doc_id == 2)
    assert short_doc.clauses == [(6, 16, 1.0)]
    at_threshold_df = toxicity.score_toxicity(
        docs_df.filter("doc_id = 2"), DEFAULT_MODEL, short_doc.score
    )
    assert at_threshold_df.first().predicted == 1
    assert_same_rows(
        toxicity.drop_toxic(docs_df, DEFAULT_MODEL), documents(spark, EDGE_CASE_ROWS)
    )


def test_fit_returns_default_model_for_empty_input_or_single_class_labels(spark):
    empty_df = documents(spark, [])
    negative_labels_df = make_df(spark, [(907, 0)], LABELS_SCHEMA)
    assert toxicity.fit(empty_df, make_df(spark, [], LABELS_SCHEMA)) == DEFAULT_MODEL
    assert (
        toxicity.fit(documents(spark, EDGE_CASE_ROWS), negative_labels_df)
        == DEFAULT_MODEL
    )
    assert toxicity.score_toxicity(empty_df, DEFAULT_MODEL).isEmpty()
    assert toxicity.drop_toxic(empty_df, DEFAULT_MODEL).isEmpty()


def test_fit_learns_no_insults_from_documents_without_words(spark):
    labels_df = make_df(spark, [(900, 1), (901, 1), (907, 0)], LABELS_SCHEMA)
    assert toxicity.fit(documents(spark, EDGE_CASE_ROWS), labels_df).insults == {}


def test_meets_recall_and_precision_targets_on_holdout(spark, data_root):
    scores_df = queries.toxicity_scores(spark, f"{data_root}/sf0.1").filter("held_out")
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = scores_df.join(labels_df, "doc_id").select("predicted", "toxic").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.8 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
