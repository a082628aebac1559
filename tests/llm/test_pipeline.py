"""All documents in this file, including the abusive ones, are synthetic test data."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, documents, text
from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(
    spark, folder, rows: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    doc_rows = [
        (doc_id, content, "aa" if doc_id else None, None, None)
        for doc_id, content in rows
    ]
    pq.write_table(
        documents(spark, doc_rows, DOCUMENTS_SCHEMA).toArrow(),
        folder / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id long, toxic int"), folder / "labels.parquet"
    )
    pq.write_table(
        make_arrow_table(benchmark_items, "item_id long, text string"),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rows = [(n, text(n, 120)) for n in range(30)] + EDGE_CASE_ROWS
    rows += [
        (100, f"{text(100, 20)}. You idiot, I will kill you."),
        (101, "ελληνικά μόνο"),
        (102, text(3, 120)),
        (103, text(4, 118)),
        (104, f"{text(104, 60)} {text(500, 30)} {text(105, 60)}"),
    ]
    folder = write_tables(spark, tmp_path, rows, [], [(1, text(500, 30))])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes = docs_df.dtypes
    remaining_ids = {doc_id for doc_id, _ in rows}
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        dropped_by_stage[name] = remaining_ids - {
            row.doc_id for row in docs_df.select("doc_id").collect()
        }
        remaining_ids -= dropped_by_stage[name]
    assert dropped_by_stage == {
        "toxicity": {100},
        "language": {101, 900, 901, 902, 903},
        "near_duplicates": {102, 103},
        "decontamination": {104},
        "tokens": set(),
    }
    assert all(len(row.packed_ids) == 4 * row.n_tokens > 0 for row in docs_df.collect())


def test_empty_input_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "n_tokens",
        "packed_ids",
        "decoded",
    ]
