from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, sha2, xxhash64

from lullwatch.llm import queries
from lullwatch.llm.sharding import (
    build_lookup_table,
    generate_shard_names,
    plan_resharding,
    write_shards,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows

TEN_SHARDS = generate_shard_names(10)


def test_lookup_table_is_balanced_and_respects_weights():
    assert set(Counter(build_lookup_table(TEN_SHARDS, 1009)).values()) == {100, 101}
    assert Counter(build_lookup_table({"big": 3, "small": 1}, 101)) == {
        "big": 76,
        "small": 25,
    }
    assert build_lookup_table(TEN_SHARDS[::-1], 1009) == build_lookup_table(
        TEN_SHARDS, 1009
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(TEN_SHARDS, 1000), (TEN_SHARDS, 7), ([], 7), ({"a": 0}, 7)]
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_removing_shard_moves_few_rows_from_other_shards(spark):
    moves = plan_resharding(
        spark.range(20_000).toDF("doc_id"), TEN_SHARDS, TEN_SHARDS[1:]
    ).collect()
    assert (
        1_800 < sum(row.n_rows for row in moves if row.source == TEN_SHARDS[0]) < 2_200
    )
    assert sum(row.n_rows for row in moves if row.source != TEN_SHARDS[0]) < 200


def test_edge_case_rows_are_written_unchanged_to_assigned_shard(spark, tmp_path):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (None, "another"), *[(n, "x") for n in range(50)]]
    )
    output_dir = str(tmp_path / "shards")
    sharded_df = write_shards(
        docs_df.withColumn("shard", lit(0)), output_dir, TEN_SHARDS, slots=101
    )
    shard_by_slot = build_lookup_table(TEN_SHARDS, 101)
    key_hash = xxhash64(col("doc_id").cast("string"))
    expected = [
        (*row[:-1], shard_by_slot[row[-1] % 101])
        for row in docs_df.select("*", key_hash).collect()
    ]
    assert sharded_df.columns == [*docs_df.columns, "shard"]
    assert_same_rows(sharded_df, expected)
    with pytest.raises(AnalysisException):
        write_shards(docs_df, output_dir, TEN_SHARDS, slots=101)


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert write_shards(
        documents(spark, []), str(tmp_path / "shards"), TEN_SHARDS, slots=101
    ).isEmpty()


def test_query_writes_each_document_exactly_once(spark, data_root):
    sharded_df = queries.sharded_documents(spark, f"{data_root}/sf0.001")
    source_df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    expected_df = source_df.select("doc_id", sha2("text", 256))
    assert_same_rows(sharded_df.select("doc_id", "text_sha256"), expected_df)
