"""Test the broadcasts, sorts and shuffles that determine each job's memory and disk usage."""

import json
import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, format_string, lit

from lullwatch.formulas.chains import evaluate_chains
from lullwatch.operators import detector
from lullwatch.operators.cells import check_indicator_formulas
from lullwatch.plans.loading import load_workbooks
from lullwatch.plans.upkeep import CollectStore
from lullwatch.scale import tuning
from lullwatch.sources.workbook_output import Sheet, write_workbooks
from lullwatch.streaming.ingest import DistinctCollects
from tests.support import (
    CELLS_SCHEMA,
    RUNS_SCHEMA,
    assert_same_rows,
    cell,
    make_df,
    run,
    settings,
    workbook,
    read_workbook_grid,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def write_workbook_copies(spark, cells: list[tuple], num_copies: int, folder):
    """Write copies of a workbook's cells to Parquet; return the DataFrame and its size on disk."""
    paths_df = spark.range(num_copies).select(
        format_string("reviews/%0200d.xlsx", "id")
    )
    cells_df = paths_df.toDF("file_path").crossJoin(
        make_df(spark, cells, CELLS_SCHEMA).drop("file_path")
    )
    cells_df.coalesce(1).sortWithinPartitions("file_path", "address").write.parquet(
        str(folder)
    )
    return spark.read.parquet(str(folder)), sum(
        f.stat().st_size for f in folder.glob("*.parquet")
    )


def test_highly_compressed_cells_are_not_broadcast(spark, tmp_path, capsys):
    cells = [cell(f"A{row}", row) for row in range(1, 100)] + [cell("B1", "=(A9-A2)")]
    cells_df, size_bytes = write_workbook_copies(spark, cells, 200, tmp_path / "cells")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(2 * size_bytes)}):
        result_df = check_indicator_formulas(cells_df)
        assert_same_rows(
            result_df.select("address", "number_value"), [("B1", 7.0)] * 200
        )
        result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_chain_evaluation_does_not_broadcast_cells_or_formulas(
    spark, tmp_path, written_plans
):
    cells = [cell(f"A{row}", row) for row in range(1, 100)]
    cells += [cell("B1", "=A1+A2"), cell("B9", "=B1+A9")]
    cells_df, size_bytes = write_workbook_copies(spark, cells, 200, tmp_path / "cells")
    written_plans.clear()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(2 * size_bytes)}):
        result_df = evaluate_chains(cells_df, tile_rows=4).select(
            "address", "number_value", "depth"
        )
        assert_same_rows(result_df, [("B1", 3.0, 1), ("B9", 12.0, 2)] * 200)
    first_pass_plan, pending_operands_plan, anchors_plan = written_plans[:3]
    assert "Broadcast" not in first_pass_plan + pending_operands_plan + anchors_plan


def test_decoded_cells_are_written_without_sorting(spark, tmp_path, written_plans):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.xlsx").write_bytes(
        workbook({"s": "<row><c><v>7</v></c></row>"})
    )
    # Synthetic test data: a file that is not a valid workbook.
    (tmp_path / "in" / "bad.xlsx").write_bytes(b"damaged")
    load_result = load_workbooks(
        spark, tmp_path / "in", tmp_path / "out", with_dates=True
    )
    assert_same_rows(load_result.rows().select("address", "cell_value"), [("A1", "7")])
    assert_same_rows(load_result.malformed_files(), [("bad.xlsx",)])
    (plan,) = written_plans
    assert "Sort [" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_collect_store_shuffles_once_on_write_and_not_on_read(
    spark, tmp_path, written_plans
):
    store = CollectStore(spark, tmp_path / "store", ids_per_range=10)
    store.fill(
        make_df(
            spark,
            [run("T", n, day, 5) for n in (1, 2, 11) for day in (1, 2)],
            RUNS_SCHEMA,
        )
    )
    assert written_plans[-1].count("Exchange") == 1
    updated_at_by_id = {1: "2024-03-03", 2: "2024-03-02", 3: "2024-03-01"}
    (tmp_path / "in").mkdir()
    records = [
        {"id": run_id, "updated_at": ts} for run_id, ts in updated_at_by_id.items()
    ]
    (tmp_path / "in" / "a.json").write_text(json.dumps(records))
    with settings(spark, NO_BROADCAST):
        store.merge_exports(str(tmp_path / "in")).write.parquet(str(tmp_path / "out"))
    assert "Exchange" not in written_plans[-1]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select(
            "id", "territory_uid", "merge_action"
        ),
        [
            (1, None, "updated"),
            (2, "T", "kept"),
            (3, None, "inserted"),
            (11, "T", "kept"),
        ],
    )


def test_merge_duplicates_partially_aggregates_hot_key_before_shuffle(
    spark, eager_slicing, capsys
):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, null, id % 999) AS key", "id AS least"
    )
    merged_df = tuning.merge_duplicates(df, least=F.min)
    assert_same_rows(merged_df, df.groupBy("key").agg(F.min("least")))
    merged_df.explain()
    assert "partial_min" in capsys.readouterr().out.split("rangepartitioning")[-1]


def test_workbook_sheets_are_sorted_independently(spark, tmp_path, written_plans):
    row_counts = {"long": 1500, "short": 200}
    sheets = [
        Sheet(title, spark.range(row_count)) for title, row_count in row_counts.items()
    ]
    manifest_df = write_workbooks(sheets, lit("A"), [desc("id")], tmp_path)
    assert_same_rows(manifest_df.select("sheet", "row_count"), row_counts.items())
    grids = read_workbook_grid(Path(manifest_df.first().file_path).read_bytes())
    for title, row_count in row_counts.items():
        expected = enumerate(["id", *reversed(range(row_count))], start=1)
        assert list(grids[title].items()) == [
            ((row, 1), (value, None)) for row, value in expected
        ]
    first_shuffle = re.findall(r"hashpartitioning\(.*?\)", written_plans[-1])[-1]
    assert "_sheet" in first_shuffle


def test_deduplication_shuffles_once_per_micro_batch(spark, tmp_path, written_plans):
    job = DistinctCollects(spark, str(tmp_path))
    initial_runs = [run("T", 1, 1, 5), run(None, None, 1, 2)]
    # The second run has a hash collision with an initial run because hashing skips nulls.
    new_runs = [run("T", 1, 2, 5), run(None, 2, 1, None)]
    for batch_id, runs in enumerate([initial_runs * 2, initial_runs + new_runs * 2]):
        job.store(
            make_df(spark, runs, RUNS_SCHEMA).withColumn("week", lit("2024-02-26")),
            batch_id,
        )
        assert len(re.findall(r"Exchange \w+partitioning", written_plans[-1])) == 1
    assert_same_rows(job.result(), initial_runs + new_runs)


def test_get_latest_runs_sorts_only_runs_at_max_timestamp(spark):
    older_runs = [run("T", n, n, 5) for n in range(1, 20)] + [run("T", 0, None, 5)]
    tied_runs = [run("T", 31, 20, None), run("T", 32, 20, 1), run("T", None, 20, 0)]
    undated_runs = [run("U", 40, None, 5)]
    with patch.object(
        detector, "aggregate_records", wraps=tuning.aggregate_records
    ) as aggregate_spy:
        assert_same_rows(
            detector.get_latest_runs(
                make_df(spark, older_runs + tied_runs + undated_runs, RUNS_SCHEMA)
            ),
            tied_runs[:1],
        )
    assert_same_rows(aggregate_spy.call_args.args[0], tied_runs + undated_runs)
