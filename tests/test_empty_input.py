"""Test that jobs that count, sample or fit before building their plan handle empty input."""

import pyarrow.parquet as pq
import pytest

from lullwatch.queries.catalog import discover_queries

EXPECTED_ROWS = {
    "threshold_sweep": 36,
    "write_stage_tables": 10,
    "write_review_workbooks": 0,
    "publish_alert_report": 0,
    "strict_publish_gate": 0,
    "check_workbook_stages": 0,
    "read_workbook_dates": 0,
    "upsert_collects": 0,
    "sort_collects_desc": 0,
    "department_health_rollup": 0,
    "weekly_candidate_backfill": 0,
    "shared_host_groups": 0,
    "evaluate_any_formula": 0,
    "evaluate_formula_chains": 0,
    "stream_export_ingest": 0,
    "stream_stopped_candidates": 0,
    "stream_latest_collect": 0,
    "stream_distinct_collects": 0,
    "stream_daily_department_totals": 0,
    "stream_retry_bursts": 0,
    "stream_alert_recoveries": 0,
    "predict_alert_verdict": 0,
    "predict_lasting_silence": 0,
    "forecast_item_yield": 0,
    "cluster_territory_profiles": 0,
    "score_unusual_runs": 0,
}


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for path in awkward_dir.iterdir():
        pq.write_table(pq.read_table(path).slice(0, 0), output_dir / path.name)
    return str(output_dir)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert (
        len(discover_queries()[name](spark, empty_dir).collect()) == EXPECTED_ROWS[name]
    )
