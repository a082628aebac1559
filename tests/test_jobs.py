"""End-to-end tests for the batch jobs, including rerun behavior."""

import json
from datetime import date
from pathlib import Path

import pytest

from lullwatch import cli
from lullwatch.operators.detector import find_candidates
from lullwatch.operators.merge import build_sheet_from_reviews
from lullwatch.plans import reports, upkeep
from lullwatch.plans.alert_tracker import AlertTracker
from lullwatch.plans.loading import ExportValidationError
from lullwatch.queries import workbooks
from lullwatch.queries.catalog import load_sql_statements
from lullwatch.queries.dataset import Dataset
from lullwatch.sources.tables import Table
from tests.support import (
    RUNS_SCHEMA,
    assert_same_rows,
    day,
    failing_write,
    make_df,
    run,
    to_tuples,
)

STAGE_QUERIES = (
    "normalize_collects",
    "filter_min_collects",
    "pair_with_last_collect",
    "sheet_style_indicators",
    "processed_pairs",
    "reverse_running_sum",
    "ever_active_collects",
    "ever_active_territories",
    "silent_streak_collects",
    "stopped_collect_candidates",
)


def query_exports(connection, query_name: str):
    """Run a query's SQL against the runs in the export files instead of the stored runs."""
    statements = load_sql_statements()
    exports_sql = (
        f"SELECT * EXCLUDE (file_path) FROM ({statements['ingest_collect_exports']})"
    )
    return connection.sql(
        statements[query_name].replace(statements["normalize_collects"], exports_sql)
    ).to_arrow_table()


def test_publish_overwrites_only_its_report_date(spark, tmp_path):
    territories_df = make_df(
        spark, [("01001", "Town")], "code_commune string, nom_commune string"
    )
    departments_df = make_df(
        spark, [("01", "Ain")], "department_code string, department_name string"
    )
    silent_runs = [
        run("FRCOMM01001", *values) for values in [(1, 1, 25), (2, 2, 0), (3, 20, 0)]
    ]

    def publish(rows: list[tuple], day_of_month: int) -> list[tuple]:
        runs_df = make_df(spark, rows, RUNS_SCHEMA)
        reports.write_report(
            runs_df,
            territories_df,
            departments_df,
            tmp_path,
            date(2024, 4, day_of_month),
        )
        report_df = reports.report_table(spark, tmp_path).read()
        return sorted(
            to_tuples(report_df.select("Date de mise à jour", "Nom département"))
        )

    publish(silent_runs, 1)
    assert (
        publish(silent_runs, 2)
        == publish(silent_runs, 2)
        == [("2024-04-01", "Ain"), ("2024-04-02", "Ain")]
    )
    assert publish([*silent_runs, run("FRCOMM01001", 4, 21, 5)], 2) == [
        ("2024-04-01", "Ain")
    ]


def test_union_of_accepted_and_quarantined_records_equals_input(
    spark, awkward_dir, tmp_path
):
    raw_df = Dataset(spark, awkward_dir).table("raw_collects")
    accepted_df, rejected_df = (
        table.read() for table in upkeep.quarantine(raw_df, tmp_path)
    )
    assert 0 < accepted_df.count() < raw_df.count()
    assert_same_rows(accepted_df.union(rejected_df.drop("reasons")), raw_df)


def test_merge_reads_only_new_files_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    store = upkeep.CollectStore(spark, tmp_path / "store", ids_per_range=10)
    store.fill(make_df(spark, [run("T", n, 1, 5) for n in range(100)], RUNS_SCHEMA))
    for filename, run_id in (("a.json", 12), ("b.json", 57)):
        (landing_dir / filename).write_text(
            json.dumps([{"id": run_id, "updated_at": "2024-04-01"}])
        )
        files_before = set(store.collects.read().inputFiles())
        merged_df = store.merge_exports(str(landing_dir))
        changed_files = files_before ^ set(store.collects.read().inputFiles())
        assert {Path(path).parent.name for path in changed_files} == {
            f"partition={run_id // 10}"
        }
        assert_same_rows(
            merged_df.filter("merge_action != 'kept'").select("id"), [(run_id,)]
        )
        assert_same_rows(
            Table(spark, f"{store.folder}/exports").read().select("id"), [(run_id,)]
        )
    assert merged_df.count() == 100


def test_merging_candidates_is_idempotent(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    sheet = Table(spark, tmp_path).replace(
        build_sheet_from_reviews(dataset.table("alert_reviews"))
    )
    first_df, second_df = (
        upkeep.update_alert_sheet(sheet, find_candidates(dataset.runs()))
        for _ in range(2)
    )
    assert {row.alert_state for row in first_df.collect()} == {"new", "open", "cleared"}
    assert_same_rows(second_df, first_df)


def test_backfill_rerun_preserves_other_cutoffs(spark, tmp_path):
    silent_runs = [run("T", *values) for values in [(1, 1, 25), (2, 2, 0), (3, 15, 0)]]
    first_cutoff = day(18).date()
    second_cutoff = day(25).date()
    upkeep.backfill_alerts(
        make_df(spark, silent_runs, RUNS_SCHEMA),
        [first_cutoff, second_cutoff],
        tmp_path,
    )
    corrected_df = make_df(spark, [*silent_runs, run("T", 4, 10, 1)], RUNS_SCHEMA)
    assert_same_rows(
        upkeep.backfill_alerts(corrected_df, [second_cutoff], tmp_path),
        [(first_cutoff, "T", 2, day(2), day(15))],
    )


def test_late_arriving_runs_raise_move_and_clear_alert(spark, tmp_path):
    loads = {
        18: ([(1, 1, 25), (2, 5, 0), (3, 8, 0), (4, 25, 0)], ("raised", None, day(5))),
        19: ([(5, 3, 0)], ("moved", day(5), day(3))),
        20: ([(6, 6, 1)], ("moved", day(3), day(8))),
        21: ([(7, 20, 1)], ("cleared", day(8), None)),
    }
    for load_id, (run_values, expected_change) in loads.items():
        tracker, runs_df = AlertTracker(spark, tmp_path), make_df(
            spark, [run("T", *v) for v in run_values], RUNS_SCHEMA
        )
        with failing_write(tracker.alerts), pytest.raises(OSError):
            tracker.apply(runs_df, load_id)
        tracker.apply(runs_df, load_id)
        tracker.apply(runs_df, load_id)
        assert_same_rows(tracker.changes_of(load_id), [("T", *expected_change)])
        assert [row.silent_since for row in tracker.alerts.read().collect()] == list(
            filter(None, expected_change[2:])
        )


def test_command_line(spark, tmp_path, capsys):
    input_dirs = {name: tmp_path / name for name in ("exports", "lists")}
    for input_dir in input_dirs.values():
        input_dir.mkdir()
    records = [
        {
            "id": n,
            "territory_uid": "FRCOMM01001",
            "updated_at": f"2024-03-0{n}",
            "infos": {"stats": stats},
        }
        for n, stats in [(1, {"item_scraped_count": 20}), (2, {}), (6, {})]
    ]
    (input_dirs["exports"] / "a.json").write_text(json.dumps(records))
    (input_dirs["lists"] / "a.tsv").write_text(
        "code commune\tnom commune\n01001\tAubrac\n"
    )
    (tmp_path / "names.json").write_text('{"01": "Ain"}')

    def run_cli(command: str) -> str:
        cli.main(command.format(tmp_path).split())
        return capsys.readouterr().out

    report_command = (
        "report {0}/exports {0}/lists {0}/names.json {0}/out --date 2024-03-07"
    )
    assert "Aubrac" not in run_cli(report_command)
    assert "Aubrac" in run_cli(f"{report_command} --silent-days 4")
    run_cli("show {0}/out/reports --save {0}/csv --format csv")
    assert (
        spark.read.csv(str(tmp_path / "csv"), header=True).first()["Nom département"]
        == "Ain"
    )
    assert "a.json" in run_cli("ingest {0}/exports {0}/plain --strict")
    assert "a.json" in run_cli("watch {0}/exports {0}/watched")
    assert "inserted" in run_cli("merge {0}/exports {0}/merged")
    assert "inserted" in run_cli("territories {0}/lists {0}/merged")

    published_rows = to_tuples(reports.report_table(spark, tmp_path / "out").read())
    recovery_record = records[0] | {"id": 7, "updated_at": "07/03/2024 10:00"}
    (input_dirs["exports"] / "b.json").write_text(
        json.dumps([recovery_record, {"updated_at": ""}])
    )
    other_commands = [
        name + " {0}/exports {0}/other" for name in ("stages", "workbooks", "merge")
    ]
    for command in (report_command, *other_commands):
        with pytest.raises(ExportValidationError, match="include: b.json$") as exc_info:
            run_cli(f"{command} --strict")
        assert_same_rows(
            exc_info.value.faults, [("b.json", "bad_time", "07/03/2024 10:00", 1)]
        )
    assert_same_rows(
        reports.report_table(spark, tmp_path / "out").read(), published_rows
    )
    args = f"{report_command} --silent-days 4 --strict --time-formats iso".format(
        tmp_path
    ).split()
    cli.main([*args, "DD/MM/YYYY hh:mm"])
    assert reports.report_table(spark, tmp_path / "out").read().isEmpty()
