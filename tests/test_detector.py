from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from lullwatch.functions.times import DAY
from lullwatch.operators import detector, stages
from lullwatch.operators.detector import Thresholds, find_candidates
from lullwatch.operators.normalize import normalize
from lullwatch.operators.reconcile import (
    StageMismatch,
    require_same_territories,
    diff_rows,
)
from lullwatch.operators.report import build_report
from lullwatch.schemas import RAW_RECORD_SCHEMA, SchemaError
from tests.support import RUNS_SCHEMA, assert_same_rows, day, make_df, run, to_tuples

# Maps each territory to its runs as (id, day, item count) and the expected (id, age in days) of
# the first run in its silent streak, or None if the territory is not a candidate.
HISTORIES = {
    "FRCOMM01001": ([(1, 1, 25), (2, 5, 0), (3, 8, 0), (4, 25, 0)], (2, 20)),
    "FRCOMM01002": ([(5, 1, 0)], None),
    "FRCOMM01003": ([(6, 1, 9), (7, 2, 0), (8, 25, 0)], None),
    "FRCOMM2A004": ([(9, 1, 10), (10, 2, 0), (11, 14, 0)], (10, 12)),
    "FRCOMM01005": (
        [(12, 1, 10), (13, day(2) + timedelta(microseconds=1), 0), (14, 14, 0)],
        None,
    ),
    "FRCOMM01006": ([(15, 1, 50), (16, 2, 0), (17, 20, 0), (18, 25, 3)], None),
    "FRCOMM01007": ([(19, 1, 50), (20, 2, 0), (21, 20, 1), (22, 25, 0)], None),
    "FREPCI010000008": ([(23, 1, 40), (24, 2, 2), (25, 3, 0), (26, 25, 0)], (25, 22)),
    "FRCOMM97101": ([(27, 1, 30), (28, 2, 0), (29, 10, None), (30, 25, 0)], (28, 23)),
    "FRCOMM01010": ([(31, 1, 30), (32, 2, 0), (33, 25, 0), (34, 25, 5)], None),
    "FRCOMM01011": ([(35, 2, 0), (36, 2, 30), (37, 25, 0)], (35, 23)),
    "FRCOMM01012": ([(38, 1, 30), (39, 2, 0), (40, 25, None)], None),
    "FRCOMM01013": ([(41, 1, 30), (42, 2, None), (43, 5, 0), (44, 25, 0)], (43, 20)),
    "FRCOMM01014": ([(None, 1, 30), (45, 2, 0), (None, 25, 0)], None),
    "FRCOMM01015": ([(49, None, 30), (50, 2, 0), (51, 25, 0)], (50, 23)),
    None: ([(46, 1, 30), (47, 2, 0), (48, 25, 0)], None),
}


@pytest.fixture(scope="module")
def runs(spark):
    rows = [
        run(uid, *values)
        for uid, (history, _) in HISTORIES.items()
        for values in history
    ]
    return make_df(spark, rows, RUNS_SCHEMA)


def test_find_candidates_handles_boundaries_ties_and_nulls(runs):
    candidates = {
        row.territory_uid: (row.id, row.interval / DAY)
        for row in find_candidates(runs).collect()
    }
    assert candidates == {
        uid: streak_start
        for uid, (_, streak_start) in HISTORIES.items()
        if streak_start
    }


@pytest.mark.parametrize(
    ("thresholds", "ids"),
    [
        (Thresholds(min_runs=4), {2, 25, 28, 43}),
        (Thresholds(active_above=30), {25}),
        (Thresholds(silent_days=22.5), {28, 35, 50}),
        (Thresholds(1, 8, 0), {2, 7, 10, 13, 22, 25, 28, 33, 35, 43, 45, 50}),
    ],
)
def test_thresholds_are_configurable(runs, thresholds, ids):
    assert {row.id for row in find_candidates(runs, thresholds).collect()} == ids


def test_report_joins_department_names(spark, runs):
    territory_rows = [
        (uid[6:], "Town") for uid in HISTORIES if uid and uid != "FRCOMM01011"
    ]
    territories_df = make_df(
        spark,
        [*territory_rows, ("2A004", "Twin")],
        "code_commune string, nom_commune string",
    )
    department_rows = [("01", "Ain"), ("2A", "Corse-du-Sud"), ("971", "Guadeloupe")]
    departments_df = make_df(
        spark, department_rows, "department_code string, department_name string"
    )
    start_date = date.today().isoformat()
    report = build_report(
        find_candidates(runs), territories_df, departments_df
    ).collect()
    assert_same_rows(
        [(row.id, row.department_name) for row in report],
        [
            (2, "Ain"),
            (43, "Ain"),
            (50, "Ain"),
            (25, None),
            (28, None),
            *[(10, "Corse-du-Sud")] * 2,
        ],
    )
    assert report[0].report_date in (start_date, date.today().isoformat())


def walk_back(history: list[tuple]) -> tuple | None:
    """Scan runs newest first and return the start of the qualifying silent streak, if any."""
    dated_runs = [row for row in history if row[0]]
    dated_runs.sort(
        key=lambda row: (
            day(99) - row[0],
            row[3] is None,
            row[3],
            row[4] is None,
            row[4],
        )
    )
    was_active = any((row[4] or 0) > 9 for row in history)
    if sum(row[3] is not None for row in history) < 2 or not (
        was_active and dated_runs and dated_runs[0][4] == 0
    ):
        return None
    streak_start = None
    for row in dated_runs:
        if row[4]:
            break
        if row[4] == 0 and (streak_start is None or row[0] < streak_start[0]):
            streak_start = row
    return (
        streak_start
        if dated_runs[0][0] - streak_start[0] >= timedelta(days=12)
        else None
    )


HISTORY = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2, 3]),
        st.sampled_from([None, 1, 2, 13, 14, 26]),
        st.sampled_from([0, 0, 0, 0, None, 9, 10]),
    ),
    min_size=1,
    max_size=7,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(HISTORY, min_size=40, max_size=60))
def test_direct_and_staged_detection_match_reference(spark, histories):
    groups = [
        [run(f"T{n}", *values) for values in history]
        for n, history in enumerate(histories)
    ]
    runs_df = make_df(
        spark, [row for group in groups for row in group], RUNS_SCHEMA
    ).repartition(5)
    direct_rows = to_tuples(find_candidates(runs_df))
    assert_same_rows(
        [row[:7] for row in direct_rows], filter(None, map(walk_back, groups))
    )
    streak_df = stages.keep_silent_streak(stages.Stages(runs_df).ever_active_collects())
    assert_same_rows(detector.get_earliest_runs(streak_df), direct_rows)


def test_sort_for_review_orders_rows_across_partitions(runs):
    rows = stages.sort_for_review(runs.repartition(4)).collect()
    assert [row.sort_position for row in rows] == list(range(1, runs.count() + 1))
    assert (rows[0].id, rows[-1].id) == (26, 46)


def test_reconciliation_counts_duplicates_and_is_null_safe(spark):
    sheet_df = make_df(spark, [("a",), ("a",), ("a",), (None,)], "territory_uid string")
    code_df = make_df(spark, [(None,), ("a",), ("b",)], "territory_uid string")
    assert_same_rows(
        diff_rows(sheet_df, code_df), [("sheet", "a", 2), ("code", "b", 1)]
    )
    with pytest.raises(StageMismatch, match="'b' is only on the code side"):
        require_same_territories(sheet_df, code_df)


def test_normalize_validates_input_schema(spark, runs):
    with pytest.raises(
        SchemaError, match="updated_at should be string.*infos.*missing"
    ):
        normalize(runs)


def test_strict_mode_fails_only_on_unparseable_timestamps(spark):
    def parse_timestamps(*values):
        raw_df = make_df(
            spark,
            [(1, "T", value, None, None, None) for value in values],
            RAW_RECORD_SCHEMA,
        )
        return [row.updated_at for row in normalize(raw_df, strict=True).collect()]

    # The last timestamp falls in a DST gap, so it does not exist in the session time zone.
    assert parse_timestamps(None, "2024-03-02", "2024-03-31T02:30:00") == [
        None,
        day(2),
        day(31 + 2.5 / 24),
    ]
    with pytest.raises(PySparkException, match="Unreadable updated_at: soon"):
        parse_timestamps("2024-03-02", "soon")
