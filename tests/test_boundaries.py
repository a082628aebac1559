"""Boundary tests for each rule, using synthetic runs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from lullwatch.operators.cells import diff_revisions
from lullwatch.operators.health import sample_by_health
from lullwatch.queries.catalog import discover_queries
from lullwatch.schemas import ALERT_REVIEW_SCHEMA, RAW_COLLECT_SCHEMA
from tests.support import (
    CELLS_SCHEMA,
    make_arrow_table,
    assert_same_rows,
    cell,
    day,
    make_df,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def make_record(
    uid,
    updated_at: datetime,
    item_count,
    website="https://a.example/",
    arrived=None,
    **stats,
):
    stats = {"item_scraped_count": str(item_count)} | stats
    return (
        uid,
        updated_at.isoformat(),
        website,
        "success",
        {"stats": stats},
        arrived or updated_at,
    )


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on records, assigning them sequential IDs."""

    def run_query(query_name: str, records: list[tuple], reviews: tuple = ()):
        raw_rows = [(run_id, *fields) for run_id, fields in enumerate(records)]
        pq.write_table(
            make_arrow_table(raw_rows, RAW_COLLECT_SCHEMA),
            tmp_path / "raw_collects.parquet",
        )
        pq.write_table(
            make_arrow_table(reviews, ALERT_REVIEW_SCHEMA),
            tmp_path / "alert_reviews.parquet",
        )
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_long_silence_requires_at_least_twelve_days(ask):
    times = [
        day(1),
        day(13),
        day(14) - ONE_MICROSECOND,
        day(15),
        day(27) - ONE_MICROSECOND,
    ]
    records = [
        make_record("T", time, count) for time, count in zip(times, [0, 0, 4, 0, 0])
    ]
    records += [
        make_record("T", day(5), "junk"),
        make_record("U", day(1), 0),
        make_record("U", day(14), 0),
    ]
    assert_same_rows(
        ask("silence_episodes", records),
        [
            ("T", 1, day(1), day(13), 2, day(14) - ONE_MICROSECOND, True),
            ("T", 2, day(15), day(27) - ONE_MICROSECOND, 2, None, False),
            ("U", 1, day(1), day(14), 2, None, True),
        ],
    )
    expected_curve = [(11, 3, 0, 1, 1.0), (12, 2, 1, 0, 0.5), (13, 1, 0, 1, 0.5)]
    assert_same_rows(ask("silence_recovery_curve", records), expected_curve)


def test_overdue_requires_twelve_days_and_more_than_three_run_intervals(ask):
    last_run = datetime(2024, 4, 19)
    schedules = {
        "due": (last_run, 95),
        "three gaps": (last_run, 96),
        "too recent": (last_run + ONE_MICROSECOND, 1),
    }
    records = [
        make_record(uid, end - timedelta(hours=interval_hours * lag), 1)
        for uid, (end, interval_hours) in schedules.items()
        for lag in (0, 0, 1, 2)
    ]
    assert_same_rows(
        ask("overdue_territories", records), [("due", last_run, 95.0, 288.0)]
    )


def test_yield_drop_requires_at_most_quarter_of_baseline_above_nine(ask):
    times = [day(1), day(8), day(8) + ONE_MICROSECOND, day(20)]
    counts = {"quarter": [9, 11, 2, 3], "more": [9, 11, 3, 3], "small": [9, 9, 1, 1]}
    records = [
        make_record(uid, *run) for uid in counts for run in zip(times, counts[uid])
    ]
    assert_same_rows(ask("yield_drops", records), [("quarter", 2, 10.0, 2, 2.5)])


def test_trailing_window_excludes_runs_exactly_twelve_days_old(ask):
    runs = [
        (day(1), 5),
        (day(13) - ONE_MICROSECOND, 0),
        (day(13), 2),
        (day(13), "junk"),
    ]
    assert_same_rows(
        ask("trailing_item_totals", [make_record("T", *run) for run in runs]),
        [
            ("T", day(1), 1, 0, 5),
            ("T", day(13) - ONE_MICROSECOND, 2, 1, 5),
            ("T", day(13), 3, 1, 2),
        ],
    )


def test_transitions_order_smaller_id_last_on_timestamp_tie(ask):
    runs = [(1, 1, "a"), (2, 0, None), (2, 1, "a"), (3, 0, "b")]
    records = [
        make_record("T", day(n), count, finish_reason=reason)
        for n, count, reason in runs
    ]
    assert_same_rows(
        ask("finish_reason_transitions", records),
        [
            ("a", "a", 1, 0, 0.5),
            ("a", "unknown", 1, 1, 0.5),
            ("unknown", "b", 1, 1, 1.0),
        ],
    )


def test_reverting_to_previous_url_starts_new_version(ask):
    runs = [(1, 2, "a"), (2, 9, ""), (3, 3, "a"), (3, "junk", "a/"), (4, 1, "a")]
    assert_same_rows(
        ask("website_history", [make_record("T", day(n), *rest) for n, *rest in runs]),
        [
            ("T", 1, "a", day(1), day(3), 2, 5),
            ("T", 2, "a/", day(3), day(4), 1, 0),
            ("T", 3, "a", day(4), None, 1, 1),
        ],
    )


def test_back_to_back_runs_do_not_overlap(ask):
    runs = [(2.25, "43200"), (2.5, "21600"), (2.75, "21600.000001"), (2.4, "0")]
    records = [
        make_record("T", day(end), 1, elapsed_time_seconds=seconds)
        for end, seconds in runs
    ]
    assert_same_rows(
        ask("peak_concurrent_runs", records),
        [
            (date(2024, 3, 1), 1, 1, day(1.75)),
            (date(2024, 3, 2), 2, 2, day(2.5) - ONE_MICROSECOND),
        ],
    )


def test_outage_requires_80_percent_of_at_least_three_territories(ask):
    counts = {1: [0, 0, 0, 0, 1], 2: [0, 0, 0, 1], 3: [0, 0], 4: [0, 0, 0]}
    records = [
        make_record(f"T{n}", day(d), count)
        for d in counts
        for n, count in enumerate(counts[d])
    ]
    records.append(make_record("T0", day(4.5), 3, "http://A.example:80/x"))
    assert_same_rows(
        ask("host_outage_days", records), [("a.example", date(2024, 3, 1), 5, 4)]
    )


def test_late_arrival_requires_delay_over_48_hours(ask):
    arrivals = [
        (day(3), day(5)),
        (day(3) - ONE_MICROSECOND, day(5)),
        (day(3), day(6)),
        (day(2), day(6)),
    ]
    records = [make_record("T", time, 1, arrived=arrived) for time, arrived in arrivals]
    assert_same_rows(
        ask("export_lateness", records),
        [(date(2024, 3, 5), 2, 1, 0, 48.0), (date(2024, 3, 6), 2, 2, 1, 96.0)],
    )


def test_diagnosis_counts_errors_starting_at_first_silent_run(ask):
    def make_status_stats(**counts: str) -> dict[str, str]:
        return {
            f"downloader/response_status_count/{key[1:]}": n
            for key, n in counts.items()
        }

    records = [
        make_record("T", day(1), 10, "old", **make_status_stats(c404="100")),
        make_record(
            "T",
            day(2),
            0,
            "new",
            finish_reason="b",
            **make_status_stats(c399="7", c400="1", c499="2"),
        ),
        make_record(
            "T",
            day(14),
            0,
            "old",
            finish_reason="a",
            **make_status_stats(c500="4", c599="x", c600="7"),
        ),
    ]
    expected = [("T", day(2), day(1), "old", True, 2, "a", 3, 4)]
    assert_same_rows(ask("candidate_diagnosis", records), expected)


def test_run_at_alert_time_counts_as_prior_run_not_recovery(ask):
    records = [
        make_record("T", day(2), 7),
        make_record("T", day(2), 0),
        make_record("T", day(3.5), 1),
    ]
    alerts = [(1, "T", " Broken "), (2, None, "?")]
    reviews = [
        (review_id, uid, day(2), None, None, verdict, None)
        for review_id, uid, verdict in alerts
    ]
    assert_same_rows(
        ask("review_outcomes", records, reviews),
        [(1, "T", "broken", day(2), 7, day(3.5), 36.0), (2, *[None] * 6)],
    )


def test_state_is_forward_filled_on_days_without_runs(ask):
    runs = [
        ("1", datetime(2024, 4, 29) - ONE_MICROSECOND, 0),
        ("2", datetime(2024, 4, 30), "junk"),
    ]
    records = [
        make_record(f"FRCOMM0100{uid_suffix}", time, count)
        for uid_suffix, time, count in runs
    ]
    records.append(make_record("FRCOMM01001", datetime(2024, 5, 1), 5))
    counts_by_day = {28: (1, 1, 1), 29: (1, 1, 0), 30: (2, 1, 1)}
    expected = [
        (date(2024, 4, day_number), "01", *counts)
        for day_number, counts in counts_by_day.items()
    ]
    assert_same_rows(ask("daily_stopped_counts", records), expected)


def test_diff_revisions_compares_content_and_ignores_cached_values(spark):
    sent = [("A1", 1), ("B1", "=A1", 1), ("C1", "gone")]
    returned = [("A1", 1.0), ("B1", "=A1", 2), ("D1", "new")]
    files = {"sent/a": sent, "returned/a": returned, "sent/alone": sent}
    cells = [cell(*content, file=path) for path in files for content in files[path]]
    assert_same_rows(
        diff_revisions(make_df(spark, cells, CELLS_SCHEMA)),
        [
            ("a", "data", "A1", "changed", "1", "1.0"),
            ("a", "data", "C1", "removed", "gone", None),
            ("a", "data", "D1", "added", None, "new"),
        ],
    )


@pytest.mark.parametrize(("fraction", "drawn"), [(1e-7, 1), (0.1, 3), (0.1000001, 4)])
def test_stratified_sample_size_uses_exact_ceiling(spark, fraction, drawn):
    rows = [(f"T{n}", ("watch", "stopped")[n % 2], 1) for n in range(60)]
    states_df = make_df(
        spark, rows, "territory_uid string, health string, run_count bigint"
    )
    sample_sizes_df = sample_by_health(states_df, fraction).groupBy("health").count()
    assert_same_rows(sample_sizes_df, [("watch", drawn), ("stopped", drawn)])
