"""Test model accuracy on held-out data and check for data leakage from after the cutoff."""

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, when

from lullwatch.functions.times import timestamp_literal
from lullwatch.models.anomalies import score_runs
from lullwatch.models.silences import predict_lasting_silence
from lullwatch.models.verdicts import predict_verdicts
from lullwatch.models.yields import forecast_yield
from lullwatch.queries import learning
from lullwatch.queries.catalog import load_sql_statements
from lullwatch.queries.dataset import CUTOFF, Dataset
from tests.support import RUNS_SCHEMA, assert_same_rows, connect_duckdb, make_df, run


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sized(request, data_root) -> tuple[str, bool]:
    """Return a data directory and whether it is large enough for stricter accuracy thresholds."""
    return str(data_root / request.param), request.param == "sf0.1"


def area_under_curve(labels, scores) -> float:
    ranks = scores.rank()
    is_positive = labels.astype(bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def query_runs(data_dir, sql: str) -> list[tuple]:
    runs_sql = f"FROM ({load_sql_statements()['normalize_collects']}) WHERE territory_uid IS NOT NULL"
    return connect_duckdb(data_dir).sql(f"WITH runs AS ({runs_sql}) {sql}").fetchall()


def test_verdict_accuracy(spark, sized):
    data_dir, is_large = sized
    predictions = learning.predict_alert_verdict(spark, data_dir).toPandas()
    assert predictions.p_broken.between(0, 1).all()
    labeled = predictions.dropna(subset="label")
    assert area_under_curve(labeled.label == "broken", labeled.p_broken) >= (
        0.8 if is_large else 0.7
    )


def test_verdict_predictions_ignore_future_data_and_manually_entered_fields(
    spark, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    last_alert_at = timestamp_literal("2024-04-15")
    reviews_df = dataset.table("alert_reviews").where(
        col("reported_at") <= last_alert_at
    )
    runs_df = dataset.runs("infos.stats", "exported_at")
    reviewed_before_cutoff = greatest("reported_at", "reviewed_at") < timestamp_literal(
        CUTOFF
    )
    masked_reviews_df = reviews_df.withColumns(
        {"verdict": when(reviewed_before_cutoff, col("verdict")), "alert_ref": lit("")}
    )
    scores_df = predict_verdicts(reviews_df, runs_df, CUTOFF).drop("label")
    assert (
        scores_df.dropna(subset=["p_broken"]).count()
        == reviews_df.where(col("reported_at") >= timestamp_literal(CUTOFF)).count()
    )
    available_runs_df = runs_df.where(col("exported_at") <= last_alert_at)
    assert_same_rows(
        predict_verdicts(masked_reviews_df, available_runs_df, CUTOFF).drop("label"),
        scores_df,
    )


def test_lasting_silence_accuracy(spark, sized):
    data_dir, is_large = sized
    predictions = learning.predict_lasting_silence(spark, data_dir).toPandas()
    assert predictions.p_lasting.between(0, 1).all()
    labeled = predictions.dropna(subset="lasted")
    assert area_under_curve(labeled.lasted, labeled.p_lasting) >= (
        0.78 if is_large else 0.65
    )


def test_yield_accuracy(spark, sized):
    predictions = learning.forecast_item_yield(spark, sized[0]).toPandas()
    assert (
        np.isfinite(predictions.expected_items).all()
        and (predictions.expected_items >= 0).all()
    )
    actual, predicted = (
        np.log1p(predictions.dropna()[column])
        for column in ("actual_items", "expected_items")
    )
    assert (actual - predicted).abs().mean() <= 0.4 * (
        actual - actual.median()
    ).abs().mean()


def test_injected_anomalies_get_highest_scores(spark):
    rng = np.random.default_rng(0)
    anomalies = {7: "items", 108: "duration", 209: "errors"}
    rows = []
    for run_id in range(600):
        baseline = 5 * 3 ** (run_id // 100)
        anomaly = anomalies.get(run_id)
        items = int(
            baseline * rng.uniform(0.8, 1.2) * (40 if anomaly == "items" else 1)
        )
        seconds = (
            baseline * rng.uniform(0.8, 1.2) * (30 if anomaly == "duration" else 1)
        )
        stats = {
            "elapsed_time_seconds": f"{seconds:.3f}",
            "downloader/request_count": "100",
            "downloader/response_status_count/503": str(
                90 if anomaly == "errors" else run_id % 4
            ),
        }
        rows.append((*run(f"T{run_id // 100}", run_id, 1 + run_id % 100, items), stats))
    rows += [(*run(None, 600, None, 50), None), (*run("new", 601, 1, None), {})]
    scored = score_runs(
        make_df(spark, rows, f"{RUNS_SCHEMA}, stats map<string,string>")
    ).collect()
    assert len(scored) == len(rows) and all(row.score >= 0 for row in scored)
    # The injected values are normal elsewhere, so only per-territory baselines can detect them.
    assert {row.id: row.main_signal for row in scored if row.is_unusual} == anomalies


def test_item_z_scores_match_leave_one_out_reference(spark, data_dir):
    scored = learning.score_unusual_runs(spark, data_dir).toPandas()
    assert len(scored) == Dataset(spark, data_dir).runs().count()
    assert np.isfinite(scored.score).all()
    runs_with_counts = scored.dropna(subset="item_scraped_count")
    log_counts = np.log1p(runs_with_counts.item_scraped_count)
    prior_variance = (
        log_counts.groupby(runs_with_counts.territory_uid, dropna=False).var().mean()
    )
    for _, group in log_counts.groupby(runs_with_counts.territory_uid):
        for position, (index, value) in enumerate(
            group.items() if len(group) > 1 else ()
        ):
            others = np.delete(group.to_numpy(), position)
            variance = (others.var() * len(others) + 4 * prior_variance) / (
                len(others) + 3
            )
            stddev = np.sqrt(variance * (1 + 1 / len(others)))
            assert scored.items_z[index] == pytest.approx(
                (value - others.mean()) / stddev, abs=1e-9
            )
