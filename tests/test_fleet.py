"""Test groups, estimates and samples, which have no exact SQL equivalent, against brute force."""

import math
import re

import pytest
from pyspark.sql.functions import rand

from lullwatch.operators.estimates import estimate_productive_territories
from lullwatch.operators.health import sample_by_health
from lullwatch.plans.upkeep import write_sample
from lullwatch.queries import health
from lullwatch.queries.dataset import Dataset
from lullwatch.sources.tables import Table
from tests.support import assert_same_rows, run_reference_sql


def get_productive_runs(data_dir: str) -> list[dict]:
    runs = run_reference_sql(data_dir, "normalize_collects")
    return [
        run
        for run in runs
        if run["territory_uid"] is not None and run["item_scraped_count"]
    ]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    runs_df = spark.range(200_000).selectExpr(
        "string(id) AS territory_uid",
        "make_timestamp_ntz(2024, 3, 1 + id % 2, 0, 0, 0) AS updated_at",
        "1 AS item_scraped_count",
    )
    estimates, estimates_with_duplicates = (
        sorted(estimate_productive_territories(df).drop("run_count").collect())
        for df in (runs_df, runs_df.union(runs_df).repartition(3))
    )
    assert estimates == estimates_with_duplicates
    assert estimates[1][1:] == pytest.approx((100_000, 200_000), rel=0.05)


def test_sample_includes_all_runs_of_each_sampled_territory(
    spark, awkward_dir, tmp_path
):
    sample_df = write_sample(Dataset(spark, awkward_dir).runs(), tmp_path, fraction=0.3)
    run_counts_df = (
        Table(spark, tmp_path / "collects").read().groupBy("territory_uid").count()
    )
    assert_same_rows(run_counts_df, sample_df.drop("health"))


def test_sampling_is_unbiased_and_deterministic(spark, eager_slicing):
    health_df = spark.range(3000).selectExpr(
        "format_string('T%04d', id) AS territory_uid",
        "'watch' AS health",
        "1 AS run_count",
    )

    def sample_uids(df, seed: int) -> set[str]:
        return {row.territory_uid for row in sample_by_health(df, 0.07, seed).collect()}

    uids = sample_uids(health_df, seed=0)
    assert len(uids) == 210
    assert 0.4 < sum(uid < "T1500" for uid in uids) / 210 < 0.6
    assert (
        sample_uids(health_df.orderBy(rand()), seed=0)
        == uids
        != sample_uids(health_df, seed=1)
    )
