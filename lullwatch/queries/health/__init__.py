"""Scraper health by territory, department and inter-municipal body (EPCI)."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.operators import health, replay
from lullwatch.plans.upkeep import write_sample
from lullwatch.queries.dataset import FIRST_DAY, LAST_DAY, Dataset


def territory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each territory a health state that explains why it is or is not on the alert list."""
    return health.classify_territory_health(Dataset(spark, data_dir).runs())


def department_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up scraper health by department and state, with subtotals and a grand total."""
    data = Dataset(spark, data_dir)
    return health.roll_up_by_department(
        health.classify_territory_health(data.runs()), data.departments()
    )


def epci_silence_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monitored and silent towns in each EPCI."""
    data = Dataset(spark, data_dir)
    return health.compute_epci_silence_share(
        health.classify_territory_health(data.runs()), data.table("territories")
    )


def daily_stopped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the territories whose latest run was empty as of each day, per department."""
    return replay.daily_stopped_counts(
        Dataset(spark, data_dir).runs(), FIRST_DAY, LAST_DAY
    )


def sample_territory_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5% of territories, stratified by health state, and write their full run histories."""
    data = Dataset(spark, data_dir)
    return write_sample(data.runs(), data.output())
