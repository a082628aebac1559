"""Time-series queries over each territory's run history."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.operators import history
from lullwatch.queries.dataset import REPORT_DATE, Dataset


def silence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every streak of consecutive empty runs and when it ended."""
    return history.silence_episodes(Dataset(spark, data_dir).runs())


def silence_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve: the probability that a silence lasts more than N days."""
    return history.estimate_recovery_curve(silence_episodes(spark, data_dir))


def overdue_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scrapers that no longer run at all, which the empty-run detector misses."""
    return history.overdue_territories(Dataset(spark, data_dir).runs(), REPORT_DATE)


def yield_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scrapers that still return documents, but far fewer than their historical baseline."""
    return history.yield_drops(Dataset(spark, data_dir).runs())


def trailing_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each territory's rolling 12-day run, empty-run and item counts as of each run."""
    return history.compute_rolling_totals(Dataset(spark, data_dir).runs())


def finish_reason_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the finish reason transitions between consecutive runs."""
    return history.finish_reason_transitions(Dataset(spark, data_dir).runs())


def website_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs scraped for each territory, with validity periods and yields."""
    return history.website_history(Dataset(spark, data_dir).runs())
