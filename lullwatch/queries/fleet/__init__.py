"""Fleet-wide scraper metrics: hosts, load and typical yields."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.operators import estimates, fleet
from lullwatch.operators.detector import find_candidates
from lullwatch.queries.dataset import Dataset


def host_outage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when nearly all territories on a web host had empty runs."""
    return fleet.host_outage_days(Dataset(spark, data_dir).runs())


def shared_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group territories linked by shared web hosts, so related alerts can be reviewed together."""
    runs = Dataset(spark, data_dir).runs()
    return fleet.shared_host_groups(runs, find_candidates(runs))


def peak_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent scraper runs per day."""
    return fleet.peak_concurrent_runs(Dataset(spark, data_dir).runs("infos.stats"))


def approx_item_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate item count quantiles per department."""
    return estimates.estimate_item_quantiles(Dataset(spark, data_dir).runs())


def approx_productive_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 12-day distinct counts of territories that yielded documents."""
    return estimates.estimate_productive_territories(Dataset(spark, data_dir).runs())


def frequent_empty_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the web hosts that account for the largest shares of empty runs."""
    return estimates.find_frequent_empty_hosts(Dataset(spark, data_dir).runs())
