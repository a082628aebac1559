"""Machine learning queries for alert ranking, early warning and learned thresholds."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.models import anomalies, profiles, silences, verdicts, yields
from lullwatch.queries.dataset import CUTOFF, Dataset


def predict_alert_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely each alert since the cutoff is a broken scraper, not an inactive site."""
    data = Dataset(spark, data_dir)
    runs = data.runs("infos.stats", "exported_at")
    return verdicts.predict_verdicts(data.table("alert_reviews"), runs, CUTOFF)


def predict_lasting_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a territory silent at the cutoff stays silent for 12 days."""
    return silences.predict_lasting_silence(
        Dataset(spark, data_dir).runs("infos.stats"), CUTOFF
    )


def forecast_item_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each territory's item count per healthy run after the cutoff."""
    return yields.forecast_yield(Dataset(spark, data_dir).runs(), CUTOFF)


def cluster_territory_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster territories into six groups by scraper behaviour."""
    return profiles.cluster_profiles(Dataset(spark, data_dir).runs())


def score_unusual_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score anomalies in each run's items, duration and errors against its territory's baseline."""
    return anomalies.score_runs(Dataset(spark, data_dir).runs("infos.stats"))
