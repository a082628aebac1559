"""Cluster territories by scraper behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    stddev_pop,
)

from lullwatch.functions.runs import is_empty
from lullwatch.models.fitting import vectorize_features, feature_array
from lullwatch.sources.scratch import materialize


def cluster_profiles(
    runs: DataFrame, num_clusters: int = 6, min_runs: int = 5, seed: int = 0
) -> DataFrame:
    """Return four features and a k-means `cluster_no` per territory with at least `min_runs` runs.

    The features are standardized before clustering so that none dominates the distance.
    """
    run_count = count("*")
    features = {
        "empty_share": count_if(is_empty()) / run_count,
        "failed_share": count_if(col("status") == "failed") / run_count,
        "log_items": log1p(avg("item_scraped_count")),
        "log_runs": log(run_count),
    }
    profiles = materialize(
        runs.dropna(subset=["territory_uid", "item_scraped_count"])
        .groupBy("territory_uid")
        .agg(
            run_count.alias("size"),
            *[value.alias(name) for name, value in features.items()]
        )
        .filter(col("size") >= min_runs)
        .drop("size"),
        "profiles",
    )
    feature_stats = profiles.select(
        [array(avg(name), stddev_pop(name)) for name in features]
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(features, feature_stats, strict=True)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_no", lit(0))
    features_df = vectorize_features(
        profiles.select("*", feature_array(scaled_features))
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_no"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
