"""Shared helpers for feature assembly, model fitting and scoring."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, exp, lit


def feature_array(values: Iterable[Column]) -> Column:
    """Assemble the `features` array column, replacing nulls with 0."""
    return array(*[coalesce(v.cast("double"), lit(0.0)) for v in values]).alias(
        "features"
    )


def vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def linear_score(model) -> Column:
    """Convert a fitted linear model to a column expression over `features`."""
    terms = [
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return sum(terms, lit(model.intercept))


def fit_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression of the boolean `outcome` on `features`; return its probability.

    Regularization decreases as the training set grows. Unless both classes are present, no model
    can be fitted and every row gets the Laplace-smoothed positive rate.
    """
    total, positives = examples.select(count("*"), count_if("outcome")).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    train_df = vectorize_features(examples).select(
        "features", col("outcome").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.002 + 10 / total, maxIter=30, tol=1e-5).fit(
        train_df
    )
    return 1 / (1 + exp(-linear_score(model)))
