"""Five-stage pipeline that converts scraped documents into training tokens.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.llm import (
    bpe,
    decontamination,
    language,
    near_duplicates,
    queries,
    toxicity,
)
from lullwatch.queries.dataset import Dataset
from lullwatch.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    model = queries.fit_toxicity_model(docs, Dataset(spark, sf_dir).table("labels"))
    return toxicity.drop_toxic(docs, model)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return language.filter_by_language(docs, queries.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of copies and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, Dataset(spark, sf_dir).table("benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the text decoded from them."""
    return bpe.round_trip(docs, bpe.Codec(queries.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared folder."""
    docs = Dataset(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
