"""Predefined queries, each applying one operator to a full table in a data directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2

from lullwatch.llm import (
    bpe,
    decontamination,
    hamming_search,
    language,
    licenses,
    lm_scoring,
    near_duplicates,
    sharding,
    toxicity,
)
from lullwatch.queries.dataset import Dataset

TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 64
# The fold held out from training for each model, as (num_folds, fold_index) for `in_fold`.
TOXICITY_HELD_OUT = 3, 1
LANGUAGE_HELD_OUT = 4, 2
NGRAM_HELD_OUT = 10, 0

# Brute-force (all-pairs) DuckDB equivalent of `duplicate_groups`.
DUPLICATE_GROUPS_SQL = (
    resources.files(__package__).joinpath("duplicate_groups.sql").read_text()
)


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether a row is in the given fold, based on the CRC-32 of `doc_id` as a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold_index


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    return toxicity.fit(documents, labels.filter(~in_fold(*TOXICITY_HELD_OUT)))


def fit_language_model(documents: DataFrame) -> language.LanguageModel:
    return language.fit(documents.filter(~in_fold(*LANGUAGE_HELD_OUT)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A third of the labels are held out from training."""
    dataset = Dataset(spark, data_dir)
    documents = dataset.table("documents")
    scores = toxicity.score_toxicity(
        documents, fit_toxicity_model(documents, dataset.table("labels"))
    )
    return _with_held_out(scores, TOXICITY_HELD_OUT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages. A quarter of the documents are held out from training."""
    documents = Dataset(spark, data_dir).table("documents")
    predictions = language.identify_languages(documents, fit_language_model(documents))
    return _with_held_out(predictions, LANGUAGE_HELD_OUT)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by Hamming distance on sign bits."""
    embeddings = Dataset(spark, data_dir).table("embeddings")
    codes = embeddings.select(
        "vec_id", hamming_search.binarize_vector("embedding").alias("code")
    )
    return hamming_search.find_nearest_codes(
        codes.filter(col("vec_id") % 20 == 0), codes
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document, flagging those that contain a benchmark item."""
    dataset = Dataset(spark, data_dir)
    return decontamination.flag_contamination(
        dataset.table("documents"), dataset.table("benchmark")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, using a Jaccard threshold of 0.85."""
    documents = Dataset(spark, data_dir).table("documents")
    return near_duplicates.find_near_duplicates(documents, min_similarity=0.85)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shards, and read back each document's shard, size and digest."""
    dataset = Dataset(spark, data_dir)
    shards = sharding.generate_shard_names(NUM_SHARDS)
    return sharding.write_shards(
        dataset.table("documents"), dataset.output(), shards
    ).select(
        "doc_id",
        "shard",
        octet_length("text").cast("long").alias("n_bytes"),
        sha2("text", 256).alias("text_sha256"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both results."""
    documents = Dataset(spark, data_dir).table("documents")
    return bpe.round_trip(documents, bpe.Codec(TOKENIZER_FILE)).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model trained on 90% of the documents."""
    documents = Dataset(spark, data_dir).table("documents")
    scores = lm_scoring.score_documents(documents, trains=~in_fold(*NGRAM_HELD_OUT))
    return _with_held_out(scores.drop("trains"), NGRAM_HELD_OUT)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for licence texts and notices."""
    return licenses.scan_licenses(Dataset(spark, data_dir).table("documents"))


def _with_held_out(df: DataFrame, fold: tuple[int, int]) -> DataFrame:
    return df.select("doc_id", in_fold(*fold).alias("held_out"), *df.columns[1:])
