"""Ingest JSON exports and raw records into the collect table, with data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json, when

from lullwatch.functions.runs import finish_reason, item_count
from lullwatch.functions.times import (
    ISO,
    find_matching_format,
    parse_formats,
    parse_utc,
)
from lullwatch.operators import quality
from lullwatch.operators.normalize import select_collect_columns, union_batches
from lullwatch.plans.loading import load_exports
from lullwatch.plans.upkeep import CollectStore, quarantine
from lullwatch.queries.dataset import Dataset
from lullwatch.schemas import RUN_COLUMNS
from lullwatch.sources import exports
from lullwatch.sources.folders import LOADED, MALFORMED

# Timestamp formats used by the audit tools. Dates matching both of the last two parse month first.
AUDIT_TIME_FORMATS = (
    ISO,
    "YYYY-MM-DD hh:mm",
    "YYYY-MM-DDThh:mm:ss±hhmm",
    "YYYYMMDDThhmmssZ",
    "MM/DD/YYYY hh:mm",
    "DD/MM/YYYY hh:mm",
)


def ingest_collect_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the directory of JSON exports into a stored collect table."""
    data = Dataset(spark, data_dir)
    return load_exports(spark, data.restored("export_files"), data.output()).rows()


def normalize_collects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw records into the seven-column collect table."""
    return Dataset(spark, data_dir).runs()


def upsert_collects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collect table, then upsert the exports, deduplicating by run id."""
    data = Dataset(spark, data_dir)
    store = CollectStore(spark, data.output())
    store.fill(data.runs())
    return store.merge_exports(data.restored("export_files"))


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's load status, its contents and how much of that data is not new."""
    files = Dataset(spark, data_dir).table("export_files")
    return quality.audit_exports(exports.export_entries(files))


def quarantine_bad_collects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw records that would distort detection; return them with rejection reasons."""
    data = Dataset(spark, data_dir)
    _, rejected = quarantine(data.table("raw_collects"), data.output())
    return rejected.read().select(
        "id", "territory_uid", "updated_at", "exported_at", "reasons"
    )


def stats_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys of the scraper statistics by week."""
    return quality.profile_stats_keys(Dataset(spark, data_dir).table("raw_collects"))


def export_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and how far out of order runs arrive."""
    return quality.export_lateness(Dataset(spark, data_dir).runs("exported_at"))


def scan_collects_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports as runs without storing them; a corrupt file yields a 'malformed' row."""
    files = exports.read_exports(
        spark, Dataset(spark, data_dir).restored("export_files")
    )
    verdict = col("verdict")
    entries = exports.export_entries(files).filter(verdict.isin(LOADED, MALFORMED))
    return entries.withColumns(
        {c: when(verdict == LOADED, col(c)) for c in RUN_COLUMNS}
    )


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw export records, with their statistics serialized as JSON."""
    records = exports.parse_export_records(
        Dataset(spark, data_dir).table("export_files")
    )
    return records.filter(col("verdict") == LOADED).select(
        "file_path",
        "id",
        "territory_uid",
        "updated_at",
        "website",
        "status",
        to_json("infos.stats").alias("stats"),
    )


def union_collect_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and incoming runs; only incoming runs have a `file_path`."""
    data = Dataset(spark, data_dir)
    incoming = exports.select_loaded_runs(
        exports.export_entries(data.table("export_files"))
    )
    return union_batches(data.runs(), incoming)


def project_collect_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the collect columns present in the unflattened raw records, in schema order."""
    return select_collect_columns(Dataset(spark, data_dir).table("raw_collects"))


def parse_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw `updated_at` string and its parsed UTC timestamp."""
    raw_timestamp = col("updated_at")
    raw = Dataset(spark, data_dir).table("raw_collects")
    return raw.select(
        "id",
        raw_timestamp.alias("written"),
        parse_utc(raw_timestamp).alias("updated_at"),
    )


def parse_times_by_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit's raw `checked_at` string, first matching format and parsed timestamp."""
    raw_timestamp = col("checked_at")
    audits = Dataset(spark, data_dir).table("run_audits")
    return audits.select(
        "audit_id",
        raw_timestamp,
        find_matching_format(raw_timestamp, AUDIT_TIME_FORMATS).alias("format_no"),
        parse_formats(raw_timestamp, AUDIT_TIME_FORMATS).alias("checked_utc"),
    )


def extract_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's item count from its nested statistics."""
    raw = Dataset(spark, data_dir).table("raw_collects")
    return raw.select("id", item_count(col("infos.stats")).alias("item_scraped_count"))


def extract_finish_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's finish reason from its nested statistics."""
    raw = Dataset(spark, data_dir).table("raw_collects")
    return raw.select("id", finish_reason(col("infos.stats")).alias("finish_reason"))
