"""Queries for territory and department lookups, the alert report and alert follow-up."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lullwatch.functions.territories import (
    extract_territory_code,
    extract_department_code,
    extract_territory_type,
)
from lullwatch.operators import quality, report, reviews
from lullwatch.operators.detector import find_candidates
from lullwatch.operators.diagnosis import diagnose
from lullwatch.operators.merge import build_sheet_from_reviews
from lullwatch.plans.loading import (
    ExportRules,
    ExportValidationError,
    load_territory_lists,
)
from lullwatch.plans.reports import publish_report, write_report
from lullwatch.plans.upkeep import TerritoryStore, update_alert_sheet
from lullwatch.queries.dataset import REPORT_DATE, Dataset
from lullwatch.sources.lookups import read_departments
from lullwatch.sources.storage import join_path
from lullwatch.sources.tables import Table


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled report of stopped territories from the stored tables."""
    data = Dataset(spark, data_dir)
    return write_report(
        data.runs(),
        data.table("territories"),
        data.departments(),
        data.output(),
        REPORT_DATE,
    )


def publish_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily report directly from the export, territory and department files."""
    data = Dataset(spark, data_dir)
    input_dirs = map(
        data.restored, ("export_files", "territory_files", "department_files")
    )
    return publish_report(spark, *input_dirs, data.output(), REPORT_DATE)


def strict_publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report, rerun in strict mode and return the blocking validation errors."""
    data = Dataset(spark, data_dir)
    input_dirs = [
        *map(data.restored, ("export_files", "territory_files", "department_files"))
    ]
    output_dir = data.output()
    publish_report(spark, *input_dirs, output_dir, REPORT_DATE)
    with suppress(ExportValidationError):
        publish_report(
            spark, *input_dirs, output_dir, REPORT_DATE, rules=ExportRules(strict=True)
        )
    return Table(spark, join_path(output_dir, "exports", "faults")).read()


def merge_alert_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge today's stopped territories into the alert sheet, preserving manual edits."""
    data = Dataset(spark, data_dir)
    sheet = Table(spark, data.output()).replace(
        build_sheet_from_reviews(data.table("alert_reviews"))
    )
    return update_alert_sheet(sheet, find_candidates(data.runs()))


def candidate_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnostics for each stopped territory: last productive run, URL and errors."""
    runs = Dataset(spark, data_dir).runs("infos.stats")
    return diagnose(runs, find_candidates(runs))


def review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past alert with its scraper's state at alert time and its time to recovery."""
    data = Dataset(spark, data_dir)
    return reviews.review_outcomes(data.table("alert_reviews"), data.runs())


def scan_territories_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read territory codes and names from the TSV lists."""
    data = Dataset(spark, data_dir)
    return load_territory_lists(
        spark, data.restored("territory_files"), data.output()
    ).rows()


def scan_departments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON lookup of department names as a table."""
    return read_departments(
        spark, Dataset(spark, data_dir).restored("department_files")
    )


def refresh_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming territory lists into the stored table, keeping one name per code."""
    data = Dataset(spark, data_dir)
    store = TerritoryStore(spark, data.output())
    store.territories.replace(data.table("territories"))
    return store.merge_lists(data.restored("territory_files"))


def territory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed territories with no runs, and scraped territories that the report would drop."""
    data = Dataset(spark, data_dir)
    return quality.territory_coverage(data.runs(), data.table("territories"))


def enrich_collects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each run with its territory type, code and name, and its department name."""
    data = Dataset(spark, data_dir)
    return report.enrich_runs(
        data.runs(), data.table("territories"), data.departments()
    )


def split_territory_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run's `territory_uid` into territory type, territory code and department code."""
    uid = col("territory_uid")
    return (
        Dataset(spark, data_dir)
        .runs()
        .select(
            "id",
            uid,
            extract_territory_type(uid).alias("kind"),
            extract_territory_code(uid).alias("code_commune"),
            extract_department_code(uid).alias("department_code"),
        )
    )


def join_territory_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the runs with the territory list, returning one row per match."""
    data = Dataset(spark, data_dir)
    return report.with_territory_name(data.runs(), data.table("territories"))


def lookup_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each run's department name, keeping unmatched runs."""
    data = Dataset(spark, data_dir)
    return report.with_department_name(data.runs(), data.departments())


def add_alert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a blank alert id and the report date to all stopped territories, listed or not."""
    return report.with_alert_columns(
        find_candidates(Dataset(spark, data_dir).runs()), REPORT_DATE
    )


def rename_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the alert report with its French column headers, without writing it."""
    data = Dataset(spark, data_dir)
    candidates = find_candidates(data.runs())
    territories = data.table("territories")
    return report.apply_report_labels(
        report.build_report(candidates, territories, data.departments(), REPORT_DATE)
    )
