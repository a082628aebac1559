"""Publish the daily alert report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lullwatch.operators.detector import DEFAULT_THRESHOLDS, Thresholds, find_candidates
from lullwatch.operators.report import (
    REPORT_LABELS,
    build_report,
    apply_report_labels,
    restore_column_names,
)
from lullwatch.plans.loading import (
    LENIENT_OPTIONS,
    ExportRules,
    load_exports,
    load_territory_lists,
)
from lullwatch.sources.lookups import read_departments
from lullwatch.sources.storage import join_path
from lullwatch.sources.tables import Table


def report_table(spark: SparkSession, output_path: str) -> Table:
    """Return the published reports table, partitioned by report date, with French column names."""
    return Table(
        spark,
        join_path(output_path, "reports"),
        partition_by=REPORT_LABELS["report_date"],
    )


def write_report(
    runs: DataFrame,
    territories: DataFrame,
    departments: DataFrame,
    output_path: str,
    report_date: date | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish the report for `report_date` (defaults to today), overwriting only that partition.

    Returns the published rows with their internal column names.
    """
    partition_date = report_date or date.today()
    report = build_report(
        find_candidates(runs, thresholds), territories, departments, partition_date
    )
    table = report_table(runs.sparkSession, output_path).replace_partitions(
        apply_report_labels(report), [partition_date]
    )
    return restore_column_names(table.read([partition_date]))


def publish_report(
    spark: SparkSession,
    exports_path: str,
    territory_lists_path: str,
    departments_path: str,
    output_path: str,
    report_date: date | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: ExportRules = LENIENT_OPTIONS,
) -> DataFrame:
    """Load the JSON exports, territory lists and department names, then call `write_report`."""
    return write_report(
        load_exports(
            spark, exports_path, join_path(output_path, "exports"), rules
        ).rows(),
        load_territory_lists(
            spark, territory_lists_path, join_path(output_path, "territory_lists")
        ).rows(),
        read_departments(spark, departments_path),
        output_path,
        report_date,
        thresholds,
    )
