"""Enrich runs with territory and department names, and build the alert report."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lullwatch.functions.territories import (
    extract_territory_code,
    extract_department_code,
    extract_territory_type,
)
from lullwatch.scale.joins import join_lookup

# Column headers for the published report. Unmapped columns keep their names.
REPORT_LABELS = {
    "website": "URL",
    "territory_uid": "Code",
    "finish_reason": "Statut de la collecte",
    "code_commune": "code commune",
    "nom_commune": "Nom",
    "department_name": "Nom département",
    "alert_ref": "Id de l'alerte",
    "report_date": "Date de mise à jour",
}


def with_territory_name(df: DataFrame, territories: DataFrame) -> DataFrame:
    """Add `code_commune` and `nom_commune`, returning one row per match in the territory list.

    Unmatched territories are dropped; use `quality.territory_coverage` to identify them.
    """
    keyed_df = df.withColumn(
        "code_commune", extract_territory_code(col("territory_uid"))
    )
    return join_lookup(
        keyed_df, territories.select("code_commune", "nom_commune"), "code_commune"
    )


def with_department_name(
    df: DataFrame, departments: DataFrame, code: Column | None = None
) -> DataFrame:
    """Add `department_name` (null if unmatched). By default, `code` is derived from the UID."""
    code = extract_department_code(col("territory_uid")) if code is None else code
    enriched_df = join_lookup(
        df.withColumn("department_code", code), departments, "department_code", "left"
    )
    return enriched_df.drop("department_code")


def enrich_runs(
    runs: DataFrame, territories: DataFrame, departments: DataFrame
) -> DataFrame:
    """Enrich each run with its territory's type, code, name and department name."""
    runs_with_type = runs.withColumn(
        "kind", extract_territory_type(col("territory_uid"))
    )
    return with_department_name(
        with_territory_name(runs_with_type, territories), departments
    )


def with_alert_columns(df: DataFrame, report_date: date | None = None) -> DataFrame:
    """Add an empty `alert_ref` for manual entry, and `report_date` (defaults to today)."""
    iso_date = (report_date or date.today()).isoformat()
    return df.withColumns({"alert_ref": lit(""), "report_date": lit(iso_date)})


def build_report(
    candidates: DataFrame,
    territories: DataFrame,
    departments: DataFrame,
    report_date: date | None = None,
) -> DataFrame:
    """Return the candidates enriched with territory names, department names and alert columns."""
    enriched_df = with_department_name(
        with_territory_name(candidates, territories), departments
    )
    return with_alert_columns(enriched_df, report_date)


def apply_report_labels(report: DataFrame) -> DataFrame:
    return report.withColumnsRenamed(REPORT_LABELS)


def restore_column_names(report: DataFrame) -> DataFrame:
    return report.withColumnsRenamed(
        {label: name for name, label in REPORT_LABELS.items()}
    )
