"""Explicit table schemas. Schemas are never inferred from text files."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

# One scraper run as received from the source.
RAW_RECORD_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("territory_uid", StringType())
    .add("updated_at", StringType())
    .add("website", StringType())
    .add("status", StringType())
    .add("infos", StructType().add("stats", MapType(StringType(), StringType())))
)

# The raw record plus its arrival timestamp.
RAW_COLLECT_SCHEMA = StructType(list(RAW_RECORD_SCHEMA)).add(
    "exported_at", TimestampNTZType()
)

# One row of the manual alert review sheet.
ALERT_REVIEW_SCHEMA = (
    StructType()
    .add("review_id", LongType())
    .add("territory_uid", StringType())
    .add("reported_at", TimestampNTZType())
    .add("alert_ref", StringType())
    .add("reviewed_at", TimestampNTZType())
    .add("verdict", StringType())
    .add("remark", StringType())
)

# Collect table columns. Order matters: spreadsheet formulas reference these as columns A to G.
RUN_COLUMNS = (
    "updated_at",
    "website",
    "territory_uid",
    "id",
    "item_scraped_count",
    "finish_reason",
    "status",
)


class SchemaError(ValueError):
    """A required column is missing or has the wrong type."""


def require_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise `SchemaError` if an expected field is missing or mistyped. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()}, "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
