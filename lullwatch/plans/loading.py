"""Load input folders into tables, recording malformed files separately."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lullwatch.functions.times import ISO
from lullwatch.operators.cells import with_values
from lullwatch.sources.exports import (
    find_export_errors,
    parse_export_records,
    flatten_records,
    read_exports,
)
from lullwatch.sources.folders import LOADED, MALFORMED, read_files
from lullwatch.sources.lookups import read_territory_lists, parse_territory_lists
from lullwatch.sources.scratch import materialize
from lullwatch.sources.storage import join_path
from lullwatch.sources.tables import Table
from lullwatch.sources.workbook_input import parse_workbooks

log = logging.getLogger(__name__)

_MAX_LOGGED_PATHS = 20


class ExportValidationError(ValueError):
    """Raised when exports fail validation in strict mode. `faults` contains all the errors."""

    def __init__(self, error_table: Table):
        self.faults = error_table.read()
        invalid_files = (
            self.faults.select("file_path")
            .distinct()
            .sort("file_path")
            .head(_MAX_LOGGED_PATHS)
        )
        paths = ", ".join(row.file_path for row in invalid_files)
        super().__init__(
            f"Faulty exports, all listed in {error_table.path}, include: {paths}"
        )


@dataclass(frozen=True)
class ExportRules:
    """Options for parsing and validating exports."""

    strict: bool = False
    """Fail on any malformed file or unparseable timestamp before any output is modified."""
    time_formats: tuple[str, ...] = (ISO,)
    """Accepted timestamp formats for `updated_at`; see `times.parse_format`."""

    def entries(self, files: DataFrame, output_path: str) -> DataFrame:
        """Parse and flatten exports. Strict mode writes errors to `faults` under `output_path`."""
        records = parse_export_records(files)
        if self.strict:
            records = materialize(records, "records")
            error_table = Table(files.sparkSession, join_path(output_path, "faults"))
            if (
                not error_table.replace(find_export_errors(records, self.time_formats))
                .read()
                .isEmpty()
            ):
                raise ExportValidationError(error_table)
        return flatten_records(records, self.time_formats)


LENIENT_OPTIONS = ExportRules()


class Delivery:
    """The rows loaded from a folder, stored together with the paths of any malformed files.

    Both are partitions of one table, so each file is parsed once and the two stay consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by="verdict")

    def rows(self) -> DataFrame:
        return self.table.read([LOADED]).drop("verdict")

    def malformed_files(self) -> DataFrame:
        return self.table.read([MALFORMED]).select("file_path")

    def replace(self, entries: DataFrame) -> "Delivery":
        self.table.replace(entries)
        if MALFORMED in self.table.partitions():
            paths = [
                row.file_path for row in self.malformed_files().head(_MAX_LOGGED_PATHS)
            ]
            log.warning(
                "Files set aside, all listed in %s, include %s", self.table.path, paths
            )
        return self


def load_exports(
    spark: SparkSession,
    folder: str,
    output_path: str,
    rules: ExportRules = LENIENT_OPTIONS,
) -> Delivery:
    """Load runs from a folder of JSON exports into a table, each with its source `file_path`."""
    return Delivery(spark, output_path).replace(
        rules.entries(read_exports(spark, folder), output_path)
    )


def load_territory_lists(
    spark: SparkSession, folder: str, output_path: str
) -> Delivery:
    """Load territory codes and names from a folder of tab-separated files into a table."""
    return Delivery(spark, output_path).replace(
        parse_territory_lists(read_territory_lists(spark, folder))
    )


def load_workbooks(
    spark: SparkSession, folder: str, output_path: str, with_dates: bool = False
) -> Delivery:
    """Load the cells of all workbooks under a folder into a table, with their effective values.

    Set `with_dates` to keep `date_system` and `cell_time` for date-formatted cells.
    """
    cells = with_values(parse_workbooks(read_files(spark, folder)))
    columns_to_drop = () if with_dates else ("date_system", "cell_time")
    return Delivery(spark, output_path).replace(cells.drop(*columns_to_drop))
