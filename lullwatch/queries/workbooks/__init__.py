"""Write, read, validate and compare spreadsheet workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lullwatch.formulas.chains import evaluate_chains
from lullwatch.formulas.evaluate import evaluate_missing, fill_missing_results
from lullwatch.functions.cells import CELL_KEY
from lullwatch.operators import cells
from lullwatch.operators.cells import CellRequest
from lullwatch.operators.reconcile import reconcile_pair_sheets
from lullwatch.plans import stage_tables
from lullwatch.plans.loading import load_workbooks
from lullwatch.queries.dataset import Dataset
from lullwatch.sources.folders import read_files
from lullwatch.sources.workbook_input import parse_workbooks

_SPOT_CHECKS = (
    CellRequest("A2"),
    CellRequest("K2"),
    CellRequest("J3", "pairs"),
    CellRequest("N2", "pairs"),
)


def write_review_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten detector stages to one workbook per department."""
    data = Dataset(spark, data_dir)
    return stage_tables.write_review_workbooks(
        spark, data.restored("export_files"), data.output()
    )


def read_workbook_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory of workbooks into one table of cells with their effective values."""
    data = Dataset(spark, data_dir)
    return load_workbooks(spark, data.restored("workbook_files"), data.output()).rows()


def read_workbook_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the date-formatted numeric cells in the review and tally workbooks as timestamps."""
    data = Dataset(spark, data_dir)

    def read_date_cells(source: str) -> DataFrame:
        cells_df = load_workbooks(
            spark, data.restored(source), data.output(), with_dates=True
        ).rows()
        return cells_df.filter(col("date_system").isNotNull()).select(
            lit(source).alias("source"), *CELL_KEY, "cell_value", "cell_time"
        )

    return read_date_cells("workbook_files").union(read_date_cells("tally_files"))


def check_workbook_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each workbook's pairs sheet from its run sheet and return the mismatched rows."""
    return reconcile_pair_sheets(read_workbook_values(spark, data_dir))


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the workbooks without storing them; an unreadable file yields a 'malformed' row."""
    return parse_workbooks(
        read_files(spark, Dataset(spark, data_dir).restored("workbook_files"))
    )


def resolve_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored cell with its effective value and the source of that value."""
    return cells.with_values(_read_cells(spark, data_dir))


def lookup_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the spot-check cells in every workbook."""
    return cells.lookup(_read_cells(spark, data_dir), _SPOT_CHECKS)


def lookup_computed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the spot-check cells, evaluating uncached formulas and reporting failure reasons."""
    computed = fill_missing_results(
        _read_cells(spark, data_dir), only=cells.may_be_requested(_SPOT_CHECKS)
    )
    return cells.lookup(computed, _SPOT_CHECKS)


def evaluate_indicator_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the indicator formulas whose cached result is missing or stale."""
    return cells.check_indicator_formulas(_read_cells(spark, data_dir))


def evaluate_formula_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute running totals and other chained sums, at any dependency depth."""
    return evaluate_chains(_read_cells(spark, data_dir))


def evaluate_any_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every formula without a cached result; failures yield null and a warning."""
    return evaluate_missing(read_workbook_values(spark, data_dir))


def formula_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where a fill-down formula is missing, overwritten or references the wrong cells."""
    return refill_formula_gaps(spark, data_dir).drop("expected_formula")


def refill_formula_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fill-down gap with its expected formula."""
    return cells.find_fill_down_gaps(_read_cells(spark, data_dir))


def workbook_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that differ between the sent and returned revisions of each workbook."""
    return cells.diff_revisions(_read_cells(spark, data_dir))


def workbook_sheets_to_collects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the run sheets of all workbooks to a typed collect table."""
    return cells.sheet_runs(_read_cells(spark, data_dir))


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("workbook_cells")
