"""Compute the ten detector stages from exports and write them as tables or workbooks."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
)

from lullwatch.functions.runs import total_items
from lullwatch.functions.territories import get_department_group
from lullwatch.functions.times import DAY
from lullwatch.operators.detector import DEFAULT_THRESHOLDS, Thresholds
from lullwatch.operators.normalize import select_collect_columns, union_batches
from lullwatch.operators.stages import STAGE_NAMES, Stages, review_order
from lullwatch.plans.loading import LENIENT_OPTIONS, ExportRules, load_exports
from lullwatch.sources.storage import join_path
from lullwatch.sources.tables import Table
from lullwatch.sources.workbook_output import Sheet, write_workbooks

# Column width overrides, in characters.
_COLUMN_WIDTHS = {
    "updated_at": 20,
    "website": 40,
    "territory_uid": 18,
    "id": 14,
    "finish_reason": 24,
    "status": 13,
}
_FORMULA_STAGE = STAGE_NAMES[3]


def stage_table(spark: SparkSession, output_path: str, stage_name: str) -> Table:
    """Return the table that `write_stage_tables` writes the given stage to."""
    table_name = (
        f"{STAGE_NAMES.index(stage_name) + 1:02}_{stage_name.replace(' ', '_')}"
    )
    return Table(spark, join_path(output_path, table_name))


def write_stage_tables(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: ExportRules = LENIENT_OPTIONS,
) -> DataFrame:
    """Run the detector on a folder of exports and write each stage as a table under `output_path`.

    Returns size statistics for each stage, computed from the written tables.
    """
    stages = _build_stages(spark, exports_path, output_path, thresholds, rules)

    @inheritable_thread_target(spark)
    def write_stage(stage_name: str) -> DataFrame:
        return (
            stage_table(spark, output_path, stage_name)
            .replace(stages[stage_name])
            .read()
        )

    # The stages are independent, so their Spark jobs can run concurrently.
    with ThreadPoolExecutor(len(stages)) as pool:
        return _compute_stage_stats(list(pool.map(write_stage, stages)))


def write_review_workbooks(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    stem: str = "department",
    rules: ExportRules = LENIENT_OPTIONS,
) -> DataFrame:
    """Write the stages as one ten-sheet workbook per department under `output_path`.

    File names are prefixed with `stem`. Returns the row counts per department and sheet, which are
    also saved to the `manifest` table once all files are written. Each job run writes to its own
    subfolder, and `CURRENT.txt` points to the latest complete one.
    """
    formulas = {
        "interval": "=(H{row}-A{row})",
        "is_stopped": '=IF(I{row}=0, "TRUE", "FALSE")',
        "was_active": f'=IF(E{{row}}>{thresholds.active_above}, "TRUE", "FALSE")',
    }

    def build_sheet(stage_name: str, df: DataFrame) -> Sheet:
        if stage_name == _FORMULA_STAGE:
            return Sheet(stage_name, df, formulas)
        if "interval" in df.columns:
            df = df.withColumn("interval", col("interval") / DAY)
        return Sheet(stage_name, df)

    sheets = [
        build_sheet(*stage)
        for stage in _build_stages(
            spark, exports_path, output_path, thresholds, rules
        ).items()
    ]
    write_stats = write_workbooks(
        sheets,
        group=coalesce(get_department_group(col("territory_uid")), lit("none")),
        order=review_order(),
        folder=output_path,
        stem=stem,
        widths=_COLUMN_WIDTHS,
        longest=sheets[0],
    )
    manifest = Table(spark, join_path(output_path, "manifest"))
    return manifest.replace(write_stats.withColumnRenamed("group", "department")).read()


def _build_stages(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    thresholds: Thresholds,
    rules: ExportRules,
) -> dict[str, DataFrame]:
    runs = (
        load_exports(spark, exports_path, join_path(output_path, "exports"), rules)
        .rows()
        .drop("file_path")
    )
    return Stages.shared(runs, thresholds).by_name()


def _compute_stage_stats(stage_dfs: list[DataFrame]) -> DataFrame:
    metadata_structs, numbered_dfs = [], []
    for stage_no, (stage_name, df) in enumerate(
        zip(STAGE_NAMES, stage_dfs, strict=True), start=1
    ):
        metadata_structs.append(
            struct(lit(stage_no), lit(stage_name), lit(len(df.columns)))
        )
        numbered_dfs.append(
            select_collect_columns(df).withColumn("stage_no", lit(stage_no))
        )
    stats = (
        union_batches(*numbered_dfs)
        .groupBy("stage_no")
        .agg(
            count("*").alias("row_count"),
            count_distinct("territory_uid").alias("territory_count"),
            total_items().alias("item_total"),
        )
    )
    # Empty stages are missing from the aggregation, so left join to keep a row for every stage.
    stage_metadata = inline(array(*metadata_structs)).alias(
        "stage_no", "stage", "column_count"
    )
    return (
        stats.sparkSession.range(1)
        .select(stage_metadata)
        .join(stats, "stage_no", "left")
        .fillna(0)
    )
