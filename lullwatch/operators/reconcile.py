"""Reconcile the spreadsheet and code implementations of the detector stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, lit, stack, when

from lullwatch.operators import detector
from lullwatch.operators.cells import sheet_runs
from lullwatch.operators.detector import DEFAULT_THRESHOLDS, Thresholds
from lullwatch.operators.stages import Stages, sheet_flag_columns
from lullwatch.scale.joins import join_lookup, join_summary
from lullwatch.sources.scratch import materialize

_RUN_KEY = ["territory_uid", "id", "updated_at"]
_FLAG_COLUMNS = ["is_stopped", "was_active"]
_PAIR_COLUMNS = [
    *_RUN_KEY,
    "item_scraped_count",
    "updated_at_last",
    "item_scraped_count_last",
]


class StageMismatch(RuntimeError):
    """Raised when two stages that must match produce different results."""


def diff_rows(sheet_df: DataFrame, code_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames.

    `side` identifies the input with more occurrences and `surplus` is the difference. The
    comparison is null-safe. A signed count covers both directions in a single aggregation.
    """
    signed_df = sheet_df.withColumn("_sign", lit(1)).unionByName(
        code_df.withColumn("_sign", lit(-1))
    )
    return _aggregate_signed_counts(signed_df)


def _aggregate_signed_counts(signed_df: DataFrame) -> DataFrame:
    net_count = col("_balance")
    compare_columns = signed_df.drop("_sign").columns
    return (
        signed_df.groupBy(compare_columns)
        .agg(F.sum("_sign").alias("_balance"))
        .filter(net_count != 0)
        .select(
            when(net_count > 0, "sheet").otherwise("code").alias("side"),
            *compare_columns,
            F.abs(net_count).alias("surplus"),
        )
    )


def require_same_territories(sheet_df: DataFrame, code_df: DataFrame) -> None:
    """Raise `StageMismatch` if a territory occurs in only one of the two DataFrames."""
    uid_dfs = [df.select("territory_uid").distinct() for df in (sheet_df, code_df)]
    if mismatch := diff_rows(*uid_dfs).first():
        raise StageMismatch(
            f"Territory {mismatch.territory_uid!r} is only on the {mismatch.side} side"
        )


def reconcile(stages: Stages) -> DataFrame:
    """Return the indicator and candidate rows that differ between spreadsheet and code.

    Differences are expected: the spreadsheet treats a null latest count as 0, and lists every run
    in a silent streak while the code keeps only the first. The two ever-active stages must match.
    """
    require_same_territories(
        stages.ever_active_runs(), stages.ever_active_territories()
    )
    # Both sets of indicators derive from the same pairs, so matching rows can be filtered out
    # before the shuffle.
    sheet_flags = array(*sheet_flag_columns(stages.thresholds)).cast("array<boolean>")
    code_flags = array(detector.is_stopped(), detector.was_active(stages.thresholds))
    stacked_flags = stack(
        lit(2),
        sheet_flags[0],
        sheet_flags[1],
        lit(1),
        code_flags[0],
        code_flags[1],
        lit(-1),
    )
    signed_df = (
        stages.pairs()
        .filter(sheet_flags != code_flags)
        .select(*_RUN_KEY, stacked_flags.alias(*_FLAG_COLUMNS, "_sign"))
    )
    streak_runs = materialize(stages.silent_streak(), "silent-streak")
    candidate_dfs = (
        df.select(*_RUN_KEY, *_FLAG_COLUMNS)
        for df in (streak_runs, detector.get_earliest_runs(streak_runs))
    )
    return (
        _aggregate_signed_counts(signed_df)
        .select(lit("indicators").alias("stage"), "*")
        .union(diff_rows(*candidate_dfs).select(lit("candidates"), "*"))
    )


def reconcile_pair_sheets(
    cells: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Diff each workbook's 'pairs' sheet against pairs recomputed from its 'collects' sheet.

    Workbooks are checked independently. Those missing either sheet are skipped.
    """
    join_keys = ["territory_uid", "file_path"]
    runs = materialize(sheet_runs(cells), "sheet-runs")
    eligible_summary = detector.summarize(runs, "file_path").filter(
        detector.has_history(thresholds)
    )
    joined_runs = join_summary(
        runs,
        eligible_summary.select(*join_keys, "latest", "run_count"),
        join_keys,
        "run_count",
    )
    pair_dfs = sheet_runs(cells, "pairs", _PAIR_COLUMNS), detector.with_last_run(
        joined_runs, "file_path"
    )
    differences = diff_rows(
        *(df.select("file_path", *_PAIR_COLUMNS) for df in pair_dfs)
    )
    has_both_sheets = bool_or(col("sheet") == "collects") & bool_or(
        col("sheet") == "pairs"
    )
    complete_workbooks = (
        cells.groupBy("file_path")
        .agg(has_both_sheets.alias("has_both"))
        .filter("has_both")
    )
    filtered_differences = join_lookup(
        differences, complete_workbooks, "file_path", "left_semi", sample_from=runs
    )
    return filtered_differences.select("file_path", "side", *_PAIR_COLUMNS, "surplus")
