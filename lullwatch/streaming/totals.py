"""Streaming jobs that maintain running aggregates per territory and per day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from lullwatch.functions.runs import is_empty, newest_first, total_items
from lullwatch.functions.territories import get_department_group
from lullwatch.functions.times import (
    MINUTE,
    days,
    micros_between,
    truncate_to_week,
    period_number,
    add_micros,
)
from lullwatch.operators.normalize import filter_dated_runs
from lullwatch.operators.report import with_department_name
from lullwatch.schemas import RUN_COLUMNS
from lullwatch.sources.tables import Table
from lullwatch.streaming.job import StreamJob

MAX_DELAY_DAYS = 7


def is_too_late(max_delay_days: float) -> Column:
    """Flag runs exported more than `max_delay_days` after `updated_at`.

    Unlike a watermark, this gives the same result regardless of which batch a run arrives in.
    """
    return micros_between(col("updated_at"), col("exported_at")) > days(max_delay_days)


class LatestCollects(StreamJob):
    """Maintain a status table with each territory's latest run, run count and item total."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.status = self.table("status")

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return (
            filter_dated_runs(self.runs_of(raw_df))
            .withColumn("run", struct(*newest_first(), "updated_at"))
            .groupBy("territory_uid")
            .agg(
                F.min("run").alias("run"),
                count("*").alias("run_count"),
                total_items().alias("item_total"),
            )
            .select("*", "run.*")
            .select(*RUN_COLUMNS, "run_count", "item_total")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.status.upsert(batch_df, ["territory_uid"], batch_id)

    def result(self) -> DataFrame:
        return self.status.read()


class DailyDepartmentTotals(StreamJob):
    """Count runs, empty runs and items per day and department; route late data to `late_runs`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        departments: DataFrame,
        max_delay_days: float = MAX_DELAY_DAYS,
    ):
        super().__init__(spark, folder)
        self.departments = departments
        self.max_delay_days = max_delay_days
        self.totals = self.table("totals")
        self.late_runs = self.table("late_runs")

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return filter_dated_runs(self.runs_of(raw_df, "exported_at"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = is_too_late(self.max_delay_days)
        self.late_runs.append(batch_df.filter(is_late), batch_id)
        increments_df = (
            batch_df.filter(~is_late)
            .groupBy(
                col("updated_at").cast("date").alias("run_day"),
                get_department_group(col("territory_uid")).alias("department"),
            )
            .agg(
                count("*").alias("run_count"),
                count_if(is_empty()).alias("empty_count"),
                total_items().alias("item_total"),
            )
        )
        keys = increments_df.columns[:2]
        metrics = increments_df.columns[2:]
        totals_df = (
            increments_df.union(
                self.totals.read(like=increments_df).select(increments_df.columns)
            )
            .groupBy(keys)
            .agg(*[F.sum(name).alias(name) for name in metrics])
        )
        enriched_df = with_department_name(
            totals_df, self.departments, col("department")
        )
        self.totals.replace(
            enriched_df.select(*keys, "department_name", *metrics), batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class RetryBursts(StreamJob):
    """Sessionize runs to detect bursts, which indicate a scraper stuck in a restart loop.

    Spark's session windows either withhold open sessions or retain and emit all sessions
    indefinitely. This job instead stores every session, including single-run ones, partitioned by
    the week in which it ends. Each batch merges its runs into the partitions it can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 30,
        min_runs: int = 3,
        max_delay_days: float = MAX_DELAY_DAYS,
    ):
        super().__init__(spark, folder)
        self.gap = gap_minutes * MINUTE
        self.min_runs = min_runs
        self.max_delay_days = max_delay_days
        self.bursts = self.table("bursts", partition_by="week")
        self._series = self.table("series", partition_by="week")

    def transform(self, raw_df: DataFrame) -> DataFrame:
        runs_df = filter_dated_runs(self.runs_of(raw_df, "exported_at")).filter(
            ~is_too_late(self.max_delay_days)
        )
        return runs_df.select("territory_uid", "updated_at", "item_scraped_count")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = col("updated_at")
        # Runs in the same gap-sized time bucket always share a session. Pre-aggregating leaves at
        # most one row per territory and bucket over a few weeks, bounding the window in `_joined`.
        partials_df = (
            batch_df.groupBy(
                "territory_uid", period_number(event_time, self.gap).alias("slot")
            )
            .agg(
                F.min(event_time).alias("started_at"),
                F.max(event_time).alias("ended_at"),
                count("*").alias("run_count"),
                count_if(is_empty()).alias("empty_count"),
            )
            .drop("slot")
        )
        (min_week,) = batch_df.select(
            truncate_to_week(add_micros(F.min(event_time), -self.gap))
        ).first()

        def get_affected_partitions(table: Table) -> list[str]:
            return [
                week
                for week in table.partitions()
                if min_week and week >= min_week.isoformat()
            ]

        existing_df = self._series.read(
            get_affected_partitions(self._series), like=partials_df
        ).drop("week")
        sessions_df = self._joined(partials_df.union(existing_df)).withColumn(
            "week", truncate_to_week(col("ended_at"))
        )
        self._series.replace_partitions(
            sessions_df, get_affected_partitions(self._series), batch_id
        )
        bursts_df = self._series.read(get_affected_partitions(self._series)).filter(
            col("run_count") >= self.min_runs
        )
        self.bursts.replace_partitions(
            bursts_df, get_affected_partitions(self.bursts), batch_id
        )

    def result(self) -> DataFrame:
        return self.bursts.read().drop("week")

    def _joined(self, partials_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("territory_uid").orderBy("started_at")
        max_previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = micros_between(max_previous_end, col("started_at"))
        return (
            partials_df.withColumn("after_pause", idle_micros > self.gap)
            .withColumn("series_no", count_if("after_pause").over(window))
            .groupBy("territory_uid", "series_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("run_count").alias("run_count"),
                F.sum("empty_count").alias("empty_count"),
            )
            .drop("series_no")
        )
