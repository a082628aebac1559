"""Expose the detector as ten stage tables so that each step can be verified manually.

`detector.find_candidates` computes the final table directly. Three steps have both a spreadsheet
and a code implementation, and `reconcile` reports the differences between them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, when, zeroifnull

from lullwatch.functions.cells import format_cell_boolean
from lullwatch.functions.runs import newest_first
from lullwatch.functions.times import DAY, days
from lullwatch.operators import detector
from lullwatch.operators.detector import DEFAULT_THRESHOLDS, Thresholds
from lullwatch.operators.normalize import filter_runs_with_territory
from lullwatch.scale.hot_keys import GroupSizes, collect_group_sizes
from lullwatch.scale.joins import join_lookup, join_summary
from lullwatch.scale.ranking import sort_with_position
from lullwatch.scale.timeline import Timeline, running_sum
from lullwatch.sources.scratch import materialize

# Output names of the ten stages, in pipeline order.
STAGE_NAMES = (
    "load_and_transform",
    "filter_insufficient_collects",
    "get_pairs_with_last_collect",
    "get_processed_pairs Excel",
    "get_processed_pairs Python",
    "get_sum_scraped_currently_stopped",
    "get_ever_active Excel",
    "get_ever_active Python",
    "get_candidate Excel",
    "get_candidate Python",
)


class Stages:
    """Intermediate detector tables derived from one table of runs.

    Each stage joins the runs to a filtered territory summary, so it can be evaluated without
    computing the preceding stages.
    """

    def __init__(
        self,
        runs: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        summary: DataFrame | None = None,
    ):
        self.runs = runs
        self.thresholds = thresholds
        self.summary = detector.summarize(runs) if summary is None else summary
        self._is_shared = summary is not None

    @classmethod
    def shared(
        cls, runs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ) -> "Stages":
        """Create an instance with a materialized summary for reuse across stages."""
        return cls(runs, thresholds, materialize(detector.summarize(runs), "summary"))

    def by_name(self) -> dict[str, DataFrame]:
        """Return all ten stages by name, in order. Running totals are materialized to sort once."""
        totals = materialize(self.running_totals(), "running-totals")
        ever_active_totals = filter_by_territories(
            totals, self.ever_active_territories()
        )
        stage_dfs = (
            self.runs,
            self.sufficient(),
            self.pairs(),
            self.sheet_indicators(),
            self.indicators(),
            totals,
            ever_active_totals,
            self.ever_active_territories(),
            keep_silent_streak(ever_active_totals, self.thresholds),
            self.candidates(),
        )
        return dict(zip(STAGE_NAMES, stage_dfs, strict=True))

    def sufficient(self) -> DataFrame:
        """Return the runs of territories that meet the `min_runs` threshold."""
        ineligible_territories = self.summary.filter(
            col("id_count") < self.thresholds.min_runs
        )
        runs = filter_runs_with_territory(self.runs)
        return join_lookup(
            runs,
            ineligible_territories.select("territory_uid"),
            "territory_uid",
            "left_anti",
        )

    def pairs(self) -> DataFrame:
        """Pair each run in `sufficient` with the time and count of its territory's latest run."""
        return self._pairs_where(detector.has_history)

    def indicators(self) -> DataFrame:
        """Return the pairs with `interval`, `is_stopped` and `was_active` added."""
        return detector.with_indicators(self.pairs(), self.thresholds)

    def sheet_indicators(self) -> DataFrame:
        """Return spreadsheet-style indicators: intervals in days, text flags, null counts as 0."""
        interval = (detector.interval_to_last() / DAY).alias("interval")
        return self.pairs().select("*", interval, *sheet_flag_columns(self.thresholds))

    def currently_stopped(self) -> DataFrame:
        """Return indicators for all runs of territories whose latest run was empty."""
        return detector.with_indicators(
            self._pairs_where(detector.ends_empty), self.thresholds
        )

    def running_totals(self) -> DataFrame:
        """Return `currently_stopped` with `sum_scrapped`, a newest-first running item total."""
        return self._totals_of(Stages.currently_stopped)

    def ever_active_territories(self) -> DataFrame:
        """Return the currently stopped territories that were active at least once."""
        return self.summary.filter(detector.went_quiet(self.thresholds)).select(
            "territory_uid"
        )

    def ever_active_runs(self) -> DataFrame:
        """Return indicators for all runs of `ever_active_territories`."""
        return detector.with_indicators(
            self._pairs_where(detector.went_quiet), self.thresholds
        )

    def ever_active_collects(self) -> DataFrame:
        """Return `ever_active_runs` with running totals."""
        return self._totals_of(Stages.ever_active_runs)

    def silent_streak(self) -> DataFrame:
        """Return `ever_active_runs` with a zero running total, at least `silent_days` before the latest run."""
        return detector.find_long_silent_runs(self.runs, self.summary, self.thresholds)

    def candidates(self) -> DataFrame:
        """Return the earliest run of each silent streak."""
        return detector.find_candidates(self.runs, self.thresholds, self.summary)

    def _pairs_where(self, condition: Callable[[Thresholds], Column]) -> DataFrame:
        filtered_summary = self.summary.filter(condition(self.thresholds))
        latest_runs = filtered_summary.select("territory_uid", "latest", "run_count")
        joined_runs = join_summary(
            self.runs, latest_runs, ["territory_uid"], "run_count"
        )
        return detector.with_last_run(joined_runs)

    def _totals_of(self, build_stage: Callable[["Stages"], DataFrame]) -> DataFrame:
        """Add running totals, using the materialized summary's group sizes for the join and sort."""
        stages = self if self._is_shared else Stages.shared(self.runs, self.thresholds)
        sizes = collect_group_sizes(stages.summary, ["territory_uid"], "run_count")
        return with_running_total(build_stage(stages), sizes)


def sheet_flag_columns(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> list[Column]:
    """Return spreadsheet-style `is_stopped` and `was_active` expressions for the pairs stage."""
    latest_item_count = zeroifnull("item_scraped_count_last")
    item_count = zeroifnull("item_scraped_count")
    return [
        format_cell_boolean(latest_item_count == 0).alias("is_stopped"),
        format_cell_boolean(item_count > thresholds.active_above).alias("was_active"),
    ]


def with_running_total(runs: DataFrame, sizes: GroupSizes | None = None) -> DataFrame:
    """Add `sum_scrapped`, the running item total per territory from newest run to oldest.

    A run with a null count gets a null total so that it cannot be mistaken for the start of a
    silent streak. The total continues to accumulate over the remaining rows.
    """
    item_count = col("item_scraped_count")
    timeline = Timeline.of(runs, ["territory_uid"], newest_first(), sizes=sizes)
    totals = timeline.with_measures(sum_scrapped=running_sum(item_count)).rows
    return totals.withColumn(
        "sum_scrapped", when(item_count.isNotNull(), col("sum_scrapped"))
    )


def filter_by_territories(df: DataFrame, territories: DataFrame) -> DataFrame:
    """Semi-join `df` to `territories` on `territory_uid`, preserving duplicates in `df`."""
    uids = territories.select("territory_uid").distinct()
    return join_lookup(df, uids, "territory_uid", "left_semi")


def keep_silent_streak(
    totals: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Keep runs with a zero running total that precede the latest run by at least `silent_days`."""
    meets_min_duration = col("interval") >= days(thresholds.silent_days)
    return totals.filter((col("sum_scrapped") == 0) & meets_min_duration)


def review_order() -> list[Column]:
    """Return the sort order: territory and timestamp descending, then tiebreaker columns."""
    tiebreakers = ("id", "item_scraped_count", "website", "finish_reason", "status")
    return [
        desc("territory_uid"),
        desc("updated_at"),
        *map(asc_nulls_last, tiebreakers),
    ]


def sort_for_review(runs: DataFrame) -> DataFrame:
    """Sort the runs by `review_order` and add a 1-based `sort_position`."""
    return sort_with_position(runs, review_order(), "sort_position")
