"""Running totals, lags and as-of values for groups of any size.

A plain window sends a whole group to one task, and adaptive query execution cannot split it. Here
a group larger than an average shuffle partition is split into slices of consecutive rows at
sampled split points. Each slice is an ordinary window partition. The state a slice needs from
the rest of its group, its *carry*, is computed from one partial aggregate row per slice.

Results are exact for any split points. Without hot groups this is a plain window. Otherwise only
the hot rows are materialized with their slice ID, and then all rows are shuffled once.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    rand,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from lullwatch.scale.hot_keys import (
    SplitPoint,
    GroupSizes,
    find_split_points,
    is_hot_key,
)
from lullwatch.scale.tuning import integer_array
from lullwatch.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice.

    `within` computes the value within the row's slice. `summarize` aggregates a slice, given its
    rows' sort key. `fold` merges the aggregates of the preceding slices (or of all slices, with
    `whole_group`) into the carry. `combine` merges value and carry; `finish` unwraps the result.
    """

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False
    finish: Callable[[Column], Column] | None = None


def running_sum(value: Column) -> WindowMeasure:
    """Return the group's cumulative sum through the current row, treating nulls as zero."""
    value = coalesce(value, lit(0))
    return WindowMeasure(
        lambda w: F.sum(value).over(_running_frame(w)),
        lambda _: F.sum(value),
        F.sum,
        _add_carry,
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Return the group total on every row of the group."""
    value = coalesce(value, lit(0))
    return WindowMeasure(
        lambda w: F.sum(value).over(_unbounded_frame(w)),
        lambda _: F.sum(value),
        F.sum,
        lambda own, carry: coalesce(carry, own),
        whole_group=True,
    )


def running_max(value: Column) -> WindowMeasure:
    return WindowMeasure(
        lambda w: F.max(value).over(_running_frame(w)),
        lambda _: F.max(value),
        F.max,
        greatest,
    )


def running_min(value: Column) -> WindowMeasure:
    return WindowMeasure(
        lambda w: F.min(value).over(_running_frame(w)),
        lambda _: F.min(value),
        F.min,
        least,
    )


def lag(value: Column) -> WindowMeasure:
    """Return the previous row's value, or null on the group's first row."""
    value_struct = struct(value.alias("value"))
    return WindowMeasure(
        lambda w: F.lag(value_struct).over(w),
        lambda sort_key: max_by(value_struct, sort_key),
        last,
        coalesce,
        finish=lambda result: result["value"],
    )


@dataclass(frozen=True)
class Timeline:
    """Grouped, ordered rows for use with `with_measures`. Build one with `Timeline.of`."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        sample_from: DataFrame | None = None,
        sizes: GroupSizes | None = None,
    ) -> "Timeline":
        """Group `df` by `keys` (empty for a single group) and sort each group by `order_by`.

        The order is ascending with nulls first, and tied rows must be interchangeable.
        Detecting hot groups takes a count and a sample. If `df` is expensive to compute, pass a
        cheaper DataFrame with the same key and sort columns and a similar distribution as
        `sample_from`. If the group `sizes` are given, only rows of hot groups are sampled.
        """
        keys = tuple(keys)
        sort_keys = {
            f"_order_{i}": col(key) if isinstance(key, str) else key
            for i, key in enumerate(order_by)
        }
        df = df.withColumns(sort_keys)
        if sizes is None:
            source_df = (
                df if sample_from is None else sample_from.withColumns(sort_keys)
            )
            split_points = find_split_points(source_df, keys, list(sort_keys))
            is_hot = is_hot_key(split_points, keys)
            hot_df = df.filter(is_hot)
        else:
            split_points = []
            is_hot = is_hot_key(sizes.cuts, keys)
            if sizes.cuts:
                hot_df = materialize(df.filter(is_hot), "hot-rows")
                split_points = find_split_points(
                    hot_df, keys, list(sort_keys), sizes.total
                )
        if split_points:
            sliced_df = materialize(
                _with_slice(hot_df, keys, list(sort_keys), split_points), "slices"
            )
            df = sliced_df.unionByName(df.filter(~is_hot), allowMissingColumns=True)
        return cls(df, keys, tuple(sort_keys), bool(split_points))

    def with_measures(self, **measures: WindowMeasure) -> "Timeline":
        """Add a column per measure. Calls can be chained without shuffling the rows again."""
        partition_cols = (*self._keys, _SLICE) if self._is_sliced else self._keys
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._rows.withColumns(
            {name: m.within(window) for name, m in measures.items()}
        )
        if self._is_sliced:
            carries_df = broadcast(self._carries(measures))
            df = (
                df.join(
                    carries_df, struct(*partition_cols) == col("_carried_to"), "left"
                )
                .withColumns(
                    {
                        n: m.combine(col(n), col("_carry")[n])
                        for n, m in measures.items()
                    }
                )
                .drop("_carried_to", "_carry")
            )
        final_cols = {
            name: m.finish(col(name)) for name, m in measures.items() if m.finish
        }
        return replace(self, _rows=df.withColumns(final_cols))

    def with_stretch_number(
        self, output_col: str, label: Column, only: Column | None = None
    ) -> "Timeline":
        """Assign 1-based IDs to islands of consecutive rows with the same `label`.

        `label` must not be null. If `only` is given, islands that do not match it keep the last ID.
        """
        label_changed = ~col("_label_before").eqNullSafe(label)
        start_count = count_if(label_changed if only is None else label_changed & only)
        # The default frame includes tied rows, so it does not matter which one has the change flag.
        island_id = WindowMeasure(
            start_count.over, lambda _: start_count, F.sum, _add_carry
        )
        numbered = self.with_measures(_label_before=lag(label)).with_measures(
            **{output_col: island_id}
        )
        return replace(numbered, _rows=numbered._rows.drop("_label_before"))

    @property
    def rows(self) -> DataFrame:
        """The input columns and the measures."""
        return self._rows.drop(_SLICE, *self._order)

    def _carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Return one carry row per hot slice, at most a few times `hot_keys.MAX_SPLIT_POINTS`."""
        sort_key = struct(*self._order)
        slice_aggregates_df = (
            self._rows.filter(col(_SLICE).isNotNull())
            .groupBy(_SLICE, *self._keys)
            .agg(*[m.summarize(sort_key).alias(name) for name, m in measures.items()])
        )
        window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = [
            m.fold(col(name))
            .over(_unbounded_frame(window) if m.whole_group else preceding_window)
            .alias(name)
            for name, m in measures.items()
        ]
        return slice_aggregates_df.select(
            struct(*self._keys, _SLICE).alias("_carried_to"),
            struct(*carry_cols).alias("_carry"),
        )


def _with_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: list[str],
    split_points: list[SplitPoint],
) -> DataFrame:
    """Assign each hot row a slice ID (the number of preceding split points) by binary search.

    A row equal to one or more split points is randomly assigned to one of the adjacent slices.
    This spreads heavily duplicated rows across slices.
    """
    boundaries_json = f"[{','.join(point.position for point in split_points)}]"
    boundaries = from_json(
        lit(boundaries_json), ArrayType(df.select(*keys, *order_by).schema)
    )
    point_counts = Counter(split_points)
    position = col("_position")
    slice_id = col(_SLICE)
    df = df.withColumns(
        {
            "_position": struct(*keys, *order_by),
            _SLICE: when(is_hot_key(split_points, keys), 0),
        }
    )
    for power in reversed(range(len(split_points).bit_length())):
        candidate_id = slice_id + (1 << power)
        is_past_boundary = get(boundaries, candidate_id - 1) < position
        df = df.withColumn(
            _SLICE, when(is_past_boundary, candidate_id).otherwise(slice_id)
        )
    random_offset = rand() * (
        get(integer_array(point_counts[point] for point in split_points), slice_id) + 1
    )
    is_on_boundary = get(boundaries, slice_id) == position
    assigned_id = slice_id + when(is_on_boundary, random_offset.cast("int")).otherwise(
        0
    )
    return df.withColumn(_SLICE, assigned_id).drop(position)


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_carry(own: Column, carry: Column) -> Column:
    return own + coalesce(carry, lit(0))
