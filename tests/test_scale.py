"""Test that the scaling utilities match naive implementations and spread hot keys across tasks."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    lag,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from lullwatch.queries import detection
from lullwatch.scale import timeline
from lullwatch.scale.components import connected_components
from lullwatch.scale.joins import join_lookup, join_skewed
from lullwatch.scale.ranking import exact_medians, sort_with_position
from lullwatch.scale.timeline import Timeline
from tests.support import assert_same_rows, make_df, reference_components, settings

DATA_DISTRIBUTIONS = {
    "hot key": lambda rng, n: (
        "hot" if n % 3 == 0 else f"k{n % 50}",
        rng.randrange(900),
    ),
    "hot null key": lambda rng, n: (
        None if n % 2 else f"k{n % 7}",
        rng.choice([None, *range(99)]),
    ),
    "copies": lambda rng, n: (
        ("hot", 5) if n % 3 == 0 else (rng.choice(["hot", f"k{n}"]), n % 9)
    ),
}
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_distribution_df(spark, shape: str):
    rng = random.Random(0)
    df = make_df(
        spark,
        [DATA_DISTRIBUTIONS[shape](rng, n) for n in range(3000)],
        "key string, at int",
    )
    return df.withColumn("value", when(col("at") % 7 > 0, F.hash("at") % 100))


def get_physical_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("shape", DATA_DISTRIBUTIONS)
def test_sliced_measures_match_native_window_functions(
    spark, eager_slicing, shape, keys
):
    df = make_distribution_df(spark, shape).select(*keys, "at", "value")
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("at")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    measure_pairs = {
        "place": (timeline.row_number(), row_number().over(window)),
        "total": (
            timeline.running_sum(value),
            F.sum(zeroifnull(value)).over(cumulative_window),
        ),
        "whole": (
            timeline.group_sum(value),
            F.sum(zeroifnull(value)).over(Window.partitionBy(*keys)),
        ),
        "high": (timeline.running_max(value), F.max(value).over(cumulative_window)),
        "low": (timeline.running_min(value), F.min(value).over(cumulative_window)),
        "before": (timeline.lag(value), lag(value).over(window)),
    }
    result = Timeline.of(df, keys, ["at"]).with_measures(
        **{n: p[0] for n, p in measure_pairs.items()}
    )
    assert_same_rows(
        result.rows, df.withColumns({name: p[1] for name, p in measure_pairs.items()})
    )


@pytest.mark.parametrize("shape", DATA_DISTRIBUTIONS)
def test_streak_numbering_continues_across_slices(spark, eager_slicing, shape):
    df = make_distribution_df(spark, shape)
    label = zeroifnull("value") > 0
    window = Window.partitionBy("key").orderBy("at")
    expected_df = df.withColumn("stretch", ~lag(label).over(window).eqNullSafe(label))
    expected_df = expected_df.withColumn("stretch", count_if("stretch").over(window))
    result = Timeline.of(df, ["key"], ["at"]).with_stretch_number("stretch", label)
    assert_same_rows(result.rows, expected_df)


@pytest.mark.parametrize("shape", DATA_DISTRIBUTIONS)
def test_hot_key_is_split_across_partitions(spark, eager_slicing, shape):
    with settings(spark, NO_COALESCE | {"spark.sql.shuffle.partitions": "32"}):
        result = Timeline.of(
            make_distribution_df(spark, shape), ["key"], ["at"]
        ).with_measures(n=timeline.row_number())
        partition_sizes = (
            result.rows.groupBy(spark_partition_id())
            .agg(count_if(col("n") > 0))
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 3000 / 6


def test_sort_with_position_spreads_duplicates_across_partitions(spark):
    with settings(spark, NO_COALESCE):
        sorted_df = sort_with_position(
            make_distribution_df(spark, "copies"), [desc("key"), asc("at")], "position"
        )
        rows = sorted_df.withColumn("task", spark_partition_id()).collect()
    assert [row.position for row in rows] == list(range(1, 3001))
    assert [row.key for row in rows] == sorted((row.key for row in rows), reverse=True)
    assert len({row.task for row in rows if (row.key, row.at) == ("hot", 5)}) >= 3


@pytest.mark.parametrize("shape", DATA_DISTRIBUTIONS)
def test_medians_are_exact(spark, eager_slicing, shape):
    df = make_distribution_df(spark, shape)
    values_by_key = defaultdict(list)
    for row in df.dropna(subset=["value"]).collect():
        values_by_key[row.key].append(row.value)
    expected = [
        (key, len(group), float(statistics.median(group)))
        for key, group in values_by_key.items()
    ]
    assert_same_rows(exact_medians(df, ["key"], "value"), expected)


def test_join_to_aggregate_uses_aqe_skew_join(spark, capsys):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 997) AS key"
    )
    with settings(spark, skew_conf):
        joined_df = join_skewed(
            df, df.groupBy("key").agg(F.max("id").alias("top")), "key"
        )
        plan = get_physical_plan(
            joined_df.filter("id < top").groupBy("key").count(), capsys
        )
    assert "skew=true" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_is_salted(spark, eager_slicing, how):
    df = spark.range(9000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 499) AS key"
    )
    lookup_df = spark.range(600).selectExpr("id % 400 AS key", "id AS name")
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, NO_COALESCE | no_broadcast_conf):
        joined_df = join_lookup(df, lookup_df, "key", how)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 9000 / 6


def test_lookup_with_overestimated_size_is_broadcast(spark, capsys):
    df = spark.range(90_000).selectExpr("id % 7 AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan = get_physical_plan(
            join_lookup(df, df.groupBy("key").count(), "key"), capsys
        )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(600)]
    edges += [("hub", f"leaf{n}") for n in range(600)]
    edges += [(f"x{rng.randrange(400)}", f"y{rng.randrange(400)}") for _ in range(350)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, edges, "a string, b string")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_components(edges))
    )


def test_detector_plan_has_no_windows_or_python_udfs(spark, data_root, capsys):
    plan = get_physical_plan(
        detection.stopped_collect_candidates(spark, str(data_root / "sf0.001")), capsys
    )
    assert "partial_max" in plan
    assert "IsNotNull(territory_uid)" in plan
    for forbidden in (
        "Window",
        "Python",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "exported_at",
    ):
        assert forbidden not in plan
