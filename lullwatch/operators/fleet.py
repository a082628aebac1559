"""Cross-territory analysis of shared web hosts and run concurrency."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from lullwatch.functions.runs import elapsed_micros, extract_host, is_empty
from lullwatch.functions.times import add_micros
from lullwatch.operators.normalize import filter_dated_runs
from lullwatch.scale.components import connected_components
from lullwatch.scale.joins import join_lookup, join_salted
from lullwatch.scale.timeline import Timeline, running_sum
from lullwatch.scale.tuning import prevent_filter_pushdown
from lullwatch.sources.scratch import materialize


def host_outage_days(
    runs: DataFrame, min_territories: int = 3, empty_share: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find days when nearly all territories on a host were empty, indicating a host-wide outage."""
    territory_count = col("territory_count")
    empty_count = col("empty_count")
    host_runs = filter_dated_runs(runs).select(
        extract_host(col("website")).alias("host"),
        col("updated_at").cast("date").alias("run_day"),
        "territory_uid",
        "item_scraped_count",
    )
    return (
        host_runs.groupBy("host", "run_day", "territory_uid")
        .agg(F.max("item_scraped_count").alias("item_scraped_count"))
        .groupBy("host", "run_day")
        .agg(
            count("item_scraped_count").alias("territory_count"),
            count_if(is_empty()).alias("empty_count"),
        )
        .filter(col("host").isNotNull() & (territory_count >= min_territories))
        .filter(
            empty_count * empty_share.denominator
            >= territory_count * empty_share.numerator
        )
    )


def shared_host_groups(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group territories that share a host, directly or transitively.

    Graph nodes are hosts, with edges only where a territory used multiple hosts. A portal with
    a million territories is therefore a single node, which avoids a pairwise territory join.
    """
    uid = col("territory_uid")
    sites = runs.filter(length(uid) > 6).select(uid, "website").distinct()
    hosts = materialize(
        sites.select(uid, extract_host(col("website")).alias("host")), "host-uses"
    )
    territory_nodes = hosts.groupBy(uid).agg(F.min("host").alias("node"))
    edges = (
        join_salted(hosts, territory_nodes, "territory_uid")
        .select("host", "node")
        .toDF("a", "b")
    )
    stopped = candidates.select(uid, lit(True).alias("stopped"))
    # A territory with no host forms its own group.
    group_key = struct(coalesce("component", "node"), when(isnull("node"), uid))
    members = materialize(
        join_lookup(territory_nodes, connected_components(edges), "node", "left")
        .join(stopped, "territory_uid", "left")
        .select(uid, group_key.alias("group"), "stopped"),
        "host-groups",
    )
    group_stats = members.groupBy("group").agg(
        F.min(uid).alias("group_uid"),
        count("*").alias("group_size"),
        count("stopped").alias("stopped_count"),
    )
    return join_lookup(members, group_stats, "group").drop("group", "stopped")


def peak_concurrent_runs(runs: DataFrame) -> DataFrame:
    """Compute the number of runs started and the peak concurrency per day. Requires `stats`.

    Uses a sweep line: +1 at each run's start and -1 at its end. End events are processed
    before start events with the same timestamp.
    """
    end = col("updated_at")
    elapsed = col("elapsed")
    spans = runs.select(
        "id", "territory_uid", end, elapsed_micros(col("stats")).alias("elapsed")
    )
    spans = prevent_filter_pushdown(spans, "updated_at", "elapsed")
    spans = spans.filter(end.isNotNull() & (elapsed > 0)).distinct()
    endpoints = array(end, add_micros(end, -elapsed))
    events = spans.select(posexplode(endpoints).alias("starts", "at"))
    end_events = runs.select(end.alias("at"), lit(0).alias("starts"))
    return (
        Timeline.of(events, [], ["at", "starts"], sample_from=end_events)
        .with_measures(under_way=running_sum(2 * col("starts") - 1))
        .rows.filter(col("starts") == 1)
        .groupBy(col("at").cast("date").alias("run_day"))
        .agg(
            count("*").alias("started_count"),
            F.max("under_way").alias("peak_count"),
            min_by("at", struct(-col("under_way"), "at")).alias("peak_at"),
        )
    )
