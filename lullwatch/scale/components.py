"""Connected components by iterative graph contraction.

Each iteration merges every node into the node with the lowest seeded hash within two hops,
shrinking the graph by at least a constant factor. A path graph takes a logarithmic number of
iterations and a star takes one (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale
via Local Contractions", 2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from lullwatch.scale.joins import join_salted
from lullwatch.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the undirected edge list (`a`, `b`) to its `component`.

    A component is identified by one of its nodes. Nodes with only self-loops are excluded.
    """
    mappings = []
    while not (edges := materialize(_normalize_edges(edges), "edges")).isEmpty():
        representatives = materialize(
            _find_representatives(edges, seed=len(mappings)), "leaders"
        )
        mappings.append(representatives)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives), "b", representatives
        )
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for representatives in reversed(mappings):
        components = _relabel_nodes(representatives, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("a", "b")
    neighbours = edges.select(
        explode(endpoints).alias("node"), endpoints.alias("ends")
    ).select("node", explode("ends").alias("component"))
    min_hash_node = min_by("component", xxhash64("component", lit(seed))).alias(
        "component"
    )
    one_hop = neighbours.groupBy("node").agg(min_hash_node)
    return (
        _relabel_nodes(neighbours, "component", one_hop)
        .groupBy("node")
        .agg(min_hash_node)
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmatched nodes unchanged."""
    joined = join_salted(df, representatives.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
