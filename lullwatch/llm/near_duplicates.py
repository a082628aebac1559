"""Cluster documents that are near duplicates of each other, directly or transitively.

1. Documents with identical shingle sets are collapsed into one node.
2. An LSH forest generates candidate pairs, which become edges once verified on the full sets.
3. In a crowded region, a node is compared with only some of the others. If such a region still
   spans several components, an exact prefix filter searches for edges between them, so the
   neighbour limit does not reduce recall.

Clusters are connected components, so there is no need to enumerate all pairs within a cluster.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from lullwatch.llm.lsh_forest import LSHForest
from lullwatch.llm.shingle_sets import (
    PARITY_LONGS,
    JaccardThreshold,
    build_shingle_sets,
    sketches,
)
from lullwatch.scale.components import connected_components
from lullwatch.scale.joins import join_lookup, join_skewed
from lullwatch.sources.scratch import materialize

# Each pass of the exact search multiplies the number of posting list slices scanned by this factor.
_GROWTH_FACTOR = 16


def find_near_duplicates(
    docs: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    forest: LSHForest = LSHForest(),
    slice_nodes: int = 4_096,
) -> DataFrame:
    """Assign each row to a cluster of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept`
    (true for that id).

    Texts are ASCII-lowercased, split on ASCII whitespace and converted to sets of shingles without
    truncation; a text with fewer than `shingle_words` words is a single shingle. Two documents
    match if their Jaccard similarity is at least `min_similarity`.

    A null or blank text has an empty set and matches nothing. A row with a null id also matches
    nothing and is kept. Rows that share an id count as one document, with the matches of all their
    texts, and each row is returned. Other columns are ignored, and empty input gives empty output.
    `slice_nodes` bounds the rows per join key in the exact search and does not affect results.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    threshold = JaccardThreshold(Fraction(min_similarity).limit_denominator(10**9))
    doc_sketches = materialize(sketches(docs, shingle_words, forest.hashes), "sketches")
    valid_sketches = doc_sketches.filter(col("doc_id").isNotNull() & (col("size") > 0))
    sketch_aggs = (
        any_value(name).alias(name) for name in ("size", "parity", "signature")
    )
    nodes = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("node"), *sketch_aggs
    )
    nodes = materialize(nodes, "nodes")
    doc_to_node = join_skewed(
        valid_sketches.select("digest", "doc_id"), nodes, "digest"
    )

    regions = materialize(forest.regions(nodes), "regions")
    candidate_docs = regions.select(col("node").alias("doc_id")).distinct()
    candidate_docs = join_lookup(
        docs.select("doc_id", "text"), candidate_docs, "doc_id", "semi"
    )
    shingle_sets = build_shingle_sets(candidate_docs, shingle_words).withColumnRenamed(
        "doc_id", "node"
    )
    shingle_sets = materialize(shingle_sets.dropDuplicates(["node", "digest"]), "sets")
    edges = _verify_candidate_pairs(
        forest.candidates(regions, nodes, threshold), shingle_sets, threshold
    )
    components = _find_connected_components(
        edges.union(doc_to_node.select("doc_id", "node"))
    )

    unresolved_nodes = materialize(
        _find_unresolved_nodes(regions, components), "unsettled"
    )
    if not unresolved_nodes.isEmpty():
        components = _merge_linked_components(
            components,
            shingle_sets.join(unresolved_nodes, "node", "semi"),
            threshold,
            slice_nodes,
        )
    result = doc_sketches.select(
        col("doc_id").alias("node"), col("size").alias("n_shingles")
    )
    result = _with_component(result, components).toDF(
        "doc_id", "n_shingles", "component_id"
    )
    return result.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, **kwargs).filter(~col("kept")).select("doc_id")
    )
    packed_docs = docs.select("doc_id", struct("*").alias("row"))
    return join_lookup(packed_docs, duplicate_ids.distinct(), "doc_id", "anti").select(
        "row.*"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the pairs (`a`, `b`) whose full shingle sets meet the Jaccard threshold."""
    joined = pairs
    for side in ("a", "b"):
        joined = join_skewed(
            joined,
            shingle_sets.select("node", "shingles").toDF(side, f"set_{side}"),
            side,
        )
    intersection_size = size(array_intersect("set_a", "set_b")).cast("long")
    size_sum = size("set_a").cast("long") + size("set_b")
    return joined.filter(threshold.is_met(intersection_size, size_sum)).select(
        pairs.columns
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` to its `component`, the smallest node reachable from it."""
    labelled = materialize(connected_components(edges).toDF("node", "label"), "labels")
    component_ids = labelled.groupBy("label").agg(F.min("node").alias("component"))
    return materialize(
        join_skewed(labelled, component_ids, "label").drop("label"), "groups"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_skewed(df, components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_unresolved_nodes(regions: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes of crowded regions that span more than one component."""
    members = _with_component(regions.filter("crowded"), components)
    is_split = (F.min("component") < F.max("component")).alias("is_split")
    split_regions = members.groupBy("region").agg(is_split).filter("is_split")
    return (
        join_skewed(regions, split_regions, "region", "semi").select("node").distinct()
    )


def _merge_linked_components(
    components: DataFrame,
    shingle_sets: DataFrame,
    threshold: JaccardThreshold,
    slice_nodes: int,
) -> DataFrame:
    """Merge all components that are connected by a similar pair in `shingle_sets`.

    Most nodes left out of a very large component find a match in its first slice. They are merged
    before the next pass, so only nodes that stay unmatched are compared with the whole component.
    """
    prefix_index = materialize(_build_prefix_index(shingle_sets, threshold), "prefixes")
    max_postings = (
        prefix_index.groupBy("shingle").count().agg(F.max("count")).first()[0] or 0
    )
    num_slices = 0
    while num_slices * slice_nodes < max_postings:
        num_slices = max(1, num_slices * _GROWTH_FACTOR)
        pairs = _find_cross_component_pairs(
            _with_component(prefix_index, components),
            threshold,
            num_slices,
            slice_nodes,
        )
        edges = (
            _verify_candidate_pairs(pairs, shingle_sets, threshold)
            .select("group_a", "group_b")
            .toDF("a", "b")
        )
        if not (edges := materialize(edges, "bridges")).isEmpty():
            merged = _find_connected_components(edges)
            relabelled = _with_component(
                components.toDF("member", "node"), merged
            ).drop("node")
            components = materialize(merged.union(relabelled).distinct(), "groups")
    return components


def _build_prefix_index(
    shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Build an inverted index of each set's rarest shingles for prefix filtering.

    With shingles ordered rarest first, `rest` is the suffix length, including the current shingle.
    The overlap of two sets is at most the `rest` of their rarest shared shingle, so only shingles
    with a large enough `rest` are indexed. Boilerplate in an otherwise unique text is left out.
    """
    shingles = shingle_sets.select(
        "node", "digest", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = shingles.groupBy("shingle").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node", "digest").orderBy(
        desc("count"), "shingle"
    )
    return (
        join_skewed(shingles, shared_shingles, "shingle")
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(threshold.is_met(col("rest"), col("size") + col("rest")))
        .join(shingle_sets.select("node", "digest", "parity"), ["node", "digest"])
        .select("shingle", "node", "size", "rest", "parity")
    )


def _find_cross_component_pairs(
    postings: DataFrame, threshold: JaccardThreshold, num_slices: int, slice_nodes: int
) -> DataFrame:
    """Return candidate pairs from different components that share a prefix shingle.

    Only nodes outside a shingle's largest component probe its posting list, and they probe only
    the first `num_slices` slices. Pairs that cannot meet the threshold are pruned.
    """
    shingle_stats = (
        postings.groupBy("shingle", "component")
        .agg(count("*").alias("members"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.max(struct("members", "component"))["component"].alias("main"),
            F.min("smallest").alias("smallest"),
            ceil(F.sum("members") / slice_nodes).alias("slices"),
            (count("*") > 1).alias("is_split"),
        )
    )
    postings = join_skewed(postings, shingle_stats.filter("is_split"), "shingle")
    can_meet_threshold = threshold.is_met(col("rest"), col("size") + col("smallest"))
    probed_slices = sequence(lit(0), least("slices", lit(num_slices)) - 1)
    postings = postings.filter(can_meet_threshold)
    posting = struct("node", "component", "size", "rest", "parity")
    probe_side = postings.filter(col("component") != col("main"))
    probe_side = probe_side.select(
        "shingle", explode(probed_slices).alias("slice"), posting.alias("x")
    )
    slice_id = pmod(xxhash64("node"), "slices").alias("slice")
    index_side = postings.select("shingle", slice_id, posting.alias("y")).filter(
        col("slice") < num_slices
    )

    x, y = col("x"), col("y")
    size_sum = x["size"] + y["size"]
    parity_xors = (
        x["parity"][i].bitwiseXOR(y["parity"][i]) for i in range(PARITY_LONGS)
    )
    return (
        join_skewed(probe_side, index_side, ["shingle", "slice"])
        .filter(x["component"] != y["component"])
        .filter(threshold.is_met(least(x["rest"], y["rest"]), size_sum))
        .filter(threshold.allows(sum(map(bit_count, parity_xors)), size_sum))
        .select(x["node"], y["node"], x["component"], y["component"])
        .toDF("a", "b", "group_a", "group_b")
        .distinct()
    )
