"""Connected components by randomised contraction.

In each iteration, every node picks one of its edges and takes the smaller endpoint as its label. Nodes
with the same label are merged, which never adds an edge, and a component's smallest node keeps its label.

Early iterations greedily pick the smallest adjacent label, which collapses stars and dense subgraphs
at once. Later ones pick by a per-iteration hash, which also shrinks long chains by a constant factor on
average. See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.joins import lookup_join
from feedgauge.sources.storage import materialize_to_table

_GREEDY_PASSES = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in ``edges``; a component's ID is its smallest node.

    ``edges`` has two bigint columns, the endpoints of each edge in either order, and is read more
    than once. Iteration continues until no edges remain. To limit skew, high-degree nodes are
    pre-aggregated before each shuffle and salted in each join.
    """
    edges = edges.toDF("one", "other")
    iterations: list[tuple[DataFrame, int]] = []
    while not iterations or not edges.isEmpty():
        node_mapping = materialize_to_table(
            _assign_component_labels(edges, len(iterations))
        )
        iterations.append((node_mapping, node_mapping.count()))
        edges = materialize_to_table(_contract_edges(edges, *iterations[-1]))

    labels, label_count = iterations.pop()
    for node_mapping, node_count in reversed(iterations):
        joined = lookup_join(
            node_mapping, labels.toDF("component", "final"), ["component"], label_count
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
        label_count = node_count
    return labels


def _assign_component_labels(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = edges.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.least("one", "other").alias("lower"),
    )
    rank = (
        F.col("lower")
        if iteration < _GREEDY_PASSES
        else F.xxhash64(F.lit(iteration), "lower")
    )
    return endpoints.groupBy("node").agg(F.min_by("lower", rank).alias("component"))


def _contract_edges(
    edges: DataFrame, node_mapping: DataFrame, node_count: int
) -> DataFrame:
    for endpoint_col, label_col in (("one", "near"), ("other", "far")):
        edges = lookup_join(
            edges,
            node_mapping.toDF(endpoint_col, label_col),
            [endpoint_col],
            node_count,
        )
    non_loop_edges = edges.filter(F.col("near") != F.col("far"))
    return non_loop_edges.select(
        F.least("near", "far").alias("one"), F.greatest("near", "far").alias("other")
    ).distinct()
