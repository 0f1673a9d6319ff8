"""Connected components by iterative graph contraction.

Each step merges every node into the one with the smallest hash among itself and its neighbours, and
drops the resulting self-loops. Reseeding the hash at each step shrinks any graph, including long
paths, by a constant factor, so the number of steps is logarithmic and the total work is linear
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). A step is one
aggregation and two joins; no task ever has to hold a whole component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.operators.joins import broadcast_if_small, force_shuffle_join
from cabledger.storage import IterationTables

# Node ids compress so well that small files can hold millions. This many take about 4 MB in memory.
MAX_BROADCAST_NODES = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``.

    The label is one of the component's nodes.
    """
    tables = IterationTables(edges.sparkSession, "components")
    mappings = []
    edges, edge_metrics = tables.store_and_measure(
        edges.select("a", "b"), edges=F.count("*")
    )
    while edge_metrics["edges"]:
        targets = _choose_merge_targets(edges, step=len(mappings))
        mapping, node_metrics = tables.store_and_measure(targets, nodes=F.count("*"))
        is_small = node_metrics["nodes"] <= MAX_BROADCAST_NODES
        mappings.append(mapping if is_small else force_shuffle_join(mapping))
        contracted = _contract_edges(
            edges, broadcast_if_small(mapping) if is_small else mappings[-1]
        )
        edges, edge_metrics = tables.store_and_measure(contracted, edges=F.count("*"))
        tables.keep_only(edges, *mappings)

    labels = edges.selectExpr("a AS node", "b AS component")
    for mapping in reversed(mappings):
        target_labels = labels.selectExpr("node AS target", "component")
        labels = mapping.join(target_labels, "target", "left").select(
            "node", F.coalesce("component", "target").alias("component")
        )
    labels = tables.store(labels)
    tables.keep_only(labels)
    return labels


def _choose_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    return candidates.groupBy("node").agg(
        F.min_by("candidate", F.xxhash64(F.lit(step), "candidate")).alias("target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        edges = edges.join(
            mapping.selectExpr(f"node AS {end}", f"target AS new_{end}"), end
        )
    return (
        edges.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
