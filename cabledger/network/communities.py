"""Louvain-style community detection that groups zones into market areas by modularity.

One phase moves zones to their best community and the other merges whole communities. They alternate
until neither improves modularity (Blondel et al., "Fast unfolding of communities in large
networks", 2008). Many nodes move in each step. Ties are broken by id and modularity is compared as
exact integers, so the result is deterministic.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cabledger.network.flows import compute_zone_degrees
from cabledger.storage import IterationTables


def find_communities(flows: DataFrame, min_gain: float = 1e-5) -> DataFrame:
    """Return each zone's ``trip_ends`` and ``community_id``, the smallest zone id in its community.

    Neither moving one zone nor merging two communities would raise modularity by over ``min_gain``.
    """
    phase_tables, move_tables = (
        IterationTables(flows.sparkSession, label) for label in ("communities", "moves")
    )
    # Symmetrize the edges and add zero-weight self-loops so each node joins to its own label.
    edges, metrics = phase_tables.store_and_measure(
        flows.selectExpr(
            """stack(4, origin, destination, trips, destination, origin, trips,
                     origin, origin, 0L, destination, destination, 0L) AS (node, other, weight)"""
        )
        .groupBy(F.col("node").cast("long"), F.col("other").cast("long"))
        .agg(F.sum("weight").alias("weight")),
        ends=F.sum("weight"),
    )
    total_degree = metrics["ends"]
    zones = compute_zone_degrees(flows).selectExpr(
        "bigint(zone) AS node",
        "trips_out + trips_in AS degree",
        "bigint(zone) AS community",
    )
    while total_degree:
        zones, _ = _run_local_moves(move_tables, zones, edges, total_degree, min_gain)
        zones = phase_tables.store(_relabel_by_min_node(zones))
        phase_tables.keep_only(edges, zones)
        communities, community_edges = _aggregate_communities(zones, edges)
        communities, any_merged = _run_local_moves(
            move_tables,
            communities,
            phase_tables.store(community_edges),
            total_degree,
            min_gain,
        )
        if not any_merged:
            break
        merge_mapping = communities.selectExpr(
            "node AS community", "community AS merged"
        )
        zones = _relabel_by_min_node(
            zones.join(merge_mapping, "community").selectExpr(
                "node", "degree", "merged AS community"
            )
        )
    for tables in (phase_tables, move_tables):
        tables.keep_only(zones)
    return zones.selectExpr(
        "int(node) AS locationid",
        "degree AS trip_ends",
        "int(community) AS community_id",
    )


def _run_local_moves(
    tables: IterationTables,
    nodes: DataFrame,
    edges: DataFrame,
    total_degree: int,
    min_gain: float,
) -> tuple[DataFrame, bool]:
    """Move nodes until no gain exceeds ``min_gain``; return the nodes and whether any moved.

    Each step applies either all moves into larger communities or all moves into smaller ones, so
    two nodes never just swap communities. If the batch does not increase modularity, it is
    discarded and only the best move is applied, which always does.
    """
    candidates, metrics = _find_best_moves(tables, nodes, edges, total_degree)
    for step in count(1):
        if metrics.gain <= min_gain:
            return candidates.select("node", "degree", "community"), step > 1
        in_batch = (F.col("gain") > min_gain) & (F.col("upwards") == metrics.upwards)
        for should_move in (in_batch, F.col("node") == metrics.node):
            next_candidates, next_metrics = _find_best_moves(
                tables, _apply_moves(candidates, should_move, step), edges, total_degree
            )
            if next_metrics.modularity > metrics.modularity:
                break
        candidates = next_candidates
        metrics = next_metrics
        tables.keep_only(candidates)


def _find_best_moves(
    tables: IterationTables, nodes: DataFrame, edges: DataFrame, total_degree: int
) -> tuple[DataFrame, Row]:
    """Return each node's best ``target`` and ``gain``, plus the best overall move and modularity.

    ``pull`` is the observed minus expected edge weight between a node and a community. A null
    target denotes a new, empty community, whose ``pull`` is 0. Modularity is scaled by
    ``total_degree`` squared.
    """
    neighbours = nodes.selectExpr(
        "node AS other",
        "community",
        "degree",
        "sum(degree) OVER (PARTITION BY community) AS volume",
    )
    node_community_weights = (
        edges.join(neighbours, "other")
        .repartition("node")
        .groupBy("node", "community", "volume")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("max(degree) FILTER (WHERE node = other) AS own_degree"),
        )
        .selectExpr(
            "*",
            "max(own_degree) OVER (PARTITION BY node) AS degree",
            f"weight - degree / {total_degree}D * (volume - zeroifnull(own_degree)) AS pull",
        )
    )
    is_own_community = F.isnotnull("own_degree")
    is_candidate = ~is_own_community & (F.col("pull") > 0)
    best_move = F.max(F.struct("gain", "node", "upwards"))
    candidates, metrics = tables.store_and_measure(
        node_community_weights.groupBy("node", "degree")
        .agg(
            F.max(
                F.when(
                    is_own_community, F.struct("pull", "community", "volume", "weight")
                )
            ).alias("own"),
            F.max(F.when(is_candidate, F.struct("pull", "community", "volume"))).alias(
                "best"
            ),
        )
        .selectExpr(
            "node",
            "degree",
            "own.community",
            "best.community AS target",
            f"2 * (zeroifnull(best.pull) - own.pull) / {total_degree}D AS gain",
            "(best.volume, best.community) > (own.volume, own.community) AS upwards",
            f"own.weight * {total_degree}BD - CAST(degree AS decimal(18)) * own.volume AS modularity",
        ),
        modularity=F.sum("modularity"),
        **{name: best_move[name] for name in ("gain", "node", "upwards")},
    )
    return candidates, Row(**metrics)


def _apply_moves(candidates: DataFrame, should_move: Column, step: int) -> DataFrame:
    unused_label = F.col("node") + step * 2**32
    target = F.coalesce("target", unused_label)
    return candidates.select(
        "node",
        "degree",
        F.when(should_move, target).otherwise(F.col("community")).alias("community"),
    )


def _aggregate_communities(
    zones: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Collapse each community into a single node and return the resulting nodes and edges."""
    communities = (
        zones.groupBy("community")
        .agg(F.sum("degree").alias("degree"))
        .withColumn("node", F.col("community"))
    )
    for endpoint in ("node", "other"):
        edges = edges.join(
            zones.selectExpr(f"node AS {endpoint}", f"community AS {endpoint}_area"),
            endpoint,
        )
    community_edges = (
        edges.selectExpr("node_area AS node", "other_area AS other", "weight")
        .groupBy("node", "other")
        .agg(F.expr("sum(if(node = other, 0, weight)) AS weight"))
    )
    return communities, community_edges


def _relabel_by_min_node(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn(
        "community", F.min("node").over(Window.partitionBy("community"))
    )
