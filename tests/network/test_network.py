"""Test each network analysis against a dense NumPy reference, on sample data and edge-case graphs."""

from datetime import date
from itertools import combinations, product
from math import inf

import numpy as np
import pytest

from cabledger.network import iteration, queries
from cabledger.network.balancing import balance_flows
from cabledger.network.communities import find_communities
from cabledger.operators.joins import BROADCAST_LIMIT_SETTING
from cabledger.operators.layout import repeat_rows
from tests.support.compare import query_duckdb, to_multiset
from tests.support.rows import make_df, make_trip, write_tables
from tests.support.sessions import submit_jobs

ANALYSES = (
    "zone_flow_rank",
    "zone_travel_times",
    "zone_communities",
    "flow_matrix_balancing",
)
DATASETS = ("medium", "odd", "chain", "empty")
FLOW_COLUMNS = {"origin": "int", "destination": "int", "trips": "bigint"}


@pytest.fixture(scope="module")
def networks(data_dirs, tmp_path_factory):
    """Return the shared datasets plus a graph with a directed 20-zone chain and an isolated pair.

    The chain has two shortcut edges: one ties with the two-edge path it bypasses, and one is slower.
    """
    edges = [(zone, zone + 1, 100) for zone in range(1, 20)]
    edges += [(1, 3, 200), (5, 8, 301), (30, 31, 60), (31, 30, 10_800)]
    trips = [
        make_trip(day, seconds, pulocationid=origin, dolocationid=destination)
        for origin, destination, seconds in edges
        for day in ["2020-12-31"] * (origin % 5 * 8) + ["2021-01-01"] * 3
    ]
    zones = [(str(zone), None, None, None) for zone in range(40)]
    return data_dirs | {
        "chain": write_tables(tmp_path_factory.mktemp("chain"), trips, zones=zones)
    }


@pytest.fixture(scope="module")
def results(spark, networks):
    def run_query(session, name, data):
        if data == "odd":
            # Disable broadcasting so this small graph exercises the shuffle joins used for large ones.
            session.conf.set(BROADCAST_LIMIT_SETTING, "0")
        return getattr(queries, name)(session, networks[data]).collect()

    return submit_jobs(spark, run_query, product(ANALYSES, DATASETS))


def flow_matrix(data_dir: str) -> tuple[list[int], np.ndarray]:
    flows = query_duckdb(
        data_dir,
        """SELECT pulocationid, dolocationid, count(*) FROM zoned_trips
           WHERE pulocationid <> dolocationid GROUP BY ALL""",
    )
    zones = sorted({zone for *endpoints, _ in flows for zone in endpoints})
    matrix = np.zeros((len(zones), len(zones)))
    for origin, destination, trip_count in flows:
        matrix[zones.index(origin), zones.index(destination)] = trip_count
    return zones, matrix


@pytest.mark.parametrize("name", ANALYSES)
def test_empty_input_returns_no_rows(results, name):
    assert results[name, "empty"].result() == []


@pytest.mark.parametrize("data", DATASETS[:-1])
def test_flow_rank_matches_exact_pagerank_solution(results, networks, data):
    zones, flows = flow_matrix(networks[data])
    outflows = flows.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        outflows > 0, flows / np.maximum(outflows, 1), 1 / len(zones)
    )
    teleport = np.full(len(zones), 0.15 / len(zones))
    expected_scores = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition_matrix.T, teleport
    )

    actual = np.array(sorted(results["zone_flow_rank", data].result()))
    np.testing.assert_array_equal(
        actual[:, :3].T, [zones, flows.sum(axis=1), flows.sum(axis=0)]
    )
    assert np.abs(actual[:, 3] - expected_scores).sum() < 1e-8


@pytest.mark.parametrize("data", DATASETS[:-1])
def test_travel_times_match_floyd_warshall(results, networks, data):
    edges = query_duckdb(
        networks[data],
        """SELECT pulocationid, dolocationid, list(seconds ORDER BY seconds)[(count(*) + 1) // 2]
           FROM (SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS seconds
                 FROM zoned_trips)
           WHERE pulocationid <> dolocationid AND seconds BETWEEN 60 AND 10800
           GROUP BY ALL HAVING count(*) >= 3""",
    )
    direct_seconds = {
        (origin, destination): seconds for origin, destination, seconds in edges
    }
    zones = {zone for route in direct_seconds for zone in route}
    shortest = {route: (seconds, 1) for route, seconds in direct_seconds.items()}
    for via in zones:
        incoming = [(a, shortest[a, via]) for a in zones if (a, via) in shortest]
        outgoing = [(b, shortest[via, b]) for b in zones if (via, b) in shortest]
        for (a, head), (b, tail) in product(incoming, outgoing):
            if a != b:
                shortest[a, b] = min(
                    shortest.get((a, b), (inf,)), (head[0] + tail[0], head[1] + tail[1])
                )

    assert sorted(results["zone_travel_times", data].result()) == sorted(
        (*route, *path_cost, direct_seconds.get(route))
        for route, path_cost in shortest.items()
    )


@pytest.mark.parametrize("data", DATASETS[:-1])
def test_no_node_move_or_community_merge_improves_modularity(results, networks, data):
    zones, flows = flow_matrix(networks[data])
    adjacency = flows + flows.T
    degrees = adjacency.sum(axis=1)
    modularity_matrix = (
        adjacency - np.outer(degrees, degrees) / adjacency.sum()
    ) / adjacency.sum()
    np.fill_diagonal(modularity_matrix, 0)

    ids, trip_ends, labels = np.array(
        sorted(results["zone_communities", data].result())
    ).T
    community_masks = {label: labels == label for label in set(labels)}
    assert (list(ids), list(trip_ends)) == (zones, list(degrees))
    assert all(label == ids[mask].min() for label, mask in community_masks.items())
    for gains, label in zip(modularity_matrix, labels):
        best_gain = max(0, *(gains[mask].sum() for mask in community_masks.values()))
        assert 2 * (best_gain - gains[community_masks[label]].sum()) <= 1e-3
    for mask_a, mask_b in combinations(community_masks.values(), 2):
        assert 2 * modularity_matrix[mask_a][:, mask_b].sum() <= 1e-3


def test_recovers_planted_communities_regardless_of_partitioning(spark):
    cliques = [range(start, start + 5) for start in (10, 20, 30)]
    flows = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)] + [
        (14, 20, 1)
    ]
    for n_partitions in (1, 5):
        communities_df = find_communities(
            make_df(spark, FLOW_COLUMNS, flows).repartition(n_partitions)
        )
        assert set(to_multiset(communities_df.drop("trip_ends"))) == {
            (z, clique[0]) for clique in cliques for z in clique
        }


@pytest.mark.parametrize("data", DATASETS[:-1])
def test_balanced_flows_match_dense_iterative_proportional_fitting(
    results, networks, data
):
    counts = query_duckdb(
        networks[data],
        """SELECT pulocationid, dolocationid,
                  count(*) FILTER (year(file_month) < 2021),
                  count(*) FILTER (year(file_month) > 2020)
           FROM zoned_trips GROUP BY ALL""",
    )
    observed = {row[:2]: row[2:] for row in counts}
    zones_by_axis = [sorted({row[axis] for row in counts if row[3]}) for axis in (0, 1)]
    cells = [
        (*route, *observed.get(route, (0, 0))) for route in product(*zones_by_axis)
    ]
    base, current = np.array(cells)[:, 2:].T.reshape(2, *map(len, zones_by_axis))
    expected = base + 1.0
    for _ in range(3000):
        expected *= current.sum(axis=1, keepdims=True) / expected.sum(
            axis=1, keepdims=True
        )
        expected *= current.sum(axis=0) / expected.sum(axis=0)

    actual = sorted(results["flow_matrix_balancing", data].result())
    assert [row[:4] for row in actual] == cells
    np.testing.assert_allclose(
        [row.expected_trips for row in actual], expected.ravel(), rtol=1e-6
    )


def test_balancing_converges_when_dominant_routes_nearly_isolate_zones(
    spark, monkeypatch
):
    # Plain proportional fitting needs about 4,000 iterations for these totals; only 45 are allowed.
    monkeypatch.setattr(iteration, "MAX_STRETCHES", 15)
    counts = dict.fromkeys(product(range(4), repeat=2), (1, 1))
    counts |= {(0, 0): (5000, 6000), (1, 1): (5000, 4000), (0, 2): (1, 9)}
    rows = [
        (*route, date(year, 1, 1), copies)
        for route, yearly_counts in counts.items()
        for year, copies in zip((2020, 2021), yearly_counts)
    ]
    columns = {
        "pulocationid": "int",
        "dolocationid": "int",
        "file_month": "date",
        "copies": "int",
    }
    trips_df = repeat_rows(make_df(spark, columns, rows), "copies")

    flows = balance_flows(trips_df, date(2021, 1, 1)).toArrow().to_pandas()
    for zone_column in ("pulocationid", "dolocationid"):
        totals = flows.groupby(zone_column).sum()
        np.testing.assert_allclose(
            totals.expected_trips, totals.current_trips, rtol=1e-8
        )


def test_overshooting_extrapolation_is_rolled_back(spark):
    # Far from 0 the step size is nearly constant, so extrapolation overshoots.
    def step(nodes_df):
        return nodes_df.selectExpr("node", "value - tanh(value) AS value")

    converged_df = iteration.iterate_until_converged(
        spark.sql("SELECT 1 AS node, 6D AS value"), step, 1, 1e-9
    )
    assert converged_df.first().value == pytest.approx(0, abs=1e-9)
