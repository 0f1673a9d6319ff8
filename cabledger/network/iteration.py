"""Fixed-point iteration over a DataFrame of nodes, with Anderson acceleration.

Plain iteration converges slowly if part of the network is nearly disconnected, as when one route
carries most trips of both its zones. So after each round of a few steps, the values are
materialized and extrapolated from recent rounds (Walker and Ni, "Anderson acceleration for
fixed-point iterations", 2011). Only the residuals' inner products and maximum reach the driver.
"""

from collections.abc import Callable
from itertools import combinations_with_replacement
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.storage import IterationTables

MAX_STRETCHES = 1000
HISTORY_SIZE = 6
MAX_EXTRAPOLATION = 16.0


def iterate_until_converged(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    steps_per_round: int,
    tolerance: float,
) -> DataFrame:
    """Apply ``step`` until convergence and return each ``node`` with its ``value``.

    Iteration stops when a round of ``steps_per_round`` steps changes no value by more than
    ``tolerance``. ``step`` returns the next value of every node and must converge from any initial
    values. An extrapolation that diverges is rolled back and the extrapolation limit is reduced.
    """
    nodes, history_len = _reset_history(start), 0
    rollback_nodes = None
    min_residual = inf
    max_shift = MAX_EXTRAPOLATION
    tables = IterationTables(start.sparkSession, "settling")
    for _ in range(MAX_STRETCHES):
        nodes, residual, gram_matrix = _materialize_and_measure(
            tables, _run_round(nodes, step, steps_per_round)
        )
        if residual <= tolerance:
            tables.keep_only(nodes)
            return nodes.select("node", "value")
        tables.keep_only(nodes, nodes if rollback_nodes is None else rollback_nodes)
        history_len = min(history_len + 1, HISTORY_SIZE)
        gram_matrix = gram_matrix[:history_len, :history_len]
        if rollback_nodes is None or residual < 2 * min_residual:
            rollback_nodes = nodes
            min_residual = min(residual, min_residual)
            nodes = nodes.withColumn("value", _extrapolate(gram_matrix, max_shift))
            max_shift = min(2 * max_shift, MAX_EXTRAPOLATION)
        else:
            nodes = _reset_history(rollback_nodes)
            history_len = 0
            rollback_nodes = None
            min_residual = inf
            max_shift = max_shift / 4
    raise RuntimeError(f"the values did not settle to within {tolerance}")


def _reset_history(nodes: DataFrame) -> DataFrame:
    empty_array = F.array().cast("array<double>")
    return nodes.select(
        "node", "value", empty_array.alias("reached"), empty_array.alias("changes")
    )


def _run_round(
    nodes: DataFrame, step: Callable[[DataFrame], DataFrame], num_steps: int
) -> DataFrame:
    """Run ``num_steps`` steps, recording values in ``reached`` and residuals in ``changes``."""
    values = nodes.select("node", "value")
    for _ in range(num_steps):
        values = step(values)
    return values.join(nodes.withColumnRenamed("value", "before"), "node").selectExpr(
        "node",
        "value",
        f"slice(array_prepend(reached, value), 1, {HISTORY_SIZE}) AS reached",
        f"slice(array_prepend(changes, value - before), 1, {HISTORY_SIZE}) AS changes",
    )


def _materialize_and_measure(
    tables: IterationTables, nodes: DataFrame
) -> tuple[DataFrame, float, np.ndarray]:
    """Return the materialized nodes, the latest max residual and the residuals' Gram matrix."""
    pairs = combinations_with_replacement(range(HISTORY_SIZE), 2)
    pairs_by_name = {f"product_{a}_{b}": (a, b) for a, b in pairs}
    inner_products = {
        name: F.expr(f"zeroifnull(sum(get(changes, {a}) * get(changes, {b})))")
        for name, (a, b) in pairs_by_name.items()
    }
    max_residual = F.expr("zeroifnull(max(abs(changes[0])))")
    nodes, metrics = tables.store_and_measure(
        nodes, change=max_residual, **inner_products
    )
    gram_matrix = np.zeros((HISTORY_SIZE, HISTORY_SIZE))
    for name, (a, b) in pairs_by_name.items():
        gram_matrix[a, b] = gram_matrix[b, a] = metrics[name]
    return nodes, metrics["change"], gram_matrix


def _extrapolate(gram_matrix: np.ndarray, max_shift: float) -> Column:
    """Return the weighted mean of recent values that minimizes the combined residual.

    The result is clamped to within ``max_shift`` of the current value.
    """
    norms = np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix / np.outer(norms, norms) + 1e-14 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    normalized_weights = enumerate((weights / weights.sum()).tolist())
    shift = sum(
        F.expr(f"reached[{i}] - value") * weight for i, weight in normalized_weights
    )
    return F.col("value") + F.greatest(
        F.least(shift, F.lit(max_shift)), F.lit(-max_shift)
    )
