"""Solve sparse linear systems whose coefficients Spark has aggregated.

A system is given as two DataFrames, `equations` with `(unknown, diagonal, target)` and `couplings`
with the off-diagonal entries `(unknown, other, weight)`, which together represent

    diagonal * x[unknown] + sum(weight * x[other]) = target

Systems of all sizes are solved by Jacobi iteration with reduced-rank extrapolation. A cycle chains
several steps, each a join and a sum, into one job. The next cycle starts from the combination of
iterates that minimizes the residual, which cancels slowly converging error components. The vectors
stay distributed; only the inner products of a cycle's deltas are collected to the driver.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from caredesk.storage.scratch import materialize, materialize_with_metrics

STEPS_PER_CYCLE = 8
MAX_CYCLES = 200
TOLERANCE = 1e-12


def solve_linear_system(equations: DataFrame, couplings: DataFrame) -> DataFrame:
    """Return the solution `(unknown, x)`. Requires strict diagonal dominance by row or column."""
    # Each unknown's self-edge carries its constant term and previous iterates through each step.
    self_edges = equations.selectExpr(
        "unknown", "unknown AS other", "0D AS factor", "target / diagonal AS constant"
    )
    coefficients = couplings.select("unknown", "other", "weight").join(
        equations, "unknown"
    )
    coupling_edges = coefficients.selectExpr(
        "unknown", "other", "-weight / diagonal", "DOUBLE(NULL)"
    )
    edges = materialize(self_edges.union(coupling_edges))

    deltas = [f"(x{step + 1} - x{step})" for step in range(STEPS_PER_CYCLE)]
    pairs = list(combinations_with_replacement(range(STEPS_PER_CYCLE), 2))
    inner_products = {
        f"product_{i}_{j}": expr(f"sum({deltas[i]} * {deltas[j]})") for i, j in pairs
    }
    last_col = f"x{STEPS_PER_CYCLE}"
    has_converged = expr(
        f"coalesce(max(abs({deltas[-1]})) <= {TOLERANCE} * max(abs({last_col})), true)"
    )

    state = edges.where("constant IS NOT NULL").selectExpr("unknown", "constant AS x0")
    for _ in range(MAX_CYCLES):
        for step in range(STEPS_PER_CYCLE):
            state = _add_next_iterate(edges, state, step)
        iterates, metrics = materialize_with_metrics(
            state, is_settled=has_converged, **inner_products
        )
        if metrics["is_settled"]:
            return iterates.selectExpr("unknown", f"{last_col} AS x")
        gram = np.zeros((STEPS_PER_CYCLE, STEPS_PER_CYCLE))
        for (i, j), name in zip(pairs, inner_products):
            gram[i, j] = gram[j, i] = metrics[name]
        corrections = (
            float(w) * expr(f"x{k + 1} - {last_col}")
            for k, w in enumerate(_solve_mixing_weights(gram))
        )
        state = iterates.select(
            "unknown", (col(last_col) + sum(corrections)).alias("x0")
        )
    raise ArithmeticError(
        f"No solution after {MAX_CYCLES} cycles; is the diagonal dominant?"
    )


def _add_next_iterate(edges: DataFrame, state: DataFrame, step: int) -> DataFrame:
    """Run one Jacobi step, appending the next iterate after columns `x0` to `x<step>`."""
    previous_exprs = (
        f"max(IF(constant IS NULL, NULL, x{i})) AS x{i}" for i in range(step + 1)
    )
    next_expr = f"max(constant) + sum(factor * x{step}) AS x{step + 1}"
    joined_df = edges.join(state.withColumnRenamed("unknown", "other"), "other")
    return joined_df.groupBy("unknown").agg(*map(expr, (*previous_exprs, next_expr)))


def _solve_mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Return weights summing to 1 that minimize the residual, given the deltas' Gram matrix."""
    scale = 1 / np.sqrt(np.maximum(gram.diagonal(), np.finfo(float).tiny))
    regularized_gram = gram * np.outer(scale, scale) + 1e-13 * np.eye(len(gram))
    weights = scale * np.linalg.solve(regularized_gram, scale)
    return weights / weights.sum()
