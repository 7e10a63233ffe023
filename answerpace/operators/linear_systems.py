"""Sparse linear solvers over DataFrames. Only inner products are collected to the driver."""

import math
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.operators.cleaning import union_by_name
from answerpace.operators.joins import join_skewed
from answerpace.workspace import materialize, release

# A task reports the metrics of all earlier steps of its plan, so plans are kept short.
_STEPS_PER_PLAN = 4


def solve_fixed_point(
    matrix: DataFrame,
    constants: DataFrame,
    tolerance: float = 1e-9,
    steps_per_cycle: int = 16,
    max_cycles: int = 100,
) -> DataFrame:
    """Solve ``x = b + M x``, where ``M`` has a spectral radius below 1. Returns ``node, value``.

    ``constants`` holds ``b`` as ``node, constant`` for every node, and ``matrix`` holds ``M`` as
    ``node, target, coefficient``, where ``coefficient`` is the entry ``M[target, node]``.

    Each cycle multiplies the residual by ``M`` several times and materializes the products. It
    then takes the combination that minimizes the residual (reduced-rank extrapolation), which
    needs far fewer passes over the matrix than plain iteration. The next cycle starts from the
    nodes whose residual still exceeds ``tolerance``, so a few slowly converging loops in the graph
    do not keep all other nodes active.
    """
    self_loops = constants.select("node", F.col("node").alias("target"))
    matrix = materialize(union_by_name(matrix, self_loops), "matrix")
    krylov_columns = [f"r{step}" for step in range(steps_per_cycle + 1)]
    # The residual norm grows while the residual accumulates at a hub node, which would stall the
    # minimization. The first steps of a cycle are therefore always applied.
    warmup_steps = steps_per_cycle // 4
    active = constants.select("node", F.col("constant").alias("r0"))
    updates = []
    for _ in range(max_cycles):
        products = _compute_krylov_vectors(matrix, active, krylov_columns)
        weights = np.pad(
            _min_residual_weights(products, krylov_columns[warmup_steps:]),
            (warmup_steps, 0),
        )
        # After i plain iterations, the solution update is ``r0 + ... + r(i-1)`` with residual ``ri``.
        delta = _linear_combination(1 - np.cumsum(weights), krylov_columns)
        residual = _linear_combination(weights, krylov_columns)
        update = products.select("node", delta.alias("gain"), residual.alias("r0"))
        updates.append(materialize(update, "gains"))
        release(products)
        active = updates[-1].filter(F.abs("r0") > tolerance).drop("gain")
        if active.isEmpty():
            release(matrix)
            return (
                union_by_name(*updates)
                .groupBy("node")
                .agg(F.sum("gain").alias("value"))
            )
    raise RuntimeError(f"No convergence within {max_cycles} cycles")


def conjugate_gradient(
    equations: DataFrame,
    coupling: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-8,
    max_steps: int = 1_000,
) -> DataFrame:
    """Solve ``(D - K) x = b`` for a symmetric, positive definite ``D - K``, as ``node, value``.

    ``equations`` holds ``D`` and ``b`` as ``node, diagonal, constant``. ``K`` is never built:
    ``coupling`` multiplies a ``node, value`` vector by it. The diagonal is the preconditioner, and
    iteration stops when the residual's L2 norm is at most ``tolerance``.
    """
    diagonal = F.col("diagonal")
    residual = F.col("residual")
    direction = F.col("direction")
    state = equations.withColumnRenamed("constant", "residual").withColumns(
        {"value": F.lit(0.0), "direction": F.lit(0.0)}
    )
    previous_rho, checkpoint = math.inf, state
    for _ in range(max_steps):
        squared_norm, rho = state.agg(
            F.sum(residual**2), F.sum(residual**2 / diagonal)
        ).first()
        if not squared_norm or math.sqrt(squared_norm) <= tolerance:
            return state.select("node", "value")
        beta, previous_rho = rho / previous_rho, rho
        state = state.withColumn("direction", residual / diagonal + beta * direction)
        coupled = coupling(state.select("node", direction.alias("value"))).toDF(
            "node", "coupled"
        )
        state = materialize(state.drop("coupled").join(coupled, "node"), "descent")
        release(checkpoint)
        checkpoint = state
        matvec = diagonal * direction - F.col("coupled")
        alpha = rho / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "value": F.col("value") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
    raise RuntimeError(f"No convergence within {max_steps} steps")


def _compute_krylov_vectors(
    matrix: DataFrame, initial: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Materialize ``r, M r, M^2 r, ...`` as ``columns``, where ``r`` is the ``initial`` vector."""
    chunks = [initial]
    for start in range(0, len(columns) - 1, _STEPS_PER_PLAN):
        vectors = chunks[-1].select("node", columns[start])
        for input_column, output_column in pairwise(
            columns[start : start + _STEPS_PER_PLAN + 1]
        ):
            vectors = _multiply(matrix, vectors, input_column, output_column)
        chunks.append(materialize(vectors.drop(columns[start]), "products"))
    aggregates = [F.expr(f"coalesce(sum({name}), 0D) AS {name}") for name in columns]
    products = materialize(
        union_by_name(*chunks).groupBy("node").agg(*aggregates), "residuals"
    )
    release(*chunks[1:])
    return products


def _multiply(
    matrix: DataFrame, vectors: DataFrame, input_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column``, the product of ``M`` and the vector in ``input_column``.

    Self-loops with a null coefficient pass the existing columns through the same join, which keeps
    the plan linear; joining ``vectors`` back in would double it at every step. Both sides grow
    with the node count, so a shuffle join is forced: a broadcast would collect one side on the
    driver at every step.
    """
    passthrough = [
        F.expr(f"sum(if(coefficient IS NULL, {name}, 0D)) AS {name}")
        for name in vectors.columns
        if name != "node"
    ]
    product = F.expr(
        f"sum(coalesce(coefficient, 0D) * {input_column}) AS {output_column}"
    )
    return (
        join_skewed(matrix, vectors.hint("shuffle_hash"), ["node"])
        .groupBy(F.col("target").alias("node"))
        .agg(*passthrough, product)
    )


def _min_residual_weights(products: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return weights summing to 1 that minimize the norm of the combined residual ``columns``."""
    *earlier, last = columns
    gram = _gram_matrix(products, [f"({name} - {last})" for name in earlier] + [last])
    norms = np.sqrt(np.diag(gram)[:-1])
    scale = np.where(norms > 0, norms, 1.0)
    system = gram[:-1, :-1] / np.outer(scale, scale)
    rhs = -gram[:-1, -1] / scale
    weights = np.linalg.lstsq(system, rhs, rcond=1e-14)[0] / scale
    return np.append(weights, 1 - weights.sum())


def _gram_matrix(df: DataFrame, vectors: Sequence[str]) -> np.ndarray:
    """Compute the pairwise inner products of the SQL expressions ``vectors`` in one pass."""
    indices = list(combinations_with_replacement(range(len(vectors)), 2))
    sums = df.selectExpr(
        *[f"sum({vectors[i]} * {vectors[j]})" for i, j in indices]
    ).first()
    gram = np.zeros((len(vectors), len(vectors)))
    for (i, j), total in zip(indices, sums):
        gram[i, j] = gram[j, i] = total or 0.0
    return gram


def _linear_combination(weights: np.ndarray, columns: Sequence[str]) -> Column:
    return sum(
        float(weight) * F.col(column) for weight, column in zip(weights, columns)
    )
