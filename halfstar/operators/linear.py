"""Regularized least squares, with vectors represented as DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, inline, lit

from halfstar.operators.joins import lookup_join
from halfstar.operators.ranking import add_row_number
from halfstar.session import register_pickle_by_value
from halfstar.storage.scratch import materialize, materialize_with_metrics, release

register_pickle_by_value(__name__)

FEATURES_PER_BLOCK = 512


@dataclass(frozen=True)
class Solution:
    """The system's rows with the solution in `value`, plus convergence statistics."""

    rows: DataFrame
    iterations: int
    last_change: float
    residual: float


def conjugate_gradient(
    system: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int | None = 1_000,
    preconditioner: Callable[[DataFrame], DataFrame] | None = None,
) -> Solution:
    """Solve a symmetric positive definite system with the preconditioned conjugate gradient method.

    `system` has one row per unknown: `key`, `rhs`, the matrix's `diagonal`, and a positive `scale`.
    `matvec` multiplies the matrix by a vector (`key`, `value`) and returns (`key`, `product`). `preconditioner`
    does the same with an approximate inverse, and defaults to the inverse diagonal (Jacobi). The solver stops once
    no residual exceeds `tolerance * scale`, and raises `ArithmeticError` if it reaches `max_iterations` first.
    """
    residual = col("_residual")
    direction = col("_direction")
    correction = col("_correction")

    def apply_preconditioner(df: DataFrame) -> DataFrame:
        if preconditioner is None:
            return df.withColumn("_correction", residual / col("diagonal"))
        corrections = preconditioner(
            df.select("key", residual.alias("value"))
        ).withColumnRenamed("product", "_correction")
        return df.drop("_correction").join(corrections, "key")

    metric_exprs = {
        "energy": F.sum(residual * correction),
        "residual": coalesce(F.max(F.abs(residual) / col("scale")), lit(0.0)),
    }
    initial_state = apply_preconditioner(
        system.withColumns({"value": lit(0.0), "_residual": col("rhs")})
    )
    materialized, metrics = materialize_with_metrics(
        initial_state.withColumn("_direction", correction), **metric_exprs
    )
    state = materialized
    iterations = 0
    last_change = 0.0
    while metrics["residual"] > tolerance:
        if iterations == max_iterations:
            raise ArithmeticError(
                f"The residual is still {metrics['residual']} after {iterations} iterations"
            )
        previous = materialized
        materialized, step_metrics = materialize_with_metrics(
            state.join(matvec(state.select("key", direction.alias("value"))), "key"),
            curvature=F.sum(direction * col("product")),
            longest=F.max(F.abs(direction)),
        )
        release(previous)
        step_size = metrics["energy"] / step_metrics["curvature"]
        updates = {
            "value": col("value") + step_size * direction,
            "_residual": residual - step_size * col("product"),
        }
        updated = apply_preconditioner(
            materialized.withColumns(updates).drop("product")
        )
        next_metrics = updated.agg(
            *(expr.alias(name) for name, expr in metric_exprs.items())
        ).first()
        beta = next_metrics["energy"] / metrics["energy"]
        state = updated.withColumn("_direction", correction + beta * direction)
        metrics = next_metrics
        iterations = iterations + 1
        last_change = step_size * step_metrics["longest"]
    return Solution(
        state.drop("_residual", "_direction", "_correction"),
        iterations,
        last_change,
        metrics["residual"],
    )


def fit_ridge(
    examples: DataFrame, penalty: float, features_per_block: int = FEATURES_PER_BLOCK
) -> DataFrame:
    """Return the `weight` per `feature` that minimizes squared error plus `penalty` times the squared weights.

    Each row of `examples` represents `n` observations whose targets sum to `total` and that share the
    sparse features `terms`, an array of (`feature` string, `x` double) with no duplicate features. `examples` is
    scanned twice, so pass a materialized DataFrame.

    The sparse normal equations are aggregated once and solved on the cluster by conjugate gradients. Features are
    split into blocks by descending diagonal entry, and the exact block inverses form the preconditioner (block Jacobi).
    The iterations therefore only have to resolve the coupling between blocks.
    """
    if penalty <= 0:
        raise ValueError("The weights are only unique with a positive penalty")
    entries = examples.select("*", inline("terms")).withColumnRenamed("feature", "key")
    agg_exprs = [
        F.expr("sum(x * total) AS rhs"),
        F.expr(f"sum(n * x * x) + {penalty}D AS diagonal"),
    ]
    system = add_row_number(
        entries.groupBy("key").agg(*agg_exprs), [desc("diagonal"), "key"]
    )
    matrix = materialize(
        entries.select("n", "key", "x", explode("terms").alias("other"))
        .groupBy("key", col("other.feature").alias("partner"))
        .agg(F.expr("sum(n * x * other.x) AS entry"))
        .withColumn("entry", F.expr(f"entry + IF(key = partner, {penalty}D, 0)"))
    )
    blocks = system.selectExpr("key", f"(place - 1) div {features_per_block} AS block")
    block_diagonal = lookup_join(matrix, blocks, "key").join(
        blocks.toDF("partner", "block"), ["partner", "block"], "semi"
    )
    inverse = materialize(
        block_diagonal.groupBy("block").applyInArrow(
            _invert_block, "key string, partner string, entry double"
        )
    )

    scaled_system = system.withColumn("scale", col("diagonal"))
    solution = conjugate_gradient(
        scaled_system,
        partial(_multiply_matrix_vector, matrix),
        1e-11,
        None,
        partial(_multiply_matrix_vector, inverse),
    )
    weights = materialize(solution.rows.selectExpr("key AS feature", "value AS weight"))
    release(matrix, inverse)
    return weights


def _multiply_matrix_vector(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    terms = lookup_join(
        matrix, vector.withColumnRenamed("key", "partner"), "partner", "inner"
    )
    return terms.groupBy("key").agg(F.expr("sum(entry * value) AS product"))


def _invert_block(block: pa.Table) -> pa.Table:
    keys = block["key"].unique()
    matrix = np.zeros((len(keys), len(keys)))
    matrix[pc.index_in(block["key"], keys), pc.index_in(block["partner"], keys)] = (
        block["entry"]
    )
    row_idx, col_idx = np.indices(matrix.shape).reshape(2, -1)
    return pa.table(
        {
            "key": keys.take(row_idx),
            "partner": keys.take(col_idx),
            "entry": np.linalg.inv(matrix).ravel(),
        }
    )
