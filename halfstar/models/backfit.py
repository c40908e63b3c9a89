"""Joint estimation of movie and user effects, so that neither absorbs variation due to the other.

Backfitting (refitting the two alternately) converges to the ridge solution, but slowly when users and movies
are strongly coupled. This module eliminates the user effects and solves for the movie effects with conjugate
gradient. Each iteration is one pass over blocks partitioned by user, and only a few iterations are needed.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from halfstar.models.effects import FINAL_PENALTY, EffectModel
from halfstar.operators.blocks import Block, RowBlocks
from halfstar.operators.joins import lookup_join
from halfstar.operators.linear import Solution, conjugate_gradient
from halfstar.operators.parcels import Columns
from halfstar.operators.skew import repartition_if_large
from halfstar.storage.scratch import materialize, materialize_with_metrics, release

log = logging.getLogger(__name__)


def fit_jointly(
    ratings: DataFrame, penalty: float = FINAL_PENALTY, tolerance: float = 5e-4
) -> tuple[EffectModel, Solution]:
    """Fit effects guaranteed to be within `tolerance` of the ridge solution; return the model and solver result.

    The movie system matrix has non-positive off-diagonal entries and positive row sums, so the error in
    any effect is bounded by the largest ratio of a row's residual to its row sum.
    """
    if penalty <= 0:
        raise ValueError("Joint effects are only unique with a positive penalty")
    penalty_sql = f"{penalty}D"
    by_user, observed = materialize_with_metrics(
        ratings.groupBy("user_id").agg(
            expr("count(*) AS n_user"), expr("sum(rating) AS total")
        ),
        n=F.sum("n_user"),
        total=F.sum("total"),
    )
    mu = observed["total"] / observed["n"] if observed["n"] else 0.0
    centered_ratings = ratings.selectExpr(
        "user_id", "movie_id", f"rating - {mu}D AS gap"
    )
    system = (
        lookup_join(centered_ratings, by_user, "user_id")
        .groupBy(col("movie_id").alias("key"))
        .agg(
            expr("count(*) AS n"),
            expr(
                f"sum(gap - (total - n_user * {mu}D) / (n_user + {penalty_sql})) AS rhs"
            ),
            expr(f"{penalty_sql} + sum(1 - 1 / (n_user + {penalty_sql})) AS diagonal"),
            expr(
                f"{penalty_sql} + sum({penalty_sql} / (n_user + {penalty_sql})) AS scale"
            ),
        )
    )
    blocks = RowBlocks.of(centered_ratings, observed["n"] or 0)
    scratch_tables = [by_user]

    def compute_user_effects(
        df: DataFrame, movie_values: DataFrame, term_expr: str
    ) -> DataFrame:
        joined = lookup_join(
            df, movie_values.selectExpr("key AS movie_id", "value"), "movie_id"
        )
        terms = repartition_if_large(
            joined.selectExpr("user_id", "movie_id", f"{term_expr} AS term"),
            ["user_id"],
            df,
        )
        effect = expr(f"sum(term) / (count(*) + {penalty_sql}) AS effect")
        return terms.groupBy("user_id").agg(expr("count(*) AS n"), effect)

    def compute_coupling_terms(block: Block, movies: Columns) -> pa.Table:
        user_means = np.bincount(block.rows, movies["value"][block.cols]) / (
            np.bincount(block.rows) + penalty
        )
        coupling_terms = np.bincount(block.cols, user_means[block.rows])
        return pa.table(
            {"key": movies["key"], "n": np.bincount(block.cols), "echo": coupling_terms}
        )

    def matvec(vector: DataFrame) -> DataFrame:
        partial_sums = blocks.visit(
            vector, compute_coupling_terms, "key bigint, n bigint, echo double"
        )
        if blocks.rest is not None:
            release(scratch_tables.pop())
            scratch_tables.append(
                materialize(
                    compute_user_effects(blocks.rest, vector, "value").drop("n")
                )
            )
            partial_sums = partial_sums.union(
                lookup_join(blocks.rest, scratch_tables[0], "user_id").selectExpr(
                    "movie_id", "1L", "effect"
                )
            )
        coupling_terms = partial_sums.groupBy("key").agg(
            expr("sum(n) AS n"), expr("sum(echo) AS echo")
        )
        return coupling_terms.join(vector, "key").selectExpr(
            "key", f"(n + {penalty_sql}) * value - echo AS product"
        )

    solution = conjugate_gradient(system, matvec, tolerance)
    release(*scratch_tables, *blocks.tables)
    log.info(
        "Joint effects settled after %d iterations; last change %.2g",
        solution.iterations,
        solution.last_change,
    )
    effects = {
        "movie": solution.rows.selectExpr("key AS movie_id", "n", "value AS effect"),
        "user": compute_user_effects(centered_ratings, solution.rows, "gap - value"),
    }
    return EffectModel(mu, observed["n"] or 0, penalty, effects), solution
