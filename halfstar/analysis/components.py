"""Connected components of the user-movie rating graph. Effects are only comparable within a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from halfstar.operators.components import connected_components
from halfstar.operators.joins import lookup_join
from halfstar.operators.skew import repartition_if_large
from halfstar.storage.scratch import materialize


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return `component_id` (the smallest movie id), `n_users`, `n_movies` and `n_ratings` per connected component.

    Each user is first contracted into the most-rated movie they rated, which leaves a much smaller movie-only graph.
    """
    edges = ratings.selectExpr("user_id", "movie_id AS node")
    movie_counts = materialize(edges.groupBy("node").agg(expr("count(*) AS n_ratings")))
    edges_with_counts = repartition_if_large(
        lookup_join(edges, movie_counts, "node"), ["user_id"], ratings
    )
    anchors = materialize(
        edges_with_counts.groupBy("user_id").agg(
            expr("max_by(node, n_ratings) AS home")
        )
    )
    movie_edges = lookup_join(
        repartition_if_large(edges, ["user_id"], ratings),
        anchors,
        "user_id",
        keys_as_in=ratings,
    )
    components = connected_components(movie_edges.selectExpr("node AS a", "home AS b"))
    return (
        movie_counts.join(
            anchors.groupBy(col("home").alias("node")).count(), "node", "left"
        )
        .join(components, "node", "left")
        .groupBy(coalesce("component", "node").alias("component"))
        .agg(
            expr("min(node) AS component_id"),
            expr("sum(count) AS n_users"),
            expr("count(*) AS n_movies"),
            expr("sum(n_ratings) AS n_ratings"),
        )
        .drop("component")
    )
