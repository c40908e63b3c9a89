"""Top-k recommendations from a global movie ranking, excluding the movies each user has already rated."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
)

from halfstar.functions.catalog import genre_set
from halfstar.functions.metrics import round_for_ranking
from halfstar.models.effects import EffectModel
from halfstar.operators.joins import join_evenly, lookup_join, union_by_name
from halfstar.operators.ranking import add_row_number, top_per_group
from halfstar.operators.sizing import shuffle_partitions, materialize_if_size_unknown
from halfstar.operators.skew import repartition_if_large
from halfstar.session import create_local_df, run_concurrently
from halfstar.sources.tables import PAIR_KEYS
from halfstar.storage.scratch import materialize, materialize_with_metrics

# Number of top-ranked movies tracked in a single bigint bitmask.
TOP_RANKS_SIZE = 62
_RANKS_PER_ROW = 10_000

# The lowest rating that counts as liking a movie.
MIN_LIKED_RATING = 4.0


def top_movies_per_genre(
    model: EffectModel, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` movies per genre by regularized mean rating (`score`)."""
    scored = model.effects["movie"].select(
        "movie_id",
        col("n").alias("n_ratings"),
        (col("effect") + lit(model.mu)).alias("score"),
    )
    exploded = join_evenly(scored, movies, "movie_id", "inner").withColumn(
        "genre", explode(genre_set())
    )
    ranked = top_per_group(exploded, ["genre"], _ranking_order(), k)
    return ranked.select("genre", "place", "movie_id", "title", "n_ratings", "score")


def recommend(model: EffectModel, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top `k` unrated movies by the `pred` of a movie and user effects model.

    A user effect shifts all of that user's predictions equally, so the ranking depends only on the movie effects.
    """
    scores = model.effects["movie"].selectExpr("movie_id", "effect AS score")
    recommendations = recommend_top_unrated(
        ratings, scores, k, user_columns=model.effects["user"].drop("n")
    )
    pred = lit(model.mu) + col("score") + col("effect")
    return recommendations.select("user_id", "place", "movie_id", pred.alias("pred"))


def recommend_top_unrated(
    ratings: DataFrame,
    scores: DataFrame,
    k: int = 10,
    user_columns: DataFrame | None = None,
) -> DataFrame:
    """Return `user_id`, `place`, `movie_id` and `score` for each user's `k` highest-scoring unrated movies.

    Avoids cross joining users with the catalog. One aggregation builds a bitmask of the top-ranked movies each
    user has rated, which is enough for nearly all users. Those with fewer than `k` of these left unrated fall
    back to the full ranking, searched to a depth bounded by their rating count.

    `user_columns` holds extra columns keyed by `user_id`, joined while there is still one row per user.
    """
    top_movies = (
        scores.select("movie_id", "score")
        .orderBy(*_ranking_order())
        .take(TOP_RANKS_SIZE)
    )
    slot_rows = (
        (slot, movie_id, float(score))
        for slot, (movie_id, score) in enumerate(top_movies)
    )
    slots = broadcast(
        create_local_df(
            ratings.sparkSession, slot_rows, "slot int, movie_id bigint, score double"
        )
    )
    needs_full_search = lit(len(top_movies) == TOP_RANKS_SIZE) & (
        bit_count("rated") + k > TOP_RANKS_SIZE
    )
    users = (
        ratings.join(slots, "movie_id", "left")
        .groupBy("user_id")
        .agg(
            expr("coalesce(bit_or(shiftleft(1L, slot)), 0L) AS rated"),
            expr("count(*) AS n_ratings"),
        )
    )
    if user_columns is not None:
        users = users.join(user_columns, "user_id", "left")
    users, observed = materialize_with_metrics(
        users, n_deep=count_if(needs_full_search)
    )
    recommendations = (
        users.filter(~needs_full_search)
        .selectExpr(
            "*",
            f"explode(sequence(0, least(bit_count(rated) + {k}, {TOP_RANKS_SIZE}) - 1)) AS slot",
        )
        .selectExpr(
            "*", "slot + 1 - bit_count(rated & (shiftleft(1L, slot) - 1)) AS place"
        )
        .filter(f"getbit(rated, slot) = 0 AND place <= {k}")
        .join(slots, "slot")
    )
    if observed["n_deep"]:
        recommendations = union_by_name(
            recommendations,
            _search_full_ranking(
                materialize_if_size_unknown(users.filter(needs_full_search)),
                ratings,
                scores,
                k,
            ),
        )
    return recommendations.select(
        *users.drop("rated", "n_ratings").columns, "place", "movie_id", "score"
    )


def compare_rankers(
    ratings: DataFrame,
    holdout: DataFrame,
    rankers: Mapping[str, DataFrame],
    k: int = 10,
) -> DataFrame:
    """Compute `ranking_metrics` for each named table of movie scores.

    A movie counts as liked if the user rated it highly in the holdout and has not rated it in `ratings`.
    Recommendations are generated and evaluated only for users in `ratings` with at least one liked movie.
    """
    positives = holdout.filter(col("rating") >= MIN_LIKED_RATING).select(
        *PAIR_KEYS, lit(False).alias("is_rated")
    )
    rated = lookup_join(
        ratings.select(*PAIR_KEYS),
        positives.select("user_id").distinct(),
        "user_id",
        "semi",
    )
    combined = repartition_if_large(
        union_by_name(positives, rated.withColumn("is_rated", lit(True))),
        ["user_id"],
        ratings,
    )
    pairs = materialize(
        combined.groupBy(*PAIR_KEYS).agg(F.max("is_rated").alias("is_rated"))
    )
    history = pairs.filter("is_rated")
    liked = lookup_join(
        pairs.filter("NOT is_rated"),
        history.select("user_id").distinct(),
        "user_id",
        "semi",
    )

    def evaluate_ranker(name: str) -> DataFrame:
        return ranking_metrics(
            recommend_top_unrated(history, rankers[name], k), liked, k
        ).select(lit(name).alias("ranker"), "*")

    return union_by_name(
        *run_concurrently(
            ratings.sparkSession, *(partial(evaluate_ranker, name) for name in rankers)
        )
    )


def ranking_metrics(
    recommendations: DataFrame, liked: DataFrame, k: int = 10
) -> DataFrame:
    """Return one row with hit rate, precision, recall and MRR at `k`, averaged over the users in `liked`."""
    by_user = (
        liked.join(recommendations, list(PAIR_KEYS), "left")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n_liked"),
            expr("count(place) AS hits"),
            expr("min(place) AS first_hit"),
        )
    )
    return by_user.selectExpr(
        "count(*) AS n_users",
        "avg(double(hits > 0)) AS hit_rate",
        f"avg(hits / {k}) AS mean_precision",
        "avg(hits / n_liked) AS mean_recall",
        "avg(coalesce(1 / first_hit, 0)) AS mrr",
    )


def _ranking_order() -> list[Column]:
    return [round_for_ranking("score").desc(), asc("movie_id")]


def _search_full_ranking(
    users: DataFrame, ratings: DataFrame, scores: DataFrame, k: int
) -> DataFrame:
    """Find each user's top `k` unrated movies. With n ratings, the first n + k ranks suffice, so the cost is linear."""
    ranking = add_row_number(
        scores.select("movie_id", "score"), _ranking_order(), "rank"
    )
    candidate_ranks = (
        users.selectExpr("*", f"least(n_ratings + {k}, {ranking.count()}) AS depth")
        .selectExpr("*", f"explode(sequence(1L, depth, {_RANKS_PER_ROW})) AS start")
        .repartition(shuffle_partitions(users.sparkSession), "user_id", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, depth))) AS rank",
        )
    )
    rated = lookup_join(
        ratings.select("user_id", "movie_id"), users, "user_id", "semi"
    ).distinct()
    unrated = lookup_join(candidate_ranks, ranking, "rank").join(
        rated, list(PAIR_KEYS), "anti"
    )
    return top_per_group(unrated, ["user_id"], ["rank"], k)
