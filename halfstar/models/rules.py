"""Association rules of the form "users who liked all of these movies also liked that one"."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.models.charts import MIN_LIKED_RATING
from halfstar.operators.itemsets import association_rules, frequent_itemsets

MIN_USERS = 50
MIN_CONFIDENCE = Fraction(1, 2)


def mine_movie_rules(
    ratings: DataFrame,
    min_users: int = MIN_USERS,
    min_confidence: Fraction = MIN_CONFIDENCE,
    min_liked_rating: float = MIN_LIKED_RATING,
) -> DataFrame:
    """Return one row per rule: `liked_ids` (ascending), `movie_id`, `n_liked`, `n_both`, `confidence` and `lift`.

    A user likes a movie if any of their ratings for it is at least `min_liked_rating`. `n_liked` counts the users
    who like every movie in the antecedent `liked_ids`, which can be any length, and `n_both` counts those who also
    like `movie_id`. A rule is kept if `n_both` is at least `min_users` and `n_both / n_liked` is at least
    `min_confidence`. Lift divides that confidence by the share of all users who like the movie, where all users
    includes those with no likes.
    """
    likes = ratings.filter(col("rating") >= min_liked_rating).selectExpr(
        "user_id AS basket", "movie_id AS item"
    )
    n_users = ratings.select("user_id").distinct().count()
    rules = association_rules(
        frequent_itemsets(likes, min_users), n_users, min_confidence
    )
    return rules.withColumnsRenamed(
        {"given": "liked_ids", "item": "movie_id", "n_given": "n_liked"}
    )
