"""Additive rating models: the global mean `mu` plus an effect per movie, user, release year and genre.

The effects are fitted once, in that order. Each is the mean residual of the earlier ones, shrunk toward zero:

    effect(key) = sum(rating - mu - earlier effects) / (row count for the key + penalty)

In the four-effect model a rating counts once per genre token of its movie. The fit applies this as a
weight and explodes only the per-movie aggregates, so the ratings themselves are never exploded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size

from halfstar.analysis.catalog import with_release_year, per_genre
from halfstar.functions.catalog import genre_pieces
from halfstar.operators.joins import join_evenly, lookup_join, union_by_name
from halfstar.operators.skew import repartition_if_large, with_key_sums
from halfstar.session import create_local_df
from halfstar.storage.publish import OutputFolder, Version
from halfstar.storage.scratch import materialize, materialize_with_metrics

# Regularization penalty used by the final model.
FINAL_PENALTY = 14.0

KEY_COLUMNS = {
    "movie": "movie_id",
    "user": "user_id",
    "year": "release_year",
    "genre": "genre",
}


@dataclass(frozen=True)
class TrainingData:
    """Training ratings with per-movie aggregates that are reused across penalties and models.

    `by_movie` has `movie_id`, `n_movie` and `movie_gap`, the sum of `rating - mu`. When built with a catalog, it
    also has `release_year`, `genres` and `weight`, the number of genre tokens.
    """

    ratings: DataFrame
    by_movie: DataFrame
    mu: float | None
    n_ratings: int

    @classmethod
    def of(cls, ratings: DataFrame, movies: DataFrame | None = None) -> TrainingData:
        """Aggregate the ratings in one pass. `movies` is only required for year and genre effects."""
        movie_totals = ratings.groupBy("movie_id").agg(
            expr("count(*) AS n_movie"), expr("sum(rating) AS total")
        )
        if movies is not None:
            movie_totals = join_evenly(
                movie_totals, with_release_year(movies).drop("title"), "movie_id"
            )
            movie_totals = movie_totals.withColumn("weight", size(genre_pieces()))
        materialized_df, observed = materialize_with_metrics(
            movie_totals, n=F.sum("n_movie"), total=F.sum("total")
        )
        mu = observed["total"] / observed["n"] if observed["n"] else None
        centered_sum = col("total") - col("n_movie") * _double_literal(mu)
        return cls(
            ratings,
            materialized_df.withColumn("movie_gap", centered_sum).drop("total"),
            mu,
            observed["n"] or 0,
        )

    def centered(self, df: DataFrame | None = None) -> DataFrame:
        """Return `user_id`, `movie_id` and `gap` (`rating - mu`) for `df`, which defaults to the training ratings."""
        df = self.ratings if df is None else df
        return df.select(
            "user_id",
            "movie_id",
            (col("rating") - _double_literal(self.mu)).alias("gap"),
        )


@dataclass(frozen=True)
class EffectModel:
    """The global mean `mu` and one table per effect kind, with its key column, row count `n` and `effect`."""

    mu: float | None
    n_ratings: int
    penalty: float
    effects: dict[str, DataFrame]

    def attach(self, df: DataFrame, keys_as_in: DataFrame | None = None) -> DataFrame:
        """Add `n_<kind>` and `b_<kind>` for each effect kind; both are null for keys unseen in training.

        `df` must have each kind's key column. Year and genre use null-safe joins, while a null user is
        treated as unknown. `keys_as_in` is forwarded to `lookup_join`.
        """
        key_source = df if keys_as_in is None else keys_as_in
        for kind, table in self.effects.items():
            renamed = table.withColumnsRenamed(
                {"n": f"n_{kind}", "effect": f"b_{kind}"}
            )
            null_safe = kind in ("year", "genre")
            df = lookup_join(
                df,
                renamed,
                KEY_COLUMNS[kind],
                null_safe=null_safe,
                keys_as_in=key_source,
                bounded=True,
            )
        return df

    def prediction(self, fill_missing: bool = False) -> Column:
        """Return `mu` plus the attached effects. A missing effect yields null, or counts as zero with `fill_missing`."""
        terms = (
            f"coalesce(b_{kind}, 0)" if fill_missing else f"b_{kind}"
            for kind in self.effects
        )
        return _double_literal(self.mu) + expr(" + ".join(terms))

    def predict(
        self,
        df: DataFrame,
        fill_missing: bool = False,
        keys_as_in: DataFrame | None = None,
    ) -> DataFrame:
        """Add the `prediction` to `df` as a `pred` column."""
        return self.attach(df, keys_as_in).select(
            *df.columns, self.prediction(fill_missing).alias("pred")
        )

    def only(self, *kinds: str) -> EffectModel:
        """Return a copy of the model with only the given effect kinds."""
        return replace(self, effects={kind: self.effects[kind] for kind in kinds})

    def averaged_over_genres(
        self, movies: DataFrame, scoring_df: DataFrame | None = None
    ) -> EffectModel:
        """Merge the year effect and the mean genre effect into the movie effect of a four-effect model.

        The result predicts the mean over a movie's genre tokens with two lookups and no explode. It covers
        the training movies, plus any movies in `scoring_df` using whichever of their effects are known;
        `n` stays null for movies unseen in training.
        """
        movie_effects = self.effects["movie"]
        if scoring_df is not None:
            unseen = (
                scoring_df.select("movie_id")
                .distinct()
                .join(movie_effects, "movie_id", "left")
                .filter("n IS NULL")
            )
            movie_effects = union_by_name(movie_effects, unseen)
        exploded = per_genre(
            join_evenly(
                movie_effects, with_release_year(movies).drop("title"), "movie_id"
            )
        )
        combined_effects = (
            self.only("year", "genre")
            .attach(exploded)
            .groupBy("movie_id", "n")
            .agg(
                expr(
                    "avg(coalesce(effect, 0) + coalesce(b_year, 0) + coalesce(b_genre, 0)) AS effect"
                )
            )
        )
        return replace(
            self,
            effects={
                "movie": materialize(combined_effects),
                "user": self.effects["user"],
            },
        )

    def by_id(self) -> DataFrame:
        """Union the movie and user effects into one table with `kind`, `id`, `n` and `effect`."""
        columns = {
            kind: [f"'{kind}' AS kind", f"{kind}_id AS id", "n", "effect"]
            for kind in ("movie", "user")
        }
        return union_by_name(
            *(self.effects[kind].selectExpr(*columns[kind]) for kind in columns)
        )

    def as_rows(self) -> DataFrame:
        """Return the whole model as `kind`, `key_value`, `n` and `effect`, including one row of kind `mu`."""
        tables = [
            table.selectExpr(
                f"'{kind}' AS kind",
                f"string({KEY_COLUMNS[kind]}) AS key_value",
                "n",
                "effect",
            )
            for kind, table in self.effects.items()
        ]
        mean_df = create_local_df(
            tables[0].sparkSession,
            [("mu", "all", self.n_ratings, self.mu)],
            tables[0].schema,
        )
        return union_by_name(mean_df, *tables)

    def publish(self, folder: OutputFolder, **metadata: object) -> Version:
        """Write the model as a new version, with any additional `metadata`."""
        return folder.publish(
            self.effects,
            dict(metadata, mu=self.mu, n_ratings=self.n_ratings, penalty=self.penalty),
        )

    def save(self, folder: OutputFolder) -> EffectModel:
        """Publish the model and return it reloaded from storage."""
        return self.load(self.publish(folder))

    @classmethod
    def load(cls, version: Version) -> EffectModel:
        """Load a published model."""
        effects = {kind: version.table(kind) for kind in version.schemas}
        return cls(
            version.notes["mu"],
            version.notes["n_ratings"],
            version.notes["penalty"],
            effects,
        )

    @classmethod
    def deploy(
        cls, folder: OutputFolder, fit: Callable[[], EffectModel]
    ) -> EffectModel:
        """Load the latest model from `folder`, or fit and save one if none exists."""
        version = folder.latest()
        return cls.load(version) if version else fit().save(folder)


def fit_movie(training: TrainingData, penalty: float = 0.0) -> EffectModel:
    """Fit a model with movie effects only."""
    movie_effects = training.by_movie.selectExpr(
        "movie_id", "n_movie AS n", f"movie_gap / (n_movie + {penalty}D) AS effect"
    )
    return EffectModel(
        training.mu, training.n_ratings, penalty, {"movie": movie_effects}
    )


def fit_movie_user(training: TrainingData, penalty: float = 0.0) -> EffectModel:
    """Fit movie effects, then fit user effects on the residuals."""
    model = fit_movie(training, penalty)
    residuals = model.attach(training.centered()).selectExpr(
        "user_id", "movie_id", "gap - b_movie AS leftover"
    )
    user_effects = (
        repartition_if_large(residuals, ["user_id"], training.ratings)
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n"),
            expr(f"sum(leftover) / (count(*) + {penalty}D) AS effect"),
        )
    )
    return replace(model, effects=model.effects | {"user": user_effects})


def fitted_ratings(training: TrainingData, penalty: float = 0.0) -> DataFrame:
    """Return training ratings with a non-null user, adding `n_movie` and the in-sample `pred` of `fit_movie_user`.

    User effects are computed in the partitions that hold each user's ratings, so this adds no shuffles beyond the fit.
    """
    ratings = training.ratings.select("user_id", "movie_id", "rating")
    mu = _double_literal(training.mu)
    movie_effects = (
        fit_movie(training, penalty)
        .effects["movie"]
        .toDF("movie_id", "n_movie", "b_movie")
    )
    terms = {"n_user": lit(1), "leftover": col("rating") - mu - col("b_movie")}
    with_user_sums = with_key_sums(
        lookup_join(ratings, movie_effects, "movie_id", bounded=True),
        "user_id",
        terms,
        ratings,
    )
    pred = mu + expr(f"b_movie + leftover / (n_user + {penalty}D)")
    return with_user_sums.select(*ratings.columns, "n_movie", pred.alias("pred"))


def fit_four_effects(
    training: TrainingData, penalty: float = FINAL_PENALTY
) -> EffectModel:
    """Fit movie, user, year and genre effects. `training` must be built with the catalog."""
    penalty_sql = f"{penalty}D"
    by_movie = training.by_movie.selectExpr(
        "*", f"weight * movie_gap / (weight * n_movie + {penalty_sql}) AS b_movie"
    )
    user_effects = materialize(
        lookup_join(
            training.centered(),
            by_movie.select("movie_id", "weight", "b_movie"),
            "movie_id",
        )
        .groupBy("user_id")
        .agg(
            expr("sum(weight) AS n"),
            expr(
                f"sum(weight * (gap - b_movie)) / (sum(weight) + {penalty_sql}) AS effect"
            ),
        )
    )
    by_year_genre = (
        lookup_join(
            training.ratings.select("user_id", "movie_id"),
            user_effects.drop("n"),
            "user_id",
        )
        .groupBy("movie_id")
        .agg(expr("sum(effect) AS of_raters"))
        .transform(join_evenly, by_movie, "movie_id")
        .transform(per_genre)
        .groupBy("release_year", "genre")
        .agg(
            expr("sum(n_movie) AS n"),
            expr("sum(movie_gap - n_movie * b_movie - of_raters) AS leftover"),
        )
    )
    fitted = materialize(fit_year_and_genre(by_year_genre, penalty_sql))
    effects = {
        "movie": by_movie.selectExpr(
            "movie_id", "weight * n_movie AS n", "b_movie AS effect"
        ),
        "user": user_effects,
    }
    for kind in ("year", "genre"):
        deduplicated = fitted.filter(f"first_of_{kind}")
        effects[kind] = deduplicated.selectExpr(
            KEY_COLUMNS[kind], f"n_{kind} AS n", f"b_{kind} AS effect"
        )
    return EffectModel(training.mu, training.n_ratings, penalty, effects)


def fit_year_and_genre(
    by_year_genre: DataFrame, penalty_sql: str, per: Sequence[str] = ()
) -> DataFrame:
    """Fit year, then genre effects from the count `n` and residual sum `leftover` per `release_year` and `genre`.

    Adds `n_<kind>`, `b_<kind>` and `first_of_<kind>`, which flags one row per key. `penalty_sql` is a SQL
    expression, and `per` lists the columns that partition the data into independent fits.
    """
    for kind, residual_expr in (
        ("year", "leftover"),
        ("genre", "leftover - n * b_year"),
    ):
        partition_clause = f"PARTITION BY {', '.join([*per, KEY_COLUMNS[kind]])}"
        by_year_genre = by_year_genre.selectExpr(
            "*",
            f"sum(n) OVER ({partition_clause}) AS n_{kind}",
            f"sum({residual_expr}) OVER ({partition_clause}) / (sum(n) OVER ({partition_clause}) + {penalty_sql}) AS b_{kind}",
            f"row_number() OVER ({partition_clause} ORDER BY release_year, genre) = 1 AS first_of_{kind}",
        )
    return by_year_genre


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
