"""Common table expressions (CTEs) and fragments shared by the SQL versions of the queries."""

from __future__ import annotations

CATALOG = """
catalog AS (
    SELECT movie_id, title, genres, true AS listed,
           CASE WHEN regexp_full_match(year_text, '[+-]?[0-9]+') THEN year_text::INT END AS release_year
    FROM (SELECT *, trim(right(left(title, -1), 4), ' ') AS year_text FROM movies)
)"""

JOINED = f"""{CATALOG},
joined AS (SELECT * FROM ratings LEFT JOIN catalog USING (movie_id))"""

UNNEST_GENRES = "unnest(coalesce(string_split(genres, '|'), [NULL]))"
UNNEST_DISTINCT_GENRES = "unnest(list_distinct(string_split(genres, '|')))"

EXPLODED = f"""{JOINED},
exploded AS (SELECT *, {UNNEST_GENRES} AS genre FROM joined)"""

MU = "(SELECT avg(rating) FROM ratings)"

TWO_EFFECT_PENALTIES = "SELECT range / 4 AS lam, lam AS lam_user FROM range(41)"
FINAL_PENALTY_ONLY = "SELECT 14 AS lam, 14 AS lam_user"


def utc_date(epoch_seconds: str) -> str:
    """Build an expression that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + floor({epoch_seconds} / 86400)::INT)"


def round_to_half_stars(value: str) -> str:
    """Build an expression that rounds to the nearest half star (ties to whole stars) and clamps to [0.5, 5]."""
    rounded = f"round_even(2 * {value}, 0) / 2"
    return (
        f"CASE WHEN {rounded} < 1 THEN 0.5 WHEN {rounded} > 5 THEN 5 ELSE {rounded} END"
    )


def two_effects(penalties: str = FINAL_PENALTY_ONLY) -> str:
    """Build the `movie_fit` and `user_fit` CTEs, with one fit per (`lam`, `lam_user`) row of `penalties`."""
    return f"""
penalties AS ({penalties}),
copies AS (
    SELECT *, rating - {MU} AS gap, unnest((SELECT list(penalties) FROM penalties), recursive := true) FROM ratings
),
movie_fit AS (
    SELECT lam, lam_user, movie_id, count(*) AS n_movie, sum(gap) / (count(*) + lam) AS b_movie
    FROM copies GROUP BY lam, lam_user, movie_id
),
user_fit AS (
    SELECT lam, lam_user, user_id, count(*) AS n_user, sum(gap - b_movie) / (count(*) + lam_user) AS b_user
    FROM copies JOIN movie_fit USING (lam, lam_user, movie_id) GROUP BY lam, lam_user, user_id
)"""


def two_effect_scores(penalties: str = TWO_EFFECT_PENALTIES) -> str:
    """Extend `two_effects` with `scored` (residuals of the warm-start holdout rows) and `curve` (RMSE per fit)."""
    return f"""{two_effects(penalties)},
scored AS (
    SELECT *, rating - {MU} - b_movie - b_user AS miss
    FROM holdout_ratings JOIN movie_fit USING (movie_id) JOIN user_fit USING (lam, lam_user, user_id)
),
curve AS (
    SELECT *, row_number() OVER (ORDER BY round(rmse, 13) NULLS LAST, lam, lam_user) = 1 AS wins
    FROM (
        SELECT lam, lam_user, sqrt(avg(miss * miss)) AS rmse, count(miss) AS n_scored
        FROM penalties LEFT JOIN scored USING (lam, lam_user) GROUP BY lam, lam_user
    )
)"""


def four_effects(
    penalties: str = "[14]", content_penalty: str = "lam", prefix: str = "final"
) -> str:
    """Build the `<prefix>_movie`, `_user`, `_year` and `_genre` CTEs, fitted on `exploded` for each penalty."""
    return f"""
{prefix}_0 AS (SELECT *, rating - {MU} AS gap, unnest({penalties})::DOUBLE AS lam FROM exploded),
{_effect_step(prefix, 1, "movie", "movie_id", "lam")},
{_effect_step(prefix, 2, "user", "user_id", "lam")},
{_effect_step(prefix, 3, "year", "release_year", content_penalty)},
{_effect_step(prefix, 4, "genre", "genre", content_penalty)}"""


def _effect_step(
    prefix: str, step: int, effect_name: str, key: str, penalty: str
) -> str:
    return f"""
{prefix}_{effect_name} AS (
    SELECT lam, {key}, count(*) AS n, sum(gap) / (count(*) + {penalty}) AS effect
    FROM {prefix}_{step - 1} GROUP BY lam, {key}
),
{prefix}_{step} AS (
    SELECT r.* REPLACE (r.gap - e.effect AS gap)
    FROM {prefix}_{step - 1} r JOIN {prefix}_{effect_name} e ON r.lam = e.lam AND r.{key} IS NOT DISTINCT FROM e.{key}
)"""


def four_effect_predictions(
    table: str, penalties: str = "[14]", prefix: str = "final"
) -> str:
    """Build a subquery that explodes `table` by penalty and genre, and adds the four effects and `pred`."""
    return f"""(
    SELECT r.*, m.effect AS b_movie, u.effect AS b_user, y.effect AS b_year, g.effect AS b_genre,
           {MU} + m.effect + u.effect + y.effect + g.effect AS pred
    FROM (
        SELECT *, unnest({penalties})::DOUBLE AS lam
        FROM (SELECT *, {UNNEST_GENRES} AS genre FROM {table} LEFT JOIN catalog USING (movie_id))
    ) r
    LEFT JOIN {prefix}_movie m ON r.lam = m.lam AND r.movie_id = m.movie_id
    LEFT JOIN {prefix}_user u ON r.lam = u.lam AND r.user_id = u.user_id
    LEFT JOIN {prefix}_year y ON r.lam = y.lam AND r.release_year IS NOT DISTINCT FROM y.release_year
    LEFT JOIN {prefix}_genre g ON r.lam = g.lam AND r.genre IS NOT DISTINCT FROM g.genre
)"""


FINAL_MODEL = f"{EXPLODED}, {four_effects()}"


def histogram(values_query: str, n_bins: int) -> str:
    """Build a subquery that computes the histogram of column `x` in `values_query`."""
    return f"""(
    WITH vals AS ({values_query}),
    frame AS (
        SELECT min(x) AS low, max(x) AS high, high - low < 1e-9 AS flat,
               if(flat, high - low, (high - low) / {n_bins - 1}) AS w,
               if(flat, low, w / 2 + floor((low - w / 2) / w) * w) AS origin
        FROM vals HAVING count(*) > 0
    ),
    counts AS (
        SELECT (SELECT if(flat, 0, greatest(0, ceil((x - origin) / w - 1e-8) - 1)) FROM frame) AS bin, count(*) AS n
        FROM vals GROUP BY 1
    )
    SELECT bin::INT AS bin, origin + bin * w AS lo, lo + w AS hi, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(if(flat, 1, {n_bins}))) AS bin FROM frame) LEFT JOIN counts USING (bin)
)"""


PARSED_RATING_LINES = """
checked_lines AS (
    SELECT line_id, list_transform(string_split(raw_line, '::'), lambda field: trim(field, ' ')) AS f,
           CASE WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank'
                WHEN len(f) <> 4 THEN 'field_count'
                WHEN NOT (f[1] SIMILAR TO '[0-9]{1,18}' AND f[2] SIMILAR TO '[0-9]{1,18}') THEN 'bad_id'
                WHEN f[3] NOT SIMILAR TO '[0-9]+([.][0-9]+)?' THEN 'bad_rating'
                WHEN f[4] NOT SIMILAR TO '[0-9]{0,18}' THEN 'bad_ts' END AS problem
    FROM rating_lines
),
parsed_ratings AS (
    SELECT line_id, g[1]::BIGINT AS user_id, g[2]::BIGINT AS movie_id, g[3]::DOUBLE AS rating,
           nullif(g[4], '')::BIGINT AS ts, problem
    FROM (SELECT *, CASE WHEN problem IS NULL THEN f END AS g FROM checked_lines)
)"""

PARSED_MOVIE_LINES = """
parsed_movies AS (
    SELECT line_id, CASE WHEN trim(f[1], ' ') SIMILAR TO '[0-9]{1,18}' THEN f[1]::BIGINT END AS movie_id,
           coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT line_id, string_split(coalesce(raw_line, ''), '::') AS f FROM movie_lines)
)"""
