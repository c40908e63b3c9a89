"""Small input tables covering dirty data and edge cases. All titles, lines and archives are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from tests.helpers import zip_bytes

FEED_START = 1_704_067_200
DAY = 86_400
HUGE_ID = 2**63 - 2

MOVIES = [
    (1, "Alpha (1995)", "Action|War"),
    (2, "Beta (1995)", "Drama|Drama"),
    (3, '"Gamma", The (1931)', "Drama||Sci-Fi"),
    (4, "Delta (1930)", "Western"),
    (5, "Winter of 1984", "sci-fi| War"),
    (6, "Padded (2001) ", "Drama"),
    (7, None, "Action"),
    (8, "Ünïcode 🎬 (2010)", None),
    (9, "", ""),
    (10, "Span (1952-1955)", "(unlisted)"),
    (11, "Alpha (1995)", "War|"),
    (12, "123", "Ünï|Action"),
    (13, "Long " * 300 + "(1977)", "Sci-Fi|Western|Drama"),
    (14, "Tabbed (\t199)", "Drama"),
    (15, "Never Rated (1960)", "Animation|Drama"),
    (HUGE_ID, "Huge (2020)", "Action"),
]

RATING_LINES = [
    "1::1::4.5::100",
    "1::1::4.5::100",
    " 007 :: 2 :: 4.00 :: ",
    "2::3::10::0",
    "2::99::3.75::999999999999999999",
    None,
    "",
    "   ",
    "user::movie::rating::ts",
    "1::2",
    "1::2::3::4::5",
    "1,2,3,4",
    "1:::2::3::4",
    "1234567890123456789::2::3::4",
    "٣::2::3::4",
    "\t1::2::3::4",
    "1::2::NaN::4",
    "1::2::3.::4",
    "1::2::-3::4",
    "1::2::3::2024-01-01",
    "1::2::3::4\r",
]

MOVIE_LINES = [
    '1::"Great" Escape, The (1963)::War',
    "1::Second Listing (1999)::Drama",
    " 2 :: Padded (2001) :: Drama ",
    "3::a::b::c",
    "4::a",
    "5:::a::b",
    "6",
    "x7::Bad (2000)::War",
    "",
    None,
]


def build_odd_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    movie_ids = [movie_id for movie_id, _, _ in MOVIES if movie_id != 15] + [77]
    user_ids = [*range(1, 41), HUGE_ID]

    def generate_rating(user: int, movie: int) -> tuple:
        half_stars = round(
            5 + movie % 4 + user % 3 + (user % 2 == movie % 2) + rng.gauss(-1, 1.5)
        )
        ts = rng.choice(
            [
                None,
                0,
                1_609_459_199,
                1_609_459_200,
                *(rng.randrange(15 * 10**8, 17 * 10**8),) * 6,
            ]
        )
        return user, movie, min(10, max(1, half_stars)) / 2, ts

    ratings = [
        generate_rating(rng.choice(user_ids), rng.choice(movie_ids + [1] * 7))
        for _ in range(450)
    ]
    ratings += [
        *ratings[:10],
        *[(3, 2, 4.0, None)] * 60,
        (5, 4, 0.0, 5),
        (500, 501, 3.0, 1_550_000_000),
    ]
    holdout = [
        generate_rating(rng.choice([*user_ids, 900]), rng.choice([*movie_ids, 15, 901]))
        for _ in range(150)
    ]
    holdout += [*holdout[:5], (900, 901, 5.0, None)]

    requests = [
        (
            request_id,
            rng.choice([None, 900, *user_ids[:6]]),
            rng.choice([15, 901, 77, *movie_ids[:9]]),
            _random_timestamp(rng),
        )
        for request_id in range(120)
    ]
    predictions = [
        (
            name,
            user,
            movie,
            rng.choice(
                [
                    None,
                    float("nan"),
                    -0.3,
                    3.25,
                    5.3,
                    *[rating + rng.gauss(0, 0.6)] * 20,
                ]
            ),
        )
        for user, movie, rating, _ in holdout[:110]
        for name in rng.sample(["ann", "Ann", "bo "], 2)
    ]
    return {
        "movies": MOVIES,
        "ratings": ratings,
        "holdout_ratings": holdout,
        "rating_feed": _build_feed_events(
            rng, [900, *user_ids[:6]], [15, 901, *movie_ids]
        ),
        "prediction_requests": requests,
        "submitted_predictions": [
            *predictions,
            *predictions[:4],
            ("ann", 8_000, 1, 3.0),
            ("idle", 8_000, 1, None),
        ],
        "rating_lines": [
            (index, f"part{index % 2}.dat", line)
            for index, line in enumerate(RATING_LINES)
        ],
        "movie_lines": list(enumerate(MOVIE_LINES)),
        "export_archives": _build_archive_rows(
            [row for row in ratings if HUGE_ID not in row]
        ),
    }


def _random_timestamp(rng: random.Random) -> int:
    """Return a random timestamp on a six-hour boundary, so that ties and exact one-day gaps are common."""
    return FEED_START + rng.randrange(40) * DAY // 4


def _build_feed_events(
    rng: random.Random, user_ids: list[int], movie_ids: list[int]
) -> list[tuple]:
    events = []
    for event_id in range(300):
        ts = _random_timestamp(rng)
        delay = timedelta(
            seconds=rng.choice([-60, 1, 1, DAY, 9 * DAY]),
            microseconds=rng.choice([0, 1]),
        )
        event = (
            rng.choice(user_ids),
            rng.choice(movie_ids),
            rng.choice([None, 0.5, 2.0, 3.5, 4.0, 5.0]),
        )
        events.append(
            (
                event_id,
                *event,
                rng.choice([None, *[ts] * 12]),
                datetime.fromtimestamp(ts, UTC) + delay,
            )
        )
    events += rng.choices(events, k=60)
    rng.shuffle(events)
    return events


def _build_archive_rows(ratings: list[tuple]) -> list[tuple]:
    rating_lines = [
        "::".join("" if value is None else str(value) for value in row)
        for row in ratings
    ]
    movie_lines = [
        f"{movie_id}::{title or ''}::{genres or ''}"
        for movie_id, title, genres in MOVIES
    ]
    first_zip = zip_bytes(
        {
            "export/NOTES.txt": "1::1::1::1",
            "export/old/ratings.dat": "1::1::1::1",
            "export/ratings.dat": "\r\n".join(rating_lines[:200]) + "\r\n",
        }
    )
    second_zip = zip_bytes(
        {
            "export/movies.dat": "\n".join(movie_lines),
            "export/ratings.dat": "\n".join(
                rating_lines[200:] + [line or "" for line in RATING_LINES]
            ),
        }
    )
    third_zip = zip_bytes(
        {
            "export/movies.dat": "\n".join(line or "" for line in MOVIE_LINES),
            "export/ratings.dat": "",
        }
    )
    contents = [
        first_zip,
        None,
        second_zip[:-30],
        second_zip,
        b"not a zip",
        third_zip,
        first_zip,
    ]
    return [
        (10 + index, f"export-{index // 2}.zip", content)
        for index, content in enumerate(contents)
    ]
