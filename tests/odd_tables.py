"""Small tables of edge-case rows. All IDs, titles and ratings are synthetic test data."""

import random
from datetime import datetime, timedelta

from halfstar.functions.scale import RATING_VALUES

HOT_USER = 7
HOT_ITEM = 7
HOT_TIME = datetime(2020, 6, 1)
USERS = [*range(1, 60), -3, 2**62]
ITEMS = [*range(1, 40), 2085, -1, 2**61]

# New York's DST transitions make the first timestamp nonexistent and the second ambiguous.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 11, 7, 1, 30),
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2020, 12, 31, 23, 59, 59, 999_999),
    None,
]
_TITLES = [
    "Same (1999)",
    "same (1999)",
    "",
    " padded ",
    None,
    'Quote " 🎬 (2001)',
    "e\u0301",
    "é",
]
_GENRES = [
    "Drama",
    "Drama|Drama",
    " Spy |Drama||",
    "drama",
    "",
    None,
    "|",
    "Spy\xa0|Road",
    "Road",
]
_FEED_START = datetime(2024, 3, 1)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return rows by table name. The hot user, item and timestamp each have a third of ratings."""
    rng = random.Random(5)
    feed = _generate_feed(rng)
    return {
        "ratings": _ratings(rng),
        "movies": [(item, *_generate_movie(rng)) for item in [*ITEMS[3:], 900]],
        "rating_feed": feed,
        "score_requests": _generate_requests(rng, feed),
        "movie_updates": _generate_movie_updates(rng),
        "rating_lines": list(enumerate([None, *_generate_raw_lines(rng, 4)])),
        "movie_lines": list(enumerate([None, *_generate_raw_lines(rng, 3)])),
    }


def _generate_rating(rng: random.Random, users: list[int], items: list[int]) -> tuple:
    user = rng.choices([HOT_USER, None, rng.choice(users)], [33, 2, 65])[0]
    item = rng.choices([HOT_ITEM, None, rng.choice(items)], [33, 2, 65])[0]
    rating_index = (user or 0) % 3 + (item or 0) % 4 + rng.randrange(5)
    invalid_rating = rng.choice([None, float("nan"), float("inf"), 0.0, 3.7, 5.5])
    return (
        user,
        item,
        rng.choices([RATING_VALUES[rating_index], invalid_rating], [96, 4])[0],
    )


def _ratings(rng: random.Random) -> list[tuple]:
    rows = [_generate_rating(rng, USERS, ITEMS) for _ in range(1300)]
    rows += [(100 + n, rng.choice(ITEMS), 5.0) for n in range(40)]
    rows += [(rng.choice(USERS), 100 + n, rng.choice([0.5, 5.0])) for n in range(40)]
    rows += [(200 + user, 200 + item, 3.0) for user in range(6) for item in range(5)]
    rng.shuffle(rows)

    def generate_timestamp() -> datetime | None:
        regular_timestamp = datetime(2019, 1, 1) + timedelta(days=rng.randrange(1200))
        return rng.choices(
            [HOT_TIME, rng.choice(_EDGE_CASE_TIMESTAMPS), regular_timestamp], [3, 1, 5]
        )[0]

    return [
        (3 * index - 50, *row, generate_timestamp()) for index, row in enumerate(rows)
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    max_delay = timedelta(hours=72)
    epsilon = timedelta(microseconds=1)
    delays = [
        timedelta(0),
        timedelta(minutes=5),
        max_delay,
        max_delay + epsilon,
        -max_delay,
        -max_delay - epsilon,
        None,
    ]
    events = []
    for event_id in range(300):
        arrived_at = _FEED_START + timedelta(minutes=30 * rng.randrange(700))
        delay = rng.choice(delays)
        rating = _generate_rating(
            rng, [*USERS, *range(500, 520)], [*ITEMS, *range(500, 520)]
        )
        rated_at = None if delay is None else arrived_at - delay
        events.append((event_id, *rating, rated_at, arrived_at))
    events += rng.choices(events, k=60) + [events[0]] * 100
    rng.shuffle(events)
    return events


def _generate_requests(rng: random.Random, feed: list[tuple]) -> list[tuple]:
    week = timedelta(hours=168)
    epsilon = timedelta(microseconds=1)
    lead_times = [
        timedelta(0),
        -epsilon,
        week,
        week + epsilon,
        timedelta(seconds=1.999),
    ]
    return [
        (request_id, user, item, (rated_at or _FEED_START) - rng.choice(lead_times))
        for request_id, (_, user, item, _, rated_at, _) in enumerate(feed[:200])
    ]


def _generate_movie_updates(rng: random.Random) -> list[tuple]:
    items = [None, 1, 2, *range(5, 15)]
    timestamps = [None, _FEED_START, _FEED_START + timedelta(days=1)]
    return [
        (update_id, rng.choice(items), *_generate_movie(rng), rng.choice(timestamps))
        for update_id in range(40)
    ]


def _generate_movie(rng: random.Random) -> tuple:
    return rng.choice(_TITLES), rng.choice(_GENRES)


def _generate_raw_lines(rng: random.Random, n_fields: int) -> list[str]:
    fields = ["7", " 12 ", "007", "4.5", ""]
    fields += ["NA", "-1", "７", "3,5", "1e3", "9" * 19, ":", "5\n", "\t5"]
    field_counts = [1, n_fields - 1, n_fields, n_fields, n_fields, n_fields + 1]
    return [
        "::".join(rng.choices(fields, k=rng.choice(field_counts))) for _ in range(300)
    ]
