"""Expected query results for the edge-case tables, from plain Python reference implementations.

Effects are exact fractions so that rounding cannot affect ties. No code is shared with the library.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, timedelta
from fractions import Fraction
from functools import cache
from hashlib import md5
from statistics import fmean, median, quantiles, stdev

from tests.odd_tables import make_edge_case_tables

Rating = namedtuple("Rating", "id user item stars at arrived", defaults=[None])

TABLES = make_edge_case_tables()
LAMBDA_GRID = [Fraction(step, 4) for step in range(41)]
TITLES = {item: title for item, title, _ in TABLES["movies"]}
GENRES = {
    item: {genre.strip(" ") for genre in (genres or "").split("|")} - {""}
    for item, _, genres in TABLES["movies"]
}
EXPECTED = {}


def expected(function):
    EXPECTED[function.__name__] = function
    return function


def is_valid_rating(stars):
    return stars in [half_stars / 2 for half_stars in range(1, 11)]


def filter_valid_ratings(rows):
    rows = (
        Rating(*row) for row in rows if None not in row[1:3] and is_valid_rating(row[3])
    )
    return [row._replace(stars=Fraction(row.stars)) for row in rows]


RATINGS = filter_valid_ratings(TABLES["ratings"])
EVENTS = filter_valid_ratings({row[0]: row for row in TABLES["rating_feed"]}.values())


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[getattr(row, key) if isinstance(key, str) else key(row)].append(row)
    return dict(groups)


def seeded_hash(seed, value):
    return md5(f"{seed}:{value}".encode()).hexdigest()


def root_mean_square(errors):
    squares = [float(error) ** 2 for error in errors]
    return math.sqrt(fmean(squares)) if squares else None


def split_without_cold_start(rows, holdout):
    remaining = [row for row in rows if row not in holdout]
    users = group_by(remaining, "user")
    items = group_by(remaining, "item")
    test = {row for row in holdout if row.user in users and row.item in items}
    return [row for row in rows if row not in test], [
        row for row in rows if row in test
    ]


def split_train_test(rows, seed=1):
    stars = [row.stars for row in rows]
    bin_edges = sorted({min(stars), *quantiles(stars, method="inclusive"), max(stars)})
    holdout = set()
    for stratum in group_by(
        rows, lambda row: max(bisect_left(bin_edges, row.stars), 1)
    ).values():
        stratum.sort(key=lambda row: seeded_hash(seed, row.id))
        holdout.update(stratum[: (len(stratum) + 9) // 10])
    return split_without_cold_start(rows, holdout)


TRAIN, TEST = split_train_test(RATINGS)


class ReferenceBiasModel:
    def __init__(self, rows, lam=3, user_lam=None):
        self.by_item = group_by(rows, "item")
        self.by_user = group_by(rows, "user")
        self.mu = sum(row.stars for row in rows) / len(rows)
        self.items = self._effects(self.by_item, 0, lam)
        self.users = self._effects(
            self.by_user, 1, lam if user_lam is None else user_lam
        )

    def _effects(self, groups, layers, lam):
        return {
            key: sum(self.error(row, layers) for row in rows) / (len(rows) + lam)
            for key, rows in groups.items()
        }

    def predict(self, row, layers=2):
        item_effect = self.items.get(row.item, 0) if layers > 0 else 0
        return (
            self.mu + item_effect + (self.users.get(row.user, 0) if layers > 1 else 0)
        )

    def error(self, row, layers=2):
        return row.stars - self.predict(row, layers)

    def rmse(self, rows, layers=2):
        return root_mean_square(self.error(row, layers) for row in rows)


@cache
def fitted(lam=3, on_all=False):
    return ReferenceBiasModel(RATINGS if on_all else TRAIN, lam)


def cast_stars_to_float(rows):
    return [row._replace(stars=float(row.stars)) for row in rows]


def find_best_rmse_and_lambda(train, test, layers=2):
    train, test = cast_stars_to_float(train), cast_stars_to_float(test)
    return min(
        (ReferenceBiasModel(train, float(lam)).rmse(test, layers), lam)
        for lam in LAMBDA_GRID
    )


def rank_top_items(scores, k):
    return enumerate(
        sorted(scores, key=lambda item: (-scores[item], item))[:k], start=1
    )


def describe_item(model, item):
    return item, TITLES.get(item), model.items[item], len(model.by_item[item])


@expected
def audit_dataset():
    rows = [Rating(*row) for row in TABLES["ratings"]]
    pairs = [(row.user, row.item) for row in rows if None not in (row.user, row.item)]
    title_counts = Counter(title for title in TITLES.values() if title is not None)
    null_checks = {"user": "user", "item": "item", "rating": "stars", "time": "at"}
    return {
        "rows": len(rows),
        **{
            f"null_{name}": len(group_by(rows, field)[None])
            for name, field in null_checks.items()
        },
        "off_scale_rating": sum(
            r.stars is not None and not is_valid_rating(r.stars) for r in rows
        ),
        "unlisted_item": sum(row.item not in {None, *TITLES} for row in rows),
        "repeated_pair": len(pairs) - len(set(pairs)),
        "unrated_movie": len(TITLES.keys() - {row.item for row in rows}),
        "shared_title": sum(n for n in title_counts.values() if n > 1),
    }.items()


@expected
def enrich_ratings():
    movies = {item: metadata for item, *metadata in TABLES["movies"]}
    return [(*row, *movies.get(row[2], (None, None))) for row in TABLES["ratings"]]


@expected
def attach_item_counts():
    counts = Counter(row[2] for row in TABLES["ratings"] if row[2] is not None)
    return [(*row, counts.get(row[2])) for row in TABLES["ratings"]]


@expected
def keep_seen():
    users = group_by(RATINGS, "user")
    items = group_by(RATINGS, "item")
    return [row[:5] for row in EVENTS if row.user in users and row.item in items]


@cache
def tuned(layers):
    return find_best_rmse_and_lambda(TRAIN, TEST, layers)[1]


@expected
def regularized_item_effects():
    model = fitted(tuned(1))
    return [
        (item, model.items[item], len(rows), tuned(1))
        for item, rows in model.by_item.items()
    ]


@expected
def regularized_user_effects():
    model = fitted(tuned(2))
    return [
        (user, model.users[user], len(rows), tuned(2))
        for user, rows in model.by_user.items()
    ]


@expected
def predict_baselines():
    model = fitted(0)
    for row in TEST:
        predictions = (model.predict(row, layers) for layers in range(3))
        yield *row[:4], model.items[row.item], model.users[row.user], *predictions


@expected
def predict_regularized():
    for row in TEST:
        yield *row[:4], *(
            fitted(tuned(layers)).predict(row, layers) for layers in (1, 2)
        )


@expected
def nightly_release():
    def generate_recommendations(*sources):
        versions = [
            (r.at or datetime.min, n, r) for n, rows in enumerate(sources) for r in rows
        ]
        model = ReferenceBiasModel(
            list({(row.user, row.item): row for _, _, row in sorted(versions)}.values())
        )
        for user, rows in model.by_user.items():
            unrated = {
                i: model.items[i]
                for i in model.items.keys() - {row.item for row in rows}
            }
            for rank, item in rank_top_items(unrated, 10):
                yield user, rank, item, model.mu + model.items[item] + model.users[user]

    updates = sorted(
        TABLES["movie_updates"], key=lambda row: (row[4] or datetime.min, row[0])
    )
    titles = TITLES | {item: title for _, item, title, _, _ in updates}
    previous_ranks = {
        (user, item): rank for user, rank, item, _ in generate_recommendations(RATINGS)
    }
    for user, rank, item, prediction in generate_recommendations(RATINGS, EVENTS):
        yield user, rank, item, titles.get(item), prediction, previous_ranks.get(
            (user, item)
        )


@expected
def erase_users():
    def drop_erased(rows):
        return [row for row in rows if row[1] is None or row[1] % 50]

    lam = find_best_rmse_and_lambda(*split_train_test(drop_erased(RATINGS)))[1]
    model = ReferenceBiasModel(drop_erased(RATINGS), lam)
    original_by_item = group_by(RATINGS, "item")
    yield "mean", None, model.mu, len(drop_erased(RATINGS)), len(RATINGS) - len(
        drop_erased(RATINGS)
    ), lam
    for item, rows in model.by_item.items():
        yield "item", item, model.items[item], len(rows), len(
            original_by_item[item]
        ) - len(rows), lam
    for user, rows in model.by_user.items():
        yield "user", user, model.users[user], len(rows), 0, lam
    for name in ("ratings", "rating_feed", "score_requests"):
        n_remaining = len(drop_erased(TABLES[name]))
        yield name, None, None, n_remaining, len(TABLES[name]) - n_remaining, lam


@expected
def item_long_tail():
    model = fitted(0, on_all=True)
    counts = [len(rows) for rows in model.by_item.values()]
    for n, items in group_by(
        model.items, lambda item: len(model.by_item[item])
    ).items():
        tail_counts = [count for count in counts if count <= n]
        cumulative_shares = len(tail_counts) / len(counts), sum(tail_counts) / sum(
            counts
        )
        yield n, len(items), *cumulative_shares, fmean(
            abs(model.items[item]) for item in items
        )


@expected
def user_rating_profile():
    for user, rows in group_by(RATINGS, "user").items():
        stars = [row.stars for row in rows]
        item_counts = Counter(row.item for row in rows)
        timestamps = sorted(row.at for row in rows if row.at) or [None]
        rating_stddev = stdev(stars) if len(rows) > 1 else None
        counts = len(rows), len(item_counts), max(item_counts.values())
        yield user, *counts, fmean(stars), median(stars), rating_stddev, timestamps[
            0
        ], timestamps[-1]


@expected
def monthly_rating_drift():
    for month, rows in group_by(
        RATINGS, lambda r: r.at and r.at.date().replace(day=1)
    ).items():
        means = fmean(row.stars for row in rows), fmean(
            map(fitted(on_all=True).error, rows)
        )
        yield month, len(rows), len(group_by(rows, "user")), *means


@expected
def point_in_time_effects():
    timestamped = cast_stars_to_float(row for row in RATINGS if row.at)
    for row in timestamped:
        history = [other for other in timestamped if other.at < row.at]
        mu = fmean(other.stars for other in history) if history else None
        item_residuals = [
            other.stars - mu for other in history if other.item == row.item
        ]
        yield row.id, row.item, row.at, mu, len(item_residuals), sum(item_residuals) / (
            len(item_residuals) + 3
        )


@expected
def temporal_backtest():
    by_year = group_by((row for row in RATINGS if row.at), lambda row: row.at.year)
    for year in sorted(by_year)[1:]:
        train = [
            row
            for train_year in by_year
            if train_year < year
            for row in by_year[train_year]
        ]
        model, test = ReferenceBiasModel(train), by_year[year]
        n_unseen = sum(
            row.user not in model.users or row.item not in model.items for row in test
        )
        yield year, len(train), len(test), n_unseen, model.rmse(test)


@expected
def cross_validate_lambda():
    folds = group_by(
        cast_stars_to_float(RATINGS),
        lambda row: int(seeded_hash(1, row.id)[:8], 16) % 5,
    )
    train_by_fold = {
        fold: [row for n in folds if n != fold for row in folds[n]] for fold in folds
    }
    for lam in map(float, LAMBDA_GRID):
        scores = [
            ReferenceBiasModel(train_by_fold[fold], lam).rmse(folds[fold])
            for fold in folds
        ]
        yield lam, fmean(scores), stdev(scores)


@expected
def nested_holdout_score():
    inner_train, validation = split_train_test(TRAIN, seed=2)
    score, lam = find_best_rmse_and_lambda(inner_train, validation)
    yield lam, score, fitted(lam).rmse(TEST), len(inner_train), len(validation), len(
        TEST
    )


@expected
def repeated_holdout_scores():
    for seed in range(1, 6):
        train, test = split_train_test(RATINGS, seed)
        unregularized = ReferenceBiasModel(train, lam=0)
        scores = (unregularized.rmse(test, layers) for layers in range(3))
        yield seed, len(test), *scores, *find_best_rmse_and_lambda(train, test)


@expected
def sweep_two_lambdas():
    train = cast_stars_to_float(TRAIN)
    test = cast_stars_to_float(TEST)
    lams = list(map(float, LAMBDA_GRID))
    return [
        (a, b, ReferenceBiasModel(train, a, b).rmse(test)) for a in lams for b in lams
    ]


@expected
def learning_curve():
    for percent in (5, 10, 25, 50, 100):
        sample = [
            row for row in TRAIN if int(seeded_hash(2, row.id)[:8], 16) % 100 < percent
        ]
        yield percent, len(sample), ReferenceBiasModel(sample).rmse(TEST)


@expected
def model_gains():
    error = fitted(0).error
    for layers in (1, 2):
        gains = {
            row: float(error(row, layers - 1) ** 2 - error(row, layers) ** 2)
            for row in TEST
        }
        mean = fmean(gains.values())
        by_user = (
            sum(gains[r] - mean for r in rows)
            for rows in group_by(TEST, "user").values()
        )
        deviations = list(by_user)
        yield layers + 1, mean, stdev(deviations) * math.sqrt(len(deviations)) / len(
            TEST
        )


@expected
def rmse_by_support():
    for entity in ("item", "user"):
        support = Counter(getattr(row, entity) for row in TRAIN)
        buckets = group_by(
            TEST, lambda row: 2 ** int(math.log2(support[getattr(row, entity)]))
        )
        for bucket, rows in buckets.items():
            yield entity, bucket, len(rows), fitted(0).rmse(rows), fitted().rmse(rows)


@expected
def rmse_by_genre():
    errors_by_genre = defaultdict(list)
    for row in TEST:
        for genre in GENRES.get(row.item) or [None]:
            errors_by_genre[genre].append(fitted().error(row))
    return [
        (genre, len(errors), fmean(errors), root_mean_square(errors))
        for genre, errors in errors_by_genre.items()
    ]


@expected
def largest_errors():
    model = fitted()
    worst_rows = sorted(TEST, key=lambda row: (-abs(model.error(row)), row.id))[:100]
    for rank, row in enumerate(worst_rows, start=1):
        support = len(model.by_item[row.item]), len(model.by_user[row.user])
        yield rank, *row[:4], TITLES.get(row.item), model.predict(row), model.error(
            row
        ), *support


@expected
def prediction_calibration():
    model = fitted()
    for bucket, rows in group_by(
        TEST, lambda row: (4 * model.predict(row) + 1) // 2 / 2
    ).items():
        predictions = [model.predict(row) for row in rows]
        means = fmean(predictions), fmean(row.stars for row in rows)
        yield bucket, len(rows), *means, model.rmse(rows), sum(
            not 0.5 <= p <= 5 for p in predictions
        )


@expected
def cold_start_scores():
    model = fitted(on_all=True)
    segments = group_by(
        EVENTS, lambda r: (r.user not in model.users) + 2 * (r.item not in model.items)
    )
    for segment_id, name in enumerate(["known", "new_user", "new_item", "new_both"]):
        rows = segments.get(segment_id, [])
        yield name, len(rows), model.rmse(rows), model.rmse(rows, layers=0)


@expected
def ranking_quality():
    seen = {(row.user, row.item) for row in TRAIN}
    relevant_ratings = [
        row for row in TEST if row.stars >= 4 and (row.user, row.item) not in seen
    ]
    popularity = Counter(row.item for row in TRAIN)
    rankers = {
        "raw": fitted(0).items,
        "regularized": fitted().items,
        "popular": popularity,
    }
    for name, scores in rankers.items():
        metrics = []
        for user, rows in group_by(relevant_ratings, "user").items():
            relevant_items = {row.item for row in rows}
            unseen = {
                item: score
                for item, score in scores.items()
                if (user, item) not in seen
            }
            hits = [
                rank
                for rank, item in rank_top_items(unseen, 10)
                if item in relevant_items
            ]
            metrics.append(
                (
                    len(hits) / 10,
                    len(hits) / len(relevant_items),
                    1 / hits[0] if hits else 0,
                )
            )
        yield name, len(metrics), *map(fmean, zip(*metrics))


@expected
def best_items_per_genre():
    model = fitted(on_all=True)
    for genre in set().union(*GENRES.values()):
        effects = {
            item: model.items[item]
            for item in model.items
            if genre in GENRES.get(item, ())
        }
        yield from (
            (genre, rank, *describe_item(model, item))
            for rank, item in rank_top_items(effects, 10)
        )


@expected
def best_worst_items(lam=0):
    model = fitted(lam)
    for label, sign in (("best", 1), ("worst", -1)):
        scores = {item: sign * effect for item, effect in model.items.items()}
        yield from (
            (label, rank, *describe_item(model, item))
            for rank, item in rank_top_items(scores, 5)
        )


@expected
def best_worst_items_regularized():
    return best_worst_items(find_best_rmse_and_lambda(TRAIN, TEST, layers=1)[1])


@expected
def attach_titles():
    return [describe_item(fitted(0), item) for item in fitted(0).items]


@expected
def attach_effects():
    model = fitted(0)
    return [
        (*row[:4], model.items[row.item], model.users[row.user], model.error(row))
        for row in TRAIN
    ]


@expected
def latest_rating_split():
    def recency_key(row):
        return (1, row.at, row.id) if row.at else (0, 0, row.id)

    latest = {max(rows, key=recency_key) for rows in group_by(RATINGS, "user").values()}
    splits = zip(("train", "test"), split_without_cold_start(RATINGS, latest))
    return [(*row[:5], name) for name, rows in splits for row in rows]


@expected
def presence_pivot(transposed=False):
    def sample_ids(ids):
        return sorted(
            set(ids) - {None}, key=lambda entity_id: seeded_hash(1, entity_id)
        )[:100]

    pairs = {row[1:3] for row in TABLES["ratings"]}
    row_ids = sample_ids(user for user, _ in pairs)
    column_ids = sample_ids(item for user, item in pairs if user in row_ids)
    if transposed:
        row_ids, column_ids, pairs = column_ids, row_ids, {pair[::-1] for pair in pairs}
    for position, row_id in enumerate(row_ids, start=1):
        indicators = [
            1 if (row_id, column_id) in pairs else None for column_id in column_ids
        ]
        yield position, row_id, *indicators, *[None] * (100 - len(column_ids))


@expected
def presence_transpose():
    return presence_pivot(transposed=True)


@expected
def genre_taste_predictions():
    model = fitted()

    def compute_genre_effect(user, genre):
        errors = [
            model.error(row)
            for row in model.by_user[user]
            if genre in GENRES.get(row.item, ())
        ]
        return sum(errors) / (len(errors) + 3)

    for row in TEST:
        genre_effects = [
            compute_genre_effect(row.user, genre) for genre in GENRES.get(row.item, ())
        ]
        yield *row[:4], model.predict(row), model.predict(row) + fmean(
            genre_effects or [0]
        )


@expected
def neighbour_predictions():
    model = fitted()
    residuals = {
        item: {
            user: fmean(map(model.error, user_rows))
            for user, user_rows in group_by(rows, "user").items()
        }
        for item, rows in model.by_item.items()
    }

    def compute_similarity(left, right):
        common_users = [user for user in left if user in right]
        x = [left[user] for user in common_users]
        y = [right[user] for user in common_users]
        if len(common_users) < 5 or math.hypot(*x) * math.hypot(*y) < 1e-12:
            return 0
        cosine = math.sumprod(x, y) / (math.hypot(*x) * math.hypot(*y))
        return max(cosine, 0) * len(common_users) / (len(common_users) + 20)

    for row in TEST:
        neighbours = [
            vector
            for item, vector in residuals.items()
            if row.user in vector and item != row.item
        ]
        weights = [
            compute_similarity(residuals[row.item], vector) for vector in neighbours
        ]
        adjustment = math.sumprod(
            weights, [vector[row.user] for vector in neighbours]
        ) / (1 + sum(weights))
        yield *row[:4], model.predict(row), model.predict(row) + adjustment


@expected
def stream_ingest_feed():
    movies = {item: metadata for item, *metadata in TABLES["movies"]}
    return [(*row, *movies.get(row.item, (None, None))) for row in EVENTS]


@expected
def stream_item_effects():
    model = ReferenceBiasModel(RATINGS + EVENTS)
    for item, rows in model.by_item.items():
        yield item, len(rows), sum(row.stars for row in rows), model.items[item]


@expected
def stream_user_effects():
    model = fitted(on_all=True)
    for user, events in group_by(EVENTS, "user").items():
        history = model.by_user.get(user, [])
        errors = [model.error(row, layers=1) for row in history + events]
        yield user, len(history), len(events), sum(errors) / (len(errors) + 3)


@expected
def stream_daily_rmse():
    for day, rows in group_by(
        (row for row in EVENTS if row.at), lambda row: row.at.date()
    ).items():
        score = fitted(on_all=True).rmse(rows)
        yield day, len(rows), score, score < 0.85


@expected
def stream_trending_items():
    windows = defaultdict(list)
    for row in EVENTS:
        if row.at and abs(row.at - row.arrived) <= timedelta(hours=72):
            for day_offset in range(7):
                windows[row.at.date() - timedelta(days=day_offset)].append(row)
    for window_start, rows in windows.items():
        for rank, item in rank_top_items(Counter(row.item for row in rows), 10):
            stars = [row.stars for row in rows if row.item == item]
            yield window_start, rank, item, len(stars), fmean(stars)


@expected
def stream_request_outcomes():
    for request_id, user, item, requested_at in TABLES["score_requests"]:
        for row in EVENTS:
            if (
                row[1:3] == (user, item)
                and row.at
                and requested_at <= row.at <= requested_at + timedelta(days=7)
            ):
                yield request_id, *row[:4], (row.at - requested_at) // timedelta(
                    seconds=1
                )
