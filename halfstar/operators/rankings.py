"""Item rankings: best and worst overall, top items per genre, and top unrated items per user."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from halfstar.functions.sql import array, double, aliased_columns
from halfstar.operators.bias import DEFAULT_LAM, BiasModel, ItemTotals
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import (
    SortOrder,
    with_running_sums,
    top_k,
    top_k_per_group,
)
from halfstar.operators.ratings import with_shortlist_titles, with_titles
from halfstar.sources.scratch import checkpoint, checkpoint_with_metrics

# Minimum rating for an item to count as liked (relevant) when evaluating rankings.
MIN_LIKED_RATING = 4.0

_BEST_FIRST = ("-item_effect", "item_id")
_WORST_FIRST = ("item_effect", "item_id")

# Rankings are searched in pages of this many items, which bounds the size of per-user arrays.
_PAGE_SIZE = 1000


def get_best_and_worst_items(
    item_effects: DataFrame, movies: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top and bottom ``k`` items by effect, with titles. Ties go to the smaller id."""
    best = top_k(item_effects, _BEST_FIRST, k).selectExpr("'best' AS side", "*")
    worst = top_k(item_effects, _WORST_FIRST, k).selectExpr("'worst' AS side", "*")
    return with_shortlist_titles(best.unionByName(worst), movies).select(
        "side", "place", "item_id", "title", "item_effect", "times_rated"
    )


def get_best_items_per_genre(
    item_effects: DataFrame, genres: Lookup, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` items with the largest effects in each genre, with titles."""
    best = top_k_per_group(
        item_effects.join(genres.rows, "item_id"), "genre", _BEST_FIRST, k
    )
    return with_shortlist_titles(best, movies).select(
        "genre", "place", "item_id", "title", "item_effect", "times_rated"
    )


def recommend(
    model: BiasModel,
    ratings: DataFrame,
    k: int = 10,
    movies: DataFrame | None = None,
    previous_recs: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``k`` unrated items as ``(user_id, place, item_id, prediction)``.

    A user effect shifts all of a user's predictions equally, so all users share one item ranking.
    If ``movies`` is given, ``title`` is added to that ranking, which avoids joining the output to
    the catalogue. If ``previous_recs`` is given, it is joined as one array per user, and
    ``old_place`` holds each item's previous rank.
    """
    users = model.users.select("user_effect").rows
    items = model.items.select("item_effect").rows
    item_cols = ["item_id"]
    if movies is not None:
        items = with_titles(items, movies)
        item_cols = ["item_id", "title"]
    derived_exprs = {"prediction": f"{double(model.mu)} + item_effect + user_effect"}
    if previous_recs is not None:
        old_items_agg = aliased_columns(
            old_items="sort_array(collect_list(struct(place, item_id))).item_id"
        )
        users = users.join(
            previous_recs.groupBy("user_id").agg(*old_items_agg), "user_id", "left"
        )
        derived_exprs["old_place"] = (
            "int(nullif(array_position(old_items, item_id), 0))"
        )
    recs = get_top_unrated_items(users, items, ratings, {"effect": _BEST_FIRST}, k)
    return recs.select(
        "user_id", "place", *item_cols, *aliased_columns(**derived_exprs)
    )


def evaluate_rankings(
    train: DataFrame, test: DataFrame, k: int = 10, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute precision, recall and MRR at ``k`` for three rankers against liked test items."""
    totals = ItemTotals.of(train)
    items = totals.table.select(
        raw=totals.effect(0), regularized=totals.effect(lam), popular="times_rated"
    ).rows
    sort_orders = {
        ranker: (f"-{ranker}", "item_id")
        for ranker in ("raw", "regularized", "popular")
    }

    join_keys = ["user_id", "item_id"]
    highly_rated = Lookup.build(
        test.where(f"rating >= {MIN_LIKED_RATING}").select(*join_keys).distinct(),
        *join_keys,
    )
    seen_in_train = attach(
        train.select(*join_keys), highly_rated, how="left_semi"
    ).distinct()
    liked = checkpoint(highly_rated.rows.join(seen_in_train, join_keys, "left_anti"))
    users = checkpoint(
        liked.groupBy("user_id").agg(*aliased_columns(n_liked="count(*)"))
    )
    n_users = users.count()
    hits = (
        get_top_unrated_items(users, items, train, sort_orders, k)
        .join(liked, join_keys, "left_semi")
        .groupBy("ranker", "user_id", "n_liked")
        .agg(*aliased_columns(n_hits="count(*)", first_hit="min(place)"))
    )
    placeholders = train.sparkSession.sql(
        f"SELECT explode({array(map(repr, sort_orders))}) AS ranker"
    )
    user_metrics = {
        f"precision_at_{k}": f"n_hits / {k}",
        f"recall_at_{k}": "n_hits / n_liked",
        f"mrr_at_{k}": "1 / first_hit",
    }
    mean_metrics = {
        name: f"try_divide(coalesce(sum({expr}), 0), {n_users})"
        for name, expr in user_metrics.items()
    }
    by_ranker = hits.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "ranker"
    )
    return by_ranker.agg(*aliased_columns(n_users=f"{n_users}L", **mean_metrics))


def get_top_unrated_items(
    users: DataFrame,
    items: DataFrame,
    ratings: DataFrame,
    sort_orders: Mapping[str, SortOrder],
    k: int,
    page_size: int = _PAGE_SIZE,
) -> DataFrame:
    """Return each user's top ``k`` unrated items for each ``ranker`` in ``sort_orders``.

    The result has ``ranker``, ``place`` and the columns of ``users`` and ``items``. To avoid a
    cross join of users and items, this finds the first gaps in the ranking positions each user has
    rated. The first page has enough unrated items for almost all users. The full catalogue is
    ranked only if some users need more, and is searched only for those users.
    """
    page_size = max(page_size, k)
    rated_pairs = ratings.select("user_id", "item_id")
    user_rankers = users.select(
        "*", *aliased_columns(ranker=f"explode({array(map(repr, sort_orders))})")
    )

    top_rankings = _build_rankings(
        sort_orders, lambda order: top_k(items, order, page_size, place="position")
    )
    n_ranked = top_rankings.rows.count() // len(sort_orders)
    first_pages = _attach_rated_positions(
        user_rankers.selectExpr("*", "0L AS page"),
        _collect_rated_positions(rated_pairs, top_rankings, page_size),
    )
    pages, metrics = checkpoint_with_metrics(
        first_pages.select(
            *user_rankers.columns,
            *aliased_columns(free=_unrated_positions_expr(k, page_size, n_ranked)),
        ),
        n_short=f"count_if(size(free) < {k})",
    )
    if n_ranked < page_size or metrics["n_short"] == 0:
        return _attach_ranked_items(_explode_unrated_positions(pages), top_rankings)

    fallback_users = Lookup.measure(
        pages.where(f"size(free) < {k}").drop("free"), "user_id"
    )
    full_rankings = _build_rankings(
        sort_orders, lambda order: with_running_sums(items, order, position="1")
    )
    rated_positions = checkpoint(
        _collect_rated_positions(
            attach(rated_pairs, fallback_users, how="left_semi"),
            full_rankings,
            page_size,
        )
    )
    # A user's first page with no rated items has enough candidates, and always follows a rated page.
    candidate_pages = rated_positions.selectExpr(
        "ranker", "user_id", "explode(array(page, page + 1)) AS page"
    )
    unrated_expr = _unrated_positions_expr(k, page_size, items.count())
    unrated_positions = _attach_rated_positions(
        fallback_users.rows.join(candidate_pages.distinct(), ["ranker", "user_id"]),
        rated_positions,
    ).select(
        *user_rankers.columns, *aliased_columns(position=f"explode({unrated_expr})")
    )
    return _attach_ranked_items(
        _explode_unrated_positions(pages.where(f"size(free) = {k}")), top_rankings
    ).unionByName(
        _attach_ranked_items(
            top_k_per_group(unrated_positions, "ranker, user_id", ["position"], k),
            full_rankings,
        )
    )


def _build_rankings(
    sort_orders: Mapping[str, SortOrder], rank_fn: Callable[[SortOrder], DataFrame]
) -> Lookup:
    rankings = (
        rank_fn(order).selectExpr("*", f"{name!r} AS ranker")
        for name, order in sort_orders.items()
    )
    return Lookup.build(reduce(DataFrame.unionByName, rankings), "item_id")


def _collect_rated_positions(
    rated_pairs: DataFrame, rankings: Lookup, page_size: int
) -> DataFrame:
    return (
        attach(rated_pairs, rankings.select("ranker", "position"), how="inner")
        .groupBy(
            "ranker",
            "user_id",
            *aliased_columns(page=f"(position - 1) DIV {page_size}"),
        )
        .agg(*aliased_columns(taken="collect_set(CAST(position AS BIGINT))"))
    )


def _attach_rated_positions(pages: DataFrame, rated_positions: DataFrame) -> DataFrame:
    joined = pages.join(rated_positions, ["ranker", "user_id", "page"], "left")
    return joined.select(
        *pages.columns, *aliased_columns(taken="coalesce(taken, array())")
    )


def _unrated_positions_expr(k: int, page_size: int, n_ranked: int) -> str:
    """Return a SQL expression for the first ``k`` positions of a ``page`` not in ``taken``."""
    offset = f"page * {page_size}"
    candidates = (
        f"sequence({offset} + 1, {offset} + least(size(taken) + {k}, {page_size}))"
    )
    return f"filter(slice(array_except({candidates}, taken), 1, {k}), p -> p <= {n_ranked})"


def _explode_unrated_positions(pages: DataFrame) -> DataFrame:
    exploded = pages.selectExpr("*", "posexplode(free) AS (pos, position)")
    return exploded.selectExpr("*", "pos + 1 AS place").drop("free", "pos")


def _attach_ranked_items(positions: DataFrame, rankings: Lookup) -> DataFrame:
    return attach(positions, rankings.on("ranker", "position"), how="inner").drop(
        "position"
    )
