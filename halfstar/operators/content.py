"""Content-based cold-start estimates of item effects, learned from genres and release year."""

from functools import reduce

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from halfstar.functions.sql import double, aliased_columns
from halfstar.functions.text import genre_list, release_year
from halfstar.operators.bias import DEFAULT_LAM, ItemTotals
from halfstar.session import map_concurrently
from halfstar.sources.scratch import checkpoint

# The normal equations grow quadratically with the feature count, so use L-BFGS above this limit.
_MAX_DIRECT_SOLVER_FEATURES = 512

_MAX_VOCABULARY_SIZE = 2**31 - 1


def predict_content_effects(
    totals: ItemTotals,
    movies: DataFrame,
    lam: float = DEFAULT_LAM,
    n_folds: int = 5,
    penalty: float = 10.0,
) -> DataFrame:
    """Return ``times_rated``, ``item_effect`` (null if unrated) and ``predicted_effect`` per movie.

    Predictions come from a ridge regression on case-insensitive genres and the release decade, with
    higher weights for frequently rated movies. Each fold is predicted by a model trained on the
    other folds, so a movie's own effect never leaks into its model's training labels.
    """
    # Genres never contain a pipe, so the prefix keeps decade tokens from colliding with them.
    decade = f"concat('|decade ', coalesce({release_year('title')} DIV 10, -1))"
    feature_tokens = (
        f"array_append(coalesce({genre_list('lower(genres)')}, array()), {decade})"
    )
    movie_features = checkpoint(
        movies.join(totals.effects(lam).rows, "item_id", "left").select(
            "item_id",
            *aliased_columns(times_rated="coalesce(times_rated, 0)"),
            "item_effect",
            *aliased_columns(
                weight=f"times_rated / (times_rated + {double(lam)})",
                traits=feature_tokens,
                fold=f"pmod(xxhash64(item_id), {int(n_folds)})",
            ),
        )
    )
    rated_movies = movie_features.where("times_rated > 0")
    fold_weights = dict(rated_movies.groupBy("fold").sum("weight").collect())
    output_columns = ["item_id", "times_rated", "item_effect"]
    if len(fold_weights) < 2:
        return movie_features.select(
            *output_columns, *aliased_columns(predicted_effect="0D")
        )

    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_VOCABULARY_SIZE
    )
    vectorizer_model = vectorizer.fit(rated_movies)
    encoded = vectorizer_model.transform(movie_features)
    n_features = encoded.select("features").first().features.size

    def predict_fold(fold: int) -> DataFrame:
        training_weight = sum(
            weight for other_fold, weight in fold_weights.items() if other_fold != fold
        )
        regression = LinearRegression(
            labelCol="item_effect",
            weightCol="weight",
            predictionCol="predicted_effect",
            regParam=penalty / training_weight,
            standardization=False,
            solver="normal" if n_features <= _MAX_DIRECT_SOLVER_FEATURES else "l-bfgs",
        )
        model = regression.fit(encoded.where(f"times_rated > 0 AND fold <> {fold}"))
        return model.transform(encoded.where(f"fold = {fold}")).select(
            *output_columns, "predicted_effect"
        )

    fold_predictions = map_concurrently(
        movies.sparkSession, predict_fold, range(n_folds)
    )
    return reduce(DataFrame.unionByName, fold_predictions)
