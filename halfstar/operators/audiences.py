"""Audience segmentation: cluster users by their genre preferences."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.functions.sql import aliased_columns
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import with_running_sums
from halfstar.sources.scratch import checkpoint, stage


def cluster_users_by_taste(
    users: DataFrame, tastes: DataFrame, n_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return ``users`` with each user's k-means ``cluster`` and ``distance`` to its centroid.

    ``tastes`` has the columns ``(user_id, genre, taste)``; missing tastes default to 0. Feature
    vectors are sparse, with one dimension per genre and no limit on the number of genres.
    """
    tastes = stage(tastes)
    assignments = Lookup.build(
        _assign_clusters(users, tastes, n_clusters, seed), "user_id"
    )
    clustered_tastes = attach(tastes, assignments.select("cluster"))

    cluster_sizes = assignments.rows.groupBy("cluster").agg(
        *aliased_columns(n_users="count(*)")
    )
    totals = clustered_tastes.groupBy("cluster", "genre").agg(
        *aliased_columns(total="sum(taste)")
    )
    centroids = Lookup.build(
        totals.join(cluster_sizes, "cluster").selectExpr(
            "cluster", "genre", "total / n_users AS centre"
        ),
        "cluster",
        "genre",
    )

    # |taste - centre|^2 = |centre|^2 + sum(taste * (taste - 2 * centre)) over the user's genres
    squared_norms = centroids.rows.groupBy("cluster").agg(
        *aliased_columns(from_origin="sum(centre * centre)")
    )
    by_user = attach(clustered_tastes, centroids).groupBy("user_id")
    corrections = by_user.agg(
        *aliased_columns(correction="sum(taste * (taste - 2 * centre))")
    )
    distance_expr = "sqrt(abs(coalesce(from_origin, 0) + coalesce(correction, 0)))"
    return (
        attach(assignments.rows, Lookup(squared_norms, ("cluster",), n_clusters))
        .join(corrections, "user_id", "left")
        .select(*users.columns, "cluster", *aliased_columns(distance=distance_expr))
    )


def _assign_clusters(
    users: DataFrame, tastes: DataFrame, n_clusters: int, seed: int
) -> DataFrame:
    indexed_genres = with_running_sums(
        tastes.select("genre").distinct(), ["genre"], place="1"
    )
    genre_lookup = Lookup.build(indexed_genres, "genre")
    if genre_lookup.n_rows == 0:
        return users.selectExpr("*", "0 AS cluster")

    entries_expr = "sort_array(collect_list(struct(place - 1 AS dimension, taste)))"
    vectors = (
        attach(tastes, genre_lookup)
        .groupBy("user_id")
        .agg(*aliased_columns(cells=entries_expr))
    )
    # Spark has no built-in function to create a sparse vector, but parsing JSON avoids a Python UDF.
    vector_json_expr = f"""to_json(named_struct('vector', named_struct(
        'type', 0, 'size', {genre_lookup.n_rows},
        'indices', coalesce(cells.dimension, array()),
        'values', coalesce(cells.taste, array()))))"""
    features = F.from_json(
        F.expr(vector_json_expr), StructType().add("vector", VectorUDT())
    )["vector"]
    user_features = checkpoint(
        users.join(vectors, "user_id", "left").select(
            *users.columns, features.alias("features")
        )
    )
    # Only the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=n_clusters, seed=seed, tol=1e-3, solver="row", predictionCol="cluster"
    )
    return kmeans.fit(user_features).transform(user_features).drop("features")
