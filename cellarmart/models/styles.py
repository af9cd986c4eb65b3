"""K-means clustering of wines into styles with similar traits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
)

from cellarmart.models.traits import (
    collect_vocabulary,
    build_bounded_feature_stages,
    fit_until_converged,
    build_multi_hot_stages,
)
from cellarmart.operators.joins import skew_join
from cellarmart.plans.pairings import get_paired_wines
from cellarmart.workspace import (
    materialize,
    materialize_if_large,
    materialize_with_metrics,
)

SEED = 7


def assign_style_clusters(
    wines: DataFrame, num_clusters: int, vocabulary: Sequence[str] | None = None
) -> DataFrame:
    """Cluster wines by their ``traits`` array and add a ``styleid`` from 1 to ``num_clusters``.

    Wines with identical traits train as one weighted point. If ``vocabulary`` lists all possible traits,
    each gets its own feature.
    """
    points = (
        wines.filter(size("traits") > 0)
        .groupBy(sort_array("traits").alias("traits"))
        .count()
    )
    points, metrics = materialize_with_metrics(
        points.sortWithinPartitions("traits"), size=count("*")
    )
    if not metrics["size"]:
        return wines.withColumn("styleid", lit(1).cast("long"))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=num_clusters, weightCol="count", seed=SEED, solver="row")
    model = fit_until_converged(
        (
            build_multi_hot_stages(vocabulary)
            if vocabulary
            else build_bounded_feature_stages(points)
        ),
        kmeans,
        points,
    )
    return model.transform(wines).select(
        *wines.columns, (col("prediction") + 1).cast("long").alias("styleid")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def cluster_wines_by_food(
    wines: DataFrame, pictures: DataFrame, num_clusters: int = 12
) -> DataFrame:
    """Cluster paired wines by food, returning each wine's style and squared ``distance`` from its centroid."""
    paired = get_paired_wines(wines, pictures).select(
        "wineid", col("pairings").alias("traits")
    )
    clustered = materialize(
        assign_style_clusters(
            paired, num_clusters, collect_vocabulary(pictures.select("snacks"))
        )
    )
    cluster_sizes = clustered.groupBy("styleid").agg(count("*").alias("size"))
    food_counts = (
        clustered.select("styleid", explode("traits").alias("food"))
        .groupBy("styleid", "food")
        .count()
    )
    share = col("count") / col("size")
    centroids = (
        food_counts.join(cluster_sizes, "styleid")
        .groupBy("styleid")
        .agg(
            map_from_entries(collect_list(struct("food", share))).alias("mean"),
            F.sum(share * share).alias("norm"),
        )
    )
    # Start from the centroid's squared norm; each of the wine's foods replaces a term m * m with (1 - m) * (1 - m).
    distance = col("norm") + _array_sum(
        transform("traits", lambda food: 1 - 2 * col("mean")[food])
    )
    return skew_join(clustered, materialize_if_large(centroids), "styleid").select(
        "wineid",
        size("traits").cast("long").alias("pairing_count"),
        "styleid",
        greatest(distance, lit(0.0)).alias("distance"),
    )
