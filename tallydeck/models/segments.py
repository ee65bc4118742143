"""K-means segmentation of visitors into groups such as casual users, integrations and scrapers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from tallydeck.functions.requests import IS_ERROR
from tallydeck.storage.scratch import materialized

NUM_SEGMENTS = 5
FEATURES = ("log_requests", "error_share", "keyed_share")


def build_visitor_features(log_df: DataFrame) -> DataFrame:
    """Compute each visitor's log-scaled request count, error rate and share of requests with an API key."""
    return (
        log_df.filter("hashed_ip IS NOT NULL")
        .groupBy("hashed_ip")
        .agg(
            expr("log10(count(*)) AS log_requests"),
            expr(f"count_if({IS_ERROR}) / count(*) AS error_share"),
            expr("count(key) / count(*) AS keyed_share"),
        )
    )


def fit_segment_centroids(
    visitors_df: DataFrame, n_segments: int = NUM_SEGMENTS, seed: int = 0
) -> list[list[float]]:
    """Fit up to ``n_segments`` centroids, sorted by request volume to keep segment numbers stable across runs.

    Most visitors share a few feature vectors, so the model is fitted on distinct vectors weighted by visitor count.
    """
    profiles_df = materialized(
        visitors_df.groupBy(*FEATURES).count(), "visitor-profiles"
    )
    first_profiles = profiles_df.select(*FEATURES).take(n_segments + 1)
    if len(first_profiles) <= n_segments:
        return sorted(map(list, first_profiles))
    kmeans = KMeans(k=n_segments, weightCol="count", seed=seed, maxIter=50, tol=1e-3)
    model = kmeans.fit(
        profiles_df.withColumn("features", array_to_vector(array(*FEATURES)))
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def with_segment(visitors_df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add ``segment``, the index of the nearest centroid."""
    squared_distances = [
        expr(
            " + ".join(
                f"pow({name} - ({value!r}D), 2)"
                for name, value in zip(FEATURES, centroid, strict=True)
            )
        )
        for centroid in centroids
    ]
    nearest_index = expr("int(array_position(_distances, array_min(_distances))) - 1")
    return visitors_df.withColumn(
        "_distances", array(*squared_distances).cast("array<double>")
    ).select(*visitors_df.columns, nearest_index.alias("segment"))


def visitor_segments(log_df: DataFrame, n_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each visitor's features and assigned segment."""
    visitors_df = materialized(build_visitor_features(log_df), "visitor-features")
    return with_segment(visitors_df, fit_segment_centroids(visitors_df, n_segments))
