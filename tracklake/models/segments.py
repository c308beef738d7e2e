"""Segment playlists by the mean popularity, duration and release year of their tracks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.analytics.history import latest_snapshots
from tracklake.functions.keys import all_not_null
from tracklake.scratch import materialize

RELEASE_YEAR = "try_cast(regexp_extract(release_date, '^([12][0-9]{3})') AS INT)"
MEANS = {
    "mean_popularity": "popularity_track",
    "mean_duration_ms": "duration_ms",
    "mean_year": RELEASE_YEAR,
}


def playlist_profiles(silver: DataFrame) -> DataFrame:
    """Compute ``MEANS`` over each latest snapshot's music tracks; drop rows with any null mean."""
    music_tracks = latest_snapshots(silver).filter("type_track = 'track'")
    means = (F.expr(f"avg({expr}) AS {name}") for name, expr in MEANS.items())
    return music_tracks.groupBy("id_playlist").agg(*means).filter(all_not_null(*MEANS))


def cluster_playlists(silver: DataFrame, segments: int = 8, seed: int = 0) -> DataFrame:
    """Assign each playlist profile a ``segment`` using k-means on standardized features."""
    profiles = materialize(playlist_profiles(silver))
    stat_exprs = (F.expr(f"struct(avg({name}), stddev_pop({name}))") for name in MEANS)
    n_profiles, *feature_stats = profiles.agg(F.count("*"), *stat_exprs).first()
    if n_profiles < 2:
        return profiles.withColumn("segment", F.lit(0))
    scaled = F.array(
        *(_standardize(name, *stats) for name, stats in zip(MEANS, feature_stats))
    )
    features_df = profiles.withColumn("features", array_to_vector(scaled))
    model = KMeans(k=segments, seed=seed, predictionCol="segment").fit(features_df)
    return model.transform(features_df).drop("features")


def _standardize(column: str, mean: float, stddev: float) -> Column:
    return (F.col(column) - mean) / stddev if stddev else F.lit(0.0)
