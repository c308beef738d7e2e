"""Entry points that train and run each model on an export.

Predictive models use a training cutoff a few days before the export ends, leaving the remaining
days as a holdout set for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession

from tracklake.models import embeddings, forecast, recommend, removal, segments
from tracklake.sources.export import Export


def recommend_tracks(
    spark: SparkSession, data_dir: str, last_day: str = "20230604"
) -> DataFrame:
    """Recommend ten tracks for each playlist."""
    return recommend.recommend_tracks(Export(spark, data_dir).silver(), last_day)


def predict_track_removal(
    spark: SparkSession, data_dir: str, day: str = "20230605"
) -> DataFrame:
    """Predict how likely each track on ``day`` is to be removed by its playlist's next snapshot."""
    return removal.predict_track_removal(Export(spark, data_dir).silver(), day)


def forecast_popularity(
    spark: SparkSession, data_dir: str, last_day: str = "20230604"
) -> DataFrame:
    """Forecast each track's popularity three days after ``last_day``."""
    return forecast.forecast_popularity(Export(spark, data_dir).silver(), last_day)


def cluster_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each playlist and assign it to one of eight segments."""
    return segments.cluster_playlists(Export(spark, data_dir).silver())


def track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each track in the bronze table."""
    return embeddings.track_embeddings(Export(spark, data_dir).bronze())
