"""Entry points that run the analytics reports on an export."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.analytics import history, networks, similarity, sketches, summaries
from tracklake.sandbox import create_sandbox
from tracklake.sources.export import LEGACY_TABLE, Export


def current_playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks in each playlist's latest snapshot."""
    return history.current_playlist_tracks(Export(spark, data_dir).silver())


def playlist_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of tracks added to and removed from playlists."""
    return history.playlist_daily_changes(Export(spark, data_dir).silver())


def track_membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each track was in each playlist."""
    return history.track_membership_intervals(Export(spark, data_dir).silver())


def playlist_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each playlist's version history from the legacy and current bronze tables."""
    legacy = Export(spark, data_dir).read(LEGACY_TABLE)
    return history.playlist_versions(Export(spark, data_dir).bronze(), legacy)


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's follower count and daily growth."""
    return history.follower_growth(Export(spark, data_dir).bronze())


def playlist_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, distinct counts, duration and popularity per playlist and day."""
    return summaries.playlist_daily_summary(Export(spark, data_dir).silver())


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's daily popularity trend."""
    return summaries.popularity_trend(Export(spark, data_dir).silver())


def daily_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 100 tracks by playlist count."""
    return summaries.daily_top_tracks(Export(spark, data_dir).silver())


def artist_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track count, playlist count and follower reach per artist and day."""
    export = Export(spark, data_dir)
    return summaries.artist_daily_reach(export.silver(), export.bronze())


def album_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each album's tracks that appear in playlists."""
    return summaries.album_coverage(Export(spark, data_dir).silver())


def market_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each playlist's current tracks that are playable in each market."""
    return summaries.market_availability(Export(spark, data_dir).silver())


def track_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tracks that most often co-occur with each track in playlists."""
    return networks.track_cooccurrence(Export(spark, data_dir).silver())


def recording_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster track ids that refer to the same recording."""
    return networks.recording_clusters(Export(spark, data_dir).silver())


def artist_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph."""
    return networks.artist_rank(Export(spark, data_dir).silver())


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the artist collaboration graph."""
    return networks.artist_communities(Export(spark, data_dir).silver())


def similar_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playlist pairs whose track sets have high Jaccard similarity."""
    return similarity.similar_playlists(Export(spark, data_dir).silver())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct playlist, track, album and artist counts from stored daily sketches."""
    table = create_sandbox(spark, data_dir).table("sketches")
    sketches.store_daily_sketches(Export(spark, data_dir).silver(), table)
    return sketches.distinct_counts(table.read())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate track duration quantiles per day and album type."""
    return sketches.duration_quantiles(Export(spark, data_dir).silver())


def approx_heavy_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter albums in silver with their estimated row counts."""
    return sketches.heavy_albums(Export(spark, data_dir).silver())
