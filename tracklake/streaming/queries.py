"""Run each streaming job over a full exported table in a sandbox and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracklake.functions.documents import item_count
from tracklake.lake import Lake
from tracklake.sandbox import create_sandbox
from tracklake.schemas import DAY, SILVER_KEY, SILVER_SCALAR_COLUMNS
from tracklake.sources.export import BATCHES_TABLE, BRONZE_TABLE, SILVER_TABLE, Export
from tracklake.streaming import aggregates, loads
from tracklake.streaming.current import CurrentTable
from tracklake.streaming.runtime import BATCH_BYTES, StreamConfig


def stream_ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into bronze and return the earliest export per playlist and day."""
    lake = create_sandbox(spark, data_dir)
    files = Export(spark, data_dir).landing_stream(BATCH_BYTES)
    loads.ingest_bronze(
        files, lake.bronze, StreamConfig(lake.path("progress"))
    ).awaitTermination()
    n_items = item_count().alias("n_items")
    return lake.bronze.read().select("id", DAY, "snapshot_id", n_items, "file_name")


def stream_refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending bronze documents into silver and return the silver rows."""
    lake, documents, config = _prepare_stream(spark, data_dir, BRONZE_TABLE)
    documents = Export(spark, data_dir).by_day(BRONZE_TABLE, documents)
    loads.refresh_silver(documents, lake.silver, config).awaitTermination()
    return lake.silver.read().select(*SILVER_SCALAR_COLUMNS)


def stream_upsert_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged batches and return the upserted tracks table."""
    lake, stream_df, config = _prepare_stream(spark, data_dir, BATCHES_TABLE)
    stream_df = Export(spark, data_dir).spread(BATCHES_TABLE, stream_df, *SILVER_KEY)
    tracks = lake.table("tracks")
    loads.upsert_tracks(stream_df, tracks, config).awaitTermination()
    return tracks.read().select(*SILVER_KEY, "run_id", "popularity_track")


def stream_tracks_per_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from silver and return the row count per playlist."""
    return _run_stream_and_read_table(
        spark, data_dir, SILVER_TABLE, aggregates.aggregate_tracks_per_playlist
    )


def stream_playlist_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from bronze and return the current state of each playlist."""
    return _run_stream_and_read_table(
        spark, data_dir, BRONZE_TABLE, aggregates.aggregate_playlist_state
    )


def stream_hourly_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from bronze and return the number of track additions per hour."""
    return _run_stream_and_read_table(
        spark, data_dir, BRONZE_TABLE, aggregates.aggregate_hourly_additions
    )


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from bronze and return each contributor's edit sessions."""
    return _run_stream_and_read_table(
        spark, data_dir, BRONZE_TABLE, aggregates.aggregate_edit_sessions
    )


def _prepare_stream(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[Lake, DataFrame, StreamConfig]:
    lake = create_sandbox(spark, data_dir)
    return (
        lake,
        Export(spark, data_dir).stream(name, BATCH_BYTES),
        StreamConfig(lake.path("progress")),
    )


def _run_stream_and_read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: Callable[[DataFrame, CurrentTable, StreamConfig], StreamingQuery],
) -> DataFrame:
    lake, stream_df, config = _prepare_stream(spark, data_dir, name)
    table = CurrentTable(spark, lake.path("current"))
    start(stream_df, table, config).awaitTermination()
    return table.read()
