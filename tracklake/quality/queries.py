"""Run the data quality checks and status reports on an export."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions.days import run_day
from tracklake.operators.conform import prune_schema
from tracklake.quality import reconciliation, status, validation
from tracklake.sandbox import EXPORTED_AT, create_sandbox
from tracklake.schemas import BRONZE_SCHEMA, DAY
from tracklake.sources.export import BRONZE_TABLE, SILVER_TABLE, Export
from tracklake.sources.inference import detect_schema_drift
from tracklake.sources.landing import read_folder


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file, version and processing time of each bronze row."""
    return status.ingest_status(Export(spark, data_dir).bronze())


def tracks_per_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows per playlist."""
    return status.tracks_per_playlist(Export(spark, data_dir).silver())


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the refresh backlog per ingest day."""
    return status.pending_backlog(Export(spark, data_dir).bronze())


def profile_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile silver's columns for each day."""
    export = Export(spark, data_dir)
    return status.profile_columns(
        export.spread(SILVER_TABLE, export.silver(), DAY, "id_track")
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days missing from each playlist's history."""
    export = Export(spark, data_dir)
    return status.snapshot_gaps(export.silver(), export.job_runs())


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the landing files and whether it exists in the bronze schema."""
    files = read_folder(spark, create_sandbox(spark, data_dir, landing=True).landing)
    return detect_schema_drift(files, Export(spark, data_dir).read(BRONZE_TABLE).schema)


def validate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each landing file."""
    quarantine = create_sandbox(spark, data_dir).table("quarantine/files", None)
    return validation.validate_landing(
        Export(spark, data_dir).landing_files(), quarantine
    )


def validate_pending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge key validation result for each pending item."""
    quarantine = create_sandbox(spark, data_dir).table("quarantine/items")
    read_schema = prune_schema(BRONZE_SCHEMA, validation.ITEM_CHECK_FIELDS)
    bronze = Export(spark, data_dir).read(BRONZE_TABLE, read_schema)
    return validation.validate_pending_tracks(bronze, quarantine)


def truncated_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exports that contain only part of their playlist."""
    return validation.truncated_playlists(Export(spark, data_dir).bronze())


def preview_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perform a dry run of the next refresh."""
    export = Export(spark, data_dir)
    return reconciliation.preview_merge(export.bronze(), export.silver())


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between silver and bronze."""
    export = Export(spark, data_dir)
    return reconciliation.reconcile_layers(export.bronze(), export.silver())


def ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the changed playlists that an ingest on the export day would skip."""
    export = Export(spark, data_dir)
    day = run_day(EXPORTED_AT)
    return reconciliation.find_skipped_versions(
        export.landing_files(), export.bronze(), day
    )
