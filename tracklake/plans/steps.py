"""Run individual job steps on an export so each can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.days import day_of, run_day
from tracklake.functions.documents import is_pending, item_count
from tracklake.operators import flatten, merge
from tracklake.operators.joins import matched, anti_join
from tracklake.plans.ingest import add_ingest_metadata
from tracklake.plans.refresh import flag_processed, read_backlog
from tracklake.sandbox import EXPORTED_AT, create_sandbox
from tracklake.schemas import BRONZE_KEY, DAY, SILVER_KEY, SILVER_SCALAR_COLUMNS
from tracklake.sources.export import BATCHES_TABLE, BRONZE_TABLE, SILVER_TABLE, Export
from tracklake.sources.landing import read_documents, read_folder


def scan_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landing document with its source file and position in that file."""
    files = read_folder(spark, create_sandbox(spark, data_dir, landing=True).landing)
    return read_documents(files).select(
        "file_name",
        "position",
        "id",
        "snapshot_id",
        "name",
        item_count().alias("n_items"),
    )


def day_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's arrival day in the lake's time zone and in UTC."""
    return (
        Export(spark, data_dir)
        .landing_files()
        .select(
            "file_name",
            day_of("modified_at").alias(DAY),
            day_of("modified_at", "UTC").alias("utc_day"),
        )
    )


def preview_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents an ingest at export time would insert, with their ingest metadata."""
    day = run_day(EXPORTED_AT)
    documents = add_ingest_metadata(
        read_documents(Export(spark, data_dir).landing_files()), day
    )
    existing = Export(spark, data_dir).bronze().filter(F.col(DAY) == day)
    new_documents = anti_join(documents, existing, BRONZE_KEY)
    return new_documents.select("id", DAY, "snapshot_id", "file_name", "datesilver")


def flatten_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every bronze document to silver's scalar columns."""
    return flatten.flatten_tracks(Export(spark, data_dir).bronze()).select(
        *SILVER_SCALAR_COLUMNS
    )


def count_pending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the next refresh would merge; zero means the refresh is a no-op."""
    pending = Export(spark, data_dir).bronze().filter(is_pending())
    return pending.agg(F.coalesce(F.sum(item_count()), F.lit(0)).alias("n_tracks"))


def matched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing silver rows that the next refresh would match on the merge key."""
    incoming_keys = flatten.track_keys(
        Export(spark, data_dir).bronze().filter(is_pending())
    )
    matched_rows = matched(Export(spark, data_dir).silver(), incoming_keys, SILVER_KEY)
    return matched_rows.select(*SILVER_KEY, "name_track", "popularity_track")


def merge_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after an insert-only merge of the staged rows; existing rows are unchanged."""
    silver = create_sandbox(spark, data_dir, silver=SILVER_TABLE).silver
    merge.insert_new(silver, Export(spark, data_dir).read(BATCHES_TABLE), SILVER_KEY)
    return silver.read().select(*SILVER_KEY, "name_track", "popularity_track")


def mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after flagging its whole backlog as processed, preserving earlier timestamps."""
    bronze = create_sandbox(spark, data_dir, bronze=BRONZE_TABLE).bronze
    flag_processed(read_backlog(bronze), bronze, EXPORTED_AT)
    return bronze.read().select("id", DAY, "snapshot_id", "file_name", "datesilver")
