"""Read-only reconciliation checks between layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.days import collect_ingest_days
from tracklake.functions.documents import is_pending
from tracklake.functions.keys import all_not_null, quote_identifier
from tracklake.operators.conform import prune_schema
from tracklake.operators.flatten import explode_items, flatten_tracks
from tracklake.operators.joins import lookup_join, anti_join
from tracklake.schemas import DAY, DOCUMENT_SCHEMA, SILVER_KEY
from tracklake.sources.landing import read_documents

MERGE_ACTION = """CASE
    WHEN stored_rows = 0 THEN 'insert'
    WHEN incoming_rows > 1 THEN 'conflict'
    WHEN all_equal THEN 'unchanged'
    ELSE 'update'
END"""


def preview_merge(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the merge action the next refresh would take for each incoming key.

    Only silver partitions for pending days are read. Rows are compared by a 64-bit hash of their
    JSON form, which preserves nulls and array order, so the wide columns are never shuffled.
    """
    pending_df = bronze.filter(is_pending())
    source_df = flatten_tracks(pending_df)
    target_df = silver.filter(
        F.col(DAY).isin(collect_ingest_days(pending_df)) & all_not_null(*SILVER_KEY)
    )
    value_columns = [
        quote_identifier(c)
        for c in source_df.columns
        if c in silver.columns and c not in SILVER_KEY
    ]
    row_hash_sql = f"xxhash64(to_json(struct({', '.join(value_columns)}))) AS digest"
    return (
        source_df.selectExpr(*SILVER_KEY, row_hash_sql, "true AS arriving")
        .union(target_df.selectExpr(*SILVER_KEY, row_hash_sql, "false"))
        .groupBy(*SILVER_KEY)
        .agg(
            F.expr("count_if(arriving) AS incoming_rows"),
            F.expr("count_if(NOT arriving) AS stored_rows"),
            F.expr("min(digest) = max(digest) AS all_equal"),
        )
        .filter("incoming_rows > 0")
        .selectExpr(
            *SILVER_KEY,
            "incoming_rows",
            "stored_rows",
            f"{MERGE_ACTION} AS merge_action",
        )
    )


def reconcile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count missing and extra (track, album) rows in silver per playlist and bronze day."""
    documents_df = bronze.filter(all_not_null("id"))
    items_df = explode_items(
        documents_df, {"id_track": "track.id", "id_album": "track.album.id"}, [DAY]
    )
    tracks_df = silver.filter(
        F.col(DAY).isin(collect_ingest_days(bronze)) & all_not_null("id_playlist")
    )
    # Add one row per document to carry its pending flag and retain empty playlists.
    combined_df = (
        items_df.selectExpr(
            *SILVER_KEY, "1 AS in_bronze", "0 AS in_silver", "false AS pending"
        )
        .union(tracks_df.selectExpr(*SILVER_KEY, "0", "1", "false"))
        .union(
            documents_df.selectExpr(
                "id", "NULL", "NULL", DAY, "0", "0", "datesilver IS NULL"
            )
        )
    )
    return (
        combined_df.groupBy(*SILVER_KEY)
        .agg(
            F.expr("sum(in_bronze) AS in_bronze"),
            F.expr("sum(in_silver) AS in_silver"),
            F.expr("bool_or(pending) AS pending"),
        )
        .groupBy("id_playlist", DAY)
        .agg(
            F.expr("sum(in_bronze) AS bronze_items"),
            F.expr("sum(in_silver) AS silver_rows"),
            F.expr("sum(greatest(in_bronze - in_silver, 0)) AS missing_rows"),
            F.expr("sum(greatest(in_silver - in_bronze, 0)) AS extra_rows"),
            F.expr("bool_or(pending) AS pending"),
        )
    )


def find_skipped_versions(files: DataFrame, bronze: DataFrame, day: str) -> DataFrame:
    """Return landing versions an ingest on ``day`` would skip because bronze has another version."""
    version_key = ["id", "snapshot_id"]
    landing_df = (
        read_documents(files, prune_schema(DOCUMENT_SCHEMA, version_key))
        .filter(all_not_null(*version_key))
        .groupBy(*version_key)
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.min("modified_at").alias("first_arrival"),
        )
    )
    existing_df = bronze.filter(F.col(DAY) == day)
    playlists_df = existing_df.groupBy("id").agg(
        F.min("snapshot_id").alias("stored_snapshot_id")
    )
    return lookup_join(
        anti_join(landing_df, existing_df, version_key), playlists_df, ["id"]
    )
