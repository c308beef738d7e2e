"""Validation checks for input that would silently load incorrectly or lose data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.documents import is_pending, item_count
from tracklake.operators.conform import prune_schema
from tracklake.operators.joins import lookup_join
from tracklake.schemas import DAY, DOCUMENT_SCHEMA, SILVER_KEY
from tracklake.scratch import materialize
from tracklake.sources.landing import first_non_whitespace_char, parse_files
from tracklake.sources.table import Table

# A single JSON value wrapped in brackets is an array of length 1, or 2 with an element appended.
# Trailing text either invalidates the array or closes it early, which the second check detects.
IS_SINGLE_JSON_VALUE = """
    json_array_length(concat('[', content, ']')) <=> 1
    AND json_array_length(concat('[', content, ',0]')) <=> 2"""

FILE_VALIDATION_SQL = f"""CASE
    WHEN blank THEN 'blank'
    WHEN documents IS NULL THEN 'unreadable'
    WHEN NOT ({IS_SINGLE_JSON_VALUE}) THEN 'trailing_text'
    WHEN size(documents) = 0 THEN 'no_documents'
    WHEN exists(documents, document -> document.id IS NULL) THEN 'missing_id'
    WHEN exists(documents, document -> document.tracks.items IS NULL) THEN 'missing_items'
    ELSE 'ok'
END"""

ITEM_VALIDATION_SQL = """CASE
    WHEN id_playlist IS NULL THEN 'no_playlist_id'
    WHEN withdrawn THEN 'no_track'
    WHEN id_track IS NULL THEN 'no_track_id'
    WHEN id_album IS NULL THEN 'no_album_id'
    WHEN arrivals > 1 THEN 'repeated_key'
    ELSE 'ok'
END"""

# Fields required by validate_pending_tracks. Its null check on the track struct prevents Spark
# from pruning the other nested fields, so read bronze with only these.
ITEM_CHECK_FIELDS = (
    "id",
    DAY,
    "datesilver",
    "file_name",
    "tracks.items.track.id",
    "tracks.items.track.album.id",
)


def validate_landing(files: DataFrame, quarantine: Table) -> DataFrame:
    """Validate each file and overwrite ``quarantine`` with the invalid files and their content."""
    parsed_df = parse_files(
        files, prune_schema(DOCUMENT_SCHEMA, ["id", "tracks.items.is_local"])
    )
    validated_df = parsed_df.withColumn(
        "blank", first_non_whitespace_char() == ""
    ).selectExpr(
        "file_name",
        f"{FILE_VALIDATION_SQL} AS verdict",
        "coalesce(array_size(documents), 0L) AS n_documents",
        """coalesce(aggregate(documents, 0L,
            (total, document) -> total + coalesce(array_size(document.tracks.items), 0)), 0L)
            AS n_items""",
        "modified_at",
        "content",
    )
    invalid_content = F.expr("IF(verdict = 'ok', NULL, content)")
    results_df = materialize(validated_df.withColumn("content", invalid_content))
    quarantine.overwrite(results_df.filter("verdict != 'ok'"))
    return results_df.drop("modified_at", "content")


def validate_pending_tracks(bronze: DataFrame, quarantine: Table) -> DataFrame:
    """Validate each pending item's merge key and overwrite ``quarantine`` with the invalid items."""
    source_columns = ["id_playlist", DAY, "file_name"]
    items_df = (
        bronze.filter(is_pending())
        .withColumnRenamed("id", "id_playlist")
        .selectExpr(
            *source_columns, "posexplode(tracks.items.track) AS (position, track)"
        )
        .selectExpr(
            *source_columns,
            "position + 1 AS item_position",
            "track.id AS id_track",
            "track.album.id AS id_album",
            "track IS NULL AS withdrawn",
        )
    )
    duplicate_keys_df = (
        items_df.groupBy(*SILVER_KEY)
        .agg(F.count("*").alias("arrivals"))
        .filter("arrivals > 1")
    )
    joined_df = lookup_join(items_df, duplicate_keys_df, SILVER_KEY, "left")
    validated_df = joined_df.withColumn("verdict", F.expr(ITEM_VALIDATION_SQL))
    results_df = materialize(validated_df.drop("withdrawn", "arrivals"))
    quarantine.overwrite(results_df.filter("verdict != 'ok'"))
    return results_df


def truncated_playlists(bronze: DataFrame) -> DataFrame:
    """Return playlist exports with a next-page link or fewer items than their declared total."""
    return (
        bronze.withColumn("n_items", item_count())
        .selectExpr(
            "id",
            DAY,
            "file_name",
            "tracks.total AS stated_total",
            "n_items",
            "IF(tracks.total < n_items, 0, tracks.total - n_items) AS missing_items",
            "tracks.next IS NOT NULL AS has_next",
        )
        .filter("has_next OR missing_items > 0")
    )
