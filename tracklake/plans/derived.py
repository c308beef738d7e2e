"""Derived tables: playlist items, and catalogs of tracks, albums and artists."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.days import day_to_int, day_from_int
from tracklake.functions.documents import parse_added_at
from tracklake.operators.flatten import explode_items
from tracklake.schemas import DAY
from tracklake.scratch import staged
from tracklake.session import run_concurrently
from tracklake.sources.table import Table

ENTITIES = ("track", "album", "artist")
ITEM_FIELDS = {
    "id_track": "track.id",
    "added_by": "added_by.id",
    "added_at": "added_at",
    "is_local": "is_local",
}


def playlist_items(bronze: DataFrame) -> DataFrame:
    """Extract the item fields that silver omits: each item's position, who added it and when."""
    items = explode_items(bronze, ITEM_FIELDS, keep=[DAY, "snapshot_id"])
    return items.withColumn("added_at", parse_added_at())


def build_playlist_items(bronze: DataFrame, items: Table) -> None:
    """Overwrite the item partitions for the days in ``bronze``, leaving other days unchanged."""
    items_df = playlist_items(bronze)
    items.create(items_df.schema).replace_partitions(items_df)


def catalog_entries(silver: DataFrame) -> DataFrame:
    """Return the latest name, first and last day, and playlist count per track, album or artist."""
    key_cols = ["entity", "entity_id"]
    entities = _explode_entities(silver)
    name_history = entities.groupBy(*key_cols, "name").agg(
        F.min(day_to_int()).alias("first"), F.max(day_to_int()).alias("last")
    )
    entries = name_history.groupBy(*key_cols).agg(
        F.expr(
            "min_by(name, struct(-last, name)) FILTER (WHERE name IS NOT NULL) AS entity_name"
        ),
        day_from_int(F.min("first")).alias("first_day"),
        day_from_int(F.max("last")).alias("last_day"),
    )
    playlist_counts = entities.groupBy(*key_cols).agg(
        F.count_distinct("id_playlist").alias("n_playlists")
    )
    return entries.join(playlist_counts, key_cols)


def build_catalog(silver: DataFrame, folder: str) -> dict[str, Table]:
    """Overwrite the ``tracks``, ``albums`` and ``artists`` tables from a single staged result."""
    spark = silver.sparkSession
    tables = {entity: Table(spark, f"{folder}/{entity}s", None) for entity in ENTITIES}
    with staged(catalog_entries(silver)) as entries:
        writes = [
            partial(
                table.overwrite,
                entries.filter(F.col("entity") == entity).drop("entity"),
            )
            for entity, table in tables.items()
        ]
        run_concurrently(spark, writes)
    return tables


def _explode_entities(silver: DataFrame) -> DataFrame:
    """Explode each silver row into one row per track, album and artist with a non-null id."""

    def build_array_sql(field: str) -> str:
        artist_arrays = (
            f"coalesce({column}.{field}, array())"
            for column in ("artista_track", "artistas_album")
        )
        return (
            f"concat(array({field}_track, {field}_album), {', '.join(artist_arrays)})"
        )

    entity_arrays = silver.selectExpr(
        "id_playlist",
        DAY,
        f"{build_array_sql('id')} AS ids",
        f"{build_array_sql('name')} AS names",
    )
    entities = entity_arrays.selectExpr("*", "posexplode(ids) AS (place, entity_id)")
    return entities.filter("entity_id IS NOT NULL").selectExpr(
        "id_playlist",
        DAY,
        "CASE place WHEN 0 THEN 'track' WHEN 1 THEN 'album' ELSE 'artist' END AS entity",
        "entity_id",
        "names[place] AS name",
    )
