"""Flatten nested playlist documents to one row per item, without a shuffle."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tracklake.errors import ColumnCollisionError
from tracklake.functions.keys import quote_identifier
from tracklake.operators.conform import walk
from tracklake.schemas import DAY, SILVER_KEY

ALBUM_PATH = "tracks.items.track.album"

# Silver column names for album fields that collide with track fields. Others are not renamed.
ALBUM_COLUMNS = {
    "artists": "artistas_album",
    "href": "href_album",
    "id": "id_album",
    "name": "name_album",
    "popularity": "popularity_album",
    "type": "type_album",
    "uri": "uri_album",
}

# Track fields included in silver, mapped to their column names.
TRACK_COLUMNS = {
    "artists": "artista_track",
    "duration_ms": "duration_ms",
    "external_ids.isrc": "isrc",
    "external_urls.web": "web",
    "href": "href_track",
    "id": "id_track",
    "name": "name_track",
    "popularity": "popularity_track",
    "track_number": "track_number",
    "type": "type_track",
    "uri": "uri_track",
}


def silver_columns(album_schema: StructType) -> list[tuple[str, str]]:
    """Return the source path and name of each flattened column for the given album schema.

    Raises ColumnCollisionError if two columns would have the same name, ignoring case.
    """
    columns = [
        ("id", "id_playlist"),
        *(
            (f"track.album.{quote_identifier(name)}", ALBUM_COLUMNS.get(name, name))
            for name in album_schema.names
        ),
        *((f"track.{path}", name) for path, name in TRACK_COLUMNS.items()),
        (DAY, DAY),
    ]
    name_counts = Counter(name.lower() for _, name in columns)
    if collisions := [
        source for source, name in columns if name_counts[name.lower()] > 1
    ]:
        raise ColumnCollisionError(
            f"these fields would share a column: {', '.join(collisions)}"
        )
    return columns


def flatten_tracks(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten documents to one silver row per item, including items with no track.

    Every album field becomes a column, so the output schema depends on the input schema. Document
    columns listed in ``keep`` are appended last.
    """
    columns = silver_columns(dict(walk(documents.schema))[ALBUM_PATH])
    tracks = documents.selectExpr(
        "id", DAY, *keep, "explode(tracks.items.track) AS track"
    )
    return tracks.selectExpr(
        *(f"{source} AS {quote_identifier(name)}" for source, name in columns), *keep
    )


def track_keys(documents: DataFrame) -> DataFrame:
    """Return the merge key of each ``flatten_tracks`` row, reading only the key fields."""
    id_fields = {"id_track": "track.id", "id_album": "track.album.id"}
    return explode_items(documents, id_fields, keep=[DAY]).select(*SILVER_KEY)


def explode_items(
    documents: DataFrame, fields: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode items into rows of ``id_playlist``, ``keep``, 1-based ``item_position``, ``fields``.

    ``fields`` maps column names to dotted paths within an item. The fields are zipped before the
    explode because Spark reads the whole item struct when several fields are selected after it.
    """
    array_exprs = ", ".join(
        f"tracks.items.{path} AS {name}" for name, path in fields.items()
    )
    projected = documents.selectExpr(
        "id AS id_playlist", *keep, f"struct({array_exprs}) AS lists"
    )
    zipped = f"arrays_zip({', '.join(f'lists.{name}' for name in fields)})"
    items = projected.selectExpr(
        "id_playlist", *keep, f"posexplode({zipped}) AS (position, item)"
    )
    return items.selectExpr(
        "id_playlist", *keep, "position + 1 AS item_position", "item.*"
    )
