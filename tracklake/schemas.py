"""Schemas and keys of the lake's layers."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

DAY = "partition_day"
BRONZE_KEY = ("id", DAY)
SILVER_KEY = ("id_playlist", "id_track", "id_album", DAY)


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return ``schema`` with the given nullable fields appended."""
    return StructType(schema.fields + make_struct(**fields).fields)


ARTISTS_SCHEMA = ArrayType(make_struct(id=STRING, name=STRING, type=STRING, uri=STRING))
EXTERNAL_URLS_SCHEMA = make_struct(web=STRING)

ALBUM_SCHEMA = make_struct(
    album_type=STRING,
    artists=ARTISTS_SCHEMA,
    available_markets=ArrayType(STRING),
    external_urls=EXTERNAL_URLS_SCHEMA,
    href=STRING,
    id=STRING,
    name=STRING,
    release_date=STRING,
    release_date_precision=STRING,
    total_tracks=LONG,
    type=STRING,
    uri=STRING,
)


def document_schema(album_schema: StructType = ALBUM_SCHEMA) -> StructType:
    """Build the playlist document schema using the given album schema."""
    track_schema = make_struct(
        album=album_schema,
        artists=ARTISTS_SCHEMA,
        duration_ms=LONG,
        explicit=BOOLEAN,
        external_ids=make_struct(isrc=STRING),
        external_urls=EXTERNAL_URLS_SCHEMA,
        href=STRING,
        id=STRING,
        name=STRING,
        popularity=LONG,
        track_number=LONG,
        type=STRING,
        uri=STRING,
    )
    item_schema = make_struct(
        added_at=STRING,
        added_by=make_struct(id=STRING),
        is_local=BOOLEAN,
        track=track_schema,
    )
    return make_struct(
        id=STRING,
        snapshot_id=STRING,
        name=STRING,
        description=STRING,
        collaborative=BOOLEAN,
        owner=make_struct(id=STRING, display_name=STRING),
        followers=make_struct(total=LONG),
        href=STRING,
        uri=STRING,
        tracks=make_struct(total=LONG, next=STRING, items=ArrayType(item_schema)),
    )


DOCUMENT_SCHEMA = document_schema()

# One row per landing file.
FILES_SCHEMA = make_struct(file_name=STRING, modified_at=TIMESTAMP, content=STRING)

# One row per ingested document. A null datesilver means it has not been loaded into silver yet.
BRONZE_SCHEMA = extend_schema(
    DOCUMENT_SCHEMA, partition_day=STRING, datesilver=TIMESTAMP, file_name=STRING
)

# Bronze schema for the append-only loader, which omits the processed timestamp and source file.
DIRECT_BRONZE_SCHEMA = extend_schema(DOCUMENT_SCHEMA, partition_day=STRING)

# One row per playlist item and day.
SILVER_SCHEMA = make_struct(
    id_playlist=STRING,
    album_type=STRING,
    artistas_album=ARTISTS_SCHEMA,
    available_markets=ArrayType(STRING),
    external_urls=EXTERNAL_URLS_SCHEMA,
    href_album=STRING,
    id_album=STRING,
    name_album=STRING,
    release_date=STRING,
    release_date_precision=STRING,
    total_tracks=LONG,
    type_album=STRING,
    uri_album=STRING,
    artista_track=ARTISTS_SCHEMA,
    duration_ms=LONG,
    isrc=STRING,
    web=STRING,
    href_track=STRING,
    id_track=STRING,
    name_track=STRING,
    popularity_track=LONG,
    track_number=LONG,
    type_track=STRING,
    uri_track=STRING,
    partition_day=STRING,
)
SILVER_SCALAR_COLUMNS = tuple(
    field.name for field in SILVER_SCHEMA if field.dataType in (STRING, LONG)
)

# One row per started run of the daily job.
RUNS_SCHEMA = make_struct(run_id=LONG, started_at=TIMESTAMP, run_type=STRING)
