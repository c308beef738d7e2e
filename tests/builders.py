"""Builders for small synthetic test documents and rows."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.lake import Lake
from tracklake.schemas import BRONZE_SCHEMA, FILES_SCHEMA, SILVER_SCHEMA

# One hour before midnight in the lake's time zone, when the UTC date has already rolled over.
TIME_1 = datetime(2023, 6, 10, 2, tzinfo=UTC)
TIME_2 = TIME_1 + timedelta(hours=1)
DAY_1 = "20230609"
DAY_2 = "20230610"
DAY_3 = "20230611"


def create_df(schema: StructType | str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(table, schema)


def item(track: str | None, popularity: int | None = 1, **album: object) -> dict:
    return {
        "track": {"id": track, "popularity": popularity, "album": {"id": "al", **album}}
    }


def make_playlist_document(
    playlist: str | None, *items: dict | None, **fields: object
) -> dict:
    return {
        "id": playlist,
        "snapshot_id": "s1",
        "tracks": {"items": list(items)},
        **fields,
    }


def create_bronze_df(*documents: dict) -> DataFrame:
    """Create pending bronze rows from documents, defaulting ``partition_day`` to ``DAY_1``."""
    return create_df(
        BRONZE_SCHEMA,
        ({"partition_day": DAY_1, "file_name": "f", **doc} for doc in documents),
    )


def make_playlist_track(
    playlist: str | None, track: str | None, day: str = DAY_1, **fields: object
) -> dict:
    key = {
        "id_playlist": playlist,
        "id_track": track,
        "id_album": "al",
        "partition_day": day,
    }
    return key | fields


def create_silver_df(*playlist_tracks: dict) -> DataFrame:
    return create_df(SILVER_SCHEMA, playlist_tracks)


def files(**contents: object) -> DataFrame:
    """Create a DataFrame of landing files by name, serializing non-string content as JSON."""
    return create_df(
        FILES_SCHEMA,
        (
            (name, TIME_1, _serialize_content(content))
            for name, content in contents.items()
        ),
    )


def write_landing_files(
    lake: Lake, arrival_time: datetime = TIME_1, **contents: object
) -> None:
    """Write files to the lake's landing directory."""
    for name, content in contents.items():
        path = Path(lake.landing, name)
        path.write_text(_serialize_content(content))
        os.utime(path, (arrival_time.timestamp(), arrival_time.timestamp()))


def _serialize_content(content: object) -> str:
    return content if isinstance(content, str) else json.dumps(content, indent=1)
