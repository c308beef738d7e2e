"""Schema evolution for new fields in the source exports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tracklake.errors import ColumnCollisionError
from tracklake.functions.days import run_day
from tracklake.operators.conform import conform_to_schema, walk, merge_schemas
from tracklake.operators.flatten import ALBUM_PATH, flatten_tracks, silver_columns
from tracklake.plans.ingest import CONTROL_COLUMNS, add_ingest_metadata
from tracklake.schemas import (
    ALBUM_SCHEMA,
    BRONZE_SCHEMA,
    SILVER_SCHEMA,
    STRING,
    document_schema,
)
from tracklake.sources.inference import infer_schema
from tracklake.sources.landing import read_documents
from tracklake.sources.table import Table


def adopt_new_fields(files: DataFrame, bronze: Table, silver: Table) -> None:
    """Add every new field in the files to the bronze schema, and new album fields to silver.

    Later runs then load those fields. Existing rows are not rewritten and return null for them,
    and existing fields keep their types.
    """
    inferred_schema = infer_schema(files)
    if collisions := [
        name for name in inferred_schema.names if name.lower() in CONTROL_COLUMNS
    ]:
        raise ColumnCollisionError(
            f"bronze needs these names for itself: {', '.join(collisions)}"
        )
    merged_schema = merge_schemas(
        bronze.require(BRONZE_SCHEMA).schema(), _to_parquet_compatible(inferred_schema)
    )
    tracks = flatten_tracks(conform_to_schema(bronze.read([]), merged_schema))
    silver.require(SILVER_SCHEMA).evolve(tracks.schema)
    bronze.evolve(merged_schema)


def append_evolving(rows: DataFrame, table: Table) -> None:
    """Append rows by column name, adding any new columns to the table schema.

    Existing files are not rewritten. A type conflict is rejected before anything changes.
    """
    table.evolve(rows.schema).append(rows)


def flatten_evolving(files: DataFrame, tracks: Table, run_time: datetime) -> None:
    """Overwrite the track table, with a column for every declared or inferred album field."""
    album_schema = infer_album_schema(files)
    silver_columns(album_schema)
    documents = read_documents(files, document_schema(album_schema))
    tracks.overwrite(flatten_tracks(add_ingest_metadata(documents, run_day(run_time))))


def infer_album_schema(files: DataFrame) -> StructType:
    """Return the declared album fields, followed by any others inferred from the documents."""
    inferred_type = dict(walk(infer_schema(files))).get(ALBUM_PATH)
    fields = inferred_type.fields if isinstance(inferred_type, StructType) else []
    new_fields = [
        StructField(f.name, _to_parquet_compatible(f.dataType))
        for f in fields
        if f.name not in ALBUM_SCHEMA.names
    ]
    return StructType(ALBUM_SCHEMA.fields + new_fields)


def _to_parquet_compatible(data_type: DataType) -> DataType:
    """Recursively replace empty struct types, which Parquet does not support, with strings."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_compatible(data_type.elementType))
    if isinstance(data_type, StructType):
        return (
            StructType(
                [
                    StructField(f.name, _to_parquet_compatible(f.dataType))
                    for f in data_type
                ]
            )
            or STRING
        )
    return data_type
