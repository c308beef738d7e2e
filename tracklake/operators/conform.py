"""Compare, merge and prune nested schemas, and conform DataFrames to them.

Parquet does not enforce a schema on write and fails only when incompatible files are read together,
so tables validate incoming rows here first. As in Spark, field names match case-insensitively.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tracklake.errors import SchemaMismatchError
from tracklake.functions.keys import quote_identifier


def walk(data_type: DataType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Yield the dotted path and type of every field, recursing into structs and arrays."""
    if isinstance(data_type, ArrayType):
        yield from walk(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name, field.dataType
            yield from walk(field.dataType, f"{prefix}{field.name}.")


def merge_schemas(stored: DataType, incoming: DataType) -> DataType:
    """Return ``stored`` with new fields from ``incoming`` appended at every nesting level."""
    if isinstance(stored, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(merge_schemas(stored.elementType, incoming.elementType))
    if isinstance(stored, StructType) and isinstance(incoming, StructType):
        fields = {field.name.lower(): field for field in stored}
        for field in incoming:
            base_field = fields.get(field.name.lower(), field)
            merged_type = merge_schemas(base_field.dataType, field.dataType)
            fields[field.name.lower()] = StructField(base_field.name, merged_type)
        return StructType(list(fields.values()))
    return stored


def require_compatible(stored: StructType, incoming: StructType) -> None:
    """Raise SchemaMismatchError if a field present in both schemas differs in type."""
    stored_types = {
        path.lower(): _shallow_type_name(data_type) for path, data_type in walk(stored)
    }
    for path, data_type in walk(incoming):
        incoming_type = _shallow_type_name(data_type)
        if (
            stored_type := stored_types.get(path.lower(), incoming_type)
        ) != incoming_type:
            raise SchemaMismatchError(
                f"{path} is stored as {stored_type}, not {incoming_type}"
            )


def prune_schema(data_type: DataType, paths: Iterable[str]) -> DataType:
    """Prune a schema to the fields along or nested under the dotted ``paths``."""
    paths = list(paths)
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, paths))
    split_paths = [path.partition(".") for path in paths]
    fields = []
    for field in data_type:
        if subpaths := [
            subpath for name, _, subpath in split_paths if name == field.name
        ]:
            fields.append(
                StructField(field.name, prune_schema(field.dataType, subpaths))
            )
    return StructType(fields)


def missing_fields(stored: StructType, required: StructType) -> list[str]:
    """Return the ``required`` field paths missing from ``stored``. Raises on a type mismatch."""
    require_compatible(stored, required)
    stored_paths = {path.lower() for path, _ in walk(stored)}
    return [path for path, _ in walk(required) if path.lower() not in stored_paths]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema`` by name, filling missing fields with null and dropping extras.

    Values are never cast; a type mismatch raises SchemaMismatchError.
    """
    require_compatible(schema, df.schema)
    source_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    columns = []
    for field in schema:
        source_type = source_types.get(field.name.lower())
        if source_type is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif source_type == field.dataType.simpleString():
            columns.append(quote_identifier(field.name))
        else:
            # Rebuilding every nested value is expensive, so only do it when nested schemas differ.
            return df.to(schema)
    return df if df.columns == schema.names else df.select(*columns)


def _shallow_type_name(data_type: DataType) -> str:
    """Return the type name, omitting the fields of any struct."""
    if isinstance(data_type, ArrayType):
        return f"array<{_shallow_type_name(data_type.elementType)}>"
    return "struct" if isinstance(data_type, StructType) else data_type.simpleString()
