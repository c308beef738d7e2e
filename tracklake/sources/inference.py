"""Schema inference and schema drift detection for landing files."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tracklake.operators.conform import walk
from tracklake.session import apply_default_settings
from tracklake.sources.landing import (
    STRICT_JSON_OPTIONS,
    first_non_whitespace_char,
    parse_files,
)

# Maps type names from Spark's variant inference to table types. Fields that are always
# null (VOID) or have mixed types (VARIANT) are read as strings.
VARIANT_TYPE_MAPPING = {
    "OBJECT": "STRUCT",
    "DECIMAL": "DOUBLE",
    "VOID": "STRING",
    "VARIANT": "STRING",
}
QUOTED_NAME_OR_TYPE_PATTERN = re.compile(
    rf"`[^`]*`|\b({'|'.join(VARIANT_TYPE_MAPPING)})\b(?!:)(?:\(\d+,\d+\))?"
)


def infer_schema(files: DataFrame) -> StructType:
    """Infer the merged schema of all parseable documents. Field names are case-sensitive.

    Reads every file without sampling. Each task merges the schemas of its own files, so only
    those partial schemas are shuffled.
    """
    # Ingestion accepts objects with duplicate keys, so inference must not skip those files.
    with apply_default_settings(
        files.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        (variant_ddl,) = (
            _read_variant_documents(files).agg(F.schema_of_variant_agg("value")).first()
        )
    ddl = QUOTED_NAME_OR_TYPE_PATTERN.sub(
        lambda match: VARIANT_TYPE_MAPPING.get(match[1], match[0]), variant_ddl
    )
    schema = DataType.fromDDL(ddl)
    return schema if isinstance(schema, StructType) else StructType()


def detect_schema_drift(files: DataFrame, bronze_schema: StructType) -> DataFrame:
    """Return one row per inferred field with its path, its type and whether it exists in bronze."""
    bronze_paths = {path for path, _ in walk(bronze_schema)}
    inferred_fields = dict(walk(infer_schema(files)))
    report = {
        "field_path": pa.array(inferred_fields, pa.string()),
        "data_type": pa.array(
            map(_get_outer_type, inferred_fields.values()), pa.string()
        ),
        "in_bronze": pa.array(
            [path in bronze_paths for path in inferred_fields], pa.bool_()
        ),
    }
    return files.sparkSession.createDataFrame(pa.table(report))


def _read_variant_documents(files: DataFrame) -> DataFrame:
    """Return each document that ingestion would read in a variant column named ``value``.

    Variants are limited to 128 MiB, so arrays are exploded into documents first. A single
    document over the limit raises an error, because skipping it would hide its fields.
    """
    valid_df = parse_files(files, StructType()).filter("size(documents) > 0")
    array_elements = F.from_json("content", "array<string>", STRICT_JSON_OPTIONS)
    json_strings = F.when(first_non_whitespace_char() == "[", array_elements).otherwise(
        F.array("content")
    )
    error_expr = (
        "raise_error('the fields of a document cannot be inferred in ' || file_name)"
    )
    return valid_df.select(
        "file_name", F.explode(json_strings).alias("text")
    ).selectExpr(f"coalesce(try_parse_json(text), {error_expr}) AS value")


def _get_outer_type(kind: DataType) -> str:
    return kind.simpleString().partition("<")[0]
