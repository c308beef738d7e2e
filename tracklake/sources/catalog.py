"""Catalog registration of external tables, so users and tools can query the lake with SQL."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.errors import LakeError
from tracklake.functions.keys import quote_identifier
from tracklake.sources.filesystem import Location
from tracklake.sources.table import Table


def qualify_table_name(database: str, table_name: str) -> str:
    """Return the qualified table name, quoted for use in SQL."""
    return f"{quote_identifier(database)}.{quote_identifier(table_name)}"


def register(
    table: Table, database: str, table_name: str, database_location: str
) -> None:
    """Register an external table in the catalog, creating the database and table if needed.

    No data is copied or rewritten. Registration is idempotent; calling it again syncs the catalog
    with any partition or schema changes in storage.
    """
    spark, schema = table.spark, table.schema()
    qualified_name = qualify_table_name(database, table_name)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {_quote_sql_string(database_location)}"
    )
    if spark.catalog.tableExists(qualified_name):
        _require_same_location(table, qualified_name)
        stored_types = {field.name: field.dataType.simpleString() for field in schema}
        if dict(spark.table(qualified_name).dtypes) != stored_types:
            spark.sql(f"DROP TABLE {qualified_name}")
    partition_clause = (
        f"PARTITIONED BY ({table.partition_column})" if table.partition_column else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema.toDDL()}) "
        f"USING parquet {partition_clause} LOCATION {_quote_sql_string(table.path)}"
    )
    if table.partition_column:
        spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(qualified_name)


def describe_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Return the name, outer type and partition flag of each top-level column in a catalog table."""
    description_df = spark.sql(f"DESCRIBE TABLE {qualified_name}").filter(
        "NOT startswith(col_name, '# ')"
    )
    columns_df = description_df.selectExpr(
        "col_name AS column_name", "substring_index(data_type, '<', 1) AS data_type"
    )
    # DESCRIBE TABLE lists partition columns a second time, in a separate section.
    return columns_df.groupBy("column_name", "data_type").agg(
        F.expr("count(*) > 1 AS is_partition")
    )


def _require_same_location(table: Table, qualified_name: str) -> None:
    """Raise unless the entry is an external table at ``table.path``, so dropping it keeps the data."""
    metadata = json.loads(
        table.spark.sql(f"DESCRIBE EXTENDED {qualified_name} AS JSON").first()[0]
    )
    location = Location.of(table.spark, metadata["location"])
    if metadata["type"] != "EXTERNAL" or str(location) != table.path:
        raise LakeError(
            f"{qualified_name} already names something other than {table.path}"
        )


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
