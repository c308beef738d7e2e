"""Column expressions for identifiers, null checks, hashing and lookups."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier. Inferred field names may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return F.expr(
        " AND ".join(f"{quote_identifier(column)} IS NOT NULL" for column in columns)
    )


def hash_bucket(*columns: Column | str, slots: Column | int) -> Column:
    """Hash the columns to a bucket in ``[0, slots)``. Deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), slots).cast("int")


def lookup_value(column: str, mapping: Mapping[str, object]) -> Column:
    """Look up a column's value in a small mapping, returning null for missing keys."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col(column)
    ]


def set_fingerprint(column: str) -> Column:
    """Aggregate a set of distinct values into a 128-bit fingerprint without collecting them."""
    return F.struct(
        F.bit_xor(F.xxhash64(F.lit(1), column)).alias("high"),
        F.bit_xor(F.xxhash64(F.lit(2), column)).alias("low"),
    )
