"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.keys import all_not_null, hash_bucket, quote_identifier

BLOCK_SIZE = 256


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup_df`` with few rows per key.

    Spark broadcasts the lookup side if it is small enough. Otherwise adaptive query execution (AQE)
    splits a skewed key across tasks, but only if both sides are shuffled for this join alone and
    nothing downstream relies on that partitioning. A plain equi-join next to an aggregation on the
    same key breaks that condition. Null-safe equality is hashed differently, so it always meets it.

    Null keys never match unless ``match_nulls`` is set.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(*on))
    aliases = {column: f"_lookup_{index}" for index, column in enumerate(on)}
    condition = " AND ".join(
        f"{quote_identifier(column)} <=> {alias}" for column, alias in aliases.items()
    )
    joined = df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def matched(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose key is in ``right`` (a semi join). Null keys never match."""
    return lookup_join(left, right.select(*key).distinct(), key, "left_semi")


def anti_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], *, match_nulls: bool = False
) -> DataFrame:
    """Return the ``left`` rows whose key is not in ``right``, preserving duplicates."""
    return lookup_join(
        left, right.select(*key).distinct(), key, "left_anti", match_nulls=match_nulls
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Inner join with salting, for keys whose output may be far larger than both inputs.

    AQE sees only input sizes and would process such a key in a single task. Instead, the ``right``
    rows for each key are salted into blocks, and the ``left`` rows are replicated once per block.
    """
    n_blocks = right.groupBy(on).agg(
        F.expr(f"CAST(ceil(count(*) / {block_size}) AS INT) AS _n")
    )
    salt = hash_bucket(*right.columns, slots=F.col("_n")).alias("_block")
    salted = lookup_join(right, n_blocks, [on]).select(*right.columns, salt)
    replicated = lookup_join(left, n_blocks, [on]).selectExpr(
        *left.columns, "explode(sequence(0, _n - 1)) AS _block"
    )
    return lookup_join(
        repartition_for_fanout(replicated, *replicated.columns), salted, [on, "_block"]
    ).drop("_block")


def repartition_for_fanout(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition before a fan-out, with a fixed count so AQE cannot coalesce small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )
