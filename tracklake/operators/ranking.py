"""Top-N selection and row numbering per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.keys import hash_bucket, quote_identifier
from tracklake.operators.joins import lookup_join

TIE_SLOTS = 256


def top_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *, greatest: bool
) -> DataFrame:
    """Return the row with the greatest or least ``order_by`` values per key; nulls sort lowest."""
    agg_func = "max_by" if greatest else "min_by"
    values_sql = ", ".join(
        quote_identifier(column) for column in df.columns if column not in key_cols
    )
    top_row = F.expr(
        f"{agg_func}(struct({values_sql}), struct({', '.join(order_by)})) AS _best"
    )
    return df.groupBy(*key_cols).agg(top_row).select(*key_cols, "_best.*")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every task before the shuffle, so a skewed group contributes only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def row_number_per_group(
    df: DataFrame, group_col: str, count_expr: Column, member_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number within each group by ascending ``count_expr``.

    Ties follow a deterministic pseudo-random order of ``member_col`` that is the same in every
    group. Each group is bucketed by count and member hash. Only the bucket sizes are shuffled to a
    single task, and counts that sum to n have at most sqrt(2n) distinct values.
    """
    bucket_cols = [group_col, "_count", "_slot"]
    bucketed = df.withColumns(
        {"_count": count_expr, "_slot": hash_bucket(member_col, slots=TIE_SLOTS)}
    )
    bucket_sizes = bucketed.groupBy(*bucket_cols).agg(F.count("*").alias("_size"))
    running_total = F.sum("_size").over(
        Window.partitionBy(group_col).orderBy("_count", "_slot")
    )
    offsets = bucket_sizes.select(
        *bucket_cols, (running_total - F.col("_size")).alias("_offset")
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(member_col)
    )
    numbered = lookup_join(
        bucketed.withColumn(output_col, bucket_row_number),
        offsets,
        bucket_cols,
        match_nulls=True,
    )
    return numbered.selectExpr(*df.columns, f"_offset + {output_col} AS {output_col}")


def plurality_vote(votes: DataFrame, key_col: str) -> DataFrame:
    """Return the ``label`` with the most total ``votes`` per key; ties go to the smallest label."""
    totals = votes.groupBy(key_col, "label").agg(F.expr("sum(votes) AS votes"))
    return totals.groupBy(key_col).agg(
        F.expr("min_by(label, struct(-votes, label)) AS label")
    )
