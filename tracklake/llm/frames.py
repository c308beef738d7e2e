"""DataFrame and Column helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.joins import lookup_join
from tracklake.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PREFIX_SUM_STRIDE = 128


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return df.select(F.struct("*").alias("row"), *alias_columns(temp_columns))


def unpack_columns(packed_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Unpack the ``row`` struct and append the results, replacing columns of the same name."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in names),
        *alias_columns(result_columns)
    )


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def utf8_bytes(text_column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")


def word_count(text_column: str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it for each array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def running_totals(array_col: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Sums of fixed-size blocks are computed once to avoid quadratic cost on long arrays.
    """

    def sum_slice(values: Column, offset: Column, length: Column) -> Column:
        sliced = F.slice(values, offset + 1, length)
        return F.aggregate(sliced, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def get_block_index(index: Column) -> Column:
        return (index / PREFIX_SUM_STRIDE).cast("int")

    def accumulate(values: Column) -> Column:
        def sum_prefix(block_sums: Column, index: Column) -> Column:
            index_in_block = index % PREFIX_SUM_STRIDE
            preceding_sum = sum_slice(block_sums, F.lit(0), get_block_index(index))
            return preceding_sum + sum_slice(
                values, index - index_in_block, index_in_block + 1
            )

        block_sums = F.transform(
            F.sequence(F.lit(0), get_block_index(F.size(values))),
            lambda block: sum_slice(
                values, block * PREFIX_SUM_STRIDE, F.lit(PREFIX_SUM_STRIDE)
            ),
        )
        return evaluate_once(
            block_sums,
            lambda sums: F.transform(values, lambda _, index: sum_prefix(sums, index)),
        )

    return evaluate_once(array_col, accumulate)


def bounded_sample(df: DataFrame, sample_hash: Column, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows, selected and ordered deterministically by ``sample_hash``.

    Rows are prefiltered within each partition, so only about twice the limit is shuffled.
    """
    candidates_df = df.filter(
        F.pmod(sample_hash, F.lit(max(df.count(), 1))) < 2 * limit
    )
    return candidates_df.orderBy(sample_hash).limit(limit)


def with_row_number(
    df: DataFrame, group_keys: Sequence[str], order_by: Column | str, output_column: str
) -> DataFrame:
    """Add a zero-based row number within each group. ``order_by`` must have no ties.

    The sort range-partitions the rows, so a large group can span several partitions. Only the
    group's per-partition row counts are shuffled to a single task.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.sort(*group_keys, order_by).withColumns(position_columns)
    )
    join_keys = [*group_keys, "_range"]
    partition_stats_df = sorted_df.groupBy(*join_keys).agg(
        F.expr("count(*) AS _size"), F.expr("max(_place) AS _last")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_keys).orderBy("_range")
    )
    offsets_df = partition_stats_df.select(
        *join_keys, (cumulative_count - 1 - F.col("_last")).alias("_shift")
    )
    joined_df = lookup_join(sorted_df, offsets_df, join_keys, match_nulls=True)
    return joined_df.select(*df.columns, F.expr("_place + _shift").alias(output_column))
