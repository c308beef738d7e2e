"""Keyed inserts and upserts for partitioned tables.

Every merge key includes the table's partition column, so a merge reads only the partitions of the
incoming rows and rewrites only those in which an existing row changes. As in SQL, a key containing
a null never matches. A merge acquires the table lock before its first read and holds it throughout.
"""

from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.errors import AmbiguousMatchError
from tracklake.functions.keys import all_not_null, quote_identifier
from tracklake.operators.conform import conform_to_schema
from tracklake.operators.joins import lookup_join, anti_join
from tracklake.operators.ranking import top_row_per_key
from tracklake.operators.sifting import (
    bloom_left_join,
    split_by_key_presence,
    split_by_match,
)
from tracklake.scratch import broadcast_if_small, staged
from tracklake.session import run_concurrently
from tracklake.sources.table import Table

LOAD_ID = "load_id"


@dataclass(frozen=True)
class MergeMetrics:
    """Counts of incoming rows that updated an existing key or were rejected as ambiguous."""

    updated: int = 0
    rejected: int = 0


def insert(table: Table, rows: DataFrame, partitions: Collection[str]) -> None:
    """Insert rows that belong to ``partitions``.

    A new partition is published atomically by renaming its fully written directory.
    """
    with table.locked() as table:
        if table.partitions().isdisjoint(partitions):
            table.replace_partitions(rows)
        else:
            table.append(rows)


def insert_new(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    partitions: Collection[str] | None = None,
) -> None:
    """Insert rows with new keys, including duplicates, without modifying existing files.

    Pass ``partitions``, if known, to avoid an extra scan of ``rows``.
    """
    partitions = _resolve_partitions(table, rows, key, partitions)
    with table.locked() as table:
        if existing_partitions := table.partitions().intersection(partitions):
            rows = anti_join(rows, table.read(existing_partitions), key)
        insert(table, rows, partitions)


def raise_on_ambiguous(ambiguous: DataFrame) -> None:
    """Abort the upsert before anything is written. This is the default ``on_ambiguous`` handler."""
    raise AmbiguousMatchError(
        f"{ambiguous.count()} incoming rows compete for stored keys"
    )


def upsert(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    partitions: Collection[str] | None = None,
    on_ambiguous: Callable[[DataFrame], None] = raise_on_ambiguous,
    row_keys: DataFrame | None = None,
) -> MergeMetrics:
    """Update existing rows that match exactly one incoming row, and insert all unmatched rows.

    If several incoming rows match an existing key, they are passed to ``on_ambiguous`` before any
    write; if it returns, that key is left unchanged. Rows in new partitions skip the joins. Inserts
    all happen in the final write and updates are idempotent, so a failed upsert is safe to retry.

    ``rows`` is read more than once and must not be derived from the table. Pass ``row_keys`` if
    the key of each row can be computed more cheaply than by reading ``rows``.
    """
    partitions = _resolve_partitions(table, rows, key, partitions)
    with table.locked() as table, ExitStack() as stack:
        if not (existing_partitions := table.partitions().intersection(partitions)):
            insert(table, rows, partitions)
            return MergeMetrics()

        in_existing = F.col(table.partition_column).isin(sorted(existing_partitions))
        incoming = (rows if row_keys is None else row_keys).filter(in_existing)
        matched_keys = stack.enter_context(
            staged(_matched_keys(incoming, table.read(existing_partitions), key))
        )
        metrics, updated_partitions = _summarize_matches(
            matched_keys, table.partition_column
        )
        if not (metrics.updated or metrics.rejected):
            table.append(rows)
            return metrics

        # A one-to-one match that supplies every column can replace the existing row without a join.
        retained, is_one_to_one = table.read(updated_partitions), F.expr(
            "_arrivals = 1 AND _stored = 1"
        )
        replace_keys = matched_keys.filter(is_one_to_one)
        if can_replace := bool(updated_partitions) and _has_columns(
            rows, retained.columns
        ):
            _, retained = stack.enter_context(
                split_by_key_presence(retained, replace_keys, key)
            )
        keys_to_join = (
            matched_keys.filter(~is_one_to_one) if can_replace else matched_keys
        ).drop("_stored")

        matches, remaining = stack.enter_context(
            split_by_match(rows.filter(in_existing), keys_to_join, key)
        )
        inserts = remaining.union(rows.filter(~in_existing))
        updates = matches.filter("_arrivals = 1")
        tasks = [partial(overwrite_matches, retained, updates, key)]
        if metrics.rejected:
            tasks.append(
                partial(on_ambiguous, matches.filter("_arrivals > 1").drop("_arrivals"))
            )
        rewritten, *_ = run_concurrently(table.spark, tasks)
        if updated_partitions == existing_partitions:
            table.replace_partitions(
                conform_to_schema(inserts, rewritten.schema).union(rewritten)
            )
            return metrics
        # Append to insert-only partitions instead of rewriting them.
        if can_replace:
            replacements, inserts = stack.enter_context(
                split_by_key_presence(inserts, replace_keys, key)
            )
            rewritten = conform_to_schema(replacements, rewritten.schema).union(
                rewritten
            )
        if updated_partitions:
            table.replace_partitions(rewritten)
        table.append(inserts)
        return metrics


def upsert_top_per_key(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    greatest: bool,
) -> None:
    """Upsert rows, keeping the one with the greatest (or least) ``order_by`` values per key.

    The operation is idempotent and independent of load order. Only existing rows that match an
    incoming key are compared, and a partition is rewritten only if one of its rows is replaced.
    """
    partitions = _resolve_partitions(table, rows, key, None)
    candidates = top_row_per_key(rows, key, order_by, greatest=greatest)
    sort_key = f"struct({', '.join(order_by)})"
    agg_func, comparison_op = ("max", ">") if greatest else ("min", "<")
    with table.locked() as table:
        if table.partitions().isdisjoint(partitions):
            insert(table, table.in_full_files(candidates), partitions)
            return
        incoming_keys = broadcast_if_small(rows.select(*key).distinct())
        existing = lookup_join(table.read(partitions), incoming_keys, key, "left_semi")
        existing_top = existing.groupBy(*key).agg(
            F.expr(f"{agg_func}({sort_key}) AS _held")
        )
        joined = candidates.join(existing_top, list(key), "left")
        changes = joined.filter(f"_held IS NULL OR {sort_key} {comparison_op} _held")
        with staged(table.in_full_files(changes)) as changes:
            updated_partitions = sorted(
                table.partitions_of(changes.filter("_held IS NOT NULL"))
            )
            in_updated = F.col(table.partition_column).isin(updated_partitions)
            if updated_partitions:
                replacements = changes.filter(in_updated)
                replace_keys = broadcast_if_small(replacements.select(*key))
                retained = lookup_join(
                    table.read(updated_partitions), replace_keys, key, "left_anti"
                )
                table.replace_partitions(
                    retained.union(conform_to_schema(replacements, retained.schema))
                )
            table.append(changes.filter(~in_updated))


def overwrite_matches(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``stored`` with ``updates`` applied to the rows that match on ``key``.

    ``updates`` must have at most one row per key. Columns missing from it keep their stored values.
    """
    source_columns = {column.lower() for column in updates.columns}
    update_columns = [
        quote_identifier(c)
        for c in stored.columns
        if c.lower() in source_columns and c not in key
    ]
    new_values = f"struct({', '.join(update_columns)}) AS _new"
    packed_updates = conform_to_schema(updates, stored.schema).selectExpr(
        *key, new_values
    )
    merge_exprs = {
        column: f"IF(_new IS NULL, {column}, _new.{column})"
        for column in update_columns
    }
    return bloom_left_join(stored, packed_updates, key).selectExpr(
        *(
            f"{merge_exprs.get(column, column)} AS {column}"
            for column in map(quote_identifier, stored.columns)
        )
    )


def side_table(table: Table, suffix: str) -> Table:
    """Return the side table for one category of rows that cannot be loaded into ``table``."""
    return Table(table.spark, f"{table.path}_{suffix}", LOAD_ID)


def write_side_table(side: Table, rows: DataFrame, load_id: str) -> None:
    """Write rows to a side table partitioned by load ID.

    Rerunning a load overwrites its own partition, so retries do not create duplicates.
    """
    load_df = rows.withColumn(LOAD_ID, F.lit(load_id))
    side = side.evolve(load_df.schema) if side.exists() else side.create(load_df.schema)
    side.replace_partitions(side.in_full_files(load_df))


def _matched_keys(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys present on both sides, with row counts in ``_arrivals`` and ``_stored``."""
    return (
        rows.selectExpr(*key, "true AS arriving")
        .union(stored.selectExpr(*key, "false"))
        .filter(all_not_null(*key))
        .groupBy(*key)
        .agg(
            F.expr("count_if(arriving) AS _arrivals"),
            F.expr("count_if(NOT arriving) AS _stored"),
        )
        .filter("_arrivals > 0 AND _stored > 0")
    )


def _has_columns(rows: DataFrame, columns: Sequence[str]) -> bool:
    return set(map(str.lower, columns)) <= set(map(str.lower, rows.columns))


def _summarize_matches(
    matched_keys: DataFrame, partition_column: str
) -> tuple[MergeMetrics, set[str]]:
    """Return the merge metrics for the matched keys and the partitions that contain updates."""
    partition_stats = (
        matched_keys.groupBy(partition_column)
        .agg(
            F.expr("count_if(_arrivals = 1) AS updated"),
            F.expr("sum(_arrivals) AS matched"),
        )
        .collect()
    )
    n_updated = sum(row.updated for row in partition_stats)
    metrics = MergeMetrics(
        n_updated, rejected=sum(row.matched for row in partition_stats) - n_updated
    )
    return metrics, {row[partition_column] for row in partition_stats if row.updated}


def _resolve_partitions(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    partitions: Collection[str] | None,
) -> Collection[str]:
    if table.partition_column not in key:
        raise ValueError(
            f"the key must include the partition column {table.partition_column}"
        )
    return table.partitions_of(rows) if partitions is None else partitions
