"""Track and resolve rows a refresh rejects because multiple source rows match one target key."""

from pyspark.sql import DataFrame

from tracklake.operators.joins import lookup_join, anti_join
from tracklake.operators.merge import (
    LOAD_ID,
    MergeMetrics,
    write_side_table,
    side_table,
    upsert,
)
from tracklake.operators.ranking import top_row_per_key
from tracklake.schemas import SILVER_SCHEMA, SILVER_KEY
from tracklake.scratch import broadcast_if_small, staged
from tracklake.sources.table import Table

RESOLVED_LOADS_FILE = "_settled_loads.txt"
REJECTION_KEY = ("rejecting_load", *SILVER_KEY)


def rejected_rows_table(silver: Table) -> Table:
    """Return the side table that stores rows rejected by refreshes."""
    return side_table(silver, "rejected")


def mark_rejections_superseded(
    silver: Table, incoming_keys: DataFrame, load_id: str
) -> None:
    """Mark other loads' unresolved rejections as superseded where this load has the same key."""
    if load_ids := _unresolved_loads(silver) - {load_id}:
        unresolved_keys = (
            _read_rejections(silver, load_ids).select(*REJECTION_KEY).distinct()
        )
        superseded = lookup_join(
            incoming_keys, broadcast_if_small(unresolved_keys), SILVER_KEY
        )
        write_side_table(side_table(silver, "retired"), superseded.distinct(), load_id)


def resolve_rejected(silver: Table) -> MergeMetrics:
    """Upsert the most popular rejected row for each unresolved key.

    Rows superseded by a later refresh are excluded. The side table is kept as an audit trail, and
    resolved loads are checkpointed, so the operation is idempotent.
    """
    with silver.require(SILVER_SCHEMA).locked() as silver:
        if not (load_ids := _unresolved_loads(silver)):
            return MergeMetrics()
        candidates, superseded = _read_rejections(silver, load_ids), side_table(
            silver, "retired"
        )
        if superseded.exists():
            candidates = anti_join(candidates, superseded.read(), REJECTION_KEY)
        with staged(
            top_row_per_key(candidates, SILVER_KEY, ["popularity_track"], greatest=True)
        ) as updates:
            metrics = upsert(silver, updates, SILVER_KEY)
        rejected = rejected_rows_table(silver)
        rejected.location.child(RESOLVED_LOADS_FILE).write_text(
            "\n".join(rejected.partitions())
        )
    return metrics


def _unresolved_loads(silver: Table) -> set[str]:
    rejected = rejected_rows_table(silver)
    return rejected.partitions() - set(
        rejected.location.child(RESOLVED_LOADS_FILE).read_lines()
    )


def _read_rejections(silver: Table, load_ids: set[str]) -> DataFrame:
    return (
        rejected_rows_table(silver)
        .read(load_ids)
        .withColumnRenamed(LOAD_ID, "rejecting_load")
    )
