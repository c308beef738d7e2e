"""Upsert batches of flattened rows from earlier runs into silver."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.keys import all_not_null
from tracklake.operators.conform import conform_to_schema, require_compatible
from tracklake.operators.merge import overwrite_matches
from tracklake.operators.sifting import split_by_bloom_filter, split_by_match
from tracklake.schemas import DAY, SILVER_SCHEMA, SILVER_KEY
from tracklake.scratch import staged
from tracklake.sources.table import Table

logger = logging.getLogger(__name__)


def upsert_batches(batches: DataFrame, silver: Table, refusals: Table) -> list[int]:
    """Upsert the batches in ``run_id`` order and return the ids of the rejected runs.

    A whole batch is rejected if several of its rows match a row that exists once earlier batches
    are applied. Its conflicting keys are written to ``refusals``, partitioned by ``run_id``.
    Columns missing from the batches keep their values; columns missing from silver are dropped.

    Batches are validated on keys alone. All accepted batches are then applied in a single write, so
    each affected day is rewritten once and no batch is ever partially applied.
    """
    require_compatible(silver.require(SILVER_SCHEMA).schema(), batches.schema)
    with silver.locked() as silver:
        return _upsert_locked(batches, silver, refusals)


def _upsert_locked(batches: DataFrame, silver: Table, refusals: Table) -> list[int]:
    run_days = batches.select("run_id", DAY).distinct().collect()
    with staged(
        _overlapping_keys(batches, silver.read({day for _, day in run_days}))
    ) as overlaps:
        rejected_runs = _find_rejected_runs(overlaps)
        accepted_runs = F.array_except(
            "arrivals.run_id", F.lit(rejected_runs).cast("array<bigint>")
        )
        overlaps = overlaps.withColumn("accepted", accepted_runs)
        if rejected_runs:
            conflicts = _duplicate_keys_per_batch(overlaps).filter(
                "stored OR array_min(accepted) < run_id"
            )
            conflicts = conflicts.select("run_id", *SILVER_KEY, "incoming_rows")
            refusals.create(conflicts.schema).replace_partitions(conflicts)
            logger.warning(
                "refused runs %s; their clashing keys are in %s",
                rejected_runs,
                refusals.path,
            )
        if days := {day for run_id, day in run_days if run_id not in rejected_runs}:
            _apply_batches(
                batches.filter(~F.col("run_id").isin(rejected_runs)),
                overlaps,
                silver,
                days,
            )
    return rejected_runs


def _overlapping_keys(batches: DataFrame, target: DataFrame) -> DataFrame:
    """Return batch keys found in ``target`` or several batches, with one array entry per batch."""
    candidate_keys, _ = split_by_bloom_filter(
        target.select(*SILVER_KEY), batches, SILVER_KEY
    )
    target_keys = candidate_keys.distinct()
    return (
        batches.filter(all_not_null(*SILVER_KEY))
        .groupBy(*SILVER_KEY, "run_id")
        .agg(F.count("*").alias("incoming_rows"))
        .groupBy(*SILVER_KEY)
        .agg(F.expr("collect_list(struct(run_id, incoming_rows)) AS arrivals"))
        .join(target_keys.withColumn("stored", F.lit(True)), list(SILVER_KEY), "left")
        .fillna({"stored": False})
        .filter("stored OR size(arrivals) > 1")
    )


def _duplicate_keys_per_batch(overlaps: DataFrame) -> DataFrame:
    """Return one row per overlapping key and batch in which that key is duplicated."""
    return overlaps.selectExpr("*", "inline(arrivals)").filter("incoming_rows > 1")


def _find_rejected_runs(overlaps: DataFrame) -> list[int]:
    """Return runs with a duplicate key that already exists in silver or an earlier accepted run.

    Silver is represented by a null prior run id.
    """
    prior_runs_sql = (
        "IF(stored, array(NULL), filter(arrivals.run_id, earlier -> earlier < run_id))"
    )
    conflicts = (
        _duplicate_keys_per_batch(overlaps)
        .selectExpr("run_id", f"explode({prior_runs_sql})")
        .distinct()
    )
    rejected_runs = set()
    for run_id, prior_run_id in sorted(conflicts.collect(), key=lambda row: row.run_id):
        if prior_run_id not in rejected_runs:
            rejected_runs.add(run_id)
    return sorted(rejected_runs)


def _apply_batches(
    source: DataFrame, overlaps: DataFrame, silver: Table, days: set[str]
) -> None:
    """Insert each new key's rows from its first batch, then update each key from its last batch."""
    runs_by_key = overlaps.filter("size(accepted) > IF(stored, 0, 1)").selectExpr(
        *SILVER_KEY,
        "IF(stored, NULL, array_min(accepted)) AS _inserting_run",
        "array_max(accepted) AS _last_run",
    )
    with split_by_match(source, runs_by_key, SILVER_KEY) as (
        overlapping_rows,
        new_rows,
    ):
        inserts = new_rows, overlapping_rows.filter("run_id = _inserting_run")
        target = silver.read(days)
        for insert_df in inserts:
            target = target.union(conform_to_schema(insert_df, target.schema))
        updates = overlapping_rows.filter("run_id = _last_run")
        silver.replace_partitions(overwrite_matches(target, updates, SILVER_KEY))
