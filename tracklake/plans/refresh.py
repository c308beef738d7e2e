"""Bronze to silver: flatten pending documents, upsert their tracks, then flag them as processed."""

import hashlib
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.documents import is_pending, item_count
from tracklake.operators import merge
from tracklake.operators.flatten import flatten_tracks, track_keys
from tracklake.operators.joins import lookup_join
from tracklake.plans.rejections import rejected_rows_table, mark_rejections_superseded
from tracklake.schemas import BRONZE_SCHEMA, DAY, SILVER_SCHEMA, SILVER_KEY
from tracklake.scratch import broadcast_if_small, materialize, cleanup_scope
from tracklake.session import run_concurrently
from tracklake.sources.table import Table

# Data files are immutable and every write uses new file names, so a file identifies its rows.
FILE_KEY = (DAY, "_file")
# Checkpoint in bronze's folder: each day that had no pending rows, with its version at that time.
FINISHED_DAYS_FILE = "_finished_days.txt"
# Checkpoint in silver's folder: loads whose documents are merged but not yet flagged as processed.
UNFLAGGED_LOADS_FILE = "_unflagged_load.txt"


@dataclass(frozen=True)
class Backlog:
    """Snapshot of one refresh's pending documents. Later ingests are left for the next refresh."""

    documents: DataFrame
    files: DataFrame  # data files containing the pending documents
    days: frozenset[str]
    days_with_items: frozenset[str]
    versions: dict[
        str, str
    ]  # version of every bronze partition, captured just before the read


def refresh_silver(
    bronze: Table, silver: Table, run_time: datetime
) -> merge.MergeMetrics | None:
    """Merge all pending documents into silver. Returns None without writing if none has items.

    Multiple source rows matching one target key are rejected into ``rejected_rows_table(silver)``.
    Bronze is flagged as processed last, so rerunning recovers from a failure at any step.
    """
    bronze.require(BRONZE_SCHEMA)
    with silver.require(
        SILVER_SCHEMA
    ).require_no_stream().locked() as silver, cleanup_scope():
        backlog = read_backlog(bronze)
        if not backlog.days_with_items:
            return None
        metrics = merge_backlog(backlog, silver)
        flag_processed(backlog, bronze, run_time)
        silver.location.child(UNFLAGGED_LOADS_FILE).write_text("")
    return metrics


def read_backlog(bronze: Table) -> Backlog:
    """Return a snapshot of the currently pending documents.

    Partitions that are unchanged since a refresh completed them are skipped. In the others, Parquet
    statistics let the scan skip row groups without pending documents.
    """
    versions = bronze.versions()
    finished = set(bronze.location.child(FINISHED_DAYS_FILE).read_lines())
    days_to_scan = [
        day for day, version in versions.items() if f"{day} {version}" not in finished
    ]
    pending = _with_file(bronze, days_to_scan).filter(is_pending())
    files = materialize(
        pending.groupBy(*FILE_KEY).agg(F.max(item_count()).alias("items"))
    )
    max_items_by_day = dict(files.coalesce(1).groupBy(DAY).max("items").collect())
    return Backlog(
        documents=pending.filter(F.col(DAY).isin(sorted(max_items_by_day))),
        files=files.drop("items"),
        days=frozenset(max_items_by_day),
        days_with_items=frozenset(
            day for day, max_items in max_items_by_day.items() if max_items
        ),
        versions=versions,
    )


def merge_backlog(backlog: Backlog, silver: Table) -> merge.MergeMetrics:
    """Upsert the backlog's tracks into silver.

    Rows with a null id never match, so merging them twice would create duplicates. Merged files are
    therefore checkpointed, and a refresh that restarts before bronze is flagged skips them.
    """
    checkpoint = silver.location.child(UNFLAGGED_LOADS_FILE)
    merged_files = merge.side_table(silver, "merged_files")
    partition_versions = sorted((day, backlog.versions[day]) for day in backlog.days)
    load_id = hashlib.sha256(str(partition_versions).encode()).hexdigest()[:16]
    documents, attempt = backlog.documents, 0
    if unflagged_loads := checkpoint.read_lines():
        if unflagged_loads[-1] == load_id:
            return merge.MergeMetrics()
        attempt = len(unflagged_loads)
        already_merged = broadcast_if_small(merged_files.read([str(attempt - 1)]))
        documents = lookup_join(documents, already_merged, FILE_KEY, "left_anti")
    keys = track_keys(documents)
    mark_rejections_superseded(silver, keys, load_id)
    upsert = partial(
        merge.upsert,
        silver,
        flatten_tracks(documents),
        SILVER_KEY,
        backlog.days_with_items,
        on_ambiguous=lambda df: merge.write_side_table(
            rejected_rows_table(silver), df, load_id
        ),
        row_keys=keys,
    )
    record_merged_files = partial(
        merge.write_side_table, merged_files, backlog.files, str(attempt)
    )
    metrics, _ = run_concurrently(silver.spark, [upsert, record_merged_files])
    checkpoint.write_text("\n".join([*unflagged_loads, load_id]))
    return metrics


def flag_processed(backlog: Backlog, bronze: Table, run_time: datetime) -> None:
    """Set ``datesilver`` on the backlog's documents only.

    Only the backlog's partitions are rewritten, without a shuffle. Documents ingested since the
    backlog was read stay pending, and bronze is locked against further ingests during the rewrite.
    """
    with bronze.locked() as bronze:
        versions = bronze.versions()
        unchanged_days = {day for day, _ in versions.items() & backlog.versions.items()}
        existing, processed_at = _with_file(
            bronze, versions.keys() & backlog.days
        ), F.lit(run_time)
        if not backlog.days <= unchanged_days:
            processed_files = broadcast_if_small(
                backlog.files.withColumn("_flag", processed_at)
            )
            existing, processed_at = lookup_join(
                existing, processed_files, FILE_KEY, "left"
            ), F.col("_flag")
        bronze.replace_partitions(
            existing.withColumn("datesilver", F.coalesce("datesilver", processed_at))
        )
        versions |= {
            day: version
            for day, version in bronze.versions().items()
            if day in backlog.days
        }
        finished = (f"{day} {versions[day]}" for day in unchanged_days)
        bronze.location.child(FINISHED_DAYS_FILE).write_text("\n".join(finished))


def _with_file(bronze: Table, existing_days: Collection[str]) -> DataFrame:
    file_name = F.col("_metadata.file_name") if existing_days else F.lit("")
    return bronze.read(existing_days).withColumn("_file", file_name)
