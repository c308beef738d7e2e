"""Backfill past runs of the daily job in a single pass over the landing files."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.errors import LakeError
from tracklake.functions.days import day_of
from tracklake.functions.documents import item_count
from tracklake.operators.flatten import flatten_tracks
from tracklake.operators.joins import lookup_join
from tracklake.plans.ingest import read_bronze_documents
from tracklake.schemas import BRONZE_SCHEMA, DAY, SILVER_SCHEMA
from tracklake.scratch import materialize, staged
from tracklake.sources.table import Table

COUNT_COLUMNS = (
    "files_read",
    "documents_read",
    "documents_inserted",
    "track_rows_added",
)
RUN_LIST_SCHEMA = (
    "array<struct<run_id: bigint, partition_day: string, "
    "started: bigint, covered: bigint, flagged: bigint>>"
)
# A run inserts a document unless an earlier run on the same day already read its id.
INSERT_CONDITION = (
    "id IS NULL OR covered IS NULL OR unix_micros(first_arrival) > covered"
)


@dataclass
class Run:
    """A past run of the daily job. Timestamps are epoch microseconds."""

    run_id: int
    partition_day: str
    started: int
    covered: (
        int | None
    )  # high-water mark: latest start time of earlier runs on the same day
    flagged: int | None = (
        None  # when a refresh flagged this run's documents as processed
    )


def backfill_runs(
    files: DataFrame, job_runs: DataFrame, bronze: Table, silver: Table
) -> DataFrame:
    """Backfill empty tables as if replaying the runs by ``run_id``, and return per-run counts.

    A run reads every file that had arrived by its start time. Arrival times alone determine which
    documents it inserts, so the files are parsed once and each table is written once, regardless
    of the number of runs.
    """
    if not (
        bronze.create(BRONZE_SCHEMA).read().isEmpty()
        and silver.create(SILVER_SCHEMA).read().isEmpty()
    ):
        raise LakeError("a backfill starts from empty tables; clear them first")
    dated_runs = job_runs.withColumn(DAY, day_of("started_at"))
    runs = _collect_ordered_runs(dated_runs)

    with staged(read_bronze_documents(bronze, files)) as parsed:
        first_arrivals = parsed.groupBy("id").agg(
            F.min("modified_at").alias("first_arrival")
        )
        documents = lookup_join(parsed, first_arrivals, ["id"], "left")
        report = materialize(_build_run_report(files, documents, dated_runs, runs))
        metrics_by_run = {row.run_id: row for row in report.collect()}
        _schedule_flags(
            runs,
            {run_id for run_id, row in metrics_by_run.items() if row.track_rows_added},
        )
        inserted = _explode_by_run(documents, runs).filter(INSERT_CONDITION)
        bronze.append(inserted.withColumn("datesilver", F.timestamp_micros("flagged")))
    silver.append(flatten_tracks(bronze.read()))

    for table, metric in ((bronze, "documents_inserted"), (silver, "track_rows_added")):
        if table.read().count() != sum(row[metric] for row in metrics_by_run.values()):
            raise LakeError(f"{table.path} does not hold the reported {metric}")
    return report


def _collect_ordered_runs(dated_runs: DataFrame) -> list[Run]:
    """Collect the run log to the driver in replay order. It has only a few rows per day."""
    runs, latest_start_by_day = [], {}
    run_log = dated_runs.select("run_id", DAY, F.unix_micros("started_at")).collect()
    for run_id, day, started in sorted(run_log):
        runs.append(Run(run_id, day, started, latest_start_by_day.get(day)))
        latest_start_by_day[day] = max(started, latest_start_by_day.get(day, started))
    return runs


def _schedule_flags(runs: Sequence[Run], runs_with_tracks: set[int]) -> None:
    """Set the time at which each run's documents are flagged as processed.

    A refresh that finds no items flags nothing, so its documents stay pending until one finds some.
    """
    flagged_at = None
    for run in reversed(runs):
        if run.run_id in runs_with_tracks:
            flagged_at = run.started
        run.flagged = flagged_at


def _explode_by_run(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Emit each row once for every run that started at or after its ``modified_at``."""
    all_runs = F.from_json(
        F.lit(json.dumps([asdict(run) for run in runs])), RUN_LIST_SCHEMA
    )
    eligible_runs = F.filter(
        all_runs, lambda run: run.started >= F.unix_micros("modified_at")
    )
    return df.select("*", F.inline(eligible_runs))


def _build_run_report(
    files: DataFrame, documents: DataFrame, dated_runs: DataFrame, runs: Sequence[Run]
) -> DataFrame:
    """Compute file, document and track counts for each run.

    Rows that arrive between consecutive run starts are treated alike, so they are pre-aggregated.
    """
    start_times = F.lit(sorted({run.started for run in runs})).cast("array<bigint>")

    def round_up_to_run_start(timestamp_col: str) -> Column:
        later_starts = F.filter(
            start_times, lambda start: start >= F.unix_micros(timestamp_col)
        )
        return F.timestamp_micros(F.get(later_starts, 0)).alias(timestamp_col)

    file_counts = files.groupBy(round_up_to_run_start("modified_at")).agg(
        F.count("*").alias("files_read")
    )
    id_placeholder = F.when(F.isnotnull("id"), "any").alias("id")
    document_counts = documents.groupBy(
        round_up_to_run_start("modified_at"),
        round_up_to_run_start("first_arrival"),
        id_placeholder,
    ).agg(F.count("*").alias("documents_read"), F.sum(item_count()).alias("n_items"))
    file_reads = _explode_by_run(file_counts, runs).select("run_id", DAY, "files_read")
    document_reads = _explode_by_run(document_counts, runs).selectExpr(
        "run_id",
        DAY,
        "documents_read",
        f"IF({INSERT_CONDITION}, documents_read, 0) AS documents_inserted",
        f"IF({INSERT_CONDITION}, n_items, 0) AS track_rows_added",
    )
    return (
        dated_runs.select("run_id", DAY)
        .unionByName(file_reads, allowMissingColumns=True)
        .unionByName(document_reads, allowMissingColumns=True)
        .groupBy("run_id", DAY)
        .agg(
            *(
                F.expr(f"coalesce(sum({metric}), 0) AS {metric}")
                for metric in COUNT_COLUMNS
            )
        )
    )
