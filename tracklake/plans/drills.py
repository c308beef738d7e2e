"""Recovery drills: deliberately interrupt a job, check what readers see, then complete the job.

Run them in a sandbox to verify that a cluster's storage provides the guarantees the jobs rely on.
"""

from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tracklake.errors import LakeError
from tracklake.lake import Lake
from tracklake.operators.conform import conform_to_schema
from tracklake.plans.ingest import ingest_bronze
from tracklake.plans.refresh import (
    flag_processed,
    merge_backlog,
    read_backlog,
    refresh_silver,
)
from tracklake.schemas import DAY
from tracklake.sources.table import Table

STOP_MESSAGE = "stopped on purpose by a recovery drill"


class FailingWriteTable(Table):
    """A day-partitioned table whose writes fail after the last task has written its rows."""

    def writer(self, df: DataFrame) -> DataFrameWriter:
        # Inject the failure with a sentinel row whose day value sorts after all real days.
        sentinel = self.spark.range(1, numPartitions=1).select(
            F.lit(STOP_MESSAGE).alias(DAY)
        )
        n_partitions = max(df.rdd.getNumPartitions(), 1)
        sorted_df = (
            df.union(conform_to_schema(sentinel, df.schema))
            .coalesce(n_partitions)
            .sortWithinPartitions(DAY)
        )
        first_col = df.columns[0]
        fail_on_sentinel = F.when(
            F.col(DAY) == STOP_MESSAGE, F.raise_error(STOP_MESSAGE)
        )
        return super().writer(
            sorted_df.withColumn(
                first_col, fail_on_sentinel.otherwise(F.col(first_col))
            )
        )


def restart_ingest(lake: Lake, run_time: datetime) -> None:
    """Fail an ingest during its write, then rerun it."""
    bronze = lake.bronze
    versions_before = bronze.versions()
    try:
        ingest_bronze(
            lake.landing, FailingWriteTable(lake.spark, bronze.path), run_time
        )
    except PySparkException as error:
        if STOP_MESSAGE not in str(error):
            raise
    if bronze.versions() != versions_before:
        raise LakeError(f"readers of {bronze.path} can see an unfinished write")
    ingest_bronze(lake.landing, bronze, run_time)


def restart_refresh(lake: Lake, run_time: datetime) -> None:
    """Interrupt a refresh between writing silver and flagging bronze, then rerun it."""
    bronze, silver = lake.bronze, lake.silver
    backlog = read_backlog(bronze)
    merge_backlog(backlog, silver)
    if bronze.versions() != backlog.versions:
        raise LakeError(f"{bronze.path} changed although it was not flagged")
    refresh_silver(bronze, silver, run_time)


def refresh_during_ingest(lake: Lake, run_time: datetime) -> None:
    """Run an ingest after a refresh has read bronze but before it flags documents as processed."""
    bronze = lake.bronze
    backlog = read_backlog(bronze)
    merge_backlog(backlog, lake.silver)
    ingest_bronze(lake.landing, bronze, run_time)
    if backlog.days_with_items:
        flag_processed(backlog, bronze, run_time)
