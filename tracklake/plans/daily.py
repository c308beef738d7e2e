"""End-to-end jobs that load a lake from its landing folder through bronze to silver."""

import logging
from datetime import datetime

from pyspark.sql import functions as F

from tracklake.functions.days import run_day
from tracklake.lake import Lake
from tracklake.operators.conform import conform_to_schema
from tracklake.operators.flatten import flatten_tracks
from tracklake.plans.ingest import (
    read_bronze_documents,
    ingest_bronze,
    add_ingest_metadata,
)
from tracklake.plans.refresh import flag_processed, read_backlog, refresh_silver
from tracklake.schemas import BRONZE_SCHEMA, DAY, DIRECT_BRONZE_SCHEMA, SILVER_SCHEMA
from tracklake.sources.landing import read_documents, read_folder
from tracklake.sources.table import Table

logger = logging.getLogger(__name__)


def daily_run(lake: Lake, run_time: datetime) -> None:
    """Run the scheduled job: ingest the landing folder and, on success, refresh silver."""
    ingest_bronze(lake.landing, lake.bronze, run_time)
    logger.info("ingested %s under %s", lake.landing, run_day(run_time))
    merge_metrics = refresh_silver(lake.bronze, lake.silver, run_time)
    logger.info("refreshed silver: %s", merge_metrics or "no pending items")
    lake.sync_catalog()


def bootstrap_lake(lake: Lake, run_time: datetime) -> None:
    """Rebuild bronze and silver from the landing folder, overwriting their data and schemas."""
    documents = add_ingest_metadata(
        read_documents(read_folder(lake.spark, lake.landing)), run_day(run_time)
    )
    bronze = lake.bronze
    bronze.overwrite(conform_to_schema(documents, BRONZE_SCHEMA))
    backlog = read_backlog(bronze)
    lake.silver.overwrite(flatten_tracks(backlog.documents))
    flag_processed(backlog, bronze, run_time)
    lake.sync_catalog()


def load_direct(landing: str, bronze: Table, silver: Table, run_time: datetime) -> None:
    """Run the append-only load: write every document to bronze and every track to silver.

    Not idempotent: nothing is matched or flagged, so each run appends the same rows again. Both
    tables are created if missing and use the run's UTC day. Tracks are flattened from the bronze
    draft, so the JSON is parsed once. Neither draft is published until both have been written.
    """
    bronze.create(DIRECT_BRONZE_SCHEMA)
    silver.create(SILVER_SCHEMA)
    documents = read_bronze_documents(bronze, read_folder(bronze.spark, landing))
    dated_documents = conform_to_schema(
        documents.withColumn(DAY, F.lit(run_day(run_time, "UTC"))), bronze.schema()
    )
    with bronze.locked() as bronze, silver.require_no_stream().locked() as silver:
        with bronze.draft(dated_documents) as bronze_draft:
            tracks = conform_to_schema(
                flatten_tracks(bronze_draft.read()), silver.schema()
            )
            with silver.draft(tracks) as silver_draft:
                bronze.publish(bronze_draft)
                silver.publish(silver_draft)
