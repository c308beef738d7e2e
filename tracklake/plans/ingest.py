"""Landing-to-bronze ingestion: store each full playlist document once per day."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake.functions.days import run_day
from tracklake.functions.keys import all_not_null, set_fingerprint
from tracklake.operators import merge
from tracklake.operators.conform import conform_to_schema, require_compatible
from tracklake.operators.joins import matched, anti_join
from tracklake.operators.ranking import top_row_per_key
from tracklake.schemas import BRONZE_SCHEMA, BRONZE_KEY, DAY
from tracklake.scratch import materialize, staged
from tracklake.sources.landing import read_documents, read_folder
from tracklake.sources.table import Table

ARRIVAL_ORDER = ("modified_at", "file_name", "position")
VERSION_KEY = ("id", "snapshot_id")
# Metadata columns that ingestion adds alongside a document's own fields.
CONTROL_COLUMNS = (DAY, "datesilver", *ARRIVAL_ORDER)


def read_bronze_documents(bronze: Table, files: DataFrame) -> DataFrame:
    """Parse the files' documents using the bronze schema, excluding its control columns."""
    fields = [field for field in bronze.schema() if field.name not in CONTROL_COLUMNS]
    return read_documents(files, StructType(fields))


def add_ingest_metadata(documents: DataFrame, day: Column | str) -> DataFrame:
    """Add the ingest day to the documents and mark them as pending."""
    return documents.withColumns(
        {DAY: F.lit(day), "datesilver": F.lit(None).cast("timestamp")}
    )


def missing_id_table(bronze: Table) -> Table:
    """Return the side table used by loads that quarantine documents without an id."""
    return merge.side_table(bronze, "unidentified")


def ingest_bronze(landing: str, bronze: Table, run_time: datetime) -> None:
    """Insert playlists from the landing folder that are not yet in bronze for the run's day.

    The first export of each day is kept. Documents without an id never match, so every run inserts
    them again. The folder is never cleared, so the next day ingests all of it as a new snapshot.
    """
    bronze.require(BRONZE_SCHEMA)
    day = run_day(run_time)
    documents = add_ingest_metadata(
        read_bronze_documents(bronze, read_folder(bronze.spark, landing)), day
    )
    merge.insert_new(bronze, documents, BRONZE_KEY, [day])


def ingest_new_versions(
    files: DataFrame, bronze: Table, run_time: datetime
) -> DataFrame:
    """Insert and return the earliest document of each playlist version not in bronze on any day."""
    bronze.require(BRONZE_SCHEMA)
    day = run_day(run_time)
    valid_documents = read_bronze_documents(bronze, files).filter(
        all_not_null(*VERSION_KEY)
    )
    with bronze.locked() as bronze:
        new_documents = anti_join(valid_documents, bronze.read(), VERSION_KEY)
        new_versions = add_ingest_metadata(
            top_row_per_key(new_documents, VERSION_KEY, ARRIVAL_ORDER, greatest=False),
            day,
        )
        with bronze.draft(conform_to_schema(new_versions, bronze.schema())) as draft:
            inserted_keys = materialize(draft.read().select(*VERSION_KEY))
            bronze.publish(draft)
    return matched(bronze.read([day]), inserted_keys, VERSION_KEY)


def ingest_latest_wins(
    files: DataFrame, bronze: Table, run_time: datetime
) -> merge.MergeMetrics:
    """Upsert each playlist's latest document into bronze for the run's day, marking it pending."""
    bronze.require(BRONZE_SCHEMA)
    day = run_day(run_time)
    valid_documents = read_bronze_documents(bronze, files).filter(all_not_null("id"))
    latest_documents = top_row_per_key(
        valid_documents, ["id"], ARRIVAL_ORDER, greatest=True
    )
    with staged(add_ingest_metadata(latest_documents, day)) as documents:
        return merge.upsert(bronze, documents, BRONZE_KEY, [day])


def migrate_legacy(legacy: DataFrame, bronze: Table) -> None:
    """Migrate the append-only loader's documents to bronze as pending, keeping their original days.

    Identical rows are deduplicated, and (playlist, day) keys already in bronze are skipped. Fields
    missing from the legacy schema become null at any depth. Rows without an id cannot be matched on
    a rerun, so they go to ``missing_id_table(bronze)`` under a load id hashed from their content.
    """
    bronze.require(BRONZE_SCHEMA)
    require_compatible(bronze.schema(), legacy.schema)
    days = bronze.partitions_of(legacy)
    with staged(legacy.filter("id IS NULL").distinct()) as missing_id_rows:
        json_rows = missing_id_rows.select(F.to_json(F.struct("*")).alias("row"))
        hash_high, hash_low = (
            part or 0 for part in json_rows.agg(set_fingerprint("row")).first()[0]
        )
        load_id = f"legacy-{hash_high % 2**64:016x}{hash_low % 2**64:016x}"
        merge.write_side_table(missing_id_table(bronze), missing_id_rows, load_id)
    merge.insert_new(
        bronze, legacy.filter(all_not_null("id")).distinct(), BRONZE_KEY, days
    )
