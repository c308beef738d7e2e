"""An isolated lake seeded from an export, so jobs can write without modifying the original."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tracklake.lake import Lake
from tracklake.scratch import create_scratch_folder
from tracklake.session import run_concurrently
from tracklake.sources.export import Export
from tracklake.sources.landing import write_folder

# Default run timestamps for an export: the export time (an hour before midnight in the lake's
# time zone) and the first scheduled run of the next day.
EXPORTED_AT = datetime(2023, 6, 10, 2, tzinfo=UTC)
NEXT_RUN_AT = datetime(2023, 6, 10, 3, tzinfo=UTC)


def create_sandbox(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: bool = False,
    bronze: str | None = None,
    silver: str | None = None,
    named: bool = False,
) -> Lake:
    """Create a session-scoped lake on shared scratch storage.

    ``bronze`` and ``silver`` name the exported tables used to seed those layers. ``landing``
    unpacks the exported landing files, and ``named`` gives the lake a unique catalog name.
    """
    lake = Lake(
        spark,
        str(create_scratch_folder(spark)),
        f"sandbox_{uuid.uuid4().hex}" if named else None,
    )
    export = Export(spark, data_dir)
    copy_actions = []
    if bronze is not None:
        copy_actions.append(lambda: lake.bronze.overwrite(export.by_day(bronze)))
    if silver is not None:
        copy_actions.append(lambda: lake.silver.overwrite(export.by_day(silver)))
    if landing:
        copy_actions.append(lambda: write_folder(export.landing_files(), lake.landing))
    run_concurrently(spark, copy_actions)
    return lake
