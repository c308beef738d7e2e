"""Reader for a lake export: a folder with one ``<name>.parquet`` file or folder per table.

Each package's ``queries`` module runs that package's jobs and reports against an export.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake.functions.days import to_epoch_day
from tracklake.schemas import BRONZE_SCHEMA, FILES_SCHEMA, RUNS_SCHEMA, SILVER_SCHEMA
from tracklake.session import scan_with_settings
from tracklake.sources.filesystem import Location

BRONZE_TABLE = "bronze_playlists"
SILVER_TABLE = "silver_tracks"
LEGACY_TABLE = "legacy_playlists"
BATCHES_TABLE = "track_batches"
FILES_TABLE = "landing_files"
RUNS_TABLE = "job_runs"

# Row groups are not splittable, so tables with too few to use all cores are repartitioned before
# expensive work. The minimum sizes avoid tiny tasks and small files.
ROW_GROUP_BYTES = 128 << 20
LEAST_TASK_BYTES = 256 << 10
LEAST_SLICE_BYTES = 4 << 20
# Cap the split size: a task that spans more days than its open-writer limit falls back to sorting.
MOST_COPY_BYTES = 32 << 20

# Each row of the files table holds an entire file. Spark reads a batch of rows into one array,
# which would exhaust the heap at the default batch size of 4096.
FILES_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "64"}


@dataclass(frozen=True)
class Export:
    """Read-only access to the tables in an export."""

    spark: SparkSession
    folder: str

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Passing ``schema`` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._path(name))

    def bronze(self) -> DataFrame:
        return self.read(BRONZE_TABLE, BRONZE_SCHEMA)

    def silver(self) -> DataFrame:
        return self.read(SILVER_TABLE, SILVER_SCHEMA)

    def job_runs(self) -> DataFrame:
        return self.read(RUNS_TABLE, RUNS_SCHEMA)

    def landing_files(self) -> DataFrame:
        """Read the landing files with enough partitions to parse them on all cores."""
        return self._landing(lambda export: export.read(FILES_TABLE, FILES_SCHEMA))

    def stream(self, name: str, batch_bytes: int) -> DataFrame:
        """Read a table as a file stream, with about ``batch_bytes`` per micro-batch."""
        reader = self.spark.readStream.schema(self.read(name).schema)
        # File streams require a directory or a glob. Using a glob also supports single-file tables.
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            self._path(f"{{{name}}}")
        )

    def landing_stream(self, batch_bytes: int) -> DataFrame:
        """Read the landing files as a stream."""
        return self._landing(lambda export: export.stream(FILES_TABLE, batch_bytes))

    def spread(self, name: str, df: DataFrame, *partition_columns: str) -> DataFrame:
        """Repartition a table across cores if it is too small for its scan to use them."""
        num_partitions = self._pieces(name, LEAST_TASK_BYTES)
        return (
            df.repartition(num_partitions, *partition_columns)
            if num_partitions > 1
            else df
        )

    def by_day(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Partition a table or its stream to write on all cores with few output files per day."""
        if not (splits_per_day := self._pieces(name, LEAST_SLICE_BYTES)):
            return self._in_bounded_tasks(name) if df is None else df
        df = self.read(name) if df is None else df
        partition_id = to_epoch_day() * splits_per_day + F.expr(
            f"CAST(_metadata.row_index % {splits_per_day} AS INT)"
        )
        return df.repartitionById(
            self.spark.sparkContext.defaultParallelism, partition_id
        )

    def _in_bounded_tasks(self, name: str) -> DataFrame:
        max_partition_bytes = (
            self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        settings = {
            "spark.sql.files.maxPartitionBytes": str(
                min(max_partition_bytes, MOST_COPY_BYTES)
            )
        }
        return scan_with_settings(
            self.spark,
            settings,
            lambda session: Export(session, self.folder).read(name),
        )

    def _landing(self, scan: Callable[["Export"], DataFrame]) -> DataFrame:
        files_df = scan_with_settings(
            self.spark,
            FILES_SETTINGS,
            lambda session: scan(Export(session, self.folder)),
        )
        return self.spread(FILES_TABLE, files_df, "file_name")

    def _pieces(self, name: str, min_partition_bytes: int) -> int:
        """Into how many pieces to cut a table; 0 if its own scan keeps half the cores busy."""
        size_bytes = Location.of(self.spark, self._path(name)).size()
        num_cores = self.spark.sparkContext.defaultParallelism
        if size_bytes >= num_cores * ROW_GROUP_BYTES:
            return 0
        if size_bytes > LEAST_SLICE_BYTES:
            nonempty_partitions_df = (
                self.read(name, StructType()).select(F.spark_partition_id()).distinct()
            )
            if 2 * nonempty_partitions_df.count() >= num_cores:
                return 0
        return min(num_cores, math.ceil(size_bytes / min_partition_bytes))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
