"""Tables stored as folders of Parquet files, optionally partitioned by a single column."""

import copy
import json
import secrets
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from fnmatch import fnmatch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from tracklake.errors import (
    LakeError,
    MissingTableError,
    SchemaMismatchError,
    TableLockedError,
)
from tracklake.operators.conform import (
    conform_to_schema,
    missing_fields,
    prune_schema,
    merge_schemas,
)
from tracklake.schemas import DAY, STRING
from tracklake.scratch import temporary_folder, try_acquire_marker, preserve_on_failure
from tracklake.session import WRITE_SETTINGS, apply_default_settings
from tracklake.sources.filesystem import Location

SCHEMA_FILE = "_schema.json"
# Stored in tables written by a stream: the latest load ID and the staging folder for each load.
LAST_LOAD_FILE = "_last_load.txt"
LOAD_FOLDER = "_load"
# Entries allowed in a table folder besides its partitions.
TABLE_FILE_PATTERNS = ("part-*.parquet", "_*", ".*.crc", ".spark-staging-*")
LOCK_WAIT_SETTING = "spark.tracklake.lockWaitSeconds"

# Most of the data is random IDs and URLs built from them. Dictionary encoding and min/max
# statistics on those take a third of the write time and enable no data skipping; Zstandard
# compresses them more cheaply. Statistics are kept for columns that jobs and reports filter on.
FILTER_COLUMNS = (
    "datesilver",
    "id",
    "id_playlist",
    "popularity_track",
    "duration_ms",
    "run_id",
)
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Every open file buffers one row group in memory.
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    **{
        f"parquet.column.statistics.enabled#{column}": "true"
        for column in FILTER_COLUMNS
    },
}


class Table:
    """A Parquet table with schema-validated reads and writes.

    The schema is stored next to the data, so an empty table stays readable and schema evolution
    needs no footer scan. Folders written by plain Spark are also supported; their schema is inferred.

    A write holds the table lock and is not visible until all its tasks have succeeded. Re-read the
    table after a rewrite, because a DataFrame stays bound to its original file listing.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_column: str | None = DAY
    ):
        self.spark = spark
        self.location = Location.of(spark, path)
        self.path = str(self.location)
        self.partition_column = partition_column
        self._prefix = f"{partition_column}="
        self._schema_file = self.location.child(SCHEMA_FILE)
        self._holds_lock = False

    def exists(self) -> bool:
        return self._schema_file.exists() or bool(self._data_names())

    def is_fed_by_stream(self) -> bool:
        return self.location.child(LAST_LOAD_FILE).exists()

    def schema(self) -> StructType:
        if self._schema_file.exists():
            return StructType.fromJson(json.loads(self._schema_file.read_text()))
        if not self.exists():
            raise MissingTableError(f"there is no table at {self.path}")
        inferred_schema = (
            self.spark.read.option("mergeSchema", True).parquet(self.path).schema
        )
        return StructType(
            [
                (
                    StructField(field.name, STRING)
                    if field.name == self.partition_column
                    else field
                )
                for field in inferred_schema
            ]
        )

    def create(self, schema: StructType) -> "Table":
        """Create an empty table, or validate the existing table against ``schema``."""
        if self.exists():
            return self.require(schema)
        self._save_schema(schema)
        return self

    def require(self, schema: StructType) -> "Table":
        """Raise unless the table exists with every field of ``schema``. Extra fields are allowed."""
        if missing := missing_fields(self.schema(), schema):
            raise SchemaMismatchError(
                f"the table at {self.path} lacks {', '.join(missing)}"
            )
        return self

    def require_no_stream(self) -> "Table":
        if self.is_fed_by_stream():
            raise LakeError(
                f"a stream owns {self.path}; a batch load would double its rows"
            )
        return self

    def evolve(self, schema: StructType) -> "Table":
        """Add any missing fields of ``schema`` to the table. They are null for existing rows."""
        if missing_fields(self.schema(), schema):
            with self.locked():
                self._save_schema(merge_schemas(self.schema(), schema))
        return self

    def partitions(self) -> set[str]:
        """List partition values from the folder names, without reading any data."""
        names = self._data_names()
        if not all(name.startswith(self._prefix) for name in names):
            raise SchemaMismatchError(
                f"{self.path} is not partitioned by {self.partition_column}"
            )
        return {name.removeprefix(self._prefix) for name in names}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return {
            value for (value,) in df.select(self.partition_column).distinct().collect()
        }

    def versions(self) -> dict[str, str]:
        """Map each partition to a version string that changes when any writer modifies its files."""
        return {
            p: self.location.child(self._prefix + p).version()
            for p in self.partitions()
        }

    def read(
        self,
        partitions: Iterable[str] | None = None,
        fields: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the table as a DataFrame.

        If ``partitions`` is given, files in other partitions are not listed. ``fields`` prunes the
        schema to the given dotted paths.
        """
        schema = (
            self.schema() if fields is None else prune_schema(self.schema(), fields)
        )
        reader = self.spark.read.schema(schema)
        if partitions is None:
            return conform_to_schema(reader.parquet(self.path), schema)
        selected_partitions = sorted(self.partitions().intersection(partitions))
        if not selected_partitions:
            return self._no_rows(schema)
        partition_paths = map(self._partition_path, selected_partitions)
        return conform_to_schema(
            reader.option("basePath", self.path).parquet(*partition_paths), schema
        )

    def stream(self, batch_bytes: int) -> DataFrame:
        """Read the table as a file stream. Rows of a rewritten partition are emitted again.

        Files that a rewrite deletes before they are read are skipped; their replacements are read later.
        """
        reader = self.spark.readStream.schema(self.schema()).option(
            "ignoreMissingFiles", True
        )
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(self.path)

    def in_full_files(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that small partitions get one file and large ones get multiple writers."""
        partition_columns = [self.partition_column] if self.partition_column else []
        return df.hint("rebalance", *partition_columns)

    @contextmanager
    def locked(self) -> Iterator["Table"]:
        """Yield a table that holds the exclusive write lock. Read rows to be rewritten under this lock.

        Other writers wait up to ``LOCK_WAIT_SETTING`` seconds (0 by default) and then fail.
        """
        if self._holds_lock:
            yield self
            return
        lock = self.location.sibling(".lock")
        deadline = time.monotonic() + float(self.spark.conf.get(LOCK_WAIT_SETTING, "0"))
        while not (marker := try_acquire_marker(lock)):
            if time.monotonic() >= deadline:
                raise TableLockedError(
                    f"{self.path} is being written; if not, remove {lock}"
                )
            time.sleep(0.5)
        with marker:
            locked_table = copy.copy(self)
            locked_table._holds_lock = True
            yield locked_table

    def append(self, df: DataFrame) -> None:
        """Append rows, resolving columns by name."""
        self.require_no_stream()._change(df, "append")

    def append_once(self, df: DataFrame, load_id: str) -> None:
        """Append a micro-batch idempotently. Replaying the latest load only finishes its commit."""
        last_load_file, staging_folder = map(
            self.location.child, (LAST_LOAD_FILE, LOAD_FOLDER)
        )
        with self.locked(), apply_default_settings(df.sparkSession, WRITE_SETTINGS):
            if last_load_file.read_lines() != [load_id]:
                _overwrite_folder(
                    self.writer(conform_to_schema(df, self.schema())),
                    str(staging_folder),
                )
                last_load_file.write_text(load_id)
            staging_folder.move_visible_into(self.location)

    @contextmanager
    def draft(self, df: DataFrame) -> Iterator["Table"]:
        """Write ``df`` to a sibling staging table that a job can read before calling ``publish``."""
        with temporary_folder(self.location.sibling("_draft")) as staging_folder:
            with apply_default_settings(df.sparkSession, WRITE_SETTINGS):
                self.writer(df).mode("append").parquet(str(staging_folder))
            staging_table = Table(
                self.spark, str(staging_folder), self.partition_column
            )
            staging_table._save_schema(df.schema)
            yield staging_table

    def publish(self, staging_table: "Table") -> None:
        """Append a staging table's rows by moving its files."""
        with self.require_no_stream().require(staging_table.schema()).locked():
            staging_table.location.move_visible_into(self.location)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which may be read from this table."""
        if self.partition_column is None:
            raise LakeError(f"{self.path} has no partitions to replace")
        self._change(df, "overwrite")

    def rewrite_partitions(self, df: DataFrame, partitions: Iterable[str]) -> None:
        """Run ``replace_partitions``, then truncate any of ``partitions`` that received no rows."""
        with self.locked() as locked_table:
            previous_versions = self.versions()
            locked_table.replace_partitions(df)
            unchanged_partitions = {
                value
                for value, _ in previous_versions.items() & self.versions().items()
            }
            locked_table.clear_partitions(unchanged_partitions.intersection(partitions))

    def clear_partitions(self, partitions: Iterable[str]) -> None:
        """Truncate partitions, leaving a zero-row file in each so that streams detect the change."""
        with self.locked():
            for value in sorted(self.partitions().intersection(partitions)):
                empty_df = self.read([]).drop(self.partition_column)
                _overwrite_folder(empty_df.write, self._partition_path(value))

    def overwrite(self, df: DataFrame) -> "Table":
        """Overwrite the table's data and schema with ``df``, which may be read from this table.

        Existing rows are kept until the new ones are fully written. Raises if the folder contains
        anything other than table data, so a wrong path cannot cause data loss.
        """
        with self.locked() as locked_table:
            allowed_patterns = (f"{self._prefix}*", *TABLE_FILE_PATTERNS)
            for name in (names := self.location.names()):
                if not any(fnmatch(name, pattern) for pattern in allowed_patterns):
                    raise LakeError(
                        f"{self.path} holds {name}, which is not part of a table"
                    )
            with self.draft(df) as staging_table, preserve_on_failure(
                staging_table.location
            ):
                if names:
                    self._empty()
                self._save_schema(df.schema)
                locked_table.publish(staging_table)
        return self

    def clear(self) -> None:
        """Delete all rows and keep the schema."""
        self.overwrite(self._no_rows(self.schema()))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Build the writer used for all rows written to this table."""
        writer = df.write.options(**PARQUET_OPTIONS)
        # Committer v1 publishes output at job commit rather than per task. A unique attempt ID
        # prevents a write from committing completed task output left by a killed process.
        writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", 1)
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        return (
            writer.partitionBy(self.partition_column)
            if self.partition_column
            else writer
        )

    def _change(self, df: DataFrame, mode: str) -> None:
        with self.locked(), apply_default_settings(df.sparkSession, WRITE_SETTINGS):
            writer = self.writer(conform_to_schema(df, self.schema()))
            writer.option("partitionOverwriteMode", "dynamic").mode(mode).parquet(
                self.path
            )

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.range(0).drop("id").to(schema).limit(0)

    def _empty(self) -> None:
        """Overwrite with an empty DataFrame. The write is partitioned, so it leaves no data file."""
        empty_df = self.spark.range(0).selectExpr("id", "id AS part")
        _overwrite_folder(empty_df.write.partitionBy("part"), self.path)

    def _save_schema(self, schema: StructType) -> None:
        self._schema_file.write_text(schema.toNullable().json())

    def _partition_path(self, value: str) -> str:
        return f"{self.path}/{self._prefix}{value}"

    def _data_names(self) -> list[str]:
        return [
            name
            for name in self.location.names()
            if name.startswith(self._prefix) or name.endswith(".parquet")
        ]


def _overwrite_folder(writer: DataFrameWriter, path: str) -> None:
    writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)
