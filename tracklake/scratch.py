"""Intermediate results, kept on the shared storage that ``spark.checkpoint.dir`` names.

They are written as Parquet tables. A written table survives the loss of any executor, cuts the
lineage of iterative jobs, and tells the optimizer its size before a join is planned.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from tracklake.errors import LakeError
from tracklake.functions.keys import quote_identifier
from tracklake.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
STORE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
BROADCAST_BYTES = 64 << 20
FIELD_BYTES = 8

_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "made_in_block", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It may be unset only in local mode."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise LakeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a unique scratch folder for this run under the shared root.

    It is deleted when the enclosing ``cleanup_scope`` exits, or at process exit if there is none.
    """
    folder = _make_folder(_shared_path_prefix(spark))
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def temporary_folder(stem: Location) -> Iterator[Location]:
    """Yield a new folder with ``stem`` as its path prefix, and clean it up on exit."""
    folder = _make_folder(stem)
    try:
        yield folder
    finally:
        _cleanup_folder(folder)


@contextmanager
def preserve_on_failure(folder: Location) -> Iterator[None]:
    """Skip cleanup of a scratch folder if the block fails, since it may hold the only copy."""
    was_registered = folder.filesystem.cancelDeleteOnExit(folder.hadoop_path)
    yield
    if was_registered:
        folder.filesystem.deleteOnExit(folder.hadoop_path)


def try_acquire_marker(marker: Location) -> ExitStack | None:
    """Create a marker file and return a context that deletes it, or None if it already exists."""
    if not marker.create_if_absent():
        return None
    stack = ExitStack()
    stack.callback(marker.filesystem.delete, marker.hadoop_path, False)
    return stack


@contextmanager
def cleanup_scope() -> Iterator[None]:
    """Delete all tables materialized within the block when it exits."""
    token = _scoped_folders.set(tracked_folders := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            _cleanup_folder(folder)


def with_scratch_cleanup(
    function: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @wraps(function)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession)
        with cleanup_scope():
            return _write_and_reload(
                function(rows, *args, **kwargs), rows.sparkSession, folder
            )

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by a new scratch folder."""
    return _write_and_reload(
        rows, rows.sparkSession, create_scratch_folder(rows.sparkSession)
    )


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` until the block exits, optionally reading them in another session."""
    spark = spark or rows.sparkSession
    with temporary_folder(_shared_path_prefix(spark)) as folder:
        yield _write_and_reload(rows, spark, folder)


class IterationState:
    """Checkpoints the state of an iterative job, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._own_folder: Location | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint, which they may derive from."""
        previous_folder, self._own_folder = self._own_folder, create_scratch_folder(
            rows.sparkSession
        )
        checkpoint_df = _write_and_reload(rows, rows.sparkSession, self._own_folder)
        if previous_folder is not None:
            _cleanup_folder(previous_folder)
        return checkpoint_df


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table, or a subset of one, if ``is_small`` is true.

    Otherwise return the DataFrame unchanged, falling back to a shuffle join.
    """
    return F.broadcast(rows) if is_small(rows) else rows


def is_small(rows: DataFrame) -> bool:
    """Return whether a staged table, or a subset of one, is within the broadcast threshold.

    Sums in-memory row sizes, since compression makes on-disk size unreliable. The threshold is
    higher than Spark's default, for joins whose other side is expensive to shuffle.
    """
    struct_df = rows.select(F.struct("*").alias("whole"))
    (size_bytes,) = struct_df.selectExpr(
        f"sum({_byte_size_sql('whole', rows.schema)})"
    ).first()
    return (size_bytes or 0) <= BROADCAST_BYTES


def _byte_size_sql(value_sql: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, StructType):
        size_sql = " + ".join(
            _byte_size_sql(f"{value_sql}.{quote_identifier(f.name)}", f.dataType)
            for f in kind
        )
    elif isinstance(kind, ArrayType):
        size_sql = f"aggregate({value_sql}, 0L, (n, item) -> n + {_byte_size_sql('item', kind.elementType)})"
    elif isinstance(kind, (NumericType, BooleanType, DateType, TimestampType)):
        return str(FIELD_BYTES)
    else:
        size_sql = f"octet_length(string({value_sql}))"
    return f"({FIELD_BYTES}L + coalesce({size_sql or 0}, 0))"


def _write_and_reload(
    rows: DataFrame, spark: SparkSession, folder: Location
) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.options(**STORE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _shared_path_prefix(spark: SparkSession) -> Location:
    return Location.of(spark, shared_root(spark)).child("tracklake")


def _make_folder(stem: Location) -> Location:
    folder = stem.sibling(f"-{uuid.uuid4().hex}")
    folder.make_folder()
    folder.filesystem.deleteOnExit(folder.hadoop_path)
    return folder


def _cleanup_folder(folder: Location) -> None:
    """Delete a folder created by ``_make_folder`` in this run, unless its cleanup was cancelled."""
    if folder.filesystem.cancelDeleteOnExit(folder.hadoop_path):
        folder.filesystem.delete(folder.hadoop_path, True)
