"""Detect when a day partition already read by a stream is overwritten and will be reprocessed.

Jobs replace all files in a partition at once, so tracking one sentinel file per day (``witness``)
is sufficient. If that file no longer exists, all rows previously read from the partition are stale.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.errors import LakeError
from tracklake.schemas import DAY
from tracklake.sources.filesystem import Location
from tracklake.sources.table import Table
from tracklake.streaming.runtime import StreamConfig

SOURCE_FILE_COLUMN = "_source_file"


def with_source_file(stream: DataFrame) -> DataFrame:
    """Add each row's source file path.

    The path is null for files outside day partitions, since only day partitions are overwritten.
    """
    path = F.col("_metadata.file_path")
    in_day_partition = F.substring_index(path, "/", -2).startswith(f"{DAY}=")
    return stream.withColumn(SOURCE_FILE_COLUMN, F.when(in_day_partition, path))


@dataclass(frozen=True)
class DayPartitionState:
    """Checkpointed state for one day partition of a stream's source."""

    witness: (
        str | None
    )  # Sentinel file; None until a file from the latest version is read
    rewritten_at: int = (
        -1
    )  # ID of the first batch whose rows belong to the latest version
    notes: list = field(
        default_factory=list
    )  # Metadata collected when the day was first seen

    def comes_again_in(self, batch_id: int) -> bool:
        """Return whether the batch contains the partition's first rows since it was overwritten."""
        return self.rewritten_at == batch_id and self.witness is not None

    def source(self, spark: SparkSession) -> Table:
        return Table(spark, self.witness.rsplit("/", 2)[0])


def track_day_partitions(
    batch_df: DataFrame,
    batch_id: int,
    config: StreamConfig,
    collect_metadata: Callable[[DataFrame], list] | None = None,
) -> dict[str, DayPartitionState]:
    """Checkpoint and return the state of every day partition read up to and including this batch.

    A replayed batch returns the state saved by its first attempt. ``collect_metadata`` is called
    with the stored rows of each newly seen partition.
    """
    spark = batch_df.sparkSession
    state_dir = Location.of(spark, config.checkpoint).child("days")
    current_file, previous_file = (
        state_dir.child(str(i % 2)) for i in (batch_id, batch_id - 1)
    )
    if (states := _load_partition_states(current_file, batch_id)) is not None:
        return states
    if (
        states := (
            _load_partition_states(previous_file, batch_id - 1) if batch_id else {}
        )
    ) is None:
        raise LakeError(f"{state_dir} lacks the days read before batch {batch_id}")

    files_df = (
        batch_df.filter(F.isnotnull(SOURCE_FILE_COLUMN))
        .select(DAY, SOURCE_FILE_COLUMN)
        .distinct()
    )
    first_files = files_df.groupBy(DAY).agg(F.min(SOURCE_FILE_COLUMN)).collect()
    sentinel_files = {day: unquote(uri) for day, uri in first_files}
    for day, state in states.items():
        is_stale = (
            state.witness is not None and not Location.of(spark, state.witness).exists()
        )
        if is_stale or state.witness is None and day in sentinel_files:
            states[day] = replace(
                state, witness=sentinel_files.get(day), rewritten_at=batch_id
            )
    for day in sentinel_files.keys() - states.keys():
        states[day] = state = DayPartitionState(sentinel_files[day])
        if collect_metadata:
            states[day] = replace(
                state, notes=collect_metadata(state.source(spark).read([day]))
            )
    current_file.write_text(
        f"{json.dumps({day: asdict(state) for day, state in states.items()})}\n{batch_id}"
    )
    return states


def _load_partition_states(
    state_file: Location, batch_id: int
) -> dict[str, DayPartitionState] | None:
    """Load the partition states saved for a batch, or return None if there are none.

    The batch ID is written last, so a partially written file is treated as missing.
    """
    lines = state_file.read_lines()
    if lines[1:] != [str(batch_id)]:
        return None
    return {
        day: DayPartitionState(**fields) for day, fields in json.loads(lines[0]).items()
    }
