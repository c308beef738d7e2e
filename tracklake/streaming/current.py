"""Keyed table that stores the current results of a streaming query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tracklake.errors import LakeError
from tracklake.operators.joins import lookup_join, anti_join
from tracklake.schemas import LONG, STRING
from tracklake.sources.table import Table

BATCH_ID = "batch_id"
SLOT = "slot"
FULL_COPY_EVERY = 8


class CurrentTable:
    """A merge-on-read table of the current rows per key, stored as a snapshot plus later deltas.

    Each batch writes only its changes, except that every ``FULL_COPY_EVERY``-th batch writes a full
    snapshot. Batches rotate through twice that many partitions, so the partition being overwritten
    is never one that a reader or a batch replay still needs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, SLOT)

    @property
    def key(self) -> list[str]:
        return self.table.schema()[BATCH_ID].metadata["key"]

    def create(self, schema: StructType, key: Sequence[str]) -> "CurrentTable":
        """Create the table if it does not exist. Keys need not be unique and may contain nulls."""
        metadata_fields = [
            StructField(BATCH_ID, LONG, metadata={"key": list(key)}),
            StructField(SLOT, STRING),
        ]
        self.table.create(StructType(schema.fields + metadata_fields))
        return self

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, replacing all existing rows for the keys in ``df``.

        A row whose non-key columns are all null is a tombstone that deletes its key.
        """
        if batch_id == 0:
            if self._has_later_batches():
                raise LakeError(
                    f"{self.table.path} was filled under another checkpoint"
                )
        elif batch_id % FULL_COPY_EVERY == 0:
            unchanged_df = anti_join(
                self.before(batch_id), df, self.key, match_nulls=True
            )
            df = df.unionByName(unchanged_df)
        metadata_columns = {
            BATCH_ID: F.lit(batch_id).cast(LONG),
            SLOT: F.lit(_slot(batch_id)),
        }
        self.table.replace_partitions(df.withColumns(metadata_columns))

    def read(self) -> DataFrame:
        """Read the table as of the latest batch."""
        last_batch_id = (
            self.table.read().agg(F.max(BATCH_ID)).first()[0]
            if self._has_later_batches()
            else 0
        )
        return self.before(last_batch_id + 1)

    def before(self, batch_id: int) -> DataFrame:
        """Read the table as it was before ``batch_id``, ignoring earlier attempts at that batch."""
        snapshot_batch_id = max(batch_id - 1, 0) // FULL_COPY_EVERY * FULL_COPY_EVERY
        batch_ids = list(range(snapshot_batch_id, batch_id))
        df = self.table.read(map(_slot, batch_ids)).filter(
            F.col(BATCH_ID).isin(batch_ids)
        )
        if len(batch_ids) > 1:
            changes_df = df.filter(F.col(SLOT) != _slot(snapshot_batch_id))
            latest_batch_ids_df = changes_df.groupBy(*self.key).agg(
                F.max(BATCH_ID).alias("_latest")
            )
            df = lookup_join(
                df, latest_batch_ids_df, self.key, "left", match_nulls=True
            )
            df = df.filter(f"_latest IS NULL OR _latest = {BATCH_ID}")
        df, key = df.drop(BATCH_ID, SLOT, "_latest"), self.key
        return df.dropna(
            how="all", subset=[name for name in df.columns if name not in key]
        )

    def _has_later_batches(self) -> bool:
        return bool(self.table.partitions() - {_slot(0)})


def _slot(batch_id: int) -> str:
    return str(batch_id % (2 * FULL_COPY_EVERY))
