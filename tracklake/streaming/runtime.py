"""Configure and start streaming queries.

After a failure, Spark replays the same micro-batch with the same batch ID. Every sink in this
package is idempotent, which gives the streams exactly-once semantics.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tracklake.errors import LakeError
from tracklake.scratch import staged
from tracklake.session import apply_default_settings
from tracklake.sources.filesystem import Location
from tracklake.sources.table import Table

BATCH_BYTES = 256 << 30

# Late data is always accepted, so state is never evicted and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, the query processes all available data and stops. The next run resumes
    from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def require_own(self, table: Table) -> None:
        """Reject a new checkpoint for a non-empty table, as reprocessing would duplicate rows."""
        if table.partitions() and not self._metadata(table.spark).exists():
            raise LakeError(f"{table.path} was filled under another checkpoint")

    def load_id(self, spark: SparkSession, batch_id: int) -> str:
        """A name for a batch that no batch under another checkpoint has."""
        return f"{json.loads(self._metadata(spark).read_text())['id']}-{batch_id}"

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        *,
        stage: bool = True,
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each batch's new and updated rows and its ID.

        By default, each batch is staged first, so state is updated once no matter how often
        ``handler`` reads it. The staged data is read in the caller's session, where adaptive query
        execution is not disabled. Stateless streams can pass ``stage=False`` when re-reading the
        rows is cheaper than materializing them.
        """
        spark = stream.sparkSession

        def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with staged(batch_df, spark) as staged_df:
                handler(staged_df, batch_id)

        writer = stream.writeStream.outputMode("update")
        with apply_default_settings(spark, STATE_SETTINGS):
            return self.start(
                writer.foreachBatch(stage_and_process if stage else handler)
            )

    def _metadata(self, spark: SparkSession) -> Location:
        return Location.of(spark, self.checkpoint).child("metadata")
