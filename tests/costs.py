"""Helpers for capturing Spark task metrics and generating rows that are expensive to shuffle."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from tests.builders import DAY_1
from tracklake.operators.conform import conform_to_schema
from tracklake.schemas import SILVER_SCHEMA

ROW_BYTES = 2048


@contextmanager
def capture_task_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of ``shuffled`` and peak ``memory`` bytes, summed over tasks on exit."""
    totals = Counter()
    with TemporaryDirectory() as temp_dir:
        with _capture_event_log(spark, log := Path(temp_dir, "events")):
            yield totals
        events = map(json.loads, log.read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert task_metrics, "the block ran no task"
    for metrics in task_metrics:
        shuffle_bytes = metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        totals.update(shuffled=shuffle_bytes, memory=metrics["Peak Execution Memory"])


@contextmanager
def _capture_event_log(spark: SparkSession, log: Path) -> Iterator[None]:
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log.name, jvm.scala.Option.empty(), jvm.java.net.URI(log.parent.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()


def create_wide_silver_df(
    num_rows: int, popularity: int = 1, day: str = f"'{DAY_1}'"
) -> DataFrame:
    """Create silver rows with sequential track IDs and hard-to-compress ``ROW_BYTES``-byte names."""
    hashes_expr = f"transform(sequence(1, {ROW_BYTES // 128}), n -> sha2(concat(id, ' ', n), 512))"
    df = (
        SparkSession.active()
        .range(num_rows, numPartitions=4)
        .selectExpr(
            "'p' AS id_playlist",
            "string(id) AS id_track",
            "'al' AS id_album",
            f"array_join({hashes_expr}, '') AS name_track",
            f"{popularity}L AS popularity_track",
            f"{day} AS partition_day",
        )
    )
    return conform_to_schema(df, SILVER_SCHEMA)
