"""Tuned Spark session defaults, and helpers for running efficiently in any session."""

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Keep one writer open per partition in each task. By default, a task first sorts its rows, which
# expand to about 25x their on-disk size. Tasks fall back to sorting only beyond this many writers.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "24"}

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rebalanced writes produce one file per shuffle partition, at about a fifth of this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Jobs run many similar plans, which overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A bronze row holds hundreds of items. The default batch of 4096 rows could take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The default INT96 has no statistics, which prevents row group skipping for the pending filter.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    **WRITE_SETTINGS,
}

# Reference counts of active ``apply_default_settings`` blocks, keyed by (session, setting).
_borrow_counts: Counter = Counter()
_borrow_counts_lock = threading.Lock()


def session_builder(app_name: str = "tracklake") -> SparkSession.Builder:
    """Return a builder with the library's settings; master and sizing are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def scan_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    scan: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Create a file scan with config overrides, leaving the caller's session unchanged.

    Split and batch sizes are not read options. Spark takes them from the session that created the
    scan, so it is created in a separate session and shared through a global temp view.
    """
    scan_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - scan_session.conf.getAll.items():
        # Application-level settings cannot be set on a session, and already apply to it.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    view_name = f"scan_{uuid.uuid4().hex}"
    scan(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    Blocks may overlap, even across threads: a setting is unset when the last block using it exits.
    """
    jvm_session = spark._jsparkSession
    acquired_keys = []
    try:
        with _borrow_counts_lock:
            for key, value in settings.items():
                if not _borrow_counts[jvm_session, key]:
                    if spark.conf.get(key, None) is not None:
                        continue
                    spark.conf.set(key, value)
                _borrow_counts[jvm_session, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _borrow_counts_lock:
            for key in acquired_keys:
                _borrow_counts[jvm_session, key] -= 1
                if not _borrow_counts[jvm_session, key]:
                    del _borrow_counts[jvm_session, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently; return their results or raise the first error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
