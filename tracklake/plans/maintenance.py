"""Table maintenance jobs: rebuild, deduplication and compaction."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.keys import all_not_null, quote_identifier
from tracklake.operators.flatten import flatten_tracks
from tracklake.operators.ranking import top_row_per_key
from tracklake.operators.sifting import split_by_bloom_filter
from tracklake.schemas import SILVER_SCHEMA, SILVER_KEY
from tracklake.scratch import materialize, staged
from tracklake.session import apply_default_settings, scan_with_settings
from tracklake.sources.table import Table

TARGET_FILE_BYTES = 128 << 20
# Each partition adds a scan to the compaction's query plan, so partitions are written in batches.
PARTITIONS_PER_WRITE = 64
# Small input splits, sized by bytes rather than file count, coalesce into evenly sized files.
EVEN_PIECES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1k",
}
# Spark would otherwise run a union of single-partition DataFrames as one task.
SEPARATE_TASKS = {"spark.sql.unionOutputPartitioning": "false"}
REPEAT_KEY = (*SILVER_KEY, "_unkeyed_row")


def rebuild_silver(bronze: DataFrame, silver: Table) -> None:
    """Rebuild the silver partition for each day in bronze, leaving older partitions untouched."""
    silver.require(SILVER_SCHEMA).rewrite_partitions(
        flatten_tracks(bronze), silver.partitions_of(bronze)
    )


def dedupe_silver(silver: Table) -> DataFrame:
    """Deduplicate silver, keeping the most popular row per key.

    Rows with a null key column are removed only if they are exact duplicates. Returns the key and
    popularity of each retained row, with its count before deduplication as ``copies``.

    Counts are computed first, so only partitions with duplicates are rewritten, and only candidate
    duplicates are sorted and shuffled as full rows. A Bloom filter false positive is the only row
    for its key, so it ranks first and is retained.
    """
    with silver.require(SILVER_SCHEMA).locked() as silver:
        max_popularity = F.max("popularity_track").alias("popularity_track")
        grouped = _with_dedup_key(silver.read()).groupBy(*REPEAT_KEY)
        counts = materialize(grouped.agg(max_popularity, F.count("*").alias("copies")))
        with staged(counts.filter("copies > 1").select(*REPEAT_KEY)) as duplicate_keys:
            if days := silver.partitions_of(duplicate_keys):
                candidates, unique_rows = split_by_bloom_filter(
                    _with_dedup_key(silver.read(days)), duplicate_keys, REPEAT_KEY
                )
                deduplicated = top_row_per_key(
                    candidates, REPEAT_KEY, ["popularity_track"], greatest=True
                )
                silver.replace_partitions(
                    unique_rows.unionByName(silver.in_full_files(deduplicated))
                )
    return counts.drop("_unkeyed_row")


def partition_file_stats(table: Table) -> DataFrame:
    """Return each partition's data file count (``n_files``) and total size (``bytes``).

    Spark lists the files without opening them.
    """
    listing = table.spark.read.format("binaryFile").load(
        table.path, pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    partition = F.regexp_extract("path", "=([^/]*)/[^/]*$", 1).alias(
        table.partition_column
    )
    totals = F.count("*").alias("n_files"), F.sum("length").alias("bytes")
    return listing.groupBy(partition).agg(*totals)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact the small files left by appends and return the rewritten partitions.

    A partition's file limit is ``ceil(size / target_bytes)``. Partitions over the limit are
    rewritten into at most that many files, one task per file; all others are left untouched.
    Each task reads the files it replaces, so no shuffle is needed.
    """
    with table.locked() as table:
        file_limits = {
            partition: max_files
            for partition, n_files, size in sorted(
                partition_file_stats(table).collect()
            )
            if n_files > (max_files := math.ceil(size / target_bytes))
        }
        to_compact = list(file_limits.items())
        for start in range(0, len(to_compact), PARTITIONS_PER_WRITE):
            scan = partial(
                _read_coalesced, table, to_compact[start : start + PARTITIONS_PER_WRITE]
            )
            with apply_default_settings(table.spark, SEPARATE_TASKS):
                table.replace_partitions(
                    scan_with_settings(table.spark, EVEN_PIECES, scan)
                )
    return list(file_limits)


def _read_coalesced(
    table: Table, tasks: list[tuple[str, int]], spark: SparkSession
) -> DataFrame:
    """Read the given partitions, coalescing each to at most its given number of tasks."""
    source = Table(spark, table.path, table.partition_column)
    return reduce(
        DataFrame.union,
        (source.read([partition]).coalesce(n) for partition, n in tasks),
    )


def _with_dedup_key(silver: DataFrame) -> DataFrame:
    """Add the full row as a deduplication key for rows with a null key column.

    Different local-file tracks share the same null ids, so only identical rows are duplicates.
    """
    row_struct = F.struct(*map(quote_identifier, silver.columns))
    return silver.withColumn(
        "_unkeyed_row", F.when(~all_not_null(*SILVER_KEY), row_struct)
    )
