"""Run each batch job on a sandbox copy of an export and return the resulting table contents."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.documents import item_count, array_length
from tracklake.functions.keys import all_not_null
from tracklake.lake import TABLE_NAMES
from tracklake.plans import (
    backfill,
    batches,
    daily,
    derived,
    drills,
    erasure,
    evolution,
    ingest,
    maintenance,
    refresh,
    rejections,
)
from tracklake.quality.status import layer_totals
from tracklake.sandbox import EXPORTED_AT, NEXT_RUN_AT, create_sandbox
from tracklake.schemas import BRONZE_SCHEMA, DAY, SILVER_KEY, SILVER_SCALAR_COLUMNS
from tracklake.scratch import broadcast_if_small, materialize
from tracklake.sources import catalog
from tracklake.sources.export import (
    BATCHES_TABLE,
    BRONZE_TABLE,
    LEGACY_TABLE,
    SILVER_TABLE,
    Export,
)
from tracklake.sources.landing import read_folder
from tracklake.sources.table import Table


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after ingesting the landing folder into a partially loaded day."""
    lake = create_sandbox(spark, data_dir, landing=True, bronze=BRONZE_TABLE)
    ingest.ingest_bronze(lake.landing, lake.bronze, EXPORTED_AT)
    return _summarize_documents(
        lake.bronze.read(), "name", F.col("owner.id").alias("owner_id")
    )


def ingest_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest playlist versions that are not yet in bronze and return the inserted rows."""
    lake = create_sandbox(spark, data_dir, bronze=BRONZE_TABLE)
    files = Export(spark, data_dir).landing_files()
    inserted = ingest.ingest_new_versions(files, lake.bronze, NEXT_RUN_AT)
    return inserted.select(
        "id", "snapshot_id", DAY, item_count().alias("n_items"), "file_name"
    )


def ingest_latest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after upserting each playlist's latest export into the day's partition."""
    lake = create_sandbox(spark, data_dir, bronze=BRONZE_TABLE)
    ingest.ingest_latest_wins(
        Export(spark, data_dir).landing_files(), lake.bronze, EXPORTED_AT
    )
    return _summarize_documents(lake.bronze.read())


def migrate_legacy_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after migrating the legacy append-only loader's documents."""
    lake = create_sandbox(spark, data_dir, bronze=BRONZE_TABLE)
    legacy = Export(spark, data_dir).read(LEGACY_TABLE)
    ingest.migrate_legacy(legacy, lake.bronze)
    # Prune the read schema, or the null check on tracks would read every nested track field.
    item_fields = ["tracks.items.is_local", "tracks.items.track.id"]
    fields = [*item_fields, *(name for name in BRONZE_SCHEMA.names if name != "tracks")]
    return lake.bronze.read(fields=fields).select(
        "id",
        DAY,
        "snapshot_id",
        F.col("followers.total").alias("followers_total"),
        item_count().alias("n_items"),
        F.expr(
            "coalesce(array_size(array_compact(tracks.items.track)), 0L) AS n_tracks"
        ),
        "file_name",
        "datesilver",
    )


def refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after merging the pending bronze documents."""
    lake = create_sandbox(spark, data_dir, bronze=BRONZE_TABLE, silver=SILVER_TABLE)
    refresh.refresh_silver(lake.bronze, lake.silver, EXPORTED_AT)
    return lake.silver.read().select(*SILVER_SCALAR_COLUMNS)


def rejected_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a refresh rejects because multiple source rows match one target key."""
    lake = create_sandbox(spark, data_dir, bronze=BRONZE_TABLE, silver=SILVER_TABLE)
    refresh.refresh_silver(lake.bronze, lake.silver, EXPORTED_AT)
    rejected = rejections.rejected_rows_table(lake.silver)
    return (rejected.read() if rejected.exists() else lake.silver.read([])).select(
        *SILVER_SCALAR_COLUMNS
    )


def resolve_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after refreshing it and upserting the most popular rejected row per key."""
    lake = create_sandbox(spark, data_dir, bronze=BRONZE_TABLE, silver=SILVER_TABLE)
    refresh.refresh_silver(lake.bronze, lake.silver, EXPORTED_AT)
    rejections.resolve_rejected(lake.silver)
    return lake.silver.read().select(*SILVER_KEY, "popularity_track")


def load_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after running the append-only loader twice, which duplicates its rows."""
    lake = create_sandbox(spark, data_dir, landing=True)
    for _ in range(2):
        daily.load_direct(
            lake.landing, lake.table("bronze", None), lake.silver, EXPORTED_AT
        )
    return lake.silver.read().select(*SILVER_SCALAR_COLUMNS)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both layers' totals per playlist and day after the next scheduled run."""
    lake = create_sandbox(
        spark, data_dir, landing=True, bronze=BRONZE_TABLE, silver=SILVER_TABLE
    )
    daily.daily_run(lake, NEXT_RUN_AT)
    return layer_totals(lake.bronze.read(), lake.silver.read())


def daily_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two days into an empty lake, rerun the second, and return both layers' row counts."""
    lake = create_sandbox(spark, data_dir, landing=True).create()
    for run_time in (EXPORTED_AT, NEXT_RUN_AT, NEXT_RUN_AT):
        daily.daily_run(lake, run_time)
    return layer_totals(lake.bronze.read(), lake.silver.read()).drop("popularity_sum")


def bootstrap_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after bootstrapping the lake over existing tables with different schemas."""
    lake = create_sandbox(
        spark,
        data_dir,
        landing=True,
        bronze=LEGACY_TABLE,
        silver=BATCHES_TABLE,
        named=True,
    )
    daily.bootstrap_lake(lake, EXPORTED_AT)
    return spark.table(lake.table_name("silver")).select(
        *SILVER_KEY,
        "name_track",
        "name_album",
        "web",
        F.col("external_urls.web").alias("album_web"),
        array_length("artista_track.name").alias("n_track_artists"),
        array_length("artistas_album.name").alias("n_album_artists"),
        array_length("available_markets").alias("n_markets"),
        F.get("artista_track.name", 0).alias("first_artist"),
    )


def backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged runs on an empty lake and return each run's load metrics."""
    lake = create_sandbox(spark, data_dir)
    export = Export(spark, data_dir)
    files = export.landing_files()
    runs = export.job_runs()
    return backfill.backfill_runs(files, runs, lake.bronze, lake.silver)


def restart_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after interrupting an ingest mid-write and restarting it."""
    lake = create_sandbox(spark, data_dir, landing=True, bronze=BRONZE_TABLE)
    drills.restart_ingest(lake, NEXT_RUN_AT)
    return _summarize_documents(lake.bronze.read())


def restart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver rows with no null key columns after restarting an interrupted refresh.

    The refresh is interrupted before it flags the bronze documents as processed.
    """
    lake = create_sandbox(spark, data_dir, bronze=BRONZE_TABLE, silver=SILVER_TABLE)
    drills.restart_refresh(lake, EXPORTED_AT)
    keyed_rows = lake.silver.read().filter(all_not_null(*SILVER_KEY))
    return keyed_rows.select(*SILVER_KEY, "name_track", "isrc", "popularity_track")


def refresh_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after an ingest commits during a refresh; the new documents stay pending."""
    lake = create_sandbox(spark, data_dir, landing=True, bronze=BRONZE_TABLE).create()
    drills.refresh_during_ingest(lake, EXPORTED_AT)
    return _summarize_documents(lake.bronze.read())


def upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after upserting the staged batches that have no ambiguous matches."""
    lake = create_sandbox(spark, data_dir, silver=SILVER_TABLE)
    staged = Export(spark, data_dir).read(BATCHES_TABLE)
    batches.upsert_batches(staged, lake.silver, lake.table("refused_batches", "run_id"))
    n_markets = array_length("available_markets").alias("n_markets")
    return lake.silver.read().select(
        *SILVER_KEY, "name_track", "popularity_track", n_markets
    )


def append_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after appending the staged batches, which have different album columns."""
    lake = create_sandbox(spark, data_dir, silver=SILVER_TABLE)
    staged = Export(spark, data_dir).by_day(BATCHES_TABLE).drop("run_id")
    evolution.append_evolving(staged, lake.silver)
    n_markets = array_length("available_markets").alias("n_markets")
    silver = lake.silver.read()
    return silver.select(
        *SILVER_KEY, "popularity_track", n_markets, "label", "popularity_album"
    )


def daily_run_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new landing fields to both layers' schemas, run the next day's job, and return silver."""
    lake = create_sandbox(
        spark, data_dir, landing=True, bronze=BRONZE_TABLE, silver=SILVER_TABLE
    )
    evolution.adopt_new_fields(
        read_folder(spark, lake.landing), lake.bronze, lake.silver
    )
    daily.daily_run(lake, NEXT_RUN_AT)
    silver = lake.silver.read()
    return silver.select(*SILVER_KEY, "popularity_track", *_newer_album_columns(silver))


def flatten_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing files' tracks, including album fields found only in newer exports."""
    table = create_sandbox(spark, data_dir).table("tracks")
    evolution.flatten_evolving(
        Export(spark, data_dir).landing_files(), table, EXPORTED_AT
    )
    tracks = table.read()
    album_columns = _newer_album_columns(tracks)
    return tracks.select(
        "id_playlist",
        "id_track",
        "id_album",
        "name_album",
        "popularity_track",
        *album_columns,
    )


def rebuild_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after rebuilding the partition for each day in bronze."""
    lake = create_sandbox(spark, data_dir, silver=SILVER_TABLE)
    maintenance.rebuild_silver(
        Export(spark, data_dir).by_day(BRONZE_TABLE), lake.silver
    )
    return lake.silver.read().select(*SILVER_SCALAR_COLUMNS)


def dedupe_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver and return the retained rows with their counts before deduplication."""
    return maintenance.dedupe_silver(
        create_sandbox(spark, data_dir, silver=SILVER_TABLE).silver
    )


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each staged run, compact, and return silver with daily file counts before and after."""
    silver = create_sandbox(spark, data_dir, silver=SILVER_TABLE).silver
    runs = Export(spark, data_dir).read(BATCHES_TABLE)
    for (run_id,) in sorted(runs.select("run_id").distinct().collect()):
        silver.append(runs.filter(F.col("run_id") == run_id))
    before = materialize(
        maintenance.partition_file_stats(silver).drop("bytes").toDF(DAY, "files_before")
    )
    maintenance.compact(silver)
    after = (
        maintenance.partition_file_stats(silver).drop("bytes").toDF(DAY, "files_after")
    )
    file_counts = broadcast_if_small(materialize(before.join(after, DAY)))
    return (
        silver.read()
        .join(file_counts, DAY)
        .select(
            *SILVER_SCALAR_COLUMNS,
            array_length("artista_track.name").alias("n_track_artists"),
            array_length("artistas_album.name").alias("n_album_artists"),
            array_length("available_markets").alias("n_markets"),
            "files_before",
            "files_after",
        )
    )


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's counts after erasing the most active owner and contributor accounts."""
    lake = create_sandbox(spark, data_dir, bronze=BRONZE_TABLE, silver=SILVER_TABLE)
    legacy = lake.table("legacy").overwrite(
        Export(spark, data_dir).by_day(LEGACY_TABLE)
    )
    accounts = erasure.most_active_accounts(lake.bronze.read())
    erasure.erase_accounts(lake.bronze, legacy, lake.silver, accounts)

    n_attributed = F.expr(
        "coalesce(array_size(array_compact(tracks.items.added_by.id)), 0L)"
    )
    layers = {
        "bronze": lake.bronze.read().select("id", DAY, item_count(), n_attributed),
        "legacy": legacy.read().select("id", DAY, item_count(), n_attributed),
        "silver": lake.silver.read().selectExpr("id_playlist", DAY, "0L", "0L"),
    }
    rows = _union_with_label("layer", layers).toDF(
        "layer", "id_playlist", DAY, "n_items", "n_attributed"
    )
    totals = (F.sum(name).alias(name) for name in ("n_items", "n_attributed"))
    return rows.groupBy("layer", "id_playlist", DAY).agg(
        F.count("*").alias("n_rows"), *totals
    )


def build_playlist_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the playlist items table from bronze and return its rows."""
    items = create_sandbox(spark, data_dir).table("items")
    derived.build_playlist_items(Export(spark, data_dir).bronze(), items)
    return items.read()


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the track, album and artist tables from silver and return their union."""
    folder = create_sandbox(spark, data_dir).path("catalog")
    tables = derived.build_catalog(Export(spark, data_dir).silver(), folder)
    return _union_with_label(
        "entity", {entity: table.read() for entity, table in tables.items()}
    )


def register_and_read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register silver's location twice, then read the table through the catalog."""
    lake = create_sandbox(spark, data_dir, silver=SILVER_TABLE, named=True)
    for _ in range(2):
        lake.register("silver")
    return spark.table(lake.table_name("silver")).select(*SILVER_SCALAR_COLUMNS)


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's column metadata for both layers."""
    lake = create_sandbox(
        spark, data_dir, bronze=BRONZE_TABLE, silver=SILVER_TABLE, named=True
    )
    lake.sync_catalog()
    layers = {
        layer: catalog.describe_table(spark, lake.table_name(layer))
        for layer in TABLE_NAMES
    }
    return _union_with_label("layer", layers)


def clear_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each layer and return its size before and after."""
    lake = create_sandbox(spark, data_dir, bronze=BRONZE_TABLE, silver=SILVER_TABLE)
    return _union_with_label(
        "layer", {layer: _clear_and_report(lake.table(layer)) for layer in TABLE_NAMES}
    )


def _clear_and_report(table: Table) -> DataFrame:
    rows_before = table.read().count()
    table.clear()
    truncated = table.read()
    return truncated.selectExpr(
        f"{rows_before}L AS rows_before",
        "count(*) AS rows_after",
        f"{len(truncated.columns)}L AS columns_after",
    )


def _summarize_documents(bronze: DataFrame, *extra_columns: Column | str) -> DataFrame:
    n_items = item_count().alias("n_items")
    return bronze.select(
        "id", DAY, "snapshot_id", *extra_columns, n_items, "file_name", "datesilver"
    )


def _newer_album_columns(tracks: DataFrame) -> list[Column]:
    """Return the album columns found only in newer exports, using null for missing ones."""
    return [
        (F.col(name) if name in tracks.columns else F.lit(None))
        .try_cast(data_type)
        .alias(name)
        for name, data_type in (("popularity_album", "bigint"), ("label", "string"))
    ]


def _union_with_label(label: str, dfs: dict[str, DataFrame]) -> DataFrame:
    labelled = (df.select(F.lit(name).alias(label), "*") for name, df in dfs.items())
    return reduce(DataFrame.union, labelled)
