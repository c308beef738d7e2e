"""Status reports on layer contents and the processing backlog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.days import from_epoch_day, to_epoch_day, day_of, day_start
from tracklake.functions.documents import item_count
from tracklake.functions.keys import all_not_null, quote_identifier
from tracklake.operators.joins import lookup_join
from tracklake.schemas import DAY


def ingest_status(bronze: DataFrame) -> DataFrame:
    """Return each bronze row's source file and version; a null ``datesilver`` means pending."""
    return bronze.select("file_name", "snapshot_id", "id", "datesilver")


def tracks_per_playlist(silver: DataFrame) -> DataFrame:
    """Count silver rows per playlist across all days, as ``qtd``."""
    return silver.groupBy("id_playlist").agg(F.count("*").alias("qtd"))


def layer_totals(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute control totals per playlist and day: layer row counts and silver's popularity sum."""
    documents_df = bronze.selectExpr(
        "id AS id_playlist", DAY, "true AS in_bronze", "0 AS popularity"
    )
    tracks_df = silver.selectExpr(
        "id_playlist", DAY, "false", "coalesce(popularity_track, 0)"
    )
    return (
        documents_df.union(tracks_df)
        .groupBy("id_playlist", DAY)
        .agg(
            F.expr("count_if(in_bronze) AS bronze_rows"),
            F.expr("count_if(NOT in_bronze) AS silver_rows"),
            F.expr("sum(popularity) AS popularity_sum"),
        )
    )


def pending_backlog(bronze: DataFrame) -> DataFrame:
    """Report each ingest day's refresh backlog and maximum processing lag from the day's start."""
    daily_df = (
        bronze.select(DAY, "datesilver", item_count().alias("n_items"))
        .groupBy(DAY)
        .agg(
            F.expr("count(*) AS n_documents"),
            F.expr("count_if(datesilver IS NULL) AS pending_documents"),
            F.expr("sum(IF(datesilver IS NULL, n_items, 0)) AS pending_tracks"),
            F.expr("count_if(datesilver IS NULL AND n_items = 0) AS pending_empty"),
            F.expr("max(datesilver) AS last_flag"),
        )
    )
    lag_seconds = F.unix_seconds("last_flag") - F.unix_seconds(day_start())
    return daily_df.withColumn("max_lag_seconds", lag_seconds).drop("last_flag")


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile string and bigint columns per day: row, null and exact distinct counts, min and max.

    For string columns, min and max are lengths. Values are partially aggregated before the
    shuffle, so low-cardinality columns are cheap to profile.
    """
    column_types = {
        name: dtype for name, dtype in rows.dtypes if dtype in ("string", "bigint")
    }
    del column_types[DAY]
    strings_df = rows.selectExpr(
        DAY,
        *(f"CAST({c} AS STRING) AS {c}" for c in map(quote_identifier, column_types)),
    )
    unpivoted_df = strings_df.unpivot(DAY, None, "column_name", "value")
    is_integer = F.col("column_name").isin(
        [name for name in column_types if column_types[name] == "bigint"]
    )
    measure = F.when(is_integer, F.col("value").try_cast("bigint")).otherwise(
        F.length("value")
    )
    return (
        unpivoted_df.groupBy(DAY, "column_name", "value")
        .agg(F.count("*").alias("copies"))
        .groupBy(DAY, "column_name")
        .agg(
            F.expr("sum(copies) AS n_rows"),
            F.expr("sum(IF(value IS NULL, copies, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
        )
    )


def snapshot_gaps(silver: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Find gaps in each playlist's daily snapshots and count the days in each gap with no job run."""
    snapshots_df = (
        silver.filter(all_not_null("id_playlist")).select("id_playlist", DAY).distinct()
    )
    previous_day = F.lag("day").over(Window.partitionBy("id_playlist").orderBy("day"))
    missing_days_df = (
        snapshots_df.select("id_playlist", to_epoch_day().alias("day"))
        .select(
            "id_playlist",
            (previous_day + 1).alias("first"),
            (F.col("day") - 1).alias("last"),
        )
        .filter("first <= last")
        .selectExpr("*", "explode(sequence(first, last)) AS day")
    )
    run_days_df = job_runs.select(
        to_epoch_day(day_of("started_at")).alias("day")
    ).distinct()
    return (
        lookup_join(
            missing_days_df, run_days_df.withColumn("ran", F.lit(True)), ["day"], "left"
        )
        .groupBy("id_playlist", "first", "last")
        .agg(
            F.expr("count(*) AS missing_days"),
            F.expr("count_if(ran IS NULL) AS days_without_run"),
        )
        .select(
            "id_playlist",
            from_epoch_day("first").alias("gap_start"),
            from_epoch_day("last").alias("gap_end"),
            "missing_days",
            "days_without_run",
        )
    )
