"""Streaming aggregations. No watermark is used, so late data is never dropped."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracklake.functions.days import earliest_day, latest_day
from tracklake.functions.documents import parse_added_at, item_count
from tracklake.functions.keys import all_not_null, lookup_value
from tracklake.operators.flatten import explode_items
from tracklake.operators.joins import lookup_join, matched
from tracklake.operators.merge import LOAD_ID, write_side_table, side_table
from tracklake.schemas import DAY
from tracklake.scratch import staged
from tracklake.streaming.current import CurrentTable
from tracklake.streaming.rewrites import (
    SOURCE_FILE_COLUMN,
    track_day_partitions,
    with_source_file,
)
from tracklake.streaming.runtime import StreamConfig

SECONDS_PER_HOUR = 3600
SESSION_GAP_SECONDS = 30 * 60
SESSION_KEY_COLUMNS = ("id_playlist", "added_by")


def aggregate_tracks_per_playlist(
    silver: DataFrame, table: CurrentTable, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain the silver row count and latest day for each playlist.

    Each batch's counts per playlist and day are added to the totals and stored in a side table.
    When a silver day partition is rewritten, its previous counts become stale, and the totals of
    the affected playlists are recomputed from the side table.
    """
    daily_counts_table = side_table(table.table, "by_day")
    schedule.require_own(daily_counts_table)
    tracks_df = with_source_file(silver).select("id_playlist", DAY, SOURCE_FILE_COLUMN)
    table.create(
        _sum_playlist_counts(tracks_df.withColumn("qtd", F.lit(0))).schema,
        ["id_playlist"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_counts_df = batch_df.groupBy(*batch_df.columns).agg(
            F.count("*").alias("qtd")
        )
        with staged(file_counts_df, silver.sparkSession) as counts_df:
            day_states = track_day_partitions(counts_df, batch_id, schedule)
            write_side_table(
                daily_counts_table, counts_df.drop(SOURCE_FILE_COLUMN), str(batch_id)
            )
        rewrite_batch_ids = {
            day: state.rewritten_at for day, state in day_states.items()
        }
        counts_df = daily_counts_table.read([str(batch_id)])
        if rewritten_days := [
            day
            for day, rewritten_at in rewrite_batch_ids.items()
            if rewritten_at == batch_id
        ]:
            previous_df = daily_counts_table.read().filter(
                F.col(LOAD_ID) != str(batch_id)
            )
            stale_playlists_df = previous_df.filter(
                F.col(DAY).isin(rewritten_days)
            ).select("id_playlist")
            counts_df = counts_df.unionByName(
                stale_playlists_df, allowMissingColumns=True
            )
            previous_df = previous_df.filter(
                F.col(LOAD_ID).cast("long") >= lookup_value(DAY, rewrite_batch_ids)
            )
        else:
            previous_df = table.before(batch_id).withColumnRenamed("last_day", DAY)
        playlist_ids_df = counts_df.select("id_playlist").distinct()
        previous_df = lookup_join(
            previous_df, playlist_ids_df, ["id_playlist"], "left_semi", match_nulls=True
        )
        table.put(
            _sum_playlist_counts(
                counts_df.unionByName(previous_df, allowMissingColumns=True)
            ),
            batch_id,
        )

    return schedule.for_each_batch(tracks_df, process_batch, stage=False)


def aggregate_playlist_state(
    bronze: DataFrame, table: CurrentTable, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain each playlist's first and last day, version count and latest version.

    Each version has its own deduplication state row and is counted when first seen, so the
    aggregation state per playlist has a fixed size.
    """
    valid_df = bronze.filter(all_not_null("id"))
    snapshots_df = valid_df.select(
        "id", "snapshot_id", DAY, item_count().alias("n_items")
    )
    new_versions_df = deduplicate_stream(
        valid_df.selectExpr("id", "snapshot_id AS new_version")
    )
    state_df = (
        snapshots_df.unionByName(new_versions_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            earliest_day().alias("first_day"),
            latest_day().alias("last_day"),
            F.expr("count(new_version) AS n_versions"),
            F.expr(f"max(struct({DAY}, snapshot_id, n_items)) AS latest"),
        )
        .select(
            "id",
            "first_day",
            "last_day",
            "n_versions",
            "latest.snapshot_id",
            "latest.n_items",
        )
    )
    return schedule.for_each_batch(state_df, table.create(state_df.schema, ["id"]).put)


def aggregate_hourly_additions(
    bronze: DataFrame, table: CurrentTable, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain the count of distinct track additions per UTC hour."""
    hour_expr = f"timestamp_seconds(unix_seconds(added_at) DIV {SECONDS_PER_HOUR} * {SECONDS_PER_HOUR})"
    grouped_by_hour = _get_distinct_additions(bronze).groupBy(
        F.expr(f"{hour_expr} AS hour_start")
    )
    counts_df = grouped_by_hour.agg(F.count("*").alias("n_additions"))
    return schedule.for_each_batch(
        counts_df, table.create(counts_df.schema, ["hour_start"]).put
    )


def aggregate_edit_sessions(
    bronze: DataFrame, table: CurrentTable, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain edit sessions per playlist and contributor.

    Spark's session windows emit nothing until a watermark closes them. Instead, each new addition
    becomes a single-event session that is merged with the contributor's existing sessions, so a
    late event can still merge two of them.
    """
    new_sessions_df = _get_distinct_additions(
        bronze, added_by="added_by.id"
    ).selectExpr(
        *SESSION_KEY_COLUMNS,
        "added_at AS session_start",
        "added_at AS session_end",
        "1L AS n_additions",
    )
    table.create(new_sessions_df.schema, SESSION_KEY_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = matched(table.before(batch_id), batch_df, SESSION_KEY_COLUMNS)
        table.put(merge_sessions(batch_df.unionByName(existing_df)), batch_id)

    return schedule.for_each_batch(new_sessions_df, process_batch)


def merge_sessions(
    sessions_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge a contributor's sessions that overlap or are less than ``gap_seconds`` apart.

    Sessions that start in the same time bucket of that length always merge. They are aggregated
    first, so the window processes at most one row per bucket, even for very active contributors.
    """
    session_aggs = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_additions").alias("n_additions"),
    )
    window = Window.partitionBy(*SESSION_KEY_COLUMNS).orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = F.unix_seconds("session_start") - F.unix_seconds(previous_end)
    return (
        sessions_df.groupBy(
            *SESSION_KEY_COLUMNS,
            F.expr(f"unix_seconds(session_start) DIV {gap_seconds}"),
        )
        .agg(*session_aggs)
        .withColumn("opens", idle_seconds >= gap_seconds)
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy(*SESSION_KEY_COLUMNS, "session")
        .agg(*session_aggs)
        .drop("session")
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Spark's streaming deduplication shuffles all duplicates of a row to one task, so each Arrow
    batch is deduplicated locally first to reduce skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).distinct()


def _sum_playlist_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("id_playlist").agg(
        F.sum("qtd").alias("qtd"), latest_day().alias("last_day")
    )


def _get_distinct_additions(bronze: DataFrame, **extra_fields: str) -> DataFrame:
    """Return distinct additions with a valid timestamp and non-null playlist, track and extra fields."""
    items_df = explode_items(
        bronze, {"id_track": "track.id", "added_at": "added_at", **extra_fields}
    )
    additions_df = items_df.drop("item_position").withColumn(
        "added_at", parse_added_at()
    )
    return deduplicate_stream(additions_df.filter(all_not_null(*additions_df.columns)))
