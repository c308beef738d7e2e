"""Streaming loads for bronze and silver. Results do not depend on arrival order or batch size."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracklake.errors import LakeError
from tracklake.functions.days import day_of
from tracklake.functions.documents import is_pending
from tracklake.functions.keys import all_not_null
from tracklake.operators.conform import conform_to_schema
from tracklake.operators.flatten import flatten_tracks
from tracklake.operators.joins import lookup_join, anti_join
from tracklake.operators.merge import write_side_table, side_table, upsert_top_per_key
from tracklake.plans.ingest import (
    ARRIVAL_ORDER,
    read_bronze_documents,
    add_ingest_metadata,
    missing_id_table,
)
from tracklake.schemas import BRONZE_SCHEMA, BRONZE_KEY, DAY, SILVER_KEY
from tracklake.sources.table import Table
from tracklake.streaming.rewrites import (
    SOURCE_FILE_COLUMN,
    DayPartitionState,
    track_day_partitions,
    with_source_file,
)
from tracklake.streaming.runtime import StreamConfig


def ingest_bronze(
    files: DataFrame, bronze: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Stream files into bronze, keeping the earliest export per playlist and arrival day.

    Adds ``modified_at`` and ``position`` to bronze so that an earlier export read late can still
    replace the stored one. Documents without an ID go to ``missing_id_table(bronze)``.
    """
    documents = add_ingest_metadata(
        read_bronze_documents(bronze.create(BRONZE_SCHEMA), files),
        day_of("modified_at"),
    )
    bronze.evolve(documents.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = schedule.load_id(bronze.spark, batch_id)
        write_side_table(
            missing_id_table(bronze), batch_df.filter("id IS NULL"), load_id
        )
        valid_df = batch_df.filter(all_not_null("id"))
        upsert_top_per_key(bronze, valid_df, BRONZE_KEY, ARRIVAL_ORDER, greatest=False)

    return schedule.for_each_batch(documents, process_batch)


def refresh_silver(
    documents: DataFrame, silver: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Append each pending document's tracks once, using the checkpoint instead of the processed flag.

    Rewriting a bronze day partition re-emits its pending documents. That day's silver rows for
    those playlists are then replaced, which avoids duplicates and picks up replaced documents.
    Batch loads are unaware of the checkpoint, so the stream needs a dedicated silver table.
    """
    spark = documents.sparkSession
    tracks = flatten_tracks(
        with_source_file(documents).filter(is_pending()), keep=[SOURCE_FILE_COLUMN]
    )
    silver.create(tracks.drop(SOURCE_FILE_COLUMN).schema)
    if silver.partitions() and not silver.is_fed_by_stream():
        raise LakeError(
            f"{silver.path} holds rows of batch jobs, which a stream would double"
        )
    schedule.require_own(silver)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        day_states = track_day_partitions(
            batch_df, batch_id, schedule, _get_flag_timestamps
        )
        rewritten_days = {
            day: state
            for day, state in day_states.items()
            if state.comes_again_in(batch_id)
        }
        if rewritten_days:
            with silver.locked() as locked_table:
                retained_dfs = [
                    _get_retained_rows(silver, day, state)
                    for day, state in rewritten_days.items()
                ]
                dfs = [*retained_dfs, batch_df.filter(F.col(DAY).isin(*rewritten_days))]
                conformed_dfs = (conform_to_schema(df, silver.schema()) for df in dfs)
                locked_table.rewrite_partitions(
                    reduce(DataFrame.union, conformed_dfs), rewritten_days
                )
        silver.append_once(
            batch_df.filter(~F.col(DAY).isin(*rewritten_days)),
            schedule.load_id(spark, batch_id),
        )

    return schedule.for_each_batch(tracks, process_batch, stage=False)


def get_null_key_table(tracks: Table) -> Table:
    """Return the side table where ``upsert_tracks`` writes rows with a null key column."""
    return side_table(tracks, "unkeyed")


def upsert_tracks(
    rows: DataFrame, tracks: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert the latest run's row for each merge key, breaking ties by highest popularity.

    Rows with a null key column go to ``get_null_key_table(tracks)``.
    """
    tracks.create(rows.schema)
    has_valid_key = all_not_null(*SILVER_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = schedule.load_id(tracks.spark, batch_id)
        write_side_table(
            get_null_key_table(tracks), batch_df.filter(~has_valid_key), load_id
        )
        order_columns = ["run_id", "popularity_track"]
        upsert_top_per_key(
            tracks,
            batch_df.filter(has_valid_key),
            SILVER_KEY,
            order_columns,
            greatest=True,
        )

    return schedule.for_each_batch(rows, process_batch)


def _get_flag_timestamps(documents: DataFrame) -> list[int]:
    """Return one timestamp per batch refresh that flagged any of a day's documents as processed."""
    timestamps_df = (
        documents.filter(~is_pending()).select(F.unix_micros("datesilver")).distinct()
    )
    return [timestamp for (timestamp,) in timestamps_df.collect()]


def _get_retained_rows(silver: Table, day: str, state: DayPartitionState) -> DataFrame:
    """Return the silver rows to retain for a rewritten day partition.

    Rows of playlists with no pending document are retained. For playlists that have one, any
    document flagged as processed after the stream first saw the partition is flattened again.
    """
    bronze_df = state.source(silver.spark).read([day])
    pending_ids_df = bronze_df.filter(is_pending()).select("id").distinct()
    newly_flagged_df = bronze_df.filter(
        ~is_pending() & ~F.unix_micros("datesilver").isin(state.notes)
    )
    reprocessed_df = flatten_tracks(
        lookup_join(
            newly_flagged_df, pending_ids_df, ["id"], "left_semi", match_nulls=True
        )
    )
    playlist_ids_df = pending_ids_df.toDF("id_playlist")
    unchanged_df = anti_join(
        silver.read([day]), playlist_ids_df, ["id_playlist"], match_nulls=True
    )
    return unchanged_df.union(conform_to_schema(reprocessed_df, unchanged_df.schema))
