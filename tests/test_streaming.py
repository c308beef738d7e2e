"""Streams must produce the same tables regardless of batching, arrival order and restarts."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    DAY_1,
    DAY_2,
    TIME_1,
    TIME_2,
    create_bronze_df,
    make_playlist_document,
    create_df,
    item,
    write_landing_files,
)
from tests.compare import assert_matches_sql, row_multiset
from tracklake.errors import LakeError
from tracklake.functions.documents import item_count
from tracklake.functions.keys import all_not_null
from tracklake.plans.ingest import missing_id_table
from tracklake.plans.refresh import flag_processed, read_backlog, refresh_silver
from tracklake.quality.status import tracks_per_playlist
from tracklake.schemas import DAY, SILVER_KEY, SILVER_SCALAR_COLUMNS
from tracklake.sources.export import (
    BATCHES_TABLE,
    BRONZE_TABLE,
    FILES_TABLE,
    SILVER_TABLE,
    Export,
)
from tracklake.sources.landing import read_documents, stream_folder
from tracklake.streaming import aggregates, current, loads, sql
from tracklake.streaming.current import CurrentTable
from tracklake.streaming.runtime import BATCH_BYTES, StreamConfig

NUM_CHUNKS = 3


class CrashingSchedule(StreamConfig):
    """Crashes after a micro-batch is written but before it is committed, then restarts."""

    def for_each_batch(self, stream, handler, **options):
        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise ConnectionError("crash made up for the test")

        with pytest.raises(StreamingQueryException, match="made up"):
            super().for_each_batch(
                stream, handle_and_crash, **options
            ).awaitTermination()
        return super().for_each_batch(stream, handler)


@pytest.fixture
def feed(spark, messy_dir, tmp_path):
    """Stream a messy table in random chunks, stopping after each and crashing during the second."""

    def stream_in_chunks(source_name, start_query, target_table):
        arrow_table = pq.read_table(Path(messy_dir, f"{source_name}.parquet"))
        shuffled_indices = random.Random(0).sample(
            range(arrow_table.num_rows), arrow_table.num_rows
        )
        source_dir = tmp_path / f"{source_name}.parquet"
        source_dir.mkdir()
        for chunk in range(NUM_CHUNKS):
            pq.write_table(
                arrow_table.take(shuffled_indices[chunk::NUM_CHUNKS]),
                source_dir / f"{chunk}.parquet",
            )
            config = (CrashingSchedule if chunk == 1 else StreamConfig)(
                str(tmp_path / "progress")
            )
            stream_df = Export(spark, str(tmp_path)).stream(source_name, BATCH_BYTES)
            start_query(stream_df, target_table, config).awaitTermination()
        return target_table.read()

    return stream_in_chunks


@pytest.mark.parametrize(
    ("name", "start", "expected"),
    [
        (
            SILVER_TABLE,
            aggregates.aggregate_tracks_per_playlist,
            sql.STREAM_TRACKS_PER_PLAYLIST,
        ),
        (BRONZE_TABLE, aggregates.aggregate_playlist_state, sql.STREAM_PLAYLIST_STATE),
        (
            BRONZE_TABLE,
            aggregates.aggregate_hourly_additions,
            sql.STREAM_HOURLY_ADDITIONS,
        ),
        (BRONZE_TABLE, aggregates.aggregate_edit_sessions, sql.STREAM_EDIT_SESSIONS),
    ],
    ids=["counts", "state", "hours", "sessions"],
)
def test_aggregates_resume_from_checkpoint(
    spark, feed, lake, messy_dir, name, start, expected
):
    result_df = feed(name, start, CurrentTable(spark, lake.path("current")))
    assert_matches_sql(result_df, messy_dir, expected)


def test_ingest_resumes_from_checkpoint(spark, feed, lake, messy_dir):
    result_df = feed(FILES_TABLE, loads.ingest_bronze, lake.bronze)
    result_df = result_df.select(
        "id", DAY, "snapshot_id", item_count().alias("n_items"), "file_name"
    )
    assert_matches_sql(result_df, messy_dir, sql.STREAM_INGEST_BRONZE)
    missing_id_df = read_documents(Export(spark, messy_dir).landing_files()).filter(
        "id IS NULL"
    )
    quarantined_df = missing_id_table(lake.bronze).read()
    assert row_multiset(quarantined_df, "file_name") == row_multiset(
        missing_id_df, "file_name"
    )


def test_refresh_resumes_from_checkpoint(feed, lake, messy_dir):
    result_df = feed(BRONZE_TABLE, loads.refresh_silver, lake.silver)
    assert_matches_sql(
        result_df.select(*SILVER_SCALAR_COLUMNS), messy_dir, sql.STREAM_REFRESH_SILVER
    )
    with pytest.raises(LakeError, match="a stream owns"):
        lake.silver.append(result_df)


def test_upsert_resumes_from_checkpoint(spark, feed, lake, messy_dir):
    tracks_table = lake.table("tracks")
    result_df = feed(BATCHES_TABLE, loads.upsert_tracks, tracks_table)
    result_df = result_df.select(*SILVER_KEY, "run_id", "popularity_track")
    assert_matches_sql(result_df, messy_dir, sql.STREAM_UPSERT_TRACKS)
    null_key_df = (
        Export(spark, messy_dir).read(BATCHES_TABLE).filter(~all_not_null(*SILVER_KEY))
    )
    assert row_multiset(
        loads.get_null_key_table(tracks_table).read(), *SILVER_KEY
    ) == row_multiset(null_key_df, *SILVER_KEY)


def test_ingest_keeps_earliest_export_per_day_when_it_arrives_late(spark, lake):
    file_ages = {
        "second": timedelta(0),
        "first": timedelta(hours=1),
        "10:30": timedelta(days=365),
    }
    for name, age in file_ages.items():
        write_landing_files(
            lake, TIME_1 - age, **{name: make_playlist_document("p", item("t"))}
        )
        files_df = stream_folder(spark, lake.landing, BATCH_BYTES)
        loads.ingest_bronze(
            files_df, lake.bronze, StreamConfig(lake.path("progress"))
        ).awaitTermination()
    actual = row_multiset(lake.bronze.read(), DAY, "file_name")
    assert actual == Counter([(DAY_1, "first"), ("20220609", "10:30")])


def test_chained_streams_do_not_duplicate_rows_when_late_export_rewrites_partition(
    spark, lake
):
    arrivals = [
        (
            0,
            {
                "a": make_playlist_document("p", item("t"), item("old")),
                "b": make_playlist_document("q", item("t"), item("t")),
            },
        ),
        (1, {"late": make_playlist_document("p", item("t"), item("new"))}),
        (0, {"c": make_playlist_document("r", item(None))}),
    ]
    for age_hours, contents in arrivals:
        write_landing_files(lake, TIME_1 - timedelta(hours=age_hours), **contents)
        files_df = stream_folder(spark, lake.landing, BATCH_BYTES)
        loads.ingest_bronze(
            files_df, lake.bronze, StreamConfig(lake.path("ingest"))
        ).awaitTermination()
        config = (CrashingSchedule if age_hours else StreamConfig)(lake.path("refresh"))
        loads.refresh_silver(
            lake.bronze.stream(1), lake.silver, config
        ).awaitTermination()
    expected = [("p", "t"), ("p", "new"), ("q", "t"), ("q", "t"), ("r", None)]
    assert row_multiset(lake.silver.read(), "id_playlist", "id_track") == Counter(
        expected
    )
    with pytest.raises(LakeError, match="another checkpoint"):
        loads.refresh_silver(
            lake.bronze.stream(1), lake.silver, StreamConfig(lake.path("anew"))
        )


def test_flagging_bronze_as_processed_does_not_drop_or_duplicate_streamed_rows(lake):
    lake.bronze.append(
        create_bronze_df(
            make_playlist_document(None, item("skipped"), datesilver=TIME_1)
        )
    )
    for track in "ab":
        lake.bronze.append(
            create_bronze_df(
                make_playlist_document(None, item(track)),
                make_playlist_document(track, item(track)),
            )
        )
        config = StreamConfig(lake.path("progress"))
        documents_df = lake.bronze.stream(BATCH_BYTES)
        loads.refresh_silver(documents_df, lake.silver, config).awaitTermination()
        flag_processed(read_backlog(lake.bronze), lake.bronze, TIME_2)
    assert row_multiset(lake.silver.read(), "id_track") == {("a",): 2, ("b",): 2}


def test_streaming_counts_match_batch_after_refresh_rewrites_partition(spark, lake):
    counts_table = CurrentTable(spark, lake.path("counts"))
    next_day_document = make_playlist_document("p", None, partition_day=DAY_2)
    first_batch = [
        make_playlist_document("p", item("t")),
        make_playlist_document(None, None),
        next_day_document,
    ]
    second_batch = [make_playlist_document("p", item("t", 9), None)]
    for documents, config_cls in (
        (first_batch, StreamConfig),
        (second_batch, CrashingSchedule),
    ):
        lake.bronze.append(create_bronze_df(*documents))
        refresh_silver(lake.bronze, lake.silver, TIME_1)
        stream_df = lake.silver.stream(BATCH_BYTES)
        config = config_cls(lake.path("progress"))
        aggregates.aggregate_tracks_per_playlist(
            stream_df, counts_table, config
        ).awaitTermination()
        assert row_multiset(counts_table.read().drop("last_day")) == row_multiset(
            tracks_per_playlist(lake.silver.read())
        )


def test_side_table_rows_are_preserved_with_new_checkpoint(spark, lake):
    for name in ("first", "second"):
        write_landing_files(lake, a=make_playlist_document(None, name=name))
        files_df = stream_folder(spark, lake.landing, BATCH_BYTES)
        loads.ingest_bronze(
            files_df, lake.bronze, StreamConfig(lake.path(name))
        ).awaitTermination()
    quarantined_df = missing_id_table(lake.bronze).read()
    assert row_multiset(quarantined_df, "name") == {("first",): 1, ("second",): 1}


def test_stream_is_partially_deduplicated_before_shuffle(spark, lake):
    duplicates_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 7) AS value"
    )
    stream_df = lake.table("copies", None).overwrite(duplicates_df).stream(BATCH_BYTES)
    writer = aggregates.deduplicate_stream(stream_df).writeStream.format("noop")
    query = StreamConfig(lake.path("progress")).start(writer)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsUpdated == 8
    assert state.customMetrics["numDroppedDuplicateRows"] < 1000


def test_late_event_merges_two_sessions(spark, lake):
    sessions_table = CurrentTable(spark, lake.path("sessions"))
    session_sizes = []
    for times in (["10:00", "10:30", "12:00"], ["10:15", "10:30"]):
        timestamps = (f"2023-06-01T{time}:00Z" for time in times)
        items = (
            item("t") | {"added_at": timestamp, "added_by": {"id": "u"}}
            for timestamp in timestamps
        )
        lake.bronze.append(create_bronze_df(make_playlist_document("p", *items)))
        documents_df = lake.bronze.stream(BATCH_BYTES)
        config = StreamConfig(lake.path("progress"))
        aggregates.aggregate_edit_sessions(
            documents_df, sessions_table, config
        ).awaitTermination()
        session_sizes.append(
            [
                row.n_additions
                for row in sessions_table.read().sort("session_start").collect()
            ]
        )
    assert session_sizes == [[1, 1, 1], [3, 1]]


def test_current_table_stays_correct_and_bounded_across_batches(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(current, "FULL_COPY_EVERY", 2)
    schema = create_df("key string, value int", []).schema
    table = CurrentTable(spark, lake.path("current")).create(schema, ["key"])
    expected = []
    for batch_id, keys in enumerate(
        [["a", "a", None], ["b"], ["c"], ["a", "b"], [], [], [None]]
    ):
        previous_rows, batch_rows = expected, [(key, batch_id) for key in keys]
        expected = [row for row in previous_rows if row[0] not in keys] + batch_rows
        for _ in range(2):
            table.put(create_df(schema, batch_rows), batch_id)
        assert row_multiset(table.before(batch_id)) == Counter(previous_rows)
        assert row_multiset(table.read()) == Counter(expected)
    assert len(table.table.partitions()) == 4
    with pytest.raises(LakeError, match="another checkpoint"):
        table.put(create_df(schema, []), 0)
