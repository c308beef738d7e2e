"""Tests for job guarantees beyond output rows: write ordering, side tables and idempotency."""

from collections import Counter
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    TIME_1,
    TIME_2,
    create_bronze_df,
    make_playlist_document,
    files,
    create_df,
    item,
    write_landing_files,
    make_playlist_track,
    create_silver_df,
)
from tests.compare import (
    assert_matches_sql,
    row_multiset,
    list_data_files,
    nested_row_multiset,
)
from tests.messy_export import BATCHES_SCHEMA, LEGACY_SCHEMA
from tracklake.errors import (
    LakeError,
    MissingTableError,
    SchemaMismatchError,
    TableLockedError,
)
from tracklake.operators.merge import MergeMetrics
from tracklake.plans import (
    backfill,
    batches,
    daily,
    drills,
    ingest,
    maintenance,
    refresh,
)
from tracklake.plans.erasure import erase_accounts
from tracklake.plans.queries import compact_silver
from tracklake.plans.rejections import rejected_rows_table, resolve_rejected
from tracklake.plans.sql import COMPACTED_ROWS
from tracklake.quality.validation import validate_pending_tracks
from tracklake.schemas import BRONZE_SCHEMA, DAY, RUNS_SCHEMA, SILVER_SCHEMA
from tracklake.sources.landing import read_folder
from tracklake.sources.table import Table


def count_processed_flags(lake):
    rows = lake.bronze.read().select("id", "datesilver").collect()
    return Counter(
        (playlist_id, processed_at and processed_at.astimezone(UTC))
        for playlist_id, processed_at in rows
    )


def collect_popularity(table):
    return row_multiset(table.read(), "id_track", "popularity_track")


def test_ingest_keeps_first_export_per_day(lake):
    write_landing_files(lake, a=make_playlist_document("p", snapshot_id="early"))
    ingest.ingest_bronze(lake.landing, lake.bronze, TIME_1)
    write_landing_files(lake, a=make_playlist_document("p", snapshot_id="late"))
    for run_time in (TIME_1, TIME_2):
        ingest.ingest_bronze(lake.landing, lake.bronze, run_time)
    actual = row_multiset(
        lake.bronze.read(), DAY, "snapshot_id", "file_name", "datesilver"
    )
    assert actual == Counter([(DAY_1, "early", "a", None), (DAY_2, "late", "a", None)])


def test_jobs_fail_on_missing_table_or_schema_mismatch(lake):
    missing_table = lake.table("absent")
    mismatched_table = lake.table("unfit").create(LEGACY_SCHEMA)
    for table, error in (
        (missing_table, MissingTableError),
        (mismatched_table, SchemaMismatchError),
    ):
        with pytest.raises(error):
            ingest.ingest_bronze(lake.landing, table, TIME_1)
        with pytest.raises(error):
            refresh.refresh_silver(table, lake.silver, TIME_1)
        with pytest.raises(error):
            refresh.refresh_silver(lake.bronze, table, TIME_1)


@pytest.mark.parametrize("job", [ingest.ingest_new_versions, ingest.ingest_latest_wins])
def test_ingest_variants_are_idempotent(lake, job):
    landing_df = files(
        a=[
            make_playlist_document("p", item("t")),
            make_playlist_document("p", snapshot_id="s2"),
            make_playlist_document(None),
        ]
    )
    job(landing_df, lake.bronze, TIME_1)
    first_run_rows = nested_row_multiset(lake.bronze.read())
    job(landing_df, lake.bronze, TIME_1)
    assert first_run_rows and nested_row_multiset(lake.bronze.read()) == first_run_rows


def test_migration_quarantines_null_ids_and_is_idempotent(lake):
    documents = [
        make_playlist_document("p", item("t")),
        make_playlist_document("p", item("t")),
        make_playlist_document(None, item("t")),
    ]
    legacy_df = create_df(
        LEGACY_SCHEMA, (document | {DAY: DAY_1} for document in documents)
    )
    for _ in range(2):
        ingest.migrate_legacy(legacy_df, lake.bronze)
    (migrated_row,) = lake.bronze.read().collect()
    track = migrated_row.tracks["items"][0].track
    assert (track.id, track.explicit, migrated_row.followers) == ("t", None, None)
    assert row_multiset(ingest.missing_id_table(lake.bronze).read(), "id") == {
        (None,): 1
    }


def test_null_id_rows_accumulate_across_migrations(lake):
    for name in ("first", "second"):
        ingest.migrate_legacy(
            create_df(LEGACY_SCHEMA, [{"name": name, DAY: DAY_1}]), lake.bronze
        )
    missing_id_df = ingest.missing_id_table(lake.bronze).read()
    assert row_multiset(missing_id_df, "name") == {("first",): 1, ("second",): 1}


def test_refresh_upserts_rejects_ambiguous_rows_and_marks_bronze_processed(lake):
    lake.silver.append(
        create_silver_df(
            *(make_playlist_track("p", t, popularity_track=0) for t in "aab")
        )
    )
    lake.bronze.append(
        create_bronze_df(
            make_playlist_document(
                "p",
                item("a", 1),
                item("b", 2),
                item("b", 3),
                item("c", 4),
                item("c", 4),
            ),
            make_playlist_document("without items"),
            make_playlist_document("done", item("d"), datesilver=TIME_1),
        )
    )
    assert refresh.refresh_silver(lake.bronze, lake.silver, TIME_2) == MergeMetrics(
        1, 2
    )
    assert collect_popularity(lake.silver) == {("a", 1): 2, ("b", 0): 1, ("c", 4): 2}
    assert collect_popularity(rejected_rows_table(lake.silver)) == {
        ("b", 2): 1,
        ("b", 3): 1,
    }
    assert count_processed_flags(lake) == Counter(
        [("p", TIME_2), ("without items", TIME_2), ("done", TIME_1)]
    )

    assert resolve_rejected(lake.silver) == MergeMetrics(1, 0)
    assert collect_popularity(lake.silver) == {("a", 1): 2, ("b", 3): 1, ("c", 4): 2}
    assert resolve_rejected(lake.silver) == MergeMetrics()


def test_resolve_rejected_does_not_overwrite_later_refresh(lake):
    lake.silver.append(
        create_silver_df(
            *(make_playlist_track("p", t, popularity_track=5) for t in "abc")
        )
    )
    duplicate_items = [
        item(track, popularity) for track in "abc" for popularity in (10, 11)
    ]
    for items in (duplicate_items, [item("a", 5), item("b", 2), item("b", 3)]):
        lake.bronze.append(create_bronze_df(make_playlist_document("p", *items)))
        refresh.refresh_silver(lake.bronze, lake.silver, TIME_1)
    resolve_rejected(lake.silver)
    assert collect_popularity(lake.silver) == Counter([("a", 5), ("b", 3), ("c", 11)])


def test_refresh_reads_processed_partition_only_after_it_changes(lake):
    lake.bronze.append(create_bronze_df(make_playlist_document("p", item("a"))))
    refresh.refresh_silver(lake.bronze, lake.silver, TIME_1)
    # Deliberately corrupt the file so that reading this partition would fail.
    (path,) = Path(lake.path("bronze")).glob("*/*.parquet")
    path.write_bytes(bytes(len(original_bytes := path.read_bytes())))
    lake.bronze.append(
        create_bronze_df(make_playlist_document("p", item("b"), partition_day=DAY_2))
    )
    refresh.refresh_silver(lake.bronze, lake.silver, TIME_2)

    path.write_bytes(original_bytes)
    late_df = create_bronze_df(make_playlist_document("q", item("c")))
    late_df.write.partitionBy(DAY).mode("append").parquet(lake.path("bronze"))
    refresh.refresh_silver(lake.bronze, lake.silver, TIME_2)
    assert row_multiset(lake.silver.read(), "id_track") == Counter(zip("abc"))


def test_ingest_during_refresh_is_persisted_or_rejected_by_lock(spark, lake):
    attempts, accepted = [], []

    def try_to_ingest():
        attempts.append(playlist_id := f"late {len(attempts)}")
        with suppress(TableLockedError):
            lake.bronze.append(
                create_bronze_df(make_playlist_document(playlist_id, item(None)))
            )
            accepted.append(playlist_id)

    class ConcurrentIngestTable(Table):
        def read(self, *args):
            df = super().read(*args)
            try_to_ingest()
            return df

        def versions(self):
            versions = super().versions()
            try_to_ingest()
            return versions

    try_to_ingest()
    refresh.refresh_silver(
        ConcurrentIngestTable(spark, lake.path("bronze")), lake.silver, TIME_1
    )
    refresh.refresh_silver(lake.bronze, lake.silver, TIME_2)
    assert 1 < len(accepted) < len(attempts)
    assert row_multiset(
        lake.bronze.read().filter("datesilver IS NOT NULL"), "id"
    ) == Counter(zip(accepted))
    assert row_multiset(lake.silver.read(), "id_playlist") == Counter(zip(accepted))


def test_refresh_without_pending_items_writes_nothing(lake):
    lake.bronze.append(
        create_bronze_df(
            make_playlist_document("p"),
            make_playlist_document("done", item("t"), datesilver=TIME_1),
        )
    )
    files_before = list_data_files(lake.bronze)
    assert refresh.refresh_silver(lake.bronze, lake.silver, TIME_2) is None
    assert list_data_files(lake.bronze) == files_before and not list_data_files(
        lake.silver
    )


def test_refresh_does_not_rewrite_processed_partitions(lake):
    processed_document = make_playlist_document("done", item("a"), datesilver=TIME_1)
    lake.bronze.append(
        create_bronze_df(
            processed_document,
            make_playlist_document("p", item("b"), partition_day=DAY_2),
        )
    )
    lake.silver.append(create_silver_df(make_playlist_track("done", "a")))
    files_before = list_data_files(lake.bronze, [DAY_1]), list_data_files(
        lake.silver, [DAY_1]
    )
    refresh.refresh_silver(lake.bronze, lake.silver, TIME_2)
    assert (
        list_data_files(lake.bronze, [DAY_1]),
        list_data_files(lake.silver, [DAY_1]),
    ) == files_before


@pytest.mark.parametrize("failing", ["silver", "bronze"])
def test_failed_refresh_leaves_rows_pending_and_retry_adds_no_duplicates(
    spark, lake, failing
):
    lake.bronze.append(
        create_bronze_df(make_playlist_document("p", item("a"), item("a"), item(None)))
    )
    tables = {"bronze": lake.bronze, "silver": lake.silver}
    tables[failing] = drills.FailingWriteTable(spark, lake.path(failing))
    with pytest.raises(PySparkException):
        refresh.refresh_silver(**tables, run_time=TIME_1)
    assert count_processed_flags(lake) == {("p", None): 1}

    lake.bronze.append(create_bronze_df(make_playlist_document("later", item("b"))))
    assert refresh.refresh_silver(lake.bronze, lake.silver, TIME_2) == MergeMetrics()
    assert row_multiset(lake.silver.read(), "id_track") == {
        ("a",): 2,
        (None,): 1,
        ("b",): 1,
    }
    assert count_processed_flags(lake) == Counter([("p", TIME_2), ("later", TIME_2)])


def test_documents_ingested_during_refresh_reach_silver_on_next_refresh(lake):
    lake.bronze.append(create_bronze_df(make_playlist_document(None, item("t"))))
    write_landing_files(lake, f=make_playlist_document(None, item("t")))
    drills.refresh_during_ingest(lake, TIME_1)
    assert count_processed_flags(lake) == Counter([(None, TIME_1), (None, None)])
    refresh.refresh_silver(lake.bronze, lake.silver, TIME_2)
    assert lake.silver.read().count() == 2


def test_daily_run_skips_refresh_after_failed_ingest(lake, tmp_path):
    lake_without_landing = replace(lake, root=str(tmp_path / "other"))
    lake_without_landing.bronze.overwrite(
        create_bronze_df(make_playlist_document("p", item("t")))
    )
    lake_without_landing.silver.create(SILVER_SCHEMA)
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        daily.daily_run(lake_without_landing, TIME_1)
    assert not list_data_files(lake_without_landing.silver)


def test_bootstrap_overwrites_rows_and_schemas_and_is_idempotent(spark, lake):
    lake = replace(lake, name="fresh")
    lake.bronze.overwrite(create_df(LEGACY_SCHEMA, [{"id": "old", DAY: DAY_3}]))
    lake.silver.overwrite(
        create_df(BATCHES_SCHEMA, [make_playlist_track("old", "t", DAY_3)])
    )
    lake.sync_catalog()
    write_landing_files(lake, a=make_playlist_document("p", item("t")))
    for _ in range(2):
        daily.bootstrap_lake(lake, TIME_1)
        assert count_processed_flags(lake) == {("p", TIME_1): 1}
        assert row_multiset(spark.table("fresh_silver.tracks"), "id_playlist", DAY) == {
            ("p", DAY_1): 1
        }
    assert set(spark.table("fresh_bronze.playlists").columns) == set(
        BRONZE_SCHEMA.names
    )
    assert spark.table("fresh_silver.tracks").columns == SILVER_SCHEMA.names


def test_backfill_matches_sequential_daily_runs(spark, lake):
    landing_batches = [
        (
            TIME_1 - timedelta(hours=1),
            {"a": make_playlist_document("no items"), "blank": ""},
        ),
        (
            TIME_1,
            {
                "b": [
                    make_playlist_document("no items", item("x")),
                    make_playlist_document(None, item("t")),
                ]
            },
        ),
        (
            TIME_2,
            {
                "c": [
                    make_playlist_document("p", item("t")),
                    make_playlist_document("p", item("u")),
                ]
            },
        ),
    ]
    for run_time, contents in landing_batches:
        write_landing_files(lake, run_time, **contents)
        daily.daily_run(lake, run_time)

    landing_df = read_folder(spark, lake.landing, with_empty_files=True)
    runs_df = create_df(
        RUNS_SCHEMA,
        ((run_id, timestamp) for run_id, (timestamp, _) in enumerate(landing_batches)),
    )
    bronze = lake.table("bronze_again")
    silver = lake.table("silver_again")
    report_df = backfill.backfill_runs(landing_df, runs_df, bronze, silver)
    assert row_multiset(report_df, "run_id", "files_read") == Counter(
        [(0, 2), (1, 3), (2, 4)]
    )
    assert nested_row_multiset(bronze.read()) == nested_row_multiset(lake.bronze.read())
    assert nested_row_multiset(silver.read()) == nested_row_multiset(lake.silver.read())
    with pytest.raises(LakeError, match="empty tables"):
        backfill.backfill_runs(landing_df, runs_df, bronze, silver)


def test_batch_rejection_depends_on_table_state_after_earlier_batches(lake):
    lake.silver.append(
        create_silver_df(make_playlist_track("p", "a", available_markets=["BR"]))
    )
    tracks_by_run = {1: "aab", 2: "bbc", 3: "ccd", 4: "abe"}
    rows = (
        make_playlist_track("p", t, run_id=run, popularity_track=run)
        for run in tracks_by_run
        for t in tracks_by_run[run]
    )
    rejections_table = lake.table("refused", "run_id")
    assert batches.upsert_batches(
        create_df(BATCHES_SCHEMA, rows), lake.silver, rejections_table
    ) == [1, 3]
    assert collect_popularity(lake.silver) == {
        ("a", 4): 1,
        ("b", 4): 2,
        ("c", 2): 1,
        ("e", 4): 1,
    }
    assert lake.silver.read().filter("id_track = 'a'").first().available_markets == [
        "BR"
    ]
    conflicts = row_multiset(
        rejections_table.read(), "run_id", "id_track", "incoming_rows"
    )
    assert conflicts == Counter([(1, "a", 2), (3, "c", 2)])


def test_rebuild_clears_partitions_without_items_and_keeps_those_absent_from_bronze(
    lake,
):
    lake.silver.append(
        create_silver_df(
            *(make_playlist_track("p", "old", day) for day in (DAY_1, DAY_2, DAY_3))
        )
    )
    silver_only_files = list_data_files(lake.silver, [DAY_3])
    bronze_df = create_bronze_df(
        make_playlist_document("p", item("new")),
        make_playlist_document("p", partition_day=DAY_2),
    )
    maintenance.rebuild_silver(bronze_df, lake.silver)
    assert row_multiset(lake.silver.read(), DAY, "id_track") == Counter(
        [(DAY_1, "new"), (DAY_3, "old")]
    )
    assert list_data_files(lake.silver, [DAY_3]) == silver_only_files


def test_deduplication_keeps_whole_rows_and_skips_partitions_without_duplicates(lake):
    expected_rows = [
        make_playlist_track("p", "a", popularity_track=9, name_track="best"),
        make_playlist_track("p", None, available_markets=["BR", "US"]),
        make_playlist_track("p", None, available_markets=["US", "BR"]),
        make_playlist_track("p", "a", DAY_2),
    ]
    lower_ranked_rows = [
        make_playlist_track("p", "a", popularity_track=1, name_track="worse"),
        make_playlist_track("p", "a"),
    ]
    lake.silver.append(
        create_silver_df(*expected_rows, *lower_ranked_rows, expected_rows[1])
    )
    clean_partition_files = list_data_files(lake.silver, [DAY_2])
    assert row_multiset(maintenance.dedupe_silver(lake.silver), "copies") == {
        (3,): 1,
        (2,): 1,
        (1,): 2,
    }
    assert nested_row_multiset(lake.silver.read()) == nested_row_multiset(
        create_silver_df(*expected_rows)
    )
    assert list_data_files(lake.silver, [DAY_2]) == clean_partition_files


def test_compaction_reduces_file_count_and_preserves_rows(lake):
    for track, day in (("a", DAY_1), ("b", DAY_1), ("b", DAY_1), ("c", DAY_2)):
        lake.silver.append(create_silver_df(make_playlist_track("p", track, day)))
    rows_before = nested_row_multiset(lake.silver.read())
    assert maintenance.compact(lake.silver) == [DAY_1]
    assert len(list_data_files(lake.silver)) == 2
    assert nested_row_multiset(lake.silver.read()) == rows_before


def test_compaction_respects_target_file_size_and_changes_nothing_on_failure(
    spark, lake
):
    lake.silver.append(
        create_silver_df(
            *(make_playlist_track("p", f"t{n}") for n in range(60))
        ).repartition(9)
    )
    rows_before = nested_row_multiset(lake.silver.read())
    partition_bytes = maintenance.partition_file_stats(lake.silver).first().bytes
    with pytest.raises(PySparkException):
        maintenance.compact(drills.FailingWriteTable(spark, lake.silver.path))
    assert maintenance.compact(lake.silver, partition_bytes // 9) == []
    assert maintenance.compact(lake.silver, partition_bytes // 3 + 1) == [DAY_1]
    assert (
        len(list_data_files(lake.silver)) <= 3
        and nested_row_multiset(lake.silver.read()) == rows_before
    )


def test_compact_silver_matches_sql(spark, any_dir):
    result_df = compact_silver(spark, any_dir)
    assert_matches_sql(
        result_df.drop("files_before", "files_after"), any_dir, COMPACTED_ROWS
    )
    assert result_df.filter("files_after != 1 OR files_before < 1").isEmpty()


@pytest.mark.parametrize("legacy_layout", [DAY, None])
def test_erasure_completes_on_retry_after_partial_failure(spark, lake, legacy_layout):
    added_items = [
        item("t") | {"added_by": {"id": account}} for account in ("ann", "bob")
    ]
    retained_documents = [
        make_playlist_document("shared", *added_items, None, datesilver=TIME_1),
        {"id": None},
    ]
    owned_documents = [
        make_playlist_document(playlist_id, owner={"id": "ann"}, partition_day=DAY_2)
        for playlist_id in ("own", None)
    ]
    lake.bronze.append(create_bronze_df(*owned_documents, *retained_documents))
    lake.silver.append(
        create_silver_df(
            make_playlist_track("own", "t", DAY_3), make_playlist_track(None, "t")
        )
    )
    legacy_documents = [
        make_playlist_document(playlist_id, owner={"id": "bob"}, partition_day=DAY_1)
        for playlist_id in ("own", "kept")
    ]
    legacy = lake.table("legacy", legacy_layout).overwrite(
        create_df(LEGACY_SCHEMA, legacy_documents)
    )
    ingest.migrate_legacy(create_df(LEGACY_SCHEMA, owned_documents[1:]), lake.bronze)

    failing_table = drills.FailingWriteTable(spark, legacy.path, legacy_layout)
    with pytest.raises(PySparkException):
        erase_accounts(lake.bronze, failing_table, lake.silver, ["ann"])
    erase_accounts(lake.bronze, legacy, lake.silver, ["ann"])
    added_items[0]["added_by"] = None
    assert nested_row_multiset(lake.bronze.read()) == nested_row_multiset(
        create_bronze_df(*retained_documents)
    )
    assert row_multiset(legacy.read(), "id") == {("kept",): 1}
    assert row_multiset(lake.silver.read(), "id_playlist") == {(None,): 1}
    assert ingest.missing_id_table(lake.bronze).read().isEmpty()

    files_before = [*map(list_data_files, (lake.bronze, legacy, lake.silver))]
    erase_accounts(lake.bronze, legacy, lake.silver, ["ann"])
    assert [*map(list_data_files, (lake.bronze, legacy, lake.silver))] == files_before


def test_items_with_duplicate_key_or_missing_track_are_quarantined(lake):
    bronze_df = create_bronze_df(
        make_playlist_document(
            "p", item("a"), item("b"), item("b"), None, file_name="source"
        )
    )
    quarantine = lake.table("quarantine")
    validate_pending_tracks(bronze_df, quarantine)
    expected = [(2, "repeated_key"), (3, "repeated_key"), (4, "no_track")]
    assert row_multiset(quarantine.read(), "item_position", "verdict") == Counter(
        expected
    )
    assert row_multiset(quarantine.read(), "file_name") == {("source",): 3}
