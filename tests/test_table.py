import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    DAY_1,
    DAY_2,
    create_df,
    make_playlist_track,
    create_silver_df,
)
from tests.compare import row_multiset, list_data_files
from tracklake.errors import (
    LakeError,
    MissingTableError,
    SchemaMismatchError,
    TableLockedError,
)
from tracklake.plans.drills import FailingWriteTable
from tracklake.plans.evolution import append_evolving
from tracklake.schemas import DAY, SILVER_SCHEMA
from tracklake.session import apply_default_settings
from tracklake.sources.table import LOCK_WAIT_SETTING, Table


@pytest.fixture
def silver(lake):
    lake.silver.append(
        create_silver_df(
            make_playlist_track("p", "a", DAY_1), make_playlist_track("p", "b", DAY_2)
        )
    )
    return lake.silver


def tracks(df):
    return sorted(row.id_track for row in df.collect())


def test_reading_missing_table_raises(lake):
    with pytest.raises(MissingTableError):
        lake.table("absent").read()


def test_reads_plain_spark_output_with_string_partition_values(lake):
    create_silver_df(make_playlist_track("p", "a")).write.partitionBy(DAY).parquet(
        lake.path("plain")
    )
    assert row_multiset(lake.table("plain").require(SILVER_SCHEMA).read(), DAY) == {
        (DAY_1,): 1
    }


def test_replace_partitions_leaves_other_partitions_unchanged(silver):
    files_before = list_data_files(silver, [DAY_1])
    silver.replace_partitions(
        silver.read([DAY_2]).union(
            create_silver_df(make_playlist_track("p", "c", DAY_2))
        )
    )
    assert tracks(silver.read()) == ["a", "b", "c"]
    assert list_data_files(silver, [DAY_1]) == files_before


def test_cleared_table_preserves_schema_and_accepts_appends(silver):
    for _ in range(2):
        silver.clear()
        assert silver.read().isEmpty()
    assert silver.read().columns == SILVER_SCHEMA.names
    silver.append(create_silver_df(make_playlist_track("p", "c")))
    assert tracks(silver.read()) == ["c"]


def test_schema_evolution_adds_top_level_and_nested_columns_without_rewrite(silver):
    files_before = list_data_files(silver)
    schema = f"id_track string, label string, external_urls struct<app: string>, {DAY} string"
    append_evolving(create_df(schema, [("c", "Indie", {"app": "link"}, DAY_1)]), silver)
    actual = row_multiset(
        silver.read(), "id_playlist", "id_track", "label", "external_urls.app"
    )
    existing_rows = [("p", track, None, None) for track in "ab"]
    assert actual == Counter([*existing_rows, (None, "c", "Indie", "link")])
    assert list_data_files(silver) > files_before


@pytest.mark.parametrize(
    "column", ["duration_ms string", "external_urls struct<web: bigint>"]
)
def test_incompatible_type_is_rejected_without_modifying_table(silver, column):
    state_before = list_data_files(silver), silver.schema()
    df = create_df(f"partition_day string, label string, {column}", [(DAY_1,)])
    with pytest.raises(SchemaMismatchError, match=column.split()[0]):
        append_evolving(df, silver)
    assert (list_data_files(silver), silver.schema()) == state_before


def test_table_can_be_overwritten_from_itself(silver):
    silver.overwrite(silver.read().filter("id_track = 'a'"))
    assert tracks(silver.read()) == ["a"]


@pytest.mark.parametrize("name", ["export.json", ".hidden"])
def test_overwrite_rejects_directory_with_non_table_files(lake, name):
    unrelated_file = Path(lake.landing, name)
    unrelated_file.write_text("{}")
    with pytest.raises(LakeError, match="not part of a table"):
        lake.table("landing").overwrite(create_silver_df())
    assert unrelated_file.exists()


@pytest.mark.parametrize(
    "write", [Table.append, Table.replace_partitions, Table.overwrite]
)
def test_failed_write_leaves_table_unchanged(spark, lake, silver, write):
    paths_before = set(Path(lake.root).iterdir())
    with pytest.raises(PySparkException):
        write(
            FailingWriteTable(spark, silver.path),
            create_silver_df(make_playlist_track("p", "c")),
        )
    assert (
        tracks(silver.read()) == ["a", "b"]
        and silver.read().columns == SILVER_SCHEMA.names
    )
    assert set(Path(lake.root).iterdir()) == paths_before


def test_concurrent_writer_is_rejected_before_writing(silver):
    with silver.locked() as lock_holder:
        with pytest.raises(TableLockedError):
            silver.append(create_silver_df(make_playlist_track("p", "meanwhile")))
        lock_holder.append(create_silver_df(make_playlist_track("p", "c")))
    assert tracks(silver.read()) == ["a", "b", "c"]


def test_concurrent_writer_can_wait_for_lock(spark, silver):
    new_df = create_silver_df(make_playlist_track("p", "c"))
    with apply_default_settings(
        spark, {LOCK_WAIT_SETTING: "120"}
    ), ThreadPoolExecutor() as pool:
        with silver.locked() as lock_holder:
            future = pool.submit(silver.append, new_df)
            lock_holder.replace_partitions(lock_holder.read([DAY_1]))
        future.result()
    assert tracks(silver.read()) == ["a", "b", "c"]


def test_temporary_files_from_killed_write_are_never_committed(lake, silver):
    table_dir = Path(lake.path("silver"))
    orphaned_task_dir = (
        table_dir / "_temporary/0/task_202306100300_0001_m_000000" / f"{DAY}=20230611"
    )
    shutil.copytree(table_dir / f"{DAY}={DAY_1}", orphaned_task_dir)
    silver.append(create_silver_df(make_playlist_track("p", "c")))
    assert tracks(silver.read()) == ["a", "b", "c"]


def test_register_syncs_catalog_without_modifying_data_files(spark, lake, silver):
    named_lake = replace(lake, name="followed")
    files_before = list_data_files(silver)
    named_lake.register("silver")
    named_lake.register("silver")
    assert tracks(spark.table("followed_silver.tracks")) == ["a", "b"]
    assert list_data_files(silver) == files_before

    evolved_df = create_df(
        "id_track string, label string, partition_day string", [("c", "x", "20230611")]
    )
    append_evolving(evolved_df, silver)
    named_lake.register("silver")
    assert row_multiset(spark.table("followed_silver.tracks"), "label") == {
        (None,): 2,
        ("x",): 1,
    }

    silver.clear()
    named_lake.register("silver")
    assert spark.table("followed_silver.tracks").isEmpty()


def test_register_rejects_name_registered_to_another_location(lake, tmp_path):
    replace(lake, name="taken").register("silver")
    with pytest.raises(LakeError, match="already names"):
        replace(lake, root=str(tmp_path / "other"), name="taken").create().register(
            "silver"
        )
