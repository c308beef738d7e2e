"""Tests for the query plan properties that determine scalability."""

import random
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY_1,
    DAY_2,
    create_bronze_df,
    make_playlist_document,
    create_df,
    item,
    make_playlist_track,
    create_silver_df,
)
from tests.compare import assert_matches_sql, row_multiset
from tracklake.analytics.sketches import heavy_albums
from tracklake.analytics.sql import MARKET_AVAILABILITY
from tracklake.analytics.summaries import market_availability
from tracklake.errors import LakeError
from tracklake.operators.flatten import flatten_tracks, track_keys
from tracklake.operators.joins import lookup_join, salted_join
from tracklake.operators.ranking import row_number_per_group, top_per_group
from tracklake.plans.derived import playlist_items
from tracklake.plans.refresh import read_backlog
from tracklake.quality.reconciliation import preview_merge
from tracklake.quality.status import pending_backlog
from tracklake.schemas import DAY
from tracklake.scratch import (
    IterationState,
    broadcast_if_small,
    with_scratch_cleanup,
    materialize,
    shared_root,
    staged,
)
from tracklake.sources.export import Export

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def override_spark_conf(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@pytest.fixture
def plan(spark, capsys):
    def get_physical_plan(df):
        with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def largest_task_share(df):
    partition_sizes = Counter(
        df.select(F.spark_partition_id()).toArrow()[0].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_pending_filter_is_pushed_down_and_flatten_does_not_shuffle(lake, plan):
    lake.bronze.append(create_bronze_df(make_playlist_document("p", item("t"))))
    plan_text = plan(flatten_tracks(read_backlog(lake.bronze).documents))
    assert "IsNull(datesilver)" in plan_text and f"= {DAY_1})" in plan_text
    assert "Exchange" not in plan_text and "description" not in plan_text


def test_refresh_key_scan_reads_only_id_fields(lake, plan):
    lake.bronze.append(create_bronze_df(make_playlist_document("p", item("t"))))
    plan_text = plan(track_keys(read_backlog(lake.bronze).documents))
    assert (
        "items:array<struct<track:struct<album:struct<id:string>,id:string>>>"
        in plan_text
    )


def test_heavy_albums_are_counted_in_the_jvm(spark, sample_dir, plan):
    plan_text = plan(heavy_albums(Export(spark, sample_dir).silver()))
    assert (
        "partial_count" in plan_text
        and "Arrow" not in plan_text
        and "Python" not in plan_text
    )


def test_market_availability_explodes_after_last_shuffle(spark, sample_dir, plan):
    plan_text = plan(market_availability(Export(spark, sample_dir).silver()))
    assert "Join" not in plan_text and "Exchange" not in plan_text.split("Generate")[0]


@pytest.mark.parametrize("report", [pending_backlog, playlist_items])
def test_bronze_reports_prune_album_fields(spark, sample_dir, plan, report):
    assert "album" not in plan(report(Export(spark, sample_dir).bronze()))


def test_merge_preview_reads_only_pending_silver_partitions(lake):
    lake.silver.append(
        create_silver_df(
            make_playlist_track("p", "t", DAY_1), make_playlist_track("p", "t", DAY_2)
        )
    )
    # Deliberately corrupt this partition so the test fails if it is read.
    for path in Path(lake.path("silver"), f"partition_day={DAY_2}").glob("*.parquet"):
        path.write_text("damaged")
    preview_df = preview_merge(
        create_bronze_df(make_playlist_document("p", item("t"))), lake.silver.read()
    )
    assert row_multiset(preview_df, "merge_action") == {("update",): 1}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_key(spark, how):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    with override_spark_conf(spark, NO_BROADCAST | TINY_PARTITIONS):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], how)
        partition_sizes = Counter(
            joined_df.select(F.spark_partition_id(), "id").toArrow()[0].to_pylist()
        )
    assert partition_sizes.total() == 90_000 and max(partition_sizes.values()) < 15_000


def test_salted_join_distributes_hot_key_across_tasks(spark):
    df = spark.range(300).selectExpr("0 AS key", "id AS a")
    with override_spark_conf(spark, NO_BROADCAST | TINY_PARTITIONS):
        joined_df = salted_join(df, df.toDF("key", "b"), "key", block_size=4)
        assert joined_df.distinct().count() == joined_df.count() == 300 * 300
        assert largest_task_share(joined_df) < 0.3


def test_top_per_group_applies_limit_before_shuffle(spark, plan):
    df = spark.range(100).selectExpr("id % 2 AS group", "id")
    pre_shuffle_plan = plan(top_per_group(df, ["group"], ["id"], 3, "rank")).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_row_number_per_group_matches_sort_order():
    rng = random.Random(0)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(5), n) for n in range(2000)]
    members_df = create_df("group string, count int, member int", rows)
    numbered_rows = row_number_per_group(
        members_df, "group", F.col("count"), "member", "place"
    ).collect()
    for group, size in Counter(row[0] for row in rows).items():
        row_numbers, counts = zip(
            *sorted((r.place, r["count"]) for r in numbered_rows if r.group == group)
        )
        assert list(row_numbers) == list(range(1, size + 1)) and list(counts) == sorted(
            counts
        )


def test_paginated_market_availability_matches_sql(spark, messy_dir):
    paginated_df = market_availability(
        Export(spark, messy_dir).silver(), markets_per_page=1
    )
    assert_matches_sql(paginated_df, messy_dir, MARKET_AVAILABILITY)


@pytest.mark.parametrize(("group_rows", "shuffled"), [(1_000_000, True), (100, False)])
def test_export_is_repartitioned_only_when_scan_parallelism_is_low(
    spark, tmp_path, plan, group_rows, shuffled
):
    if spark.sparkContext.defaultParallelism <= 2:
        pytest.skip("one task already keeps half the cores busy")
    arrow_table = pa.table(
        {"id": [f"{n:0100}" for n in range(60_000)], DAY: [DAY_1, DAY_2] * 30_000}
    )
    pq.write_table(
        arrow_table,
        tmp_path / "table.parquet",
        row_group_size=group_rows,
        compression="none",
    )
    with override_spark_conf(spark, {"spark.sql.files.openCostInBytes": "1"}):
        partitioned_df = Export(spark, str(tmp_path)).by_day("table")
    assert ("Exchange" in plan(partitioned_df)) == shuffled
    assert partitioned_df.toArrow().sort_by("id") == arrow_table


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(root.iterdir())
    with staged(spark.range(3)) as df:
        assert all(str(root) in file for file in df.inputFiles()) and df.count() == 3
    assert set(root.iterdir()) == paths_before


def test_iteration_state_retains_only_latest_checkpoint(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(root.iterdir())
    state = IterationState()
    df = spark.range(1)
    for _ in range(3):
        df = state.advance(df.selectExpr("id + 1 AS id"))
    assert row_multiset(df) == {(3,): 1}
    assert len(set(root.iterdir()) - paths_before) == 1


def test_scratch_cleanup_retains_only_final_result(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(root.iterdir())
    report = with_scratch_cleanup(lambda df: materialize(materialize(df)))
    assert report(spark.range(3)).count() == 3
    assert len(set(root.iterdir()) - paths_before) == 1


def test_broadcast_if_small_uses_in_memory_size(spark, plan):
    for width, strategy in ((10, "BroadcastHashJoin"), (100_000, "SortMergeJoin")):
        compressible_df = spark.range(1000).withColumn(
            "text", F.repeat(F.lit("x"), width)
        )
        with staged(compressible_df) as lookup_df, override_spark_conf(
            spark, NO_BROADCAST
        ):
            assert strategy in plan(
                lookup_join(spark.range(9), broadcast_if_small(lookup_df), ["id"])
            )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
