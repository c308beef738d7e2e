"""Tests for upserts that replace entire target rows."""

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY_1,
    DAY_2,
    TIME_1,
    make_playlist_document,
    create_df,
    item,
    write_landing_files,
    make_playlist_track,
    create_silver_df,
)
from tests.compare import row_multiset
from tests.costs import ROW_BYTES, capture_task_metrics, create_wide_silver_df
from tracklake import scratch
from tracklake.operators import sifting
from tracklake.operators.merge import MergeMetrics, upsert
from tracklake.plans.daily import daily_run
from tracklake.plans.evolution import adopt_new_fields
from tracklake.schemas import DAY, SILVER_KEY
from tracklake.sources.landing import read_folder
from tracklake.sources.table import Table


@pytest.mark.parametrize("day_of_insert", [DAY_1, DAY_2])
def test_replacing_every_row_shuffles_only_keys(
    spark, lake, nothing_is_small, day_of_insert
):
    lake.silver.append(
        create_wide_silver_df(4000).union(
            create_silver_df(make_playlist_track("p", "old", DAY_2))
        )
    )
    source_df = create_wide_silver_df(4000, popularity=2).union(
        create_silver_df(make_playlist_track("p", "new", day_of_insert))
    )
    with capture_task_metrics(spark) as metrics:
        assert upsert(lake.silver, source_df, SILVER_KEY) == MergeMetrics(updated=4000)
    assert row_multiset(lake.silver.read(), "popularity_track") == {
        (2,): 4000,
        (None,): 2,
    }
    assert metrics["shuffled"] < 4000 * ROW_BYTES / 5


def test_daily_run_shuffles_only_keys_after_schema_evolution(
    spark, lake, nothing_is_small
):
    names = (random.Random(n).randbytes(ROW_BYTES // 2).hex() for n in range(1000))
    items = (item(str(n), 2, name=name, label="own") for n, name in enumerate(names))
    write_landing_files(lake, export=make_playlist_document("p", *items))
    lake.silver.append(create_wide_silver_df(1000))
    adopt_new_fields(read_folder(spark, lake.landing), lake.bronze, lake.silver)
    with capture_task_metrics(spark) as metrics:
        daily_run(lake, TIME_1)
    assert row_multiset(lake.silver.read(), "popularity_track", "label") == {
        (2, "own"): 1000
    }
    assert metrics["shuffled"] < 1000 * ROW_BYTES / 5


def test_failure_before_inserts_does_not_drop_or_duplicate_rows(lake, monkeypatch):
    def make_tracks(popularity, *track_ids, day=DAY_1):
        return [
            make_playlist_track("p", track_id, day, popularity_track=popularity)
            for track_id in track_ids
        ]

    def failing_append(table, df):
        raise OSError("no space left")

    def assert_silver_equals(*expected_rows):
        columns = "id_track", DAY, "popularity_track"
        assert row_multiset(lake.silver.read(), *columns) == row_multiset(
            create_silver_df(*expected_rows), *columns
        )

    unchanged = [*make_tracks(1, "other", None), *make_tracks(1, "other", day=DAY_2)]
    inserts = [*make_tracks(2, "new", "new", None), *make_tracks(2, "new", day=DAY_2)]
    lake.silver.append(
        create_silver_df(*unchanged, *make_tracks(1, "once", "twice", "twice"))
    )
    source_df = create_silver_df(*inserts, *make_tracks(2, "once", "twice"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", failing_append)
        upsert(lake.silver, source_df, SILVER_KEY)
    assert_silver_equals(*unchanged, *make_tracks(2, "once", "twice", "twice"))
    assert upsert(lake.silver, source_df, SILVER_KEY) == MergeMetrics(updated=2)
    assert_silver_equals(
        *unchanged, *inserts, *make_tracks(2, "once", "twice", "twice")
    )


@pytest.mark.parametrize(
    "broadcast_bytes, words", [(1 << 20, 1), (-1, 1), (-1, 1 << 10)]
)
def test_split_by_key_presence_is_exact_at_any_bloom_filter_saturation(
    monkeypatch, broadcast_bytes, words
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(sifting, "MOST_WORDS", words)
    df = create_df("k int", [(k,) for k in [*range(600), None] * 2])
    lookup_df = create_df(
        "k bigint", [(k,) for k in [*range(0, 900, 2), 0, None, 2**40]]
    )
    with sifting.split_by_key_presence(df, lookup_df, ["k"]) as (
        matched_df,
        unmatched_df,
    ):
        assert row_multiset(matched_df) == {(k,): 2 for k in range(0, 600, 2)}
        assert row_multiset(unmatched_df) == {
            (k,): 2 for k in [*range(1, 600, 2), None]
        }
