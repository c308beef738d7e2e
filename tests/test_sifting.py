"""Tests for Bloom filter merges, used when the changes are too large to broadcast."""

import pytest

from tests.builders import create_df
from tests.compare import assert_matches_sql, row_multiset
from tests.costs import ROW_BYTES, capture_task_metrics, create_wide_silver_df
from tracklake.operators import sifting
from tracklake.plans import queries, sql
from tracklake.plans.batches import upsert_batches

pytestmark = pytest.mark.usefixtures("nothing_is_small")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 20_000, 10).selectExpr("int(id)")
    candidates, non_matches = map(
        row_multiset,
        sifting.split_by_bloom_filter(spark.range(20_000), keys_df, ["id"]),
    )
    assert candidates + non_matches == row_multiset(spark.range(20_000))
    assert candidates >= row_multiset(keys_df) and candidates.total() < 2_400


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(sifting, "MOST_WORDS", 1)
    df = create_df("id long", [(1,), (1,), (-1,), (None,)])
    lookup_df = spark.range(500).selectExpr("nullif(id, 0) AS id", "-id AS value")
    joined_df = sifting.bloom_left_join(df, lookup_df, ["id"])
    assert row_multiset(joined_df) == {(1, -1): 2, (-1, None): 1, (None, None): 1}
    with sifting.split_by_match(df, lookup_df, ["id"]) as (matched_df, unmatched_df):
        assert row_multiset(matched_df) == {(1, -1): 2} and row_multiset(
            unmatched_df
        ) == {(-1,): 1, (None,): 1}


def test_upsert_batches_shuffles_only_changed_target_rows(spark, lake):
    lake.silver.append(create_wide_silver_df(4000))
    batch_df = create_wide_silver_df(50, popularity=2).selectExpr("*", "1L AS run_id")
    with capture_task_metrics(spark) as metrics:
        assert (
            upsert_batches(batch_df, lake.silver, lake.table("refused", "run_id")) == []
        )
    assert row_multiset(lake.silver.read(), "popularity_track") == {
        (1,): 3950,
        (2,): 50,
    }
    assert metrics["shuffled"] < 4000 * ROW_BYTES / 5


def test_upsert_batches_with_bloom_filter_matches_sql(spark, messy_dir):
    assert_matches_sql(
        queries.upsert_batches(spark, messy_dir), messy_dir, sql.UPSERT_BATCHES
    )
