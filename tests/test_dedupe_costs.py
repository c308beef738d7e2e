from tests.compare import row_multiset
from tests.costs import ROW_BYTES, capture_task_metrics, create_wide_silver_df
from tracklake.plans.maintenance import dedupe_silver


def test_shuffles_full_rows_only_for_duplicates(spark, lake, nothing_is_small):
    lake.silver.append(
        create_wide_silver_df(4000).union(create_wide_silver_df(50, popularity=2))
    )
    with capture_task_metrics(spark) as metrics:
        deduplicated_df = dedupe_silver(lake.silver)
    assert row_multiset(deduplicated_df, "copies") == {(1,): 3950, (2,): 50}
    assert row_multiset(lake.silver.read(), "popularity_track") == {
        (1,): 3950,
        (2,): 50,
    }
    assert metrics["shuffled"] < 4000 * ROW_BYTES / 5
