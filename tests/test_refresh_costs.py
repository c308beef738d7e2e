from tests.builders import TIME_1, create_bronze_df, make_playlist_document, item
from tests.compare import assert_matches_sql, row_multiset
from tests.costs import ROW_BYTES, capture_task_metrics, create_wide_silver_df
from tracklake.operators.merge import MergeMetrics
from tracklake.plans import queries, sql
from tracklake.plans.refresh import refresh_silver
from tracklake.plans.rejections import resolve_rejected


def test_refresh_and_resolve_shuffle_only_matched_rows(spark, lake, nothing_is_small):
    lake.silver.append(create_wide_silver_df(4000))
    items = item("0", 2), item("1", 3), item("1", 4), item("new", 5), item(None, 5)
    lake.bronze.append(create_bronze_df(make_playlist_document("p", *items)))
    with capture_task_metrics(spark) as task_metrics:
        assert refresh_silver(lake.bronze, lake.silver, TIME_1) == MergeMetrics(
            updated=1, rejected=2
        )
        assert resolve_rejected(lake.silver) == MergeMetrics(updated=1)
    assert row_multiset(lake.silver.read(), "popularity_track") == {
        (1,): 3998,
        (2,): 1,
        (4,): 1,
        (5,): 2,
    }
    assert task_metrics["shuffled"] < 4000 * ROW_BYTES / 5


def test_prefiltered_refresh_with_schema_evolution_matches_sql(
    spark, messy_dir, nothing_is_small
):
    silver_df = queries.daily_run_evolving(spark, messy_dir)
    assert_matches_sql(silver_df, messy_dir, sql.DAILY_RUN_EVOLVING)
