import pytest

from tests.compare import row_multiset
from tests.costs import capture_task_metrics, create_wide_silver_df
from tracklake.schemas import DAY
from tracklake.session import WRITE_SETTINGS, apply_default_settings
from tracklake.sources import export


@pytest.fixture
def plain_session(spark):
    """Simulate a caller-provided session by unsetting the library's write settings."""
    for name in WRITE_SETTINGS:
        spark.conf.unset(name)
    yield spark
    for name, value in WRITE_SETTINGS.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("write", ["append", "overwrite", "replace_partitions"])
def test_write_does_not_buffer_rows_for_sorting(plain_session, lake, write):
    df = create_wide_silver_df(400, day="string(20230601 + id % 4)")
    with capture_task_metrics(plain_session) as metrics:
        getattr(lake.silver, write)(df)
    assert row_multiset(lake.silver.read(), "id_track", DAY) == row_multiset(
        df, "id_track", DAY
    )
    assert metrics["memory"] == 0
    assert all(plain_session.conf.get(name, None) is None for name in WRITE_SETTINGS)


def test_task_can_write_more_partitions_than_max_concurrent_writers(
    plain_session, lake
):
    df = plain_session.range(90, numPartitions=1).selectExpr(
        "id", f"string(id % 30) AS {DAY}"
    )
    assert row_multiset(lake.table("days").overwrite(df).read()) == row_multiset(df)


def test_setting_persists_until_last_overlapping_context_exits(spark):
    first, second = (
        apply_default_settings(spark, {"spark.tracklake.probe": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.tracklake.probe", None) == "on"
    assert spark.conf.get("spark.tracklake.probe", None) is None


def test_large_export_is_split_into_partitions_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    create_wide_silver_df(4000).write.parquet(str(tmp_path / "table.parquet"))
    monkeypatch.setattr(export, "ROW_GROUP_BYTES", 1)
    monkeypatch.setattr(export, "MOST_COPY_BYTES", 100_000)
    df = export.Export(spark, str(tmp_path)).by_day("table")
    assert df.rdd.getNumPartitions() >= 40 and df.count() == 4000
