from tests.builders import DAY_1, DAY_2
from tests.compare import row_multiset, list_data_files
from tests.costs import ROW_BYTES, capture_task_metrics, create_wide_silver_df
from tracklake.plans import maintenance
from tracklake.schemas import DAY


def test_compacts_each_partition_in_one_task_without_shuffle(spark, lake):
    df = create_wide_silver_df(2000, day=f"IF(id % 2 = 0, '{DAY_1}', '{DAY_2}')")
    lake.silver.append(df)
    with capture_task_metrics(spark) as metrics:
        assert maintenance.compact(lake.silver) == [DAY_1, DAY_2]
    task_ids = [
        file.rpartition("/part-")[2][:5] for file in list_data_files(lake.silver)
    ]
    assert len(task_ids) == len(set(task_ids)) == 2
    assert row_multiset(lake.silver.read(), "name_track", DAY) == row_multiset(
        df, "name_track", DAY
    )
    assert metrics["shuffled"] < 2000 * ROW_BYTES / 100


def test_compacts_partitions_in_batches(lake, monkeypatch):
    monkeypatch.setattr(maintenance, "PARTITIONS_PER_WRITE", 2)
    lake.silver.append(create_wide_silver_df(60, day="string(20230601 + id % 3)"))
    assert (
        len(maintenance.compact(lake.silver)) == len(list_data_files(lake.silver)) == 3
    )
    assert lake.silver.read().count() == 60
