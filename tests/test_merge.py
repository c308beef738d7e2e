import random
from collections import Counter

import pytest

from tests.builders import DAY_1, DAY_2, DAY_3, create_df
from tests.compare import row_multiset, list_data_files
from tracklake import scratch
from tracklake.errors import AmbiguousMatchError
from tracklake.operators import merge

SCHEMA = "id string, partition_day string, value bigint"
MERGE_KEY = ("id", "partition_day")


@pytest.fixture
def stored(lake):
    return lambda rows: lake.table("table").overwrite(create_df(SCHEMA, rows))


def random_rows(rng, days):
    ids = [None, "", "a", "A", "b", "c", "d"]
    return [(rng.choice(ids), rng.choice(days), rng.randrange(1000)) for _ in range(16)]


@pytest.mark.parametrize("seed", range(3))
def test_insert_new_matches_row_by_row_merge(stored, seed):
    rng = random.Random(seed)
    target_rows = random_rows(rng, [DAY_1, DAY_2])
    source_rows = random_rows(rng, [DAY_2, DAY_3])
    table = stored(target_rows)
    files_before = list_data_files(table)
    merge.insert_new(table, create_df(SCHEMA, source_rows), MERGE_KEY)

    target_keys = {row[:2] for row in target_rows if row[0] is not None}
    assert row_multiset(table.read()) == Counter(
        target_rows + [row for row in source_rows if row[:2] not in target_keys]
    )
    assert list_data_files(table) > files_before


@pytest.mark.parametrize("broadcast_bytes", [0, scratch.BROADCAST_BYTES])
@pytest.mark.parametrize("seed", range(4))
def test_upsert_matches_row_by_row_merge(stored, monkeypatch, seed, broadcast_bytes):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(seed)
    target_rows = random_rows(rng, [DAY_1, DAY_2])
    source_rows = random_rows(rng, [DAY_1, DAY_2, DAY_3])
    table = stored(target_rows)
    ambiguous_rows = Counter()
    metrics = merge.upsert(
        table,
        create_df(SCHEMA, source_rows),
        MERGE_KEY,
        on_ambiguous=lambda df: ambiguous_rows.update(row_multiset(df)),
    )

    target_keys = {row[:2] for row in target_rows if row[0] is not None}
    match_counts = Counter(row[:2] for row in source_rows if row[:2] in target_keys)
    updates = {row[:2]: row for row in source_rows if match_counts[row[:2]] == 1}
    rejected = [row for row in source_rows if match_counts[row[:2]] > 1]
    inserts = [row for row in source_rows if row[:2] not in target_keys]
    assert row_multiset(table.read()) == Counter(
        [updates.get(row[:2], row) for row in target_rows] + inserts
    )
    assert ambiguous_rows == Counter(rejected)
    assert metrics == merge.MergeMetrics(len(updates), len(rejected))


def test_upsert_rewrites_only_partitions_with_matched_rows(stored):
    table = stored([("a", DAY_1, 1), ("a", DAY_2, 1)])
    unmatched_partition_files = list_data_files(table, [DAY_2])
    merge.upsert(
        table, create_df(SCHEMA, [("a", DAY_1, 2), ("b", DAY_2, 2)]), MERGE_KEY
    )
    assert row_multiset(table.read()) == Counter(
        [("a", DAY_1, 2), ("a", DAY_2, 1), ("b", DAY_2, 2)]
    )
    assert list_data_files(table, [DAY_2]) > unmatched_partition_files


def test_upsert_raises_on_ambiguous_match_by_default(stored):
    table = stored([("a", DAY_1, 1)])
    with pytest.raises(AmbiguousMatchError):
        merge.upsert(
            table,
            create_df(SCHEMA, [("a", DAY_1, 2), ("a", DAY_1, 2), ("b", DAY_1, 3)]),
            MERGE_KEY,
        )
    assert row_multiset(table.read()) == {("a", DAY_1, 1): 1}


def test_upsert_preserves_columns_missing_from_source(stored):
    table = stored([("a", DAY_1, 1)])
    source_df = create_df(
        "id string, partition_day string, note string",
        [(k, DAY_1, "new") for k in "ab"],
    )
    merge.upsert(table.evolve(source_df.schema), source_df, MERGE_KEY)
    expected = Counter([("a", 1, "new"), ("b", None, "new")])
    assert row_multiset(table.read(), "id", "value", "note") == expected


def test_merge_key_must_include_partition_column(stored):
    with pytest.raises(ValueError, match="partition column"):
        merge.upsert(stored([]), create_df(SCHEMA, []), ["id"])


def test_upsert_top_per_key_keeps_max_value_regardless_of_order(stored):
    table = stored([])
    for values in ((None, 5), (3, 4), (3, None)):
        source_df = create_df(
            SCHEMA, [(key, DAY_1, value) for key, value in zip("ab", values)]
        )
        merge.upsert_top_per_key(table, source_df, MERGE_KEY, ["value"], greatest=True)
    assert row_multiset(table.read(), "id", "value") == Counter([("a", 3), ("b", 5)])


def test_write_side_table_is_idempotent_per_load_id(lake):
    side_table = merge.side_table(lake.silver, "odd")
    for load_id in ("first", "second", "first"):
        merge.write_side_table(
            side_table, create_df(SCHEMA, [(None, DAY_1, 1)]), load_id
        )
    assert row_multiset(side_table.read(), "load_id") == {("first",): 1, ("second",): 1}
