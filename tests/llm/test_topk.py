import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_df
from tests.compare import row_multiset
from tests.llm.corpus import with_conflicting_columns
from tracklake.llm import queries, sql
from tracklake.llm.topk import ImpactIndex, quantize, top_k

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(rows, query_rows, k):
    results = Counter()
    for query_id, query in query_rows:
        scores = (
            (sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        )
        top_matches = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id) for score, vec_id in scores
        )[:k]
        results.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        )
    return results


@pytest.mark.parametrize("largest", [1, 40, 10**6, 10**12])
def test_top_k_matches_brute_force_across_shards(largest):
    rng = random.Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(8)]) for n in range(-50, 450)
    ]
    rows += [(n, rows[0][1]) for n in range(500, 750)]
    rows += [(800, [0] * 8), (801, [3]), (802, []), rows[7]]
    query_rows = [*rows[:500:25], *rows[-5:-1]]
    sizes = {"shard_rows": 300, "block_rows": 10}
    df = top_k(
        create_df(VECTORS_SCHEMA, rows),
        create_df(VECTORS_SCHEMA, query_rows + query_rows[:2]),
        3,
        **sizes,
    )
    assert row_multiset(df) == brute_force_top_k(rows, query_rows, 3)


def test_search_skips_low_impact_tiers_when_one_vector_dominates():
    vectors = np.random.default_rng(0).integers(-3, 4, (2000, 16))
    vectors[5] = 100
    index = ImpactIndex(pa.table({"id": range(2000), "vector": list(vectors)}))
    index.tiers[1:] = [None] * (len(index.tiers) - 1)
    ((_, candidates),) = index.possible_members(
        np.array([-1]), np.ones((1, 16), int), 1
    )
    assert candidates.tolist() == [5]


def test_skips_invalid_vectors_and_returns_all_matches_when_fewer_than_k():
    invalid_rows = [
        (2, None),
        (3, [None, 1]),
        (4, [np.nan, 1]),
        (5, [-np.inf, 1]),
        (None, [1e30, 1]),
    ]
    df = create_df(
        "vec_id long, embedding array<float>",
        [(0, [0.5, -0.01]), (1, [1, 1]), *invalid_rows],
    )
    df = with_conflicting_columns(df, "id", "vector", "shard", "score", "rank")
    df = df.withColumn("embedding", quantize("embedding", 64))
    assert row_multiset(top_k(df, df, 20)) == Counter(
        [(0, 1, 1, 31 * 64), (1, 1, 0, 31 * 64)]
    )


@pytest.mark.parametrize(
    ("rows", "asked"), [([], [(1, [1])]), ([(1, [1])], []), [[(1, [1])]] * 2]
)
def test_empty_input_or_self_match_returns_no_rows(rows, asked):
    assert (
        top_k(
            create_df(VECTORS_SCHEMA, rows), create_df(VECTORS_SCHEMA, asked), 3
        ).collect()
        == []
    )


def test_top_inner_products_match_duckdb_on_sample_data(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
    result_df = queries.top_inner_products(spark, sample_dir)
    assert row_multiset(result_df) == Counter(
        conn.sql(sql.TOP_INNER_PRODUCTS).fetchall()
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
