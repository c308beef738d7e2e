import numpy as np
import pytest

from tests.builders import create_df
from tests.compare import row_multiset
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tracklake.llm import queries
from tracklake.llm.embeddings import GraphSettings, find_near_duplicates
from tracklake.llm.linking import local_component_roots
from tracklake.llm.vector_graph import NO_NODE, robust_prune, l2_normalize

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def synthetic_vectors():
    """Generate random vectors, pairs straddling cosine 0.9, duplicates and a dense cluster."""
    rng = np.random.default_rng(0)

    def sample_noise(count, min_norm, max_norm):
        return l2_normalize(rng.normal(size=(count, 32))) * rng.uniform(
            min_norm, max_norm, (count, 1)
        )

    base_vectors = sample_noise(900, 1, 1)
    perturbed = base_vectors[:300] + sample_noise(300, 0.1, 0.6)
    cluster = base_vectors[-1] + sample_noise(600, 0.01, 0.3)
    return rng.permutation(
        np.vstack([base_vectors, 7 * perturbed, base_vectors[250:350], cluster])
    )


def brute_force_near_duplicates(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    return adjacency.sum(axis=1), local_component_roots(
        len(vectors), *np.nonzero(adjacency)
    )


def run_near_duplicates(vectors, settings):
    result_df = find_near_duplicates(
        create_df(VECTORS_SCHEMA, enumerate(vectors.tolist())), settings=settings
    )
    return result_df.toPandas().sort_values("vec_id")


@pytest.mark.parametrize("max_centres", [8, 4096])
def test_high_recall_without_false_positives_when_cluster_spans_shards(max_centres):
    vectors = synthetic_vectors()
    settings = GraphSettings(shard_size=128, max_centres=max_centres)
    result, (n_links, components) = run_near_duplicates(
        vectors, settings
    ), brute_force_near_duplicates(vectors)
    assert (result.n_links <= n_links).all()
    assert (components[result.component_id] == components).all()
    for mask in (n_links > 0, n_links == 1):
        assert result.n_links[mask].sum() >= 0.95 * n_links[mask].sum()
    assert (result.component_id == components).mean() >= 0.98
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_audit_detects_low_recall_and_widens_search():
    vectors = synthetic_vectors()
    low_recall_options = {"shard_size": 64, "overlap": 1, "beam": 4, "degree": 8}
    n_links, _ = brute_force_near_duplicates(vectors)
    with pytest.warns(UserWarning, match="recall is only"):
        baseline = run_near_duplicates(
            vectors, GraphSettings(**low_recall_options, widenings=0)
        )
    link_recall = baseline.n_links.sum() / n_links.sum()
    assert baseline.recall.max() <= link_recall + 0.01
    widened = run_near_duplicates(vectors, GraphSettings(**low_recall_options))
    assert widened.recall.min() >= 0.95 > baseline.recall.max()


def test_audit_keeps_sampling_when_links_are_rare():
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1500, 32)))
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:12] + 0.4 * l2_normalize(rng.normal(size=(12, 32))),
        ]
    )
    low_recall_settings = GraphSettings(
        shard_size=32, overlap=1, beam=1, degree=2, audit_rows=20, widenings=0
    )
    with pytest.warns(UserWarning, match="recall is only"):
        result = run_near_duplicates(vectors, low_recall_settings)
    assert result.recall.max() == pytest.approx(
        result.n_links.sum() / brute_force_near_duplicates(vectors)[0].sum()
    )


def test_recall_is_null_without_links():
    result_df = find_near_duplicates(
        create_df(VECTORS_SCHEMA, enumerate(np.eye(3).tolist()))
    )
    assert row_multiset(result_df) == {(n, 0, n, True, None): 1 for n in range(3)}
    assert dict(result_df.dtypes)["recall"] == "double"


def test_robust_prune_skips_candidates_covered_by_closer_neighbour():
    angles = np.radians([0, 20, 22, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 1, 0, NO_NODE]]), 3, 1.2
    )
    assert neighbours.tolist() == [[1, 3, NO_NODE]]


def test_handles_edge_case_vectors_and_ids():
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [None, 1],
        [float("nan"), 1],
        [float("inf"), 1],
    ]
    linked_rows = [
        (20, [1e300, 0]),
        (21, [1e-300]),
        (22, [1, 0.1]),
        (22, [1, 0.1]),
        (None, [1, 0.2]),
    ]
    df = create_df(
        VECTORS_SCHEMA, [*enumerate(invalid_vectors), *linked_rows, (30, [-1, 0])]
    )
    result_df = find_near_duplicates(
        with_conflicting_columns(df, "id", "vector", "node", "kept")
    ).drop("recall")
    singletons = {(n, 0, n, True): 1 for n in [*range(len(invalid_vectors)), 30]}
    duplicate_group = {
        (20, 4, 20, True): 1,
        (21, 4, 20, False): 1,
        (22, 4, 20, False): 2,
    }
    assert row_multiset(result_df) == singletons | duplicate_group | {
        (None, 4, 20, False): 1
    }


@pytest.mark.parametrize("rows", [[], [(1, [0.5])]])
def test_empty_or_single_row_input_has_no_links(rows):
    assert row_multiset(find_near_duplicates(create_df(VECTORS_SCHEMA, rows))) == {
        (n, 0, n, True, 1): 1 for n, _ in rows
    }


def test_sample_embedding_groups_match_brute_force(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids = np.array([row["vec_id"] for row in rows])
    n_links, components = brute_force_near_duplicates(
        np.array([row["embedding"] for row in rows])
    )
    actual = row_multiset(
        queries.embedding_groups(spark, sample_dir), "vec_id", "n_links", "component_id"
    )
    assert actual == dict.fromkeys(zip(ids, n_links, ids[components]), 1)
