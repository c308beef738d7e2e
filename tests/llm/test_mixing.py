import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import row_multiset
from tests.llm.corpus import documents, read_table_rows, with_conflicting_columns
from tracklake.llm import mixing, queries
from tracklake.llm.frames import word_count
from tracklake.session import apply_default_settings

SIZED = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def reference_targets(sizes, weights, max_epochs=3):
    capped = {}
    while True:
        uncapped, remaining_budget = set(sizes) - set(capped), sum(
            sizes.values()
        ) - sum(capped.values())
        shares = {
            s: remaining_budget * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        if not (
            newly_capped := {
                s: max_epochs * sizes[s]
                for s in uncapped
                if shares[s] > max_epochs * sizes[s]
            }
        ):
            return capped | shares
        capped |= newly_capped


def assert_mix_matches_targets(rows, max_epochs=3):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))), max_epochs
    )
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        sampled_size = sum(row.size * row.copies for row in source_rows)
        copies = {row.copies for row in source_rows}
        assert abs(sampled_size - targets[source]) <= max(
            row.size for row in source_rows
        )
        assert max(copies) - min(copies) <= 1 and max(copies) < max_epochs + 1


@pytest.mark.parametrize("epochs", [1, 2.5, 3])
def test_redistributes_excess_until_no_source_exceeds_cap(epochs):
    rng = random.Random(0)
    counts = {"B": 2, "a": 150, "hot": 2000, "z": 300, "é": 900, None: 40}
    sources = Counter(counts).elements()
    docs = create_df(
        SIZED, ((n, source, rng.randrange(50)) for n, source in enumerate(sources))
    )
    weights = mixing.cyclic_weights(docs, (5, 2, 1))
    plan_df = mixing.plan_mix(docs, weights, F.col("size"), max_epochs=epochs)
    assert_mix_matches_targets(plan_df.collect(), epochs)


def test_weights_cycle_in_source_order_across_partitions(spark):
    sources = [*sorted(f"{n * 7919 % 5003}.example" for n in range(5000)), None]
    docs = create_df("source string", zip(sources * 2)).repartition(4)
    with apply_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = mixing.cyclic_weights(docs, (5, 2, 1))
    assert len(weights.inputFiles()) > 1
    assert row_multiset(weights) == Counter(zip(sources, cycle([5, 2, 1])))


def test_sampling_depends_on_seed_not_partitioning():
    docs = create_df(SIZED, ((n, "s", 1) for n in range(200)))
    weights = create_df(WEIGHTS, [("s", 1)])
    baseline, repartitioned, reseeded = (
        row_multiset(
            mixing.mix(df, weights, F.col("size"), budget_share=1.5, seed=seed)
        )
        for df, seed in ((docs, 1), (docs.repartition(5), 1), (docs, 2))
    )
    assert baseline == repartitioned != reseeded
    assert abs(baseline.total() - 300) <= 1 and len(baseline) == 200


def test_handles_edge_case_rows_and_weights():
    rows = [
        (None, None, 5),
        *[(1, "a", 5)] * 2,
        (2, "a", None),
        (3, "void", 0),
        (4, "off", 900),
    ]
    docs = with_conflicting_columns(
        create_df(SIZED, rows), "copies", "target", "lot", "row", "weight"
    )
    weights = create_df(
        WEIGHTS, [(None, 1), ("a", 1), ("void", 1), ("off", None), ("absent", 9)]
    )
    mixed_df = mixing.mix(docs, weights, F.col("size"))
    assert mixed_df.columns == docs.columns
    assert row_multiset(mixed_df, "doc_id") == {(None,): 3, (1,): 6, (2,): 3}
    assert row_multiset(mixed_df, "copies") == {("copies",): 12}
    assert mixing.mix(docs.limit(0), weights, F.col("size")).collect() == []


def test_word_count_splits_only_on_ascii_whitespace():
    docs = documents([None, "", " a\x0bb\r\n", "a\xa0b", "w " * 300_000])
    counts_df = docs.select(word_count("text"))
    assert [count for (count,) in counts_df.collect()] == [0, 0, 2, 1, 300_000]


def test_sample_document_mix_matches_targets(spark, sample_dir):
    rows = queries.mix_sources(spark, sample_dir).collect()
    docs = read_table_rows(sample_dir, "documents")
    assert {row.doc_id: row.size for row in rows} == {
        doc["doc_id"]: len(doc["text"].split()) for doc in docs
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_mix_matches_targets(rows)
