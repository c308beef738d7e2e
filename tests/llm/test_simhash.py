import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.builders import create_df
from tests.compare import row_multiset
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tracklake.llm import queries, simhash
from tracklake.llm.linking import find_component_roots


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_groups(fingerprints, max_distance):
    groups = []
    for value in set(fingerprints):
        matching_groups = [
            g for g in groups if any((value ^ v).bit_count() <= max_distance for v in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            frozenset({value}.union(*matching_groups))
        ]
    return set(groups)


def test_fingerprints_match_reference_on_edge_cases():
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE\ttwo",
        "É é\xa0x\x1cy z",
        "a b c d",
        generate_prose(0, 70_000),
    ]
    rows = documents(texts).select("doc_id", simhash.fingerprint("text", 3)).collect()
    assert [value % 2**64 for _, value in sorted(rows)] == [
        *map(reference_fingerprint, texts)
    ]


@pytest.mark.parametrize(("max_distance", "shard_size"), [(0, 64), (2, 32), (3, 1024)])
def test_clusters_match_brute_force_with_many_near_duplicates(max_distance, shard_size):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    for base, bits in [
        *((fp, range(64)) for fp in fingerprints * 2),
        *[(2**63, range(0, 64, 3))] * 400,
    ]:
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
        )
    signed_df = create_df(
        "fingerprint long", ((fp - 2**64 * (fp >> 63),) for fp in fingerprints)
    )
    groups = {}
    for member, root in simhash.cluster_fingerprints(
        signed_df, max_distance, shard_size
    ).collect():
        groups.setdefault(root, {root % 2**64}).add(member % 2**64)
    expected = {
        group
        for group in reference_groups(fingerprints, max_distance)
        if len(group) > 1
    }
    assert set(map(frozenset, groups.values())) == expected


def test_count_shared_bytes_matches_pairwise_comparison():
    values = np.random.default_rng(0).integers(0, 3, (50, 8), np.uint8)
    expected = np.tril((values[:, None] == values).sum(axis=2), -1)
    assert (simhash.count_shared_bytes(values.view(np.int64).ravel()) == expected).all()


def test_chain_forms_one_component_across_tasks():
    chain = random.Random(0).sample(range(-40, 40), 80)
    roots_df = find_component_roots(
        create_df("node long, root long", zip(chain, chain[1:])), links_per_task=30
    )
    assert row_multiset(roots_df) == Counter((node, -40) for node in range(-39, 40))


def test_handles_null_ids_duplicate_ids_and_conflicting_columns():
    a, b, c = map(generate_prose, "abc")
    rows = [
        (5, a),
        *[(3, a.upper())] * 2,
        (None, a),
        (None, b),
        (None, c),
        (7, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(
        create_df(DOCUMENTS_SCHEMA, rows), "id", "key", "row", "fingerprint", "root"
    )
    groups = row_multiset(simhash.near_duplicates(docs_df), "doc_id", "component_id")
    assert groups == {
        (5, 3): 1,
        (3, 3): 2,
        (None, 3): 1,
        (None, None): 2,
        (7, 7): 1,
        (8, 7): 1,
    }
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], *rows[4:7]]
    )


def test_empty_input_returns_no_rows():
    assert simhash.near_duplicates(documents([])).collect() == []


def test_simhash_groups_match_reference_on_sample_data(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    expected = Counter()
    for group in reference_groups(fingerprints.values(), 2):
        ids = [doc_id for doc_id, value in fingerprints.items() if value in group]
        expected.update(
            (doc_id, f"{fingerprints[doc_id]:016x}", min(ids)) for doc_id in ids
        )
    assert row_multiset(queries.simhash_groups(spark, sample_dir)) == expected
