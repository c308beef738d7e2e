import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pytest

from tests.builders import create_df
from tests.compare import row_multiset
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tracklake.llm import queries, repeats
from tracklake.llm.suffixes import lcp_array, suffix_array


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and the remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]

    def hash_windows(text):
        return [hash(text[n : n + length]) for n in range(len(text) - length + 1)]

    counts = Counter(
        window_hash for text in encoded_texts for window_hash in hash_windows(text)
    )
    for text in encoded_texts:
        keep_mask = bytearray(b"\1" * len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                keep_mask[start : start + length] = bytes(length)
        yield [match.span() for match in re.finditer(b"\0+", keep_mask)], bytes(
            compress(text, keep_mask)
        )


def assert_matches_brute_force(texts, length, **options):
    rows = (
        repeats.remove_repeats(documents(texts), length, **options)
        .sort("doc_id")
        .collect()
    )
    assert [(row.spans, row.kept) for row in rows] == list(
        brute_force_remove_repeats(texts, length)
    )


@pytest.mark.parametrize("depth", [1, 8, 11, 200])
def test_suffix_and_lcp_arrays_match_naive_sort(depth):
    rng = random.Random(depth)
    for _ in range(200):
        alphabet = [0, 1, 97, 255][: rng.randint(1, 4)]
        text = bytes(rng.choices(alphabet, k=rng.randint(1, 60))) * rng.randint(1, 3)
        data = np.frombuffer(text, np.uint8)
        suffixes = suffix_array(data, depth)
        prefixes = [text[start : start + depth] for start in suffixes]
        assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(
            prefixes
        )
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in pairwise([b"", *prefixes])
        ]
        assert lcp_array(data, suffixes, depth).tolist() == expected_lcp


@pytest.mark.parametrize(("length", "home_bytes"), [(1, 10**6), (14, 10**6), (14, 40)])
def test_dense_repeats_across_blocks_and_split_shards(monkeypatch, length, home_bytes):
    monkeypatch.setattr(repeats, "BLOCK_WINDOWS", 32)
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(40)]
    assert_matches_brute_force(
        [*texts, "xyz" * 6, "qrs" * 5, "\0é" * 9, "!"], length, home_bytes=home_bytes
    )


def test_handles_length_threshold_frequent_passages_and_long_texts():
    passage = generate_prose("passage")[:200]
    long_text = generate_prose("book", 30_000)
    texts = [
        *(
            f"{generate_prose(n, 40)}{n}{generate_prose('hot', 50)}{n}{generate_prose(-n, 40)}"
            for n in range(1, 100)
        ),
        *(
            f"<{passage}>",
            f"[{passage}]",
            f"({passage[:199]})",
            passage[:100],
            passage[100:],
        ),
        *(long_text, long_text[:100_000] + "an edit" + long_text[100_000:150_000]),
        *("x" * 200, "y" * 201, "z" * 50_000),
        *(
            "é" + generate_prose("cut"),
            "ĩ" + generate_prose("cut"),
            None,
            "",
            "short",
            "short",
        ),
    ]
    assert_matches_brute_force(texts, 200, home_bytes=10_000)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns():
    a, b, c = map(generate_prose, "abc")
    docs_df = create_df(
        DOCUMENTS_SCHEMA, [(1, a), (1, a), (1, b), (None, c), (None, a + "!")]
    )
    result_df = repeats.remove_repeats(
        with_conflicting_columns(docs_df, "id", "bytes", "spans", "row")
    )
    expected = [(1, ""), (1, ""), (1, b), (None, c), (None, "!")]
    assert row_multiset(result_df.selectExpr("doc_id", "string(kept)")) == Counter(
        expected
    )
    assert row_multiset(result_df, "id", "bytes") == {("id", "bytes"): 5}


def test_empty_input_returns_no_rows():
    assert repeats.remove_repeats(documents([])).collect() == []


def test_repeated_passages_match_brute_force_on_sample_data(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected = Counter()
    for doc, (spans, remaining) in zip(
        docs, brute_force_remove_repeats([doc["text"] for doc in docs], 200)
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected[doc["doc_id"], size, size - len(remaining), len(spans), digest] += 1
    assert row_multiset(queries.repeated_passages(spark, sample_dir)) == expected
