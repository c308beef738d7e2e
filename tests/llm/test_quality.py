import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import row_multiset
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tracklake.llm import quality, queries

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic low-quality text: all caps, symbol noise, a keyword list and a repeated word.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: " | ".join(word for word in text.split() if len(word) > 3),
    lambda text: "buy " * 80 + text[:40],
]
TEXTS = [
    (
        TEXT_CORRUPTIONS[n // 5 % 4](generate_prose(n))
        if n % 5 == 0
        else generate_prose(n, 60 + n)
    )
    for n in range(300)
]
TRAINING_LABELS = [(n, int(n % 5 > 0)) for n in range(150)]


def test_ranker_recovers_strengths_from_noisy_pairs():
    rng = np.random.default_rng(0)
    features, (first, second) = rng.uniform(size=(40_000, 2)), np.arange(
        40_000
    ).reshape(2, -1)
    first_wins = rng.logistic(size=20_000) < 4 * (
        features[first, 0] - features[second, 0]
    )
    pairs = np.where(first_wins, first, second), np.where(first_wins, second, first)
    ranker = quality.fit_ranker(features, np.zeros((40_000, 1)), *pairs)
    baseline, improved, unchanged = ranker.strengths(
        np.array([[0.2, 0.2], [0.8, 0.2], [0.2, 0.8]]), np.zeros(3)
    )
    assert (improved - baseline, unchanged - baseline) == pytest.approx(
        (2.4, 0), abs=0.15
    )


def test_drops_low_quality_rows_and_preserves_unlabelled_good_rows():
    extra_docs = create_df(
        DOCUMENTS_SCHEMA,
        [
            (None, generate_prose("x")),
            (1, TEXTS[1]),
            (900, generate_prose("long", 100_000)),
        ],
    )
    docs = with_conflicting_columns(
        documents(TEXTS).union(extra_docs), "score", "id", "label", "measures", "row"
    )
    labels = create_df(
        LABELS_SCHEMA,
        [
            *TRAINING_LABELS,
            TRAINING_LABELS[0],
            (None, 0),
            (200, None),
            (201, 0),
            (201, 1),
        ],
    )
    filtered_df = quality.filter_by_quality(docs, labels)
    assert row_multiset(filtered_df) == row_multiset(
        docs.filter("doc_id IS NULL OR doc_id % 5 > 0 OR doc_id = 900")
    )


def test_classifier_learns_from_vocabulary_alone():
    # Synthetic vocabularies with matching word lengths in both classes.
    vocabularies = (
        "casino bonus jackpot pills wins",
        "theory proof climate river maps",
    )

    def generate_text(doc_id):
        words = generate_prose(doc_id).split(" ")
        words[2:52:10] = vocabularies[doc_id % 3 > 0].split()
        return " ".join(words)

    labels = create_df(LABELS_SCHEMA, ((n, int(n % 3 > 0)) for n in range(400)))
    _, scored_df = quality.fit_classifier(
        documents(map(generate_text, range(700))), labels, sample_rows=300
    )
    is_correct = [
        (score >= 0.5) == (n % 3 > 0) for n, score in scored_df.collect() if n >= 400
    ]
    assert np.mean(is_correct) >= 0.9


def test_threshold_matches_quantile_without_splitting_ties():
    docs = documents([*TEXTS, None, "", " "])
    scores = dict(
        quality.fit_classifier(
            docs, create_df(LABELS_SCHEMA, TRAINING_LABELS), reject_share=0.6
        )[1].collect()
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[300] == scores[301]
    )
    assert np.mean([score < 0.5 for score in scores.values()]) == pytest.approx(
        0.6, abs=0.02
    )


@pytest.mark.parametrize(
    ("texts", "labels"),
    [
        ([], TRAINING_LABELS),
        (TEXTS[:9], []),
        (TEXTS[:9], TRAINING_LABELS[1:4]),
        (["same"] * 9, TRAINING_LABELS),
    ],
    ids=["no documents", "no labels", "one label", "no difference"],
)
def test_keeps_all_rows_without_training_signal(texts, labels):
    assert quality.filter_by_quality(
        documents(texts), create_df(LABELS_SCHEMA, labels)
    ).count() == len(texts)


def test_held_out_accuracy(spark, learning_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(learning_dir, "labels")
    }
    rows = queries.quality_scores(spark, learning_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions)


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    labels = read_table_rows(sample_dir, "labels")
    for row in labels:
        row["quality"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    flipped_df, original_df = (
        queries.quality_scores(spark, str(data_dir))
        for data_dir in (tmp_path, sample_dir)
    )
    assert row_multiset(flipped_df) == row_multiset(original_df)
