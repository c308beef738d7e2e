from collections import Counter

import pytest

import corpus_pipeline
from tests.builders import create_df
from tests.compare import row_multiset
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_prose, with_conflicting_columns
from tracklake.llm import pieces, queries
from tracklake.scratch import materialize


def stage_results(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_each_stage_transforms_sample_documents(spark, sample_dir):
    results = stage_results(
        spark, queries.read_table(spark, sample_dir, "documents"), sample_dir
    )
    raw, filtered, deduplicated, redacted, mixed = (
        row_multiset(df, "doc_id", "text") for df in results[:-1]
    )
    assert raw > filtered > deduplicated and deduplicated.total() > 0.6 * raw.total()
    assert len({text for _, text in deduplicated}) == deduplicated.total()

    docs_with_secrets = Counter(
        {doc: 1 for doc in deduplicated if 'token = "' in doc[1].lower()}
    )
    assert (
        docs_with_secrets
        and deduplicated - redacted == docs_with_secrets
        and redacted.total() == deduplicated.total()
    )
    assert results[3].filter("n_chars != length(text)").isEmpty()

    assert set(mixed) < set(redacted) and set(mixed.values()) <= {1, 2, 3}
    input_word_count, mixed_word_count = (
        sum(len(text.split()) for _, text in docs.elements())
        for docs in (redacted, mixed)
    )
    assert mixed_word_count == pytest.approx(input_word_count, rel=0.02)

    decoded_df = pieces.decode(
        corpus_pipeline.run(spark, sample_dir), queries.load_piece_model()
    )
    assert row_multiset(decoded_df, "doc_id", "text") == mixed


def test_all_stages_handle_edge_case_rows(spark, sample_dir):
    rows = [
        (None,),
        (-1, ""),
        (-2, generate_prose(2)),
        (-2, generate_prose(2)),
        (None, generate_prose(3, 50_000)),
    ]
    docs = with_conflicting_columns(
        create_df(DOCUMENTS_SCHEMA, rows),
        "row",
        "score",
        "key",
        "secrets",
        "copies",
        "size",
    )
    tokenized_df = stage_results(spark, docs, sample_dir)[-1]
    assert row_multiset(tokenized_df, "doc_id", "copies") == {
        (n, "copies"): 1 for n in (-1, -2, None)
    }


def test_empty_input_produces_empty_output(spark, sample_dir):
    assert (
        stage_results(spark, create_df(DOCUMENTS_SCHEMA, []), sample_dir)[-1].collect()
        == []
    )
