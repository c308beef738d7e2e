import json
from collections import Counter

import pytest
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import functions as F

from tests.builders import (
    TIME_1,
    make_playlist_document,
    files,
    create_df,
    item,
    write_landing_files,
)
from tests.compare import row_multiset
from tracklake.errors import LakeError
from tracklake.operators.conform import walk
from tracklake.plans.evolution import flatten_evolving
from tracklake.quality.validation import validate_landing
from tracklake.schemas import FILES_SCHEMA
from tracklake.sources.inference import infer_schema
from tracklake.sources.landing import read_documents, read_folder, write_folder

A, B = (json.dumps(make_playlist_document(name, item("t"))) for name in "ab")

# Each case is (content, expected document IDs, expected verdict). Malformed inputs are synthetic.
CONTENT_CASES = {
    "object": (A, ["a"], "ok"),
    "array": (f"\r\n [{A},\r\n{B}]\n", ["a", "b"], "ok"),
    "escapes": (A.replace('"a"', r'"é\"}"'), ['é"}'], "ok"),
    "wrong_type": (A.replace('"s1"', '"s1", "followers": 3'), ["a"], "ok"),
    "glued": (A + B, ["a"], "trailing_text"),
    "stray_bracket": (f"[{A}]]", ["a"], "trailing_text"),
    "no_bytes": ("", [], "blank"),
    "spaces": (" \t\r\n", [], "blank"),
    "empty_array": ("[]", [], "no_documents"),
    "error_object": ('{"error": 429}', [None], "missing_id"),
    "no_items": ('{"id": "a"}', ["a"], "missing_items"),
    "cut_off": (A[:-1], [None], "unreadable"),
    "cut_off_array": (f"[{A}, {B}", [None], "unreadable"),
    "array_with_number": (f"[{A}, 1]", [None], "unreadable"),
    "array_with_null": (f"[{A}, null]", [None], "unreadable"),
    "nested_array": (f"[[{A}]]", [None], "unreadable"),
    "single_quotes": ("{'id': 'a'}", [None], "unreadable"),
    "single_quotes_in_array": ('[{"id": "a", "name": \'n\'}]', [None], "unreadable"),
    "control_character": (
        '[{"id": "a", "name": "n\v", "uri": "u"}]',
        [None],
        "unreadable",
    ),
    "repeated_key": (f'[{{"id": "first", {A[1:]}]', ["a"], "ok"),
    "html": ("<html>502</html>", [None], "unreadable"),
    "number": ("42", [None], "unreadable"),
}


@pytest.fixture
def all_kinds():
    return files(**{name: content for name, (content, _, _) in CONTENT_CASES.items()})


def test_read_documents_parses_first_json_value(all_kinds):
    expected = Counter(
        (name, position, playlist_id)
        for name, (_, playlist_ids, _) in CONTENT_CASES.items()
        for position, playlist_id in enumerate(playlist_ids)
    )
    assert (
        row_multiset(read_documents(all_kinds), "file_name", "position", "id")
        == expected
    )


def test_invalid_files_are_quarantined_with_content(all_kinds, lake):
    quarantine = lake.table("quarantine", None)
    verdicts_df = validate_landing(all_kinds, quarantine)
    cases = [
        (name, verdict, content)
        for name, (content, _, verdict) in CONTENT_CASES.items()
    ]
    assert row_multiset(verdicts_df, "file_name", "verdict") == Counter(
        case[:2] for case in cases
    )
    quarantined_rows = row_multiset(
        quarantine.read(), "file_name", "verdict", "content"
    )
    assert quarantined_rows == Counter(case for case in cases if case[1] != "ok")


def test_folder_round_trip_preserves_file_names_and_contents(spark, lake):
    names = [
        "a.json",
        "with space é",
        "a%20b+c",
        "not-packed.gz",
        "a[1]{2}*?",
        "x#y=z",
        "10:30",
    ]
    rows = [(name, TIME_1, f"𝄞\r\n{name}") for name in names] + [("empty", TIME_1, "")]
    write_folder(create_df(FILES_SCHEMA, rows), lake.landing)
    landing_df = read_folder(spark, lake.landing, with_empty_files=True)
    assert row_multiset(landing_df, "file_name", "content") == Counter(
        (name, content) for name, _, content in rows
    )


def test_write_folder_rejects_path_traversal(lake):
    with pytest.raises(PythonException, match="plain file name"):
        write_folder(files(**{"../escaped": A}), lake.landing)


def test_read_folder_packs_small_files_into_few_partitions_without_changing_conf(
    spark, lake
):
    write_landing_files(lake, **{f"file{i}": A for i in range(2000)})
    conf_before = spark.conf.getAll
    n_partitions = read_folder(spark, lake.landing).rdd.getNumPartitions()
    assert n_partitions <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.getAll == conf_before


def test_schema_inference_merges_all_readable_documents():
    landing_df = files(
        first={
            "n": 1,
            "mixed": {"x": 1},
            "list": [{"deep": True}],
            "never": None,
            "OBJECT": 1,
        },
        second=[{"n": 2.5, "mixed": "text", "N": 1, "a b": {}}],
        repeating='{"twice": 1, "twice": 2}',
        broken='{"unseen": 1, ',
    )
    inferred_types = {
        path: data_type.typeName() for path, data_type in walk(infer_schema(landing_df))
    }
    assert inferred_types == {
        "n": "double",
        "N": "long",
        "twice": "long",
        "OBJECT": "long",
        "a b": "struct",
        "mixed": "string",
        "never": "string",
        "list": "array",
        "list.deep": "boolean",
    }


def create_large_file_df(spark, prefix: str, suffix: str):
    """Return a DataFrame with one file of 135 1 MiB JSON objects between prefix and suffix."""
    chunk = json.dumps({"description": "x" * 2**20}) + ","
    padding = F.repeat(F.lit(chunk), F.col("id").cast("int"))
    content = F.concat(F.lit(prefix), padding, F.lit(suffix))
    return (
        spark.range(135, 136)
        .select(F.lit("huge"), F.lit(TIME_1), content)
        .toDF(*FILES_SCHEMA.names)
    )


def test_schema_evolution_adds_field_found_only_in_large_array_file(spark, lake):
    last_document = json.dumps(make_playlist_document("p", item("t", rare="found")))
    flatten_evolving(
        create_large_file_df(spark, "[", f"{last_document}]"),
        lake.table("tracks"),
        TIME_1,
    )
    assert row_multiset(lake.table("tracks").read(), "rare") == {("found",): 1}


def test_schema_inference_fails_on_oversized_document(spark):
    with pytest.raises(PySparkException, match="cannot be inferred in huge"):
        infer_schema(create_large_file_df(spark, '{"parts": [', "{}]}"))


def test_write_folder_fails_fast_on_unsupported_storage():
    with pytest.raises(LakeError, match="not to wasbs"):
        write_folder(files(a=A), "wasbs://container@account.example/landing")


def test_read_folder_limits_bytes_per_partition(spark, tmp_path):
    # Synthetic sparse files are enough here because only their sizes are inspected.
    n_files = 16 * spark.sparkContext.defaultParallelism
    for i in range(n_files):
        with open(tmp_path / f"{i}.json", "wb") as file:
            file.truncate(30 << 20)
    file_names_df = read_folder(spark, str(tmp_path)).select("file_name")
    files_per_partition = row_multiset(file_names_df.select(F.spark_partition_id()))
    assert (
        files_per_partition.total() == n_files
        and max(files_per_partition.values()) * 30 <= 128
    )
