import math
import os
import random
from itertools import count, cycle, islice
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.builders import create_df
from tests.compare import row_multiset
from tests.llm.corpus import (
    documents,
    physical_plan,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tracklake.llm import pieces, queries
from tracklake.llm.viterbi import Segmenter

RNG = random.Random(0)
FRAGMENTS = [
    "a",
    " ",
    "  ",
    "-",
    "==",
    "the",
    "ing",
    "\n",
    "\t",
    "é",
    "梦",
    "🙂",
    ".",
    "07",
    "<s>",
]
TEXTS = [
    *("".join(RNG.choices(FRAGMENTS, k=RNG.randrange(60))) for _ in range(300)),
    *(" ", " " * 100, "\0", "same", "same", "a" * 30_001, generate_prose(1, 40_000)),
]


@pytest.fixture(scope="module")
def proto():
    path = Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    return ModelProto.FromString(path.read_bytes())


def load_model_and_reference(proto, model_dir):
    (path := model_dir / "pieces.model").write_bytes(proto.SerializeToString())
    return pieces.load_model(path), SentencePieceProcessor(model_file=str(path))


def encode_texts(texts, model):
    return [
        row.ids
        for row in pieces.encode(documents(texts), model).sort("doc_id").collect()
    ]


def test_bpe_ids_match_sentencepiece(proto, tmp_path):
    model, reference = load_model_and_reference(proto, tmp_path)
    assert encode_texts(TEXTS, model) == reference.encode(TEXTS)


@pytest.mark.parametrize("tidy_spaces", [False, True])
def test_unigram_ids_match_sentencepiece(proto, tmp_path, tidy_spaces):
    unigram = ModelProto.FromString(proto.SerializeToString())
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    unigram.normalizer_spec.remove_extra_whitespaces = tidy_spaces
    for rank, piece in enumerate(unigram.pieces):
        # Multiples of 1/8 sum exactly in both float32 and float64, so rounding cannot break ties.
        piece.score = -round(8 * math.log(rank + 2)) / 8
    model, reference = load_model_and_reference(unigram, tmp_path)
    assert encode_texts(TEXTS, model) == reference.encode(TEXTS)


def test_stream_finds_highest_scoring_segmentation():
    def enumerate_paths(text):
        prefixes = (
            text[:end] for end in range(1, len(text) + 1) if text[:end] in scores
        )
        return [
            [prefix, *rest]
            for prefix in prefixes
            for rest in enumerate_paths(text[len(prefix) :])
        ] or [[]]

    for _ in range(200):
        multichar_pieces = (
            "".join(RNG.choices("ab", k=RNG.randint(2, 3))) for _ in range(5)
        )
        scores = {piece: -RNG.randint(1, 6) for piece in ["a", "b", *multichar_pieces]}
        text = "".join(RNG.choices("ab", k=14))
        segmentation = list(Segmenter(scores, byte_pair=False).stream(text))
        assert "".join(segmentation) == text
        assert sum(map(scores.get, segmentation)) == max(
            sum(map(scores.get, path)) for path in enumerate_paths(text)
        )


def test_stream_emits_pieces_with_bounded_lookahead():
    segmenter = Segmenter(queries.load_piece_model().scores, byte_pair=True)
    read_counter = count()
    infinite_text = (
        character for character, _ in zip(cycle("wordswithoutanyspace"), read_counter)
    )
    emitted_chars = sum(map(len, islice(segmenter.stream(infinite_text), 5000)))
    assert next(read_counter) - emitted_chars <= 3 * segmenter.window


def test_edge_case_rows_round_trip_without_shuffle(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 500)
    monkeypatch.setattr(pieces, "SLICE_BYTES", 1000)
    model = queries.load_piece_model()
    texts = [None, "", "a ▁ mark", *TEXTS[:-1]]
    encoded_df = pieces.encode(
        with_conflicting_columns(documents(texts), "ids", "row"), model
    )
    decoded_df = pieces.decode(encoded_df.drop("text"), model)
    rows = decoded_df.sort("doc_id").collect()
    assert [row.text for row in rows] == texts
    assert (rows[0].ids, rows[1].ids, rows[0].row) == (None, [], "row")
    assert "Exchange" not in physical_plan(decoded_df)


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_empty_and_null_inputs_round_trip(texts):
    model = queries.load_piece_model()
    decoded_df = pieces.decode(
        pieces.encode(documents(texts), model).drop("text"), model
    )
    assert [row.text for row in decoded_df.collect()] == texts


def test_decode_handles_special_and_invalid_ids():
    model = queries.load_piece_model()
    word_id = model.ids[" word"]
    id_lists = [
        [1, word_id, 2],
        [word_id, None],
        [word_id, -1],
        [word_id, 10**6],
        [model.byte_ids[0xFF]],
    ]
    decoded_df = pieces.decode(
        create_df("ids array<int>", ((ids,) for ids in id_lists)), model
    )
    assert row_multiset(decoded_df, "text") == {
        ("word",): 1,
        ("word ⁇ ",): 3,
        ("�",): 1,
    }


def test_rejects_unsupported_model_type(tmp_path):
    word_model_proto = ModelProto(trainer_spec=TrainerSpec(model_type=TrainerSpec.WORD))
    with pytest.raises(ValueError, match="unigram and byte-pair"):
        load_model_and_reference(word_model_proto, tmp_path)


def test_sample_document_tokens_match_sentencepiece(spark, sample_dir, proto):
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    expected = {
        doc["doc_id"]: reference.encode(doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    }
    rows = queries.tokenize_documents(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.round_trip and row.n_ids == len(row.ids) for row in rows)
