"""SentencePiece encoding and decoding as narrow transformations, with no shuffle."""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tracklake.llm.arrays import lengths_to_offsets, split_by_size
from tracklake.llm.frames import pack_columns, unpack_columns
from tracklake.llm.viterbi import MemoCache, Segmenter

SPACE_MARK = "▁"
SLICE_BYTES = 1 << 20
SLICE_IDS = 1 << 20
REMEMBERED_BYTES = 4 << 20


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary, with whitespace markers converted back to spaces."""

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: pa.LargeBinaryArray
    byte_ids: dict[int, int]
    unknown_id: int
    byte_pair: bool
    leading_space: bool
    normalizer: bytes | None


def load_model(path: str | Path) -> PieceModel:
    """Load a ``.model`` file, which only needs to exist on the driver."""
    return _parse_model(Path(path).read_bytes())


def encode(
    docs: DataFrame, model: PieceModel, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Encode each full text as piece ids, adding or overwriting the ``ids`` column.

    Null text returns null and empty text returns an empty list. Duplicate rows are preserved.
    Control piece names are treated as plain text. Out-of-vocabulary characters, including the
    whitespace marker, use byte fallback, or a single unknown id if the model has no byte pieces.
    Ties between segmentations go to the one with the longer last piece.
    """

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Encoder(model).encode, _iter_text_slices(batches))

    return docs.withColumn(ids, encode_batches(_text_as_binary(text)))


def decode(
    df: DataFrame, model: PieceModel, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode each list of piece ids, adding or overwriting the ``text`` column.

    A null list returns null. Control pieces decode to an empty string; null and out-of-vocabulary
    ids decode as the unknown piece. Invalid UTF-8 bytes become U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in split_by_size(
                id_lists, pc.list_value_length(id_lists), SLICE_IDS
            ):
                yield _decode_ids(chunk, model)

    return df.withColumn(text, decode_batches(F.col(ids)))


def tokenize(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add ``ids``, ``n_ids`` and ``round_trip``, which is true if decoding reproduces the text.

    Null text has null ids and passes the round-trip check. Output columns overwrite existing
    columns of the same name.
    """

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def encode_and_verify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        for texts in _iter_text_slices(batches):
            ids = encoder.encode(texts)
            round_trips = pc.equal(
                _decode_ids(ids, model).cast(texts.type), texts
            ).fill_null(True)
            yield pa.StructArray.from_arrays([ids, round_trips], ["ids", "round_trip"])

    return unpack_columns(
        pack_columns(docs, checked=encode_and_verify(_text_as_binary(text))),
        ids=F.col("checked.ids"),
        n_ids=F.array_size("checked.ids").cast("long"),
        round_trip=F.col("checked.round_trip"),
    )


class _Encoder:
    """Encodes the batches of one task.

    Every segmentation must split between two characters that are never adjacent within a piece.
    The spans between these boundaries, mostly words, are segmented once and cached up to a size
    limit.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._segmenter = Segmenter(model.scores, model.byte_pair)
        self._rules = model.normalizer and SentencePieceProcessor(
            model_proto=model.normalizer
        )
        self._piece_ids = MemoCache(self._pack_piece)
        self._stretch_ids = MemoCache(self._pack_stretch)
        self._remembered = 0
        self._parts = np.ones((256, 256), bool)
        self._parts[:, 0x80:0xC0] = False
        piece_bytes = [piece.encode() for piece in model.ids]
        left, right = (
            b"".join(p[window] for p in piece_bytes) for window in np.s_[:-1, 1:]
        )
        self._parts[list(left), list(right)] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._normalize(text) if text else b"" for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        spans = _build_binary_array(span_offsets, data).dictionary_encode()
        packed_ids = [self._stretch_ids[span] for span in spans.dictionary.to_pylist()]
        span_ids = pa.array(packed_ids, pa.large_binary()).take(spans.indices)
        id_offsets = (
            _get_offsets(span_ids)[np.searchsorted(span_offsets, text_offsets)] // 4
        )
        ids = np.frombuffer(span_ids.buffers()[2], np.int32, id_offsets[-1])
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), ids, mask=texts.is_null()
        )

    def _normalize(self, text: bytes) -> bytes:
        if not self._rules:
            return b" " * self._model.leading_space + text
        normalized = self._rules.normalize(text.decode(errors="replace"))
        return normalized.replace(SPACE_MARK, " ").encode()

    def _pack_stretch(self, span: bytes) -> bytes:
        if self._remembered > REMEMBERED_BYTES:
            self._stretch_ids.clear()
            self._segmenter.forget()
            self._remembered = 0
        self._remembered += len(span)
        pieces = self._segmenter.stream(span.decode(errors="surrogateescape"))
        return b"".join(map(self._piece_ids.__getitem__, pieces))

    def _pack_piece(self, piece: str) -> bytes:
        model = self._model
        if piece in model.ids or not model.byte_ids:
            ids = [model.ids.get(piece, model.unknown_id)]
        else:
            ids = [
                model.byte_ids[byte] for byte in piece.encode(errors="surrogateescape")
            ]
        return array("i", ids).tobytes()


def _text_as_binary(text: str) -> Column:
    return F.col(text).cast("string").cast("binary")


def _iter_text_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield from split_by_size(texts, pc.binary_length(texts), SLICE_BYTES)


def _decode_ids(id_lists: pa.ListArray, model: PieceModel) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    valid_ids = np.where(
        (ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id
    )
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    raw_texts = _concat_segments(model.surfaces.take(valid_ids), offsets)
    prefix = b" " * model.leading_space
    texts = [
        raw.removeprefix(prefix).decode(errors="replace")
        for raw in raw_texts.to_pylist()
    ]
    return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))


def _parse_model(serialized: bytes) -> PieceModel:
    proto = ModelProto.FromString(serialized)
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_types = ModelProto.SentencePiece
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and byte-pair models are supported")
    if trainer.treat_whitespace_as_suffix:
        raise ValueError(
            "models that mark spaces at the end of a piece are not supported"
        )
    ids = {}
    scores = {}
    surfaces = []
    byte_ids = {}
    unknown_id = 0
    for piece_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            piece = entry.piece.replace(SPACE_MARK, " ")
            ids[piece], scores[piece], surface = piece_id, entry.score, piece.encode()
        elif entry.type == piece_types.BYTE:
            surface = bytes([int(entry.piece.strip("<>"), 16)])
            byte_ids[surface[0]] = piece_id
        elif entry.type == piece_types.UNKNOWN:
            unknown_id = piece_id
            surface = trainer.unk_surface.encode()
        elif entry.type == piece_types.CONTROL:
            surface = b""
        else:
            raise ValueError(
                f"user-defined and unused pieces are not supported: {entry.piece}"
            )
        surfaces.append(surface)
    needs_normalization = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    return PieceModel(
        ids=ids,
        scores=scores,
        surfaces=pa.array(surfaces, pa.large_binary()),
        byte_ids=byte_ids,
        unknown_id=unknown_id,
        byte_pair=trainer.model_type == TrainerSpec.BPE,
        leading_space=normalizer.add_dummy_prefix,
        normalizer=serialized if needs_normalization else None,
    )


def _build_binary_array(
    offsets: np.ndarray, data: np.ndarray | pa.Buffer
) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _get_offsets(values: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)


def _concat_segments(
    values: pa.LargeBinaryArray, boundaries: np.ndarray
) -> pa.LargeBinaryArray:
    """Concatenate the values between consecutive boundaries without copying the data."""
    return _build_binary_array(_get_offsets(values)[boundaries], values.buffers()[2])
