"""SentencePiece encoding with the tokenizers library, validated against sentencepiece at runtime."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8, size
from sentencepiece import SentencePieceProcessor

from fleetfit.llm import sentencepiece_model
from fleetfit.llm.batches import (
    from_bytes,
    to_list_array,
    sizes_to_offsets,
    cache_per_worker,
    sliced_udf,
    to_struct_array,
    to_bytes,
)
from fleetfit.llm.fragments import CachedFragmentEncoder, encode_batch
from fleetfit.llm.sentencepiece_model import (
    SPACE_MARKER,
    PieceType,
    SentencePieceModel,
    Piece,
)

# Sentinel appended to a fragment's ids when the two libraries encode it differently.
AMBIGUOUS_ID = -1
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class SentencePiece:
    """Column functions for the model at ``model_path``, which only needs to exist on the driver."""

    def __init__(self, spark: SparkSession, model_path: str, threads: int = 2):
        model_proto = Path(model_path).read_bytes()
        self.vocabulary_size = len(sentencepiece_model.parse_model(model_proto).pieces)
        self._codec = cache_per_worker(spark, Codec, model_proto, threads)

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of token ``ids`` and the ``parity`` and ``round_trip`` checks.

        ``parity`` is true if the sentencepiece library produces the same normalised text and the
        same ids for each fragment. ``round_trip`` is true if the ids decode to the exact input,
        which normalisation or a literal U+2581 can prevent. Null and empty texts produce no ids.
        """
        get_codec = self._codec
        return_type = "ids array<int>, parity boolean, round_trip boolean"
        return sliced_udf(lambda texts: get_codec().encode(texts), return_type)(
            make_valid_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, treating a null array as empty.

        Control ids are dropped, null or out-of-vocabulary ids decode as the unknown piece, and
        each fallback byte that is not part of a valid UTF-8 character becomes U+FFFD.
        """
        get_codec = self._codec
        return sliced_udf(lambda batch: get_codec().decode(batch), "string")(ids)


def encode_documents(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Add ``ids``, ``n_tokens``, ``parity`` and ``round_trip`` to every row, including duplicates.

    Existing columns with those names are replaced. Texts are never truncated, and empty input
    returns no rows. See ``SentencePiece.encode``.
    """
    encoded = SentencePiece(docs.sparkSession, model_path, threads).encode("text")
    checks = {name: encoded[name] for name in ("parity", "round_trip")}
    return docs.withColumns(
        {"ids": encoded["ids"], "n_tokens": size(encoded["ids"])} | checks
    )


class Codec:
    """Executor-side encoder and decoder for the rebuilt model."""

    def __init__(self, model_proto: bytes, threads: int = 1):
        self._model = model = sentencepiece_model.parse_model(model_proto)
        self._threads = threads
        self._normalizer = sentencepiece_model.build_normalizer(model)
        self._tokenizer = sentencepiece_model.build_tokenizer(model)
        self._original = SentencePieceProcessor(model_proto=model_proto)
        self._original_pieces = SentencePieceProcessor(
            model_proto=sentencepiece_model.disable_normalizer(model_proto)
        )
        self._fragments = CachedFragmentEncoder(self._encode_and_compare)
        self._separable = _find_separable_byte_pairs(model).ravel()
        self._surfaces = pa.array(
            [_decode_piece(model, p) for p in model.pieces], pa.large_binary()
        )
        self._marked = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").to_pylist()
        normalized = [self._normalize(text) for text in texts]
        data, offsets = to_bytes(pa.array(normalized, pa.large_string()))
        is_fragment_start = self._separable.take(
            np.roll(data, 1).astype(np.uint16) << 8 | data
        )
        ids, offsets = self._fragments.encode(data, offsets, is_fragment_start)
        mismatch_offsets = np.flatnonzero(ids == AMBIGUOUS_ID).searchsorted(offsets)
        ids = to_list_array(ids[ids != AMBIGUOUS_ID], offsets - mismatch_offsets)
        normalization_matches = [
            self._original.normalize(text) == normalized_text.replace(" ", SPACE_MARKER)
            for text, normalized_text in zip(texts, normalized)
        ]
        round_trip = [
            decoded == text for decoded, text in zip(self._decode(ids), texts)
        ]
        parity = np.array(normalization_matches, bool) & (
            np.diff(mismatch_offsets) == 0
        )
        return to_struct_array(
            ids=ids, parity=parity, round_trip=np.array(round_trip, bool)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        return pa.array(self._decode(ids), pa.string())

    def _normalize(self, text: str) -> str:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        prefix = " " if text and self._model.dummy_prefix else ""
        return prefix + text.replace(SPACE_MARKER, " ")

    def _encode_and_compare(self, fragments: list[str]) -> list[list[int]]:
        actual_ids = encode_batch(self._tokenizer, fragments, self._threads)
        expected_ids = self._original_pieces.encode(fragments, num_threads=1)
        return [
            ids if ids == expected else [*ids, AMBIGUOUS_ID]
            for ids, expected in zip(actual_ids, expected_ids)
        ]

    def _decode(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._original.unk_id()
        )
        data, piece_offsets = to_bytes(self._surfaces.take(ids))
        offsets = piece_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        first_pieces = piece_offsets.searchsorted(offsets[:-1], "right") - 1
        has_prefix = self._model.dummy_prefix or self._model.squeeze_spaces
        return [
            _decode_utf8(
                raw[1:]
                if raw and has_prefix and self._marked[ids[first_piece]]
                else raw
            )
            for raw, first_piece in zip(
                from_bytes(data, offsets).to_pylist(), first_pieces
            )
        ]


def _find_separable_byte_pairs(model: SentencePieceModel) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that form a character boundary no piece spans."""
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    if not model.byte_fallback:
        # Consecutive unknown characters merge into one token, so only split before a space.
        separable[:, np.arange(256) != ord(" ")] = False
    for piece in model.pieces:
        if piece.kind in (PieceType.NORMAL, PieceType.USER_DEFINED):
            surface = list(_decode_piece(model, piece))
            separable[surface[:-1], surface[1:]] = False
    return separable


def _decode_piece(model: SentencePieceModel, piece: Piece) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    special_surfaces = {PieceType.CONTROL: "", PieceType.UNKNOWN: model.unknown_surface}
    return special_surfaces.get(
        piece.kind, piece.text.replace(SPACE_MARKER, " ")
    ).encode()


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return INVALID_BYTE_PATTERN.sub("�", raw.decode(errors="surrogateescape"))
