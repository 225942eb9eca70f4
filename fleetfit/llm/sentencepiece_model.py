"""Parse a SentencePiece model file and rebuild its components with the tokenizers library."""

import struct
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Protobuf field numbers of the model, grouped by message type.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
ALGORITHM = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5

UNIGRAM, BPE = 1, 2
VARINT, FIXED64, DELIMITED, FIXED32 = 0, 1, 2, 5


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


class SentencePieceModel(NamedTuple):
    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool


def parse_model(model_proto: bytes) -> SentencePieceModel:
    """Parse the settings and pieces of a unigram or BPE model; raise ValueError for other types."""
    fields = list(_fields(model_proto))
    trainer, normalizer = (
        dict(
            _fields(
                b"".join(value for number, value in fields if number == spec_number)
            )
        )
        for spec_number in (TRAINER, NORMALIZER)
    )
    pieces = [
        _parse_piece(dict(_fields(value)))
        for number, value in fields
        if number == PIECES
    ]
    algorithm = trainer.get(ALGORITHM, UNIGRAM)
    marks_word_starts = normalizer.get(ESCAPE_SPACES, True) and not trainer.get(
        SPACE_AS_SUFFIX
    )
    if not pieces or algorithm not in (UNIGRAM, BPE) or not marks_word_starts:
        raise ValueError(
            "expected a unigram or BPE model that marks the starts of words"
        )
    return SentencePieceModel(
        pieces=pieces,
        algorithm=algorithm,
        byte_fallback=bool(trainer.get(BYTE_FALLBACK)),
        unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        character_map=normalizer.get(CHARACTER_MAP, b""),
        dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normalizer.get(SQUEEZE_SPACES, True)),
    )


def disable_normalizer(model_proto: bytes) -> bytes:
    """Return the model with normalisation disabled; appended protobuf fields override earlier ones."""
    overrides = [
        CHARACTER_MAP << 3 | DELIMITED,
        0,
        DUMMY_PREFIX << 3,
        0,
        SQUEEZE_SPACES << 3,
        0,
    ]
    return model_proto + bytes(
        [NORMALIZER << 3 | DELIMITED, len(overrides), *overrides]
    )


def build_normalizer(model: SentencePieceModel) -> normalizers.Normalizer | None:
    """Build the model's character mapping and extra-space removal; return None if it has neither."""
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.squeeze_spaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
        )
    return normalizers.Sequence(steps) if steps else None


def build_tokenizer(model: SentencePieceModel) -> Tokenizer:
    """Build a tokenizer for normalised text that preserves the model's piece ids."""
    unk_id = next(
        index
        for index, piece in enumerate(model.pieces)
        if piece.kind == PieceType.UNKNOWN
    )
    tokenizer = Tokenizer(
        (_build_unigram_model if model.algorithm == UNIGRAM else _build_bpe_model)(
            model, unk_id
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        SPACE_MARKER, "never", split=False
    )
    symbols = (
        piece.text for piece in model.pieces if piece.kind == PieceType.USER_DEFINED
    )
    tokenizer.add_tokens([AddedToken(symbol, normalized=False) for symbol in symbols])
    return tokenizer


def _build_unigram_model(model: SentencePieceModel, unknown: int) -> models.Model:
    penalty_score = min(piece.score for piece in model.pieces) - 1

    def to_vocab_entry(piece: Piece) -> tuple[str, float]:
        if piece.kind == PieceType.BYTE:
            # Byte fallback looks these up by name, so score them too low to match literal text.
            return piece.text, penalty_score * len(piece.text)
        # Pre-tokenized text has no spaces, so a leading space prevents a piece from matching.
        is_matchable = piece.kind in (PieceType.NORMAL, PieceType.USER_DEFINED)
        return piece.text if is_matchable else f" {piece.text}", piece.score

    return models.Unigram(
        list(map(to_vocab_entry, model.pieces)), unknown, model.byte_fallback
    )


def _build_bpe_model(model: SentencePieceModel, unknown: int) -> models.Model:
    """Build a BPE model, inferring the merges because the model file does not store them.

    Any two pieces that concatenate to a third form a merge, ranked by descending score. Ties
    prefer the longer left piece, which reproduces SentencePiece's left-to-right merge order.
    """
    scores = {
        piece.text: piece.score
        for piece in model.pieces
        if piece.kind == PieceType.NORMAL
    }
    ranked_merges = sorted(
        (-score, -split, -len(text), text[:split], text[split:])
        for text, score in scores.items()
        for split in range(1, len(text))
        if text[:split] in scores and text[split:] in scores
    )
    return models.BPE(
        {piece.text: index for index, piece in enumerate(model.pieces)},
        [merge[-2:] for merge in ranked_merges],
        unk_token=model.pieces[unknown].text,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(SCORE, bytes(4)))
    return Piece(
        fields[TEXT].decode(), score, PieceType(fields.get(KIND, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size = {FIXED32: 4, FIXED64: 8}.get(tag & 7)
            if tag & 7 == DELIMITED:
                size, offset = _read_varint(message, offset)
            if size is None or offset + size > len(message):
                raise ValueError("not a SentencePiece model")
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for offset in range(start, len(message)):
        value |= (message[offset] & 0x7F) << 7 * (offset - start)
        if message[offset] < 0x80:
            return value, offset + 1
    raise ValueError("not a SentencePiece model")
