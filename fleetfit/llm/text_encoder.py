"""Encode text as token ids using any Hugging Face ``tokenizers`` file."""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetfit.llm.batches import from_bytes, to_bytes
from fleetfit.llm.fragments import CachedFragmentEncoder, encode_batch

# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class TextEncoder:
    """Encodes full texts without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str, n_threads: int = 1):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._fragments = CachedFragmentEncoder(
            lambda texts: encode_batch(tokenizer, texts, n_threads)
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode() for token in added_tokens]
        self._splits_into_words = _is_plain_byte_level(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, offsets = to_bytes(texts)
        is_splittable = [
            self._splits_into_words
            and not any(token in text for token in self._added_tokens)
            for text in from_bytes(data, offsets).to_pylist()
        ]
        is_boundary = _find_word_boundaries(data) & np.repeat(
            np.array(is_splittable, bool), np.diff(offsets)
        )
        # Never split at a text's last byte: its lookahead byte belongs to the next text.
        is_boundary[offsets[offsets > 0] - 1] = False
        return self._fragments.encode(data, offsets, is_boundary)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes where the byte-level pre-tokenizer is guaranteed to start a word.

    Regardless of wider context, it splits before the last space or line feed preceding a visible
    character, after that line feed, and between a letter and a period or comma.
    """
    is_visible = (data > ord(" ")) & ~np.isin(
        data, UNICODE_SPACE_LEAD_BYTES, kind="sort"
    )
    is_line_feed = data == ord("\n")
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    return (
        (is_line_feed | (data == ord(" "))) & np.roll(is_visible, -1)
        | np.roll(is_line_feed, 1) & is_visible
        | np.roll(is_letter, 1) & ((data == ord(".")) | (data == ord(",")))
    )
