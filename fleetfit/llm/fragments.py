"""Tokenise each distinct text fragment once.

Text can be split at any boundary that no token spans, and the fragments encoded independently.
Most fragments in a corpus are repeated words, so only cache misses need the tokenizer.
"""

import os
from array import array
from collections import deque
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetfit.llm.batches import from_bytes, to_bytes

MAX_CACHE_BYTES = 48 << 20
FRAGMENTS_PER_CALL = 4_096
ID_BYTES = 4
_CACHE_SCHEMA = pa.schema({"fragment": pa.binary(), "ids": pa.binary()})


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def encode_batch(
    tokenizer: Tokenizer, texts: list[str], n_threads: int
) -> list[list[int]]:
    """Encode texts on the tokenizer's thread pool, whose size is fixed on first use per process."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(n_threads))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class CachedFragmentEncoder:
    """Encodes texts fragment by fragment with ``encode``, caching the most recent results.

    The cache is a FIFO queue of Arrow batches, which takes a quarter of the memory of a dictionary.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[list[int]]]):
        self._encode = encode
        self._known: deque[pa.RecordBatch] = deque()
        self._known_bytes = 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. ``start_mask`` marks each fragment's first byte."""
        start_mask = np.append(start_mask, True)
        start_mask[offsets] = True
        fragment_offsets = np.flatnonzero(start_mask)
        fragments = (
            from_bytes(data, fragment_offsets).cast(pa.binary()).dictionary_encode()
        )
        ids, id_offsets = to_bytes(
            self._packed_ids(fragments.dictionary).take(fragments.indices)
        )
        return (
            ids.view(np.int32),
            id_offsets[fragment_offsets.searchsorted(offsets)] // ID_BYTES,
        )

    def _packed_ids(self, fragments: pa.Array) -> pa.Array:
        cache = pa.Table.from_batches(self._known, _CACHE_SCHEMA)
        hit_indices = pc.index_in(cache["fragment"], fragments)
        packed = cache["ids"].filter(hit_indices.is_valid()).chunks
        hit_indices = hit_indices.drop_null().to_numpy()
        is_miss = np.ones(len(fragments), bool)
        is_miss[hit_indices] = False
        misses = fragments.filter(is_miss)
        for start in range(0, len(misses), FRAGMENTS_PER_CALL):
            packed.append(self._learn(misses.slice(start, FRAGMENTS_PER_CALL)))
        order = np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        return pa.chunked_array(packed, pa.binary()).combine_chunks().take(order)

    def _learn(self, fragments: pa.Array) -> pa.Array:
        texts = fragments.cast(pa.string()).to_numpy(False).tolist()
        packed = pa.array(
            [array("i", ids).tobytes() for ids in self._encode(texts)], pa.binary()
        )
        self._known.append(pa.record_batch([fragments, packed], _CACHE_SCHEMA))
        self._known_bytes += self._known[-1].nbytes
        while self._known_bytes > MAX_CACHE_BYTES:
            self._known_bytes -= self._known.popleft().nbytes
        return packed
