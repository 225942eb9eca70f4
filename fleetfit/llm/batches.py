"""Convert Arrow columns to and from flat NumPy arrays, and slice them to bound task memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_into_blocks(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into blocks of ``size``, returning block offsets and counts per segment.

    A segment's last block may be shorter, and an empty segment produces one empty block.
    """
    counts = np.maximum(1, -(-np.diff(offsets) // size))
    starts = np.repeat(offsets[:-1], counts) + size * concat_ranges(
        np.zeros_like(counts), counts
    )
    return np.append(starts, offsets[-1]), counts


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunk_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items totaling at most ``max_size``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + max_size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of a string or list array, using ``SLICE_BYTES`` as the total length limit."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return chunk_by_size(
        sizes_to_offsets(length_fn(values).fill_null(0).to_numpy()), SLICE_BYTES
    )


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a few megabytes of input at a time."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values):
                yield func(values[row_slice])

    return arrow_udf(apply_to_slices, return_type)


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[..., Tool], *args: object
) -> Callable[[], Tool]:
    """Return a getter that lazily creates and caches ``factory(*args)`` in each Python worker.

    Workers retain broadcast values between tasks, so storing the instance in the broadcast
    value lets tasks reuse it along with anything it has cached.
    """
    broadcast_cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Tool:
        if "tool" not in broadcast_cache.value:
            broadcast_cache.value["tool"] = factory(*broadcast_cache.value["arguments"])
        return broadcast_cache.value["tool"]

    return get_or_create
