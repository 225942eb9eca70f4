"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Each block stores deltas from its minimum, bit-packed at a width that fits 90% of them. Wider
deltas store their high bits in an exception list. The block layout is little-endian:

    u32 minimum | u8 width | u8 exceptions | u8 bytes per exception
    width bit planes of 16 bytes, least significant first
    each exception's u8 position, then each exception's high bits
"""

import numpy as np

from fleetfit.llm.batches import sizes_to_offsets, concat_ranges

BLOCK_SIZE = 128
MAX_EXCEPTIONS = BLOCK_SIZE // 10
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)
# A block with every section padded to its maximum size. Only the used bytes are serialized.
PADDED_BLOCK_DTYPE = np.dtype(
    [
        ("header", HEADER_DTYPE),
        ("planes", "u1", (32, PLANE_BYTES)),
        ("positions", "u1", (MAX_EXCEPTIONS,)),
        ("uppers", "<u4", (MAX_EXCEPTIONS,)),
    ]
)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block offsets. The last block is padded with the last value."""
    values = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    blocks = np.zeros(len(values), PADDED_BLOCK_DTYPE)
    header = blocks["header"]
    sorted_values = np.sort(values, axis=1)
    header["minimum"] = sorted_values[:, 0]
    header["width"] = _bit_length(
        sorted_values[:, -1 - MAX_EXCEPTIONS] - sorted_values[:, 0]
    )
    header["patch"] = (
        _bit_length(sorted_values[:, -1] - sorted_values[:, 0]) - header["width"] + 7
    ) // 8
    deltas = values - sorted_values[:, :1]
    for bit in range(header["width"].max(initial=0)):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        blocks["planes"][:, bit] = np.packbits(delta_bytes & 1 << bit % 8).reshape(
            -1, PLANE_BYTES
        )
    high_bits = deltas >> header["width"][:, None]
    block_indices, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)
    header["exceptions"] = exception_counts = np.bincount(
        block_indices, minlength=len(blocks)
    )
    slots = concat_ranges(np.zeros_like(exception_counts), exception_counts)
    blocks["positions"][block_indices, slots] = positions
    blocks["uppers"][block_indices, slots] = high_bits[block_indices, positions]
    sizes = _get_section_sizes(header)
    return blocks.view(np.uint8)[_build_used_bytes_mask(sizes)], sizes_to_offsets(
        sizes.sum(axis=1)
    )


def unpack(data: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks at ``block_starts``, which must cover all of ``data``."""
    header = data[block_starts[:, None] + np.arange(HEADER_DTYPE.itemsize)].view(
        HEADER_DTYPE
    )[:, 0]
    blocks = np.zeros(len(block_starts), PADDED_BLOCK_DTYPE)
    blocks.view(np.uint8)[_build_used_bytes_mask(_get_section_sizes(header))] = data
    delta_bytes = np.zeros((4, len(blocks) * BLOCK_SIZE), np.uint8)
    for bit in range(header["width"].max(initial=0)):
        delta_bytes[bit // 8] |= np.unpackbits(blocks["planes"][:, bit]) * np.uint8(
            1 << bit % 8
        )
    deltas = np.stack(list(delta_bytes), axis=1).view("<u4").reshape(-1, BLOCK_SIZE)
    block_indices, slots = np.nonzero(
        np.arange(MAX_EXCEPTIONS) < header["exceptions"][:, None]
    )
    high_bits = blocks["uppers"][block_indices, slots] << header["width"][block_indices]
    deltas[block_indices, blocks["positions"][block_indices, slots]] |= high_bits
    return (deltas + header["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _get_section_sizes(header: np.ndarray) -> np.ndarray:
    """Return byte sizes per block: header plus planes, positions, and each exception's high bits."""
    patch_sizes = (np.arange(MAX_EXCEPTIONS) < header["exceptions"][:, None]) * header[
        "patch"
    ][:, None]
    packed_sizes = HEADER_DTYPE.itemsize + PLANE_BYTES * header["width"].astype(
        np.int64
    )
    return np.column_stack([packed_sizes, header["exceptions"], patch_sizes])


def _build_used_bytes_mask(sizes: np.ndarray) -> np.ndarray:
    max_sizes = np.array(
        [
            PADDED_BLOCK_DTYPE.fields["positions"][1],
            MAX_EXCEPTIONS,
            *[4] * MAX_EXCEPTIONS,
        ]
    )
    run_lengths = np.stack([sizes, max_sizes - sizes], axis=2).ravel()
    return np.repeat(np.tile([True, False], sizes.size), run_lengths)
