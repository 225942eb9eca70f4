"""Per-batch and per-bucket NumPy kernels for a sparse suffix array over bytes.

A *window* is a substring of the minimum length that counts as a duplicate. Each window selects an
*anchor* (its minimizer) from its leading positions based only on content, so identical windows
select the same anchor. Adjacent windows usually share an anchor, giving about one per 16 bytes.
Sorting only the anchored suffixes, each stored with the context its windows cover, is enough to
find every repeated window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetfit.llm.batches import sizes_to_offsets, concat_ranges

GRAM_BYTES = 4
MIN_WINDOW_BYTES = 10
WINDOWS_PER_SCAN = 1 << 16
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class WindowLayout(NamedTuple):
    """Layout of ``window``-byte windows relative to their anchor."""

    window: int

    @property
    def lead(self) -> int:
        """Length of the prefix of a suffix that all of its windows cover."""
        return 2 * self.window // 5

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.window - self.lead

    @property
    def suffix(self) -> np.dtype:
        """Dtype of a suffix whose windows start ``nearest`` to ``farthest`` bytes before it."""
        source_fields = [("doc_id", "<i8"), ("text_hash", "<i8"), ("position", "<i4")]
        context = ("context", "u1", (self.reach + self.window,))
        return np.dtype(
            [*source_fields, ("nearest", "<u2"), ("farthest", "<u2"), context]
        )


class WindowMatches(NamedTuple):
    """A bucket's match results for windows starting ``distance`` bytes before their anchors."""

    distance: int
    repeated: np.ndarray
    undecided: np.ndarray


def extract_anchored_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    hashes: np.ndarray,
    layout: WindowLayout,
) -> Iterator[np.ndarray]:
    """Yield the anchored suffixes of concatenated texts; each window maps to exactly one suffix."""
    padded = np.pad(data, (layout.reach, layout.window))
    contexts = sliding_window_view(padded, layout.reach + layout.window)
    for start in range(0, len(data) - layout.window + 1, WINDOWS_PER_SCAN):
        minimizers = _find_minimizers(
            data[start : start + WINDOWS_PER_SCAN + layout.window - 1], layout
        )
        first_windows = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        )
        last_windows = np.append(first_windows[1:], len(minimizers)) - 1
        anchors = start + minimizers[first_windows].astype(np.int64)
        text_indices = offsets.searchsorted(anchors, "right") - 1
        first_windows = np.maximum(start + first_windows, offsets[text_indices])
        last_windows = np.minimum(
            start + last_windows, offsets[text_indices + 1] - layout.window
        )
        in_bounds = first_windows <= last_windows
        anchors = anchors[in_bounds]
        text_indices = text_indices[in_bounds]
        suffixes = np.empty(len(anchors), layout.suffix)
        suffixes["doc_id"], suffixes["text_hash"] = (
            doc_ids[text_indices],
            hashes[text_indices],
        )
        suffixes["position"] = anchors - offsets[text_indices]
        suffixes["nearest"] = anchors - last_windows[in_bounds]
        suffixes["farthest"] = anchors - first_windows[in_bounds]
        suffixes["context"] = contexts[anchors]
        yield suffixes


def _find_minimizers(data: np.ndarray, layout: WindowLayout) -> np.ndarray:
    """Return each window's leftmost position within ``layout.reach`` with the lowest 4-gram hash."""
    n_candidates = layout.reach + 1
    n_grams = len(data) - layout.lead + 1
    grams = np.ndarray(n_grams, f"<u{GRAM_BYTES}", data, strides=1)
    rolling_min = (grams * HASH_MULTIPLIER & ~LOW_32_BITS_MASK) | np.arange(
        n_grams, dtype=np.uint64
    )
    span = 1
    while step := min(span, n_candidates - span):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step
    return rolling_min.astype(np.uint32)


def build_range_keys(suffixes: np.ndarray, layout: WindowLayout) -> np.ndarray:
    """Build range partition keys: each prefix, salted by source location to split skewed keys."""
    source_keys = (suffixes["doc_id"] ^ suffixes["text_hash"]) + suffixes["position"]
    salt = (source_keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(32)).astype(
        ">u4"
    )
    prefixes = suffixes["context"][:, layout.reach : layout.window]
    return np.hstack([prefixes, salt.view(np.uint8).reshape(-1, 4)]).view(
        f"S{layout.lead + 4}"
    )[:, 0]


def zero_unused_context(suffixes: np.ndarray, layout: WindowLayout) -> None:
    """Zero the context bytes outside each suffix's windows in place to improve compression."""
    starts = layout.reach - np.arange(layout.reach + 1)[:, None]
    columns = np.arange(layout.reach + layout.window)
    start_mask = columns >= starts
    end_mask = columns < starts + layout.window
    used_mask = start_mask.take(suffixes["farthest"], axis=0) & end_mask.take(
        suffixes["nearest"], axis=0
    )
    suffixes["context"] *= used_mask.view(np.uint8)


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each range is three-way partitioned around a random pivot on one 8-byte key, and only rows equal
    to the pivot advance to the next key. Partitioning is vectorized across all ranges of a level.
    """
    n_rows, width = strings.shape
    keys = (
        np.pad(strings, ((0, 0), (0, -width % 8)))
        .view(">u8")
        .T.astype(np.uint64, order="C")
    )
    keys, rng = keys.ravel(), np.random.default_rng(0)
    order, rows = np.arange(n_rows), np.arange(n_rows)
    starts, sizes, depths = np.array([[0], [n_rows], [0]])
    while len(rows):
        offsets = sizes_to_offsets(sizes)[:-1]
        values = keys.take(rows + np.repeat(depths * n_rows, sizes))
        pivots = np.repeat(
            values[offsets + (rng.random(len(sizes)) * sizes).astype(int)], sizes
        )
        masks = values < pivots, values == pivots, values > pivots
        n_less, n_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks[:2]
        )
        rows = np.concatenate([rows.compress(mask) for mask in masks])
        starts = np.concatenate([starts, starts + n_less, starts + n_less + n_equal])
        depths = np.concatenate([depths, depths + 1, depths])
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        is_unsorted = (sizes > 1) & (8 * depths < width)
        is_pending = np.repeat(is_unsorted, sizes)
        final_positions = concat_ranges(
            starts.compress(~is_unsorted), sizes.compress(~is_unsorted)
        )
        order[final_positions] = rows.compress(~is_pending)
        rows = rows.compress(is_pending)
        starts, sizes, depths = (
            array.compress(is_unsorted) for array in (starts, sizes, depths)
        )
    return order


def _sort_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row sort order and its longest common prefix (LCP) array."""
    order = multikey_quicksort(strings)
    sorted_strings = strings[order]
    mismatches = np.ones((len(order), strings.shape[1] + 1), bool)
    np.not_equal(sorted_strings[1:], sorted_strings[:-1], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1)


def find_repeated_windows(
    suffixes: np.ndarray, layout: WindowLayout
) -> Iterator[WindowMatches]:
    """Sort a bucket of suffixes and find the windows that also occur in an earlier document.

    Two windows are equal if their contexts match far enough forward and backward from the anchor.
    Suffixes with the bucket's first or last prefix may have matches in another bucket, so their
    windows are marked undecided if they have no earlier occurrence in this one.
    """
    order, forward_lcp = _sort_with_lcp(suffixes["context"][:, layout.reach :])
    prefix_groups = np.cumsum(forward_lcp < layout.lead)
    at_boundary = (prefix_groups == prefix_groups[0]) | (
        prefix_groups == prefix_groups[-1]
    )
    is_candidate = at_boundary | (np.bincount(prefix_groups)[prefix_groups] > 1)
    order, forward_lcp, at_boundary = (
        order[is_candidate],
        forward_lcp[is_candidate],
        at_boundary[is_candidate],
    )
    backward_order, backward_lcp = _sort_with_lcp(
        suffixes["context"][order, layout.reach - 1 :: -1]
    )
    backward_rank = np.argsort(backward_order)
    doc_ids, nearest, farthest = (
        suffixes[name][order] for name in ("doc_id", "nearest", "farthest")
    )
    for distance in range(layout.reach + 1):
        indices = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        forward_groups = np.cumsum(forward_lcp < layout.window - distance)[indices]
        backward_groups = np.cumsum(backward_lcp < distance)[backward_rank[indices]]
        _, window_groups = np.unique(
            forward_groups << 32 | backward_groups, return_inverse=True
        )
        min_doc_ids = np.full(len(indices), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_groups, doc_ids[indices])
        is_repeated = doc_ids[indices] > min_doc_ids[window_groups]
        is_undecided = ~is_repeated & at_boundary[indices]
        yield WindowMatches(
            distance, order[indices[is_repeated]], order[indices[is_undecided]]
        )
