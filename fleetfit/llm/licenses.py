"""Detect license text using an exact set-similarity join between text blocks and templates.

Words are sorted by corpus frequency, rarest first. A block that meets the containment threshold
must share a word with the template's prefix in that order, so only blocks around those rare words
are candidates. Length and positional filters then prune most candidate pairs before verification
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). The filters produce
no false negatives. Templates are shipped to the tasks, so the text is never shuffled.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetfit.llm.batches import (
    from_bytes,
    sizes_to_offsets,
    sliced_udf,
    to_struct_array,
    split_text_batches,
    to_bytes,
)
from fleetfit.llm.license_templates import TEMPLATES, LicenseTemplate

MAX_TEMPLATE_WORDS = 1_000_000
OOV_WORD_ID = -1
MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "template": pa.int32(),
            "label": pa.string(),
            "start": pa.int64(),
            "stop": pa.int64(),
            "containment": pa.float64(),
            "verbatim": pa.list_(pa.int64()),
            "overruled": pa.bool_(),
        }
    )
)
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    containment: float = 0.8,
) -> DataFrame:
    """Find text blocks with at least a ``containment`` fraction of a template's distinct words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Blocks
    are sliding windows of ``2s`` words with stride ``s``, where ``s`` is the template length
    rounded up to a power of two, so matches are found regardless of offset or line wrapping.

    Returns one row of ``doc_id``, ``n_words`` and ``matches`` per input row, including duplicates.
    Each match has the ``template`` index and ``label``, the block's ``start`` and ``stop`` word
    offsets, its ``containment``, and ``verbatim``, the positions of exact matches that start in
    the block's first half. An inexact match is ``overruled`` if its block overlaps an exact match
    of a similar template with a different label (e.g. the LGPL contains every word of the GPL).

    Null or empty texts have no words or matches, and long texts are not truncated. Other columns
    are ignored regardless of name. Empty input returns no rows.
    """
    phrases = [
        template.text.encode().translate(_NORMALIZATION_TABLE).split()
        for template in templates
    ]
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    if not all(phrases) or sum(map(len, phrases)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need a word each, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    vocabulary = _sort_by_corpus_frequency(
        docs, sorted({word for phrase in phrases for word in phrase})
    )
    labels = [template.label for template in templates]
    index = TemplateIndex(labels, phrases, vocabulary, containment)
    result_schema = (
        f"n_words long, matches {from_arrow_type(MATCHES_TYPE).simpleString()}"
    )
    scan_col = sliced_udf(index.scan, result_schema)("text").alias("scan")
    return docs.select("doc_id", scan_col).select("doc_id", "scan.*")


def _sort_by_corpus_frequency(docs: DataFrame, words: list[bytes]) -> list[bytes]:
    """Sort template words by ascending corpus frequency. Other words cannot affect the overlap."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(words, pa.large_binary())
        counts = np.zeros(len(words), np.int64)
        for batch in split_text_batches(batches):
            word_ids, _ = _encode_words(batch["text"], vocabulary)
            counts += np.bincount(word_ids - OOV_WORD_ID, minlength=len(words) + 1)[1:]
        yield pa.record_batch({"word": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = docs.select("text").mapInArrow(count_words, "word long, n long")
    totals = dict(partial_counts.groupBy("word").agg(F.sum("n")).collect())
    return [
        words[word_id]
        for word_id in sorted(range(len(words)), key=lambda i: totals.get(i, 0))
    ]


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts and return each word's ``vocabulary`` index and each text's word offset."""
    data, offsets = to_bytes(texts)
    normalized = (
        np.insert(data, offsets, ord(" ")).tobytes().translate(_NORMALIZATION_TABLE)
    )
    data = np.frombuffer(normalized, np.uint8)
    in_word = data != ord(" ")
    starts, stops = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
    words = from_bytes(word_bytes, sizes_to_offsets(stops - starts))
    word_ids = pc.index_in(words, vocabulary).fill_null(OOV_WORD_ID).to_numpy()
    return word_ids, starts.searchsorted(offsets + np.arange(len(offsets)))


class TemplateIndex:
    """Inverted prefix index over templates, each stored as a set of frequency-ranked word IDs."""

    def __init__(
        self,
        labels: list[str],
        phrases: list[list[bytes]],
        vocabulary: list[bytes],
        containment: float,
    ):
        word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
        self._labels = labels
        self._vocabulary = pa.array(vocabulary, pa.large_binary())
        self._phrases = [[word_to_id[word] for word in phrase] for phrase in phrases]
        self._sets = [frozenset(phrase) for phrase in self._phrases]
        self._needed = [
            math.ceil(round(containment * len(word_ids), 9)) for word_ids in self._sets
        ]
        self._prefixes_by_stride = defaultdict(dict)
        for template_id, word_ids in enumerate(self._sets):
            prefix_index = self._prefixes_by_stride[
                1 << (len(phrases[template_id]) - 1).bit_length()
            ]
            for pos, word_id in enumerate(
                sorted(word_ids)[: len(word_ids) - self._needed[template_id] + 1]
            ):
                prefix_index.setdefault(word_id, []).append((template_id, pos))

    def scan(self, texts: pa.Array) -> pa.Array:
        word_ids, offsets = _encode_words(texts, self._vocabulary)
        in_vocab_positions = np.flatnonzero(word_ids != OOV_WORD_ID)
        matches = [[] for _ in range(len(texts))]
        for stride, prefix_index in self._prefixes_by_stride.items():
            hits = in_vocab_positions[
                np.isin(word_ids[in_vocab_positions], list(prefix_index))
            ]
            rows = offsets.searchsorted(hits, "right") - 1
            blocks = (hits - offsets[rows]) // stride
            candidate_keys = np.union1d(
                rows << 32 | blocks, rows << 32 | np.maximum(blocks - 1, 0)
            )
            for row, block in (divmod(key, 1 << 32) for key in candidate_keys.tolist()):
                block_word_ids = word_ids[offsets[row] : offsets[row + 1]][
                    block * stride :
                ][: 2 * stride]
                matches[row] += self._matches(
                    block_word_ids.tolist(), block * stride, stride
                )
        flagged_matches = [
            self._judged(row_matches) if row_matches else row_matches
            for row_matches in matches
        ]
        return to_struct_array(
            n_words=np.diff(offsets), matches=pa.array(flagged_matches, MATCHES_TYPE)
        )

    def _judged(self, matches: list[tuple]) -> list[tuple]:
        """Append the ``overruled`` flag to each of a text's matches."""
        verbatim_by_template = defaultdict(list)
        for template_id, *_, positions in matches:
            verbatim_by_template[template_id] += positions

        def is_overruled(template_id: int, start: int, stop: int) -> bool:
            return any(
                bisect_left(other_starts, start - len(self._phrases[other_id]) + 1)
                < bisect_left(other_starts, stop)
                for other_id, other_starts in verbatim_by_template.items()
                if self._are_rivals(template_id, other_id)
            )

        return [(*m, not m[-1] and is_overruled(m[0], *m[2:4])) for m in matches]

    def _are_rivals(self, left_id: int, right_id: int) -> bool:
        left_words = self._sets[left_id]
        right_words = self._sets[right_id]
        is_similar = 2 * len(left_words & right_words) >= min(
            len(left_words), len(right_words)
        )
        return is_similar and self._labels[left_id] != self._labels[right_id]

    def _matches(self, word_ids: list[int], start: int, stride: int) -> Iterator[tuple]:
        distinct_ids = set(word_ids) - {OOV_WORD_ID}
        for template_id in self._candidates(
            sorted(distinct_ids), self._prefixes_by_stride[stride]
        ):
            overlap, phrase = (
                len(distinct_ids & self._sets[template_id]),
                self._phrases[template_id],
            )
            if overlap >= self._needed[template_id]:
                verbatim_offsets = [
                    i for i in range(stride) if word_ids[i : i + len(phrase)] == phrase
                ]
                containment = overlap / len(self._sets[template_id])
                stop = start + len(word_ids)
                positions = [start + offset for offset in verbatim_offsets]
                yield template_id, self._labels[
                    template_id
                ], start, stop, containment, positions

    def _candidates(self, sorted_ids: list[int], prefix_index: dict) -> list[int]:
        """Return the IDs of templates that pass the length, prefix and positional filters."""
        overlaps, pruned = defaultdict(int), set()
        for block_pos, word_id in enumerate(sorted_ids):
            for template_id, template_pos in prefix_index.get(word_id, ()):
                min_overlap = self._needed[template_id]
                too_short = len(sorted_ids) < min_overlap
                past_prefix = block_pos > len(sorted_ids) - min_overlap
                if too_short or past_prefix:
                    continue
                max_remaining = min(
                    len(sorted_ids) - block_pos,
                    len(self._sets[template_id]) - template_pos,
                )
                if overlaps[template_id] + max_remaining < min_overlap:
                    pruned.add(template_id)
                overlaps[template_id] += 1
        return sorted(overlaps.keys() - pruned)
