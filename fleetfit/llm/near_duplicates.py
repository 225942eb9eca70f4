"""Near-duplicate detection using SimHash and an index of single-wildcard segment variants.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs by at most one bit. Replacing that bit with a wildcard makes the segments equal,
so an equi-join on all single-wildcard variants finds every matching pair. The segments are twice as
long as in a plain pigeonhole index, which leaves far fewer false positives to verify.

Fingerprints that share a skewed segment value (a hot key) are recursively reindexed on their
remaining bits, together with the fingerprints whose segment differs by one bit.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, collect_list, count, expr, sort_array
from xxhash import xxh64_intdigest

from fleetfit.llm.batches import sliced_udf
from fleetfit.llm.components import (
    EDGE_SCHEMA,
    MAX_EDGES_PER_TASK,
    connected_components,
    contract_edges,
)
from fleetfit.llm.corpus import filter_and_deduplicate, row_key
from fleetfit.partitioning.joins import skew_join
from fleetfit.runtime import StrategyThreshold, materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16
# At Hamming distance 3, this leaves only 8 bits in which a posting list's fingerprints can differ.
MAX_REINDEX_ROUNDS = 2
MAX_POSTING_FINGERPRINTS = StrategyThreshold(
    "spark.fleetfit.postingFingerprints", 1_024
)

_POSTING_KEYS = ["bits", "mask", "scope"]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents transitively, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row, including duplicates, with ``doc_id``, ``fingerprint`` (a 64-bit
    long), ``component_id`` (the smallest ID in the component), ``component_size``, ``row_key`` and
    ``keep_key`` (the key of the row with the smallest ID). Null and blank texts have fingerprint 0
    and are matched like any other. Null IDs sort last. Texts are never truncated, other columns
    are ignored regardless of name, and empty input returns no rows.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    fingerprints = materialize(
        docs.select(row_key(), simhash("text", shingle_words).alias("node"))
    )
    roots = connected_components(
        _build_similarity_edges(fingerprints.select("node").distinct(), max_distance)
    )
    # Use a sort-merge join: both sides grow with the corpus and are much larger once broadcast.
    members = skew_join(fingerprints, roots.hint("merge"), ["node"])
    members = members.withColumn("root", coalesce("root", "node"))
    groups = members.groupBy("root").agg(
        expr("min_by(row_key, (row_key.doc_id IS NULL, row_key)) AS keep_key"),
        count("*").alias("component_size"),
    )
    return skew_join(members, groups.hint("merge"), ["root"], "inner").selectExpr(
        "row_key.doc_id AS doc_id",
        "node AS fingerprint",
        "keep_key.doc_id AS component_id",
        "component_size",
        "row_key",
        "keep_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicates`` group, chosen by smallest ID."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_and_deduplicate(
        docs, groups.selectExpr("row_key", "row_key = keep_key AS kept")
    )


def simhash(text_col: Column | str, shingle_words: int = 3) -> Column:
    """Compute a SimHash: the bits set in over half of the XXH64 hashes of a text's word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    is treated as a single shingle, and a text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return sliced_udf(compute_fingerprints, "long")(text_col)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def _build_similarity_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges between distinct fingerprints with the same components as all matching pairs."""
    max_edges = MAX_EDGES_PER_TASK.of(nodes.sparkSession)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            _find_pairs_within_distance(batches, max_distance), max_edges
        )

    return (
        generate_candidate_blocks(nodes, max_distance)
        .hint("rebalance")
        .mapInArrow(verify_candidates, EDGE_SCHEMA)
    )


def generate_candidate_blocks(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return small ``nodes`` and ``others`` arrays whose cross products cover all matching pairs.

    Fingerprints are compared within a ``scope``: first the whole input, then each hot key with its
    one-bit neighbours. ``free`` is the mask of bits that have not yet been matched on.
    """
    n_segments, blocks = max_distance // 2 + 1, []
    members, free_masks = nodes.selectExpr("node", "0L AS scope", "-1L AS free"), {-1}
    n_parts = ceil(count("*") / MAX_POSTING_FINGERPRINTS.of(nodes.sparkSession)).alias(
        "parts"
    )
    for depth in range(MAX_REINDEX_ROUNDS + 1):
        segment_masks = {
            free_mask: _build_segment_masks(free_mask, n_segments)
            for free_mask in free_masks
        }
        when_clauses = (
            f"WHEN {k}L THEN array({'L, '.join(map(str, v))}L)"
            for k, v in segment_masks.items()
        )
        segments = members.selectExpr(
            "*", f"explode(CASE free {' '.join(when_clauses)} END) AS mask"
        )
        segments = segments.selectExpr("*", "node & mask AS bits")
        hot_keys = materialize(
            segments.groupBy(*_POSTING_KEYS).agg(n_parts).where("parts > 1")
        )
        if depth == MAX_REINDEX_ROUNDS or hot_keys.isEmpty():
            break
        blocks.append(
            _join_postings(
                skew_join(segments, hot_keys, _POSTING_KEYS).where("parts IS NULL")
            )
        )
        reindex_keys = _expand_wildcards(hot_keys).selectExpr(
            "bits ^ wildcard AS bits",
            "mask",
            "scope",
            "xxhash64(bits, mask, scope) AS crowd",
        )
        members = skew_join(segments, reindex_keys, _POSTING_KEYS, "inner")
        members = materialize(
            members.selectExpr("node", "crowd AS scope", "free & ~mask AS free")
        )
        free_masks = {
            free_mask & ~mask
            for free_mask in free_masks
            for mask in segment_masks[free_mask]
        }
    return reduce(
        DataFrame.union,
        blocks,
        _join_postings(skew_join(segments, hot_keys, _POSTING_KEYS)),
    )


def _build_segment_masks(free_mask: int, n_segments: int) -> list[int]:
    """Split the set bits of a signed mask into ``n_segments`` masks of nearly equal size."""
    bits = [
        bit
        for bit in (
            *(1 << i for i in range(FINGERPRINT_BITS - 1)),
            -1 << FINGERPRINT_BITS - 1,
        )
        if free_mask & bit
    ]
    boundaries = [len(bits) * index // n_segments for index in range(n_segments + 1)]
    return [sum(bits[start:stop]) for start, stop in pairwise(boundaries)]


def _expand_wildcards(segments: DataFrame) -> DataFrame:
    """Explode each row into one variant with no ``wildcard`` and one per set bit of its mask."""
    wildcards = ", ".join(
        ["0L", *(f"shiftleft(1L, {bit})" for bit in range(FINGERPRINT_BITS))]
    )
    exploded = segments.selectExpr("*", f"explode(array({wildcards})) AS wildcard")
    return exploded.where("wildcard & mask = wildcard")


def _join_postings(segments: DataFrame) -> DataFrame:
    """Salt each posting list into ``parts`` buckets and self-join on single-wildcard variants."""
    salt = expr("pmod(hash(node), coalesce(parts, 1))").alias("part")
    nodes = sort_array(collect_list("node")).alias("nodes")
    variants = _expand_wildcards(
        segments.groupBy(*_POSTING_KEYS, salt).agg(nodes)
    ).selectExpr(
        "xxhash64(scope, mask, wildcard, bits & ~wildcard) AS signature",
        "wildcard = 0 AS plain",
        "bits & wildcard AS hidden",
        "part",
        "nodes",
    )
    # Only join wildcarded 0 bits to wildcarded 1 bits: equal segments match without a wildcard.
    left = variants.where("hidden = 0").selectExpr(
        "signature", "plain", "part", "nodes"
    )
    right = variants.where("plain OR hidden != 0").selectExpr(
        "signature", "part AS other_part", "nodes AS others"
    )
    dedup_condition = (
        "NOT plain OR part <= other_part AND (size(nodes) > 1 OR nodes != others)"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and would pick a broadcast.
    return (
        left.join(right.hint("merge"), "signature")
        .where(dedup_condition)
        .select("nodes", "others")
    )


def _find_pairs_within_distance(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for left_nodes, right_nodes in zip(
            batch["nodes"].to_numpy(False), batch["others"].to_numpy(False)
        ):
            distances = np.bitwise_count(
                (left_nodes[:, None] ^ right_nodes).view(np.uint64)
            )
            left_indices, right_indices = np.nonzero(distances <= max_distance)
            yield np.stack([left_nodes[left_indices], right_nodes[right_indices]])
