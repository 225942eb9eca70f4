"""Exact substring deduplication across documents, using a distributed suffix array.

Suffixes are range-partitioned by their leading bytes into buckets of bounded size, using sampled
splitters. Each bucket is sorted with multikey quicksort, which makes duplicate passages adjacent.
A very frequent passage can span several buckets, so the windows at both ends of each bucket are
then compared across buckets. Matching compares bytes, never hashes, and sampling affects only the
partitioning. See ``fleetfit.llm.suffix_sort`` for how suffixes are selected.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_valid_utf8

from fleetfit.llm import suffix_sort
from fleetfit.llm.batches import (
    from_bytes,
    to_list_array,
    sizes_to_offsets,
    chunk_by_size,
    iter_slices,
    to_struct_array,
    split_text_batches,
    to_bytes,
)
from fleetfit.llm.corpus import select_keyed_texts
from fleetfit.llm.prefix_sums import compute_prefix_sums
from fleetfit.llm.suffix_sort import MIN_WINDOW_BYTES, WindowLayout
from fleetfit.partitioning.joins import skew_join
from fleetfit.runtime import StrategyThreshold, materialize, shuffle_partitions

BUCKET_SUFFIXES = StrategyThreshold("spark.fleetfit.bucketSuffixes", 100_000)
DEALT_RANGES = StrategyThreshold("spark.fleetfit.dealtRanges", 1_024)
SAMPLES_PER_BUCKET = 32
MAX_PASS_BUCKETS = 1 << 20
# Sorting a bucket this many times the default size takes about 640 MB.
MAX_BUCKET_GROWTH = 16
MAX_WINDOW = 1_024
PARCEL_SUFFIXES = 150_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PARCELS = "bucket int, count long, parcel binary"
_FINDINGS = (
    "row_key struct<doc_id: long, text_hash: long>, start int, stop int, window binary"
)
_RESULT = "doc_id long, n_bytes long, removed array<struct<start: int, stop: int>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, passes: int = 2
) -> DataFrame:
    """Remove every ``min_bytes``-byte window that also occurs in a document with a smaller id.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed
    spans, as UTF-8 offsets ``start`` and ``stop``), ``kept`` (the remaining bytes) and ``text``
    (``kept`` as a string, with U+FFFD for partial characters). Passages are matched against the
    original input and never span documents. Null text is treated as empty. Rows with the same id
    are not deduplicated against each other, and rows with a null id are excluded from matching.
    Texts are never truncated, other columns are ignored regardless of name, and empty input
    returns no rows.

    Buckets are sorted in ``passes`` passes, each of which rereads the documents and uses only its
    share of the disk space. More passes are used if suffixes must be shuffled twice. A pass is
    limited to about a million splitters; for larger corpora, the bucket size grows by up to 16x
    before more passes are added.
    """
    if not MIN_WINDOW_BYTES <= min_bytes <= MAX_WINDOW or passes < 1:
        raise ValueError(
            f"min_bytes must be from {MIN_WINDOW_BYTES} to {MAX_WINDOW}, passes positive"
        )
    layout = WindowLayout(min_bytes)
    texts = select_keyed_texts(docs)
    texts_with_id = texts.where("row_key.doc_id IS NOT NULL")
    pass_results = []
    for splitters in _compute_range_bounds(texts_with_id, layout, passes):
        with _eager_shuffle_cleanup(docs.sparkSession):
            pass_results.append(
                materialize(_sort_buckets(texts_with_id, splitters, layout))
            )
    spans = _resolve_boundary_windows(
        reduce(lambda acc, df: acc.union(df), pass_results)
    )
    # collect_set bounds the span count by the text length, even if the row has many duplicates.
    packed_spans = expr("collect_set(shiftleft(bigint(start), 32) | stop) AS spans")
    spans_by_text = spans.groupBy("row_key").agg(packed_spans)
    result = skew_join(texts, spans_by_text, ["row_key"]).mapInArrow(
        _remove_spans, _RESULT
    )
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at a later garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _extract_partition_suffixes(
    batches: Iterator[pa.RecordBatch], layout: WindowLayout
) -> Iterator[np.ndarray]:
    """Yield the anchored suffixes of a partition's texts, deduplicating rows within each batch."""
    for batch in batches:
        keys = np.stack(batch["row_key"].flatten())
        _, unique_indices = np.unique(keys, axis=1, return_index=True)
        texts = batch["text"]
        if len(unique_indices) < len(batch):
            keys = keys[:, unique_indices]
            texts = texts.take(unique_indices)
        for chunk in iter_slices(texts):
            yield from suffix_sort.extract_anchored_suffixes(
                *to_bytes(texts[chunk]), *keys[:, chunk], layout
            )


def _compute_range_bounds(
    texts: DataFrame, layout: WindowLayout, passes: int
) -> Iterator[np.ndarray]:
    """Yield the sorted bucket boundary keys for each pass."""
    bucket_size = BUCKET_SUFFIXES.of(texts.sparkSession)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng()
        for suffixes in _extract_partition_suffixes(batches, layout):
            sampled = suffixes[
                rng.random(len(suffixes)) < SAMPLES_PER_BUCKET / bucket_size
            ]
            keys = suffix_sort.build_range_keys(sampled, layout).tolist()
            yield pa.record_batch({"key": pa.array(keys, pa.binary())})

    ranked_keys, n_samples = compute_prefix_sums(
        materialize(texts.mapInArrow(sample_keys, "key binary")), lit(1), ["key"]
    )
    n_buckets = n_samples // SAMPLES_PER_BUCKET + 1
    passes *= len(
        _plan_shuffle_spans(
            texts.sparkSession, min(MAX_PASS_BUCKETS, n_buckets // passes)
        )
    )
    growth_factor = min(MAX_BUCKET_GROWTH, -(-n_buckets // (passes * MAX_PASS_BUCKETS)))
    samples_per_bucket = growth_factor * SAMPLES_PER_BUCKET
    n_buckets = n_samples // samples_per_bucket + 1
    buckets_per_pass = min(MAX_PASS_BUCKETS, -(-n_buckets // passes))
    bounds_df = ranked_keys.selectExpr(
        "row.key", f"(rank + 1) / {samples_per_bucket} AS bucket"
    )
    bounds_df = materialize(bounds_df.where("bucket = floor(bucket)"))
    upper_sentinel = b"\xff" * (layout.lead + 5)
    for first in range(0, n_buckets, buckets_per_pass):
        last = min(first + buckets_per_pass, n_buckets)
        pass_bounds = (
            bounds_df.where(col("bucket").between(first, last))
            .toArrow()["key"]
            .to_pylist()
        )
        keys = (
            [b""] * (first == 0)
            + sorted(pass_bounds)
            + [upper_sentinel] * (last == n_buckets)
        )
        yield np.array(keys, f"S{len(upper_sentinel)}")


def _plan_shuffle_spans(spark: SparkSession, n_buckets: int) -> list[int]:
    """Return the number of buckets per range for each shuffle stage, ending with one.

    Each task's fan-out is capped, since its payloads would otherwise shrink to single suffixes.
    """
    spans = [1]
    fan_out = max(2, DEALT_RANGES.of(spark))
    while spans[0] * fan_out < n_buckets:
        spans.insert(0, spans[0] * fan_out)
    return spans


def _sort_buckets(
    texts: DataFrame, splitters: np.ndarray, layout: WindowLayout
) -> DataFrame:
    """Sort one pass's buckets and return their duplicate spans and unresolved boundary windows."""
    spark = texts.sparkSession
    n_buckets = len(splitters) - 1
    splitters_bc = spark.sparkContext.broadcast(splitters)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _range_partition_suffixes(
            _extract_partition_suffixes(batches, layout),
            splitters_bc.value,
            first_span,
            layout,
        )

    def repartition_suffixes(
        batches: Iterator[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                sizes_to_offsets(batch["count"].to_numpy()), PARCEL_SUFFIXES
            ):
                yield from _range_partition_suffixes(
                    [_decompress_suffixes(batch[chunk], layout)],
                    splitters_bc.value,
                    span,
                    layout,
                )

    def sort_bucket(payloads: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_bucket_spans(_decompress_suffixes(payloads, layout), layout)
        )

    first_span, *remaining_spans = _plan_shuffle_spans(spark, n_buckets)
    payloads = texts.mapInArrow(partition_suffixes, _PARCELS)
    for span in remaining_spans:
        rebalanced_df = payloads.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket"
        )
        payloads = rebalanced_df.mapInArrow(
            partial(repartition_suffixes, span=span), _PARCELS
        )
    # Buckets are evenly sized, so round-robin assignment balances better than hash partitioning.
    n_partitions = min(n_buckets, shuffle_partitions(spark))
    return (
        payloads.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(sort_bucket, _FINDINGS)
    )


def _range_partition_suffixes(
    batches: Iterable[np.ndarray],
    splitters: np.ndarray,
    span: int,
    layout: WindowLayout,
) -> Iterator[pa.RecordBatch]:
    """Yield compressed suffixes per range of ``span`` buckets, skipping any outside the splitters."""
    buffered, buckets, count = [], [], 0
    for suffixes in batches:
        splitter_indices = splitters.searchsorted(
            suffix_sort.build_range_keys(suffixes, layout), "right"
        )
        in_range = np.flatnonzero(
            (splitter_indices > 0) & (splitter_indices < len(splitters))
        )
        buffered.append(suffixes.take(in_range))
        suffix_sort.zero_unused_context(buffered[-1], layout)
        buckets.append((splitter_indices[in_range] - 1) // span)
        if (count := count + len(in_range)) >= PARCEL_SUFFIXES:
            yield _compress_buckets(buffered, np.concatenate(buckets))
            buffered, buckets, count = [], [], 0
    if count:
        yield _compress_buckets(buffered, np.concatenate(buckets))


def _compress_buckets(held: list[np.ndarray], buckets: np.ndarray) -> pa.RecordBatch:
    """Compress each bucket into one payload, which is far cheaper to shuffle than a row per suffix."""
    suffixes = np.frombuffer(b"".join(held), held[0].dtype)
    bucket_ids, counts = np.unique(buckets.astype(np.int32), return_counts=True)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for indices in np.split(np.argsort(buckets, kind="stable"), counts.cumsum()[:-1]):
        bucket, stream = suffixes.take(indices), compressor.compressobj()
        fields = [
            stream.compress(bucket[name].copy())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for name in bucket.dtype.names
        ]
        payloads.append(b"".join([*fields, stream.flush()]))
    return pa.record_batch({"bucket": bucket_ids, "count": counts, "parcel": payloads})


def _decompress_suffixes(
    payloads: pa.Table | pa.RecordBatch, layout: WindowLayout
) -> np.ndarray:
    offsets = sizes_to_offsets(payloads["count"].to_numpy())
    suffixes = np.empty(offsets[-1], layout.suffix)
    decompressor = zstandard.ZstdDecompressor()
    for payload, target in zip(payloads["parcel"], np.split(suffixes, offsets[1:-1])):
        data = decompressor.decompressobj().decompress(payload.as_buffer())
        bytes_read = 0
        for field in (target[name] for name in target.dtype.names):
            field[:] = np.frombuffer(data, field.dtype, field.size, bytes_read).reshape(
                field.shape
            )
            bytes_read += field.nbytes
    return suffixes


def _find_bucket_spans(
    suffixes: np.ndarray, layout: WindowLayout
) -> list[pa.RecordBatch]:
    """Return each suffix's overlapping duplicate windows as one span, plus the unresolved windows."""
    min_distances = np.full(len(suffixes), layout.reach)
    max_distances = np.full(len(suffixes), -1)
    unresolved = []
    for matches in suffix_sort.find_repeated_windows(suffixes, layout):
        min_distances[matches.repeated] = np.minimum(
            min_distances[matches.repeated], matches.distance
        )
        max_distances[matches.repeated] = matches.distance
        unresolved.append(matches.undecided)

    def build_batch(
        indices: np.ndarray,
        max_distance: np.ndarray,
        min_distance: np.ndarray,
        windows: pa.Array,
    ):
        key = to_struct_array(
            doc_id=suffixes["doc_id"][indices], text_hash=suffixes["text_hash"][indices]
        )
        start = (suffixes["position"][indices] - max_distance).astype(np.int32)
        stop = (suffixes["position"][indices] - min_distance + layout.window).astype(
            np.int32
        )
        return pa.record_batch(
            {"row_key": key, "start": start, "stop": stop, "window": windows}
        )

    duplicates = np.flatnonzero(max_distances >= 0)
    unresolved_indices = np.concatenate(unresolved)
    distances = np.repeat(np.arange(len(unresolved)), list(map(len, unresolved)))
    views = np.lib.stride_tricks.sliding_window_view(
        suffixes["context"], layout.window, axis=1
    )
    windows = views[unresolved_indices, layout.reach - distances].ravel()
    windows = from_bytes(
        windows, np.arange(len(unresolved_indices) + 1) * layout.window
    ).cast(pa.binary())
    return [
        build_batch(
            duplicates,
            max_distances[duplicates],
            min_distances[duplicates],
            pa.nulls(len(duplicates), pa.binary()),
        ),
        build_batch(unresolved_indices, distances, distances, windows),
    ]


def _resolve_boundary_windows(bucket_results: DataFrame) -> DataFrame:
    """Union within-bucket duplicate spans with boundary windows that occur in an earlier document."""
    unresolved_df = bucket_results.where("window IS NOT NULL")
    first_doc_ids = unresolved_df.groupBy("window").agg(
        F.min("row_key.doc_id").alias("first_id")
    )
    duplicates_df = skew_join(
        unresolved_df,
        first_doc_ids,
        ["window"],
        "left_semi",
        "row_key.doc_id > first_id",
    )
    return (
        bucket_results.where("window IS NULL").unionByName(duplicates_df).drop("window")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, offsets = to_bytes(batch["text"])
        # Put the row index in the high bits so that spans from different texts are never merged.
        rows = batch["spans"].value_parent_indices().to_numpy() << 32
        starts, stops = np.sort(
            rows | np.divmod(batch["spans"].flatten().to_numpy(), 1 << 32)
        )
        is_new_span = starts > np.append(-1, stops)[:-1]
        starts = starts[is_new_span]
        stops = stops[np.roll(is_new_span, -1)]
        rows = starts >> 32
        starts = starts.astype(np.int32)
        stops = stops.astype(np.int32)
        boundaries = np.stack(
            [offsets[rows] + starts, offsets[rows] + stops], axis=1
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_offsets = rows.searchsorted(np.arange(len(batch) + 1))
        retained_offsets = offsets - sizes_to_offsets(stops - starts)[span_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["row_key"].field("doc_id"),
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(
                    to_struct_array(start=starts, stop=stops), span_offsets
                ),
                "kept": from_bytes(retained_bytes, retained_offsets).cast(pa.binary()),
            }
        )
