from collections import Counter
from itertools import groupby
from zlib import crc32

from fleetfit.llm import jobs
from fleetfit.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)


def row_size_bytes(text):
    return len((text or "").encode()) + 8


def assert_contiguous_and_balanced(assignments, n_shards):
    """Assert that ``(shard, slot, doc_id, size)`` tuples form contiguous, size-balanced shards."""
    assignments = sorted(assignments, key=lambda row: row[:2])
    ids = [(row[2] is not None, row[2] or 0) for row in assignments]
    assert ids == sorted(ids)
    sizes = [row[3] for row in assignments]
    for shard, shard_rows in groupby(assignments, lambda row: row[0]):
        _, slots, _, shard_row_sizes = zip(*shard_rows)
        assert 0 <= shard < n_shards and slots == tuple(range(len(slots)))
        assert abs(sum(shard_row_sizes) - sum(sizes) / n_shards) <= max(sizes)


def test_job_balances_bytes_across_all_shards(spark, sample_dir):
    texts = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result = jobs.byte_balanced_shards(spark, sample_dir)
    expected = [
        (n, row_size_bytes(text), crc32(text.encode()), "bytes", None)
        for n, text in texts
    ]
    assert to_multiset(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(expected)
    assert_contiguous_and_balanced(
        to_multiset(result, "shard", "slot", "doc_id", "size"), 24
    )
    assert len(to_multiset(result, "shard")) == 24
    total_bytes = sum(row[1] for row in expected)
    offset = 0
    next_slot = Counter()
    assignments = Counter()
    for doc_id, size, *_ in sorted(expected):
        shard = (2 * offset + size) * 24 // (2 * total_bytes)
        assignments[doc_id, shard, next_slot[shard]] += 1
        offset, next_slot[shard] = offset + size, next_slot[shard] + 1
    assert to_multiset(result, "doc_id", "shard", "slot") == assignments


def test_cumulative_sizes_span_partitions_and_are_stable_after_filter(cramped_spark):
    session = cramped_spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [(n, prose(n, n % 30)) for n in range(200)] + [(77, "again")] * 100
    sharded_df = assign_shards(documents(session, rows), 7)
    assignments = [
        (r.shard, r.slot, r.doc_id, row_size_bytes(r.text))
        for r in sharded_df.collect()
    ]
    assert len(assignments) == len(rows)
    assert_contiguous_and_balanced(assignments, 7)
    filtered = to_multiset(sharded_df.where("doc_id > 150"), "shard", "slot", "doc_id")
    assert filtered == Counter(row[:3] for row in assignments if row[2] > 150)


def test_writes_all_edge_case_rows(spark, tmp_path):
    write_shards(
        with_clashing_columns(documents(spark, make_edge_case_rows())),
        str(tmp_path / "out"),
        5,
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(written_df, "doc_id", "text") == Counter(make_edge_case_rows())
    assignments = [
        (r.shard, r.slot, r.doc_id, row_size_bytes(r.text))
        for r in written_df.collect()
    ]
    assert_contiguous_and_balanced(assignments, 5)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).count() == 0
