import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from fleetfit.llm import jobs
from fleetfit.llm.components import connected_components
from fleetfit.llm.near_duplicates import (
    generate_candidate_blocks,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)


def fingerprint(text, shingle_size=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[pos : pos + shingle_size]).encode(), 42)
        for pos in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows, max_distance=3):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = []
    for value in set(fingerprints):
        adjacent = [
            g for g in groups if any((value ^ x).bit_count() <= max_distance for x in g)
        ]
        groups = [g for g in groups if g not in adjacent] + [{value}.union(*adjacent)]
    component_ids = {}
    for group in groups:
        ids = [
            row[0]
            for row, value in zip(rows, fingerprints)
            if value in group and row[0] is not None
        ]
        component_ids |= dict.fromkeys(group, min(ids, default=None))
    return Counter(
        (row[0], f"{value:016x}", component_ids[value])
        for row, value in zip(rows, fingerprints)
    )


def collect_results(groups_df):
    rows = groups_df.collect()
    return Counter(
        (r.doc_id, f"{r.fingerprint % 2**64:016x}", r.component_id) for r in rows
    )


def generate_near_duplicates(count):
    rng = random.Random(1)
    words = prose(8, 90).split()
    for doc_id in range(count):
        pos = rng.randrange(len(words))
        yield doc_id, " ".join([*words[:pos], f"edit{doc_id}", *words[pos + 1 :]])


def test_job_matches_brute_force_on_sample(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result = jobs.simhash_near_dedup(spark, sample_dir)
    assert to_multiset(result, "doc_id", "fingerprint", "component_id") == brute_force(
        rows
    )


def test_assigns_edge_case_rows_to_groups(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    assert collect_results(find_near_duplicates(docs)) == brute_force(
        make_edge_case_rows()
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_splitting_large_buckets_preserves_all_matches(cramped_spark, max_distance):
    rows = list(generate_near_duplicates(160))
    groups_df = find_near_duplicates(
        documents(cramped_spark, rows), max_distance=max_distance
    )
    assert collect_results(groups_df) == brute_force(rows, max_distance)


def test_comparisons_are_bounded_when_fingerprints_share_low_bits(spark):
    skewed_df = (
        spark.range(20_000)
        .selectExpr("shiftleft(xxhash64(id), 32) | 7 AS node")
        .distinct()
    )
    n_comparisons = (
        generate_candidate_blocks(skewed_df, 3)
        .selectExpr("sum(size(nodes) * size(others))")
        .first()[0]
    )
    assert n_comparisons < 10 * 20_000


def test_wildcard_variants_use_sort_merge_join_even_for_small_postings(spark, capsys):
    blocks_df = generate_candidate_blocks(
        spark.range(2_000).selectExpr("xxhash64(id) AS node"), 3
    )
    assert blocks_df.collect() == []
    blocks_df.explain()
    assert set(re.findall(r"(\w+Join) \[signature", capsys.readouterr().out)) == {
        "SortMergeJoin"
    }


def test_reindexed_bucket_variants_use_sort_merge_join(spark, capsys):
    skewed_df = spark.range(3_000).selectExpr("shiftleft(xxhash64(id), 32) | 7 AS node")
    generate_candidate_blocks(skewed_df, 3).explain()
    joins = re.findall(r"(\w+Join) \[signature", capsys.readouterr().out)
    assert joins == ["SortMergeJoin"] * 2


def test_does_not_broadcast_documents_or_groups(spark, capsys):
    groups_df = find_near_duplicates(
        documents(spark, list(generate_near_duplicates(40)))
    )
    assert len(groups_df.collect()) == 40
    groups_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_connected_components_resolves_chains_across_partitions(cramped_spark):
    nodes = random.Random(2).sample(range(-500, 500), 180)
    chains = [nodes[:120], nodes[120:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    roots_df = connected_components(
        cramped_spark.createDataFrame(edges, "node long, root long")
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert to_multiset(roots_df, "node", "root") == Counter(expected)


def test_keeps_one_unchanged_row_per_group(spark):
    docs = with_clashing_columns(
        documents(spark, [*make_edge_case_rows(), (24, "one")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    # Two unrelated texts share doc_id 7, so that ID represents two groups.
    expected_ids = [*{(row[2],) for row in brute_force(make_edge_case_rows())}, (7,)]
    assert to_multiset(deduplicated_df, "doc_id") == Counter(expected_ids)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
