import random
import re
from collections import Counter
from hashlib import sha256
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfit.llm import jobs, repeated_passages
from fleetfit.llm.repeated_passages import (
    BUCKET_SUFFIXES,
    SHUFFLE_CLEANUP,
    remove_repeated_passages,
)
from fleetfit.llm.suffix_sort import multikey_quicksort
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)


def brute_force(rows, min_bytes=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for pos in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[pos : pos + min_bytes], doc_id)
    results = Counter()
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[pos : pos + min_bytes]] < doc_id
            ):
                removal_mask[pos : pos + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[
            doc_id,
            len(data),
            tuple(m.span() for m in re.finditer(b"x+", removal_mask)),
            kept_bytes,
        ] += 1
    return results


def collect_results(result):
    rows = result.collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=19, max_size=19), min_size=1
    )
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    order = multikey_quicksort(np.array(strings, np.uint8))
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(strings)


def test_job_matches_brute_force_on_sample(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(rows)
    )
    result = jobs.suffix_array_dedup(spark, sample_dir)
    assert (
        to_multiset(result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_edge_case_rows_match_brute_force_with_many_buckets(cramped_spark):
    docs = with_clashing_columns(documents(cramped_spark, make_edge_case_rows()))
    assert collect_results(remove_repeated_passages(docs, passes=3)) == brute_force(
        make_edge_case_rows()
    )


def test_passage_spanning_multiple_buckets_is_kept_only_in_first_document(
    cramped_spark,
):
    passage = prose(0, 14)
    rows = [
        (900 - n, f"{prose(n, n % 7)} {passage} {prose(-n, n % 5, 'bb')}")
        for n in range(700)
    ]
    assert collect_results(
        remove_repeated_passages(documents(cramped_spark, rows))
    ) == brute_force(rows)


def test_bucket_count_depends_on_text_size_not_partition_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(BUCKET_SUFFIXES.setting, "1000")
    sort_buckets = repeated_passages._sort_buckets
    with patch.object(
        repeated_passages, "_sort_buckets", wraps=sort_buckets
    ) as sort_spy:
        remove_repeated_passages(documents(session, [(1, prose(1, 40_000))]), passes=1)
    assert 10 < len(sort_spy.call_args.args[1]) < 22


def test_large_corpus_increases_bucket_size_instead_of_pass_count(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(BUCKET_SUFFIXES.setting, "100")
    monkeypatch.setattr(repeated_passages, "MAX_PASS_BUCKETS", 4)
    rows = [(n, f"{prose(n, 900)} {prose(n % 3, 40, 'bb')}") for n in range(20)]
    sort_buckets = repeated_passages._sort_buckets
    with patch.object(
        repeated_passages, "_sort_buckets", wraps=sort_buckets
    ) as sort_spy:
        result = remove_repeated_passages(documents(session, rows), passes=2)
    assert sort_spy.call_count == 2 and collect_results(result) == brute_force(rows)


def test_removes_random_overlaps_in_binary_alphabet(cramped_spark):
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices("a\x00", k=rng.randrange(90)))) for n in range(120)]
    result = remove_repeated_passages(documents(cramped_spark, rows), min_bytes=14)
    assert collect_results(result) == brute_force(rows, 14)


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    prefix = prose(6, 20)
    result = remove_repeated_passages(
        documents(spark, [(1, prefix + "é"), (2, prefix + "è!")])
    )
    assert to_multiset(result, "text") == Counter([(prefix + "é",), ("�!",)])


def test_empty_input_returns_no_rows_and_preserves_session_config(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP)
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    assert spark.conf.get(SHUFFLE_CLEANUP) == before
