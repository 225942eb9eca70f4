import re
from collections import Counter, defaultdict
from hashlib import sha256

from fleetfit.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        sort_key = (-len(text or ""), doc_id is None, doc_id or 0)
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((sort_key, doc_id))
    return Counter(
        (
            doc_id,
            min(group)[1],
            len(group),
            rank == 0,
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for rank, (_, doc_id) in enumerate(sorted(group))
    )


def test_edge_case_rows_match_brute_force(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    assert to_multiset(exact_duplicates(docs), *COLUMNS) == brute_force(
        make_edge_case_rows()
    )


def test_distinguishes_texts_sharing_frequent_blocks_by_order_and_length(cramped_spark):
    texts = [
        f"{number:b}"[1:].replace("0", "ab").replace("1", "é")
        for number in range(1, 64)
    ]
    texts += (
        [text + "a" for text in texts]
        + [" ".join(text) for text in texts]
        + ["abéab"] * 90
    )
    rows = list(enumerate(texts))
    result = exact_duplicates(documents(cramped_spark, rows), block_bytes=2)
    assert to_multiset(result, *COLUMNS) == brute_force(rows)


def test_blocks_with_colliding_sort_keys_get_distinct_ids(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr("fleetfit.llm.exact_duplicates.SORT_KEY", "length(value)")
    rows = [(n, "abcde"[n % 5] * (1 + n % 3)) for n in range(300)]
    result = exact_duplicates(documents(session, rows), block_bytes=2)
    assert to_multiset(result, *COLUMNS) == brute_force(rows)


def test_keeps_one_unmodified_copy_of_longest_duplicate(spark):
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (2, "a  b"),
        (3, " a b"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated, "doc_id", "text") == Counter(
        [(2, "a  b"), (None, "c"), (4, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
