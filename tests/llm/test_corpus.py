"""Test that per-key decisions are applied correctly regardless of Bloom filter false positives."""

from collections import Counter

import pytest

from fleetfit.llm.bloom import BLOCK_BYTES, MAX_FILTER_BYTES
from fleetfit.llm.corpus import (
    _split_by_affected_keys,
    filter_and_deduplicate,
    replicate_rows,
    row_key,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)

# Keys have nullable fields after a round trip through Python.
ROW_KEY_CAST_SQL = "CAST(row_key AS struct<doc_id: long, text_hash: long>) AS row_key"
# Enough keys to saturate a single-block Bloom filter.
REGULAR_ROWS = [(n, prose(n, 3)) for n in range(100, 1_100)]
ROWS = REGULAR_ROWS + make_edge_case_rows() + make_edge_case_rows()[:9]


def session_with_byte_limit(spark, n_bytes):
    session = spark.newSession()
    session.conf.set(MAX_FILTER_BYTES.setting, n_bytes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def odd_ids_go(docs):
    kept_expr = "coalesce(row_key.doc_id % 2 = 0, true) AS kept"
    return filter_and_deduplicate(
        docs, docs.select(row_key()).selectExpr(ROW_KEY_CAST_SQL, kept_expr)
    )


def repeated_by_id(docs):
    copies_expr = "int(coalesce(pmod(row_key.doc_id, 3), 2)) AS copies"
    return replicate_rows(
        docs,
        docs.select(row_key()).distinct().selectExpr(ROW_KEY_CAST_SQL, copies_expr),
    )


@pytest.mark.parametrize("n_bytes", [BLOCK_BYTES, MAX_FILTER_BYTES.default])
def test_keeps_one_full_row_per_retained_key(spark, n_bytes):
    docs = with_clashing_columns(
        documents(session_with_byte_limit(spark, n_bytes), ROWS)
    )
    filtered = odd_ids_go(docs)
    assert filtered.dtypes == docs.dtypes
    expected = {row for row in ROWS if row[0] is None or row[0] % 2 == 0}
    assert to_multiset(filtered, "doc_id", "text") == Counter(expected)


@pytest.mark.parametrize("n_bytes", [BLOCK_BYTES, MAX_FILTER_BYTES.default])
def test_replicates_rows_by_per_key_copy_count(spark, n_bytes):
    docs = with_clashing_columns(
        documents(session_with_byte_limit(spark, n_bytes), ROWS)
    )
    expected = (row for row in ROWS for _ in range(2 if row[0] is None else row[0] % 3))
    assert to_multiset(repeated_by_id(docs), "doc_id", "text") == Counter(expected)


def test_bloom_filter_passes_few_false_positives_to_join(spark):
    docs = documents(spark, REGULAR_ROWS)
    _, candidates = _split_by_affected_keys(
        docs, docs.where("doc_id % 10 = 0").select(row_key())
    )
    assert 100 <= candidates.count() < 110


@pytest.mark.parametrize("decide", [odd_ids_go, repeated_by_id])
def test_candidates_and_keys_are_each_shuffled_once(spark, capsys, decide):
    decide(
        documents(
            session_with_byte_limit(spark, MAX_FILTER_BYTES.default), REGULAR_ROWS
        )
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
