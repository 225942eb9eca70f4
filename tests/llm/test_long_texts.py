"""Test that text jobs process a document to its end when it exceeds the per-task slice size."""

from hashlib import sha256
from zlib import crc32

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetfit.llm import jobs
from fleetfit.llm.batches import SLICE_BYTES
from fleetfit.llm.exact_duplicates import exact_duplicates
from fleetfit.llm.fragments import resolve_tokenizer_path
from tests.llm.corpora import documents, prose
from tests.llm.test_near_duplicates import fingerprint

# Long words reduce the word count, which keeps the reference implementations fast.
BODY = prose(1, 480_000).replace("a ", "a").replace("i ", "i").replace("o ", "o")
ENDING = f"{prose(2, 30, 'bb')} under the MIT license"
LONG_TEXT = f"{BODY} {ENDING}"


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    assert len(BODY) > SLICE_BYTES
    corpus_dir = tmp_path_factory.mktemp("long")
    rows = [
        (1, LONG_TEXT),
        (2, ENDING),
        *((n, prose(n, 50), "aa") for n in range(3, 9)),
    ]
    rows += [(n, prose(n, 50, "bb"), "bb") for n in range(9, 15)]
    documents(spark, rows).coalesce(1).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n < 9), 0) for n in range(3, 15)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return lambda job: sorted(job(spark, str(corpus_dir)).collect())


def test_simhash_includes_all_shingles(run):
    assert (
        run(jobs.simhash_near_dedup)[0].fingerprint == f"{fingerprint(LONG_TEXT):016x}"
    )


def test_trailing_passage_is_removed_from_later_document(run):
    assert run(jobs.suffix_array_dedup)[1].n_removed == len(ENDING.encode())


def test_license_scan_finds_grant_at_end_of_text(run):
    assert run(jobs.license_scan)[0].last_word == len(LONG_TEXT.split()) - 4


def test_sharding_counts_all_bytes(run):
    first, second, *_ = run(jobs.byte_balanced_shards)
    assert (first.size, first.text_crc32) == (
        len(LONG_TEXT.encode()) + 8,
        crc32(LONG_TEXT.encode()),
    )
    assert first.shard < second.shard == jobs.N_SHARDS - 1


def test_domain_mixing_counts_all_words(run):
    assert run(jobs.domain_mixing)[0].n_tokens == len(LONG_TEXT.split())


def test_language_identification_uses_full_text(run):
    assert [row.lang_pred for row in run(jobs.language_identification)[:2]] == [
        "aa",
        "bb",
    ]


def test_sentencepiece_ids_match_reference_library(run):
    original = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )
    row = run(jobs.sentencepiece_encoding)[0]
    assert row.ids == original.encode(LONG_TEXT) and row.parity and row.round_trip


def test_binary_output_includes_all_tokens(run):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER_FILE))
    n_tokens = len(tokenizer.encode(LONG_TEXT, add_special_tokens=False)) + 1
    assert run(jobs.binary_token_output)[1].start == n_tokens


def test_exact_dedup_detects_difference_in_last_character(spark):
    docs = documents(
        spark, [(1, LONG_TEXT), (2, LONG_TEXT + " "), (3, LONG_TEXT[:-1] + "E")]
    )
    rows = sorted(exact_duplicates(docs, block_bytes=1 << 19).collect())
    assert [row.keep_id for row in rows] == [2, 2, 3]
    assert (
        rows[0].text_sha256 == sha256(LONG_TEXT.replace(" ", "").encode()).hexdigest()
    )
