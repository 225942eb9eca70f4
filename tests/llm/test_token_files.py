from collections import Counter
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetfit.llm import jobs, pfor
from fleetfit.llm.fragments import resolve_tokenizer_path
from fleetfit.llm.text_encoder import TextEncoder
from fleetfit.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1f",
    "'s",
    ".",
    ",",
    "a",
    "é",
]
TEXT_FRAGMENTS = st.sampled_from(
    [*EDGE_CASE_FRAGMENTS, "7", "<|endoftext|>"]
) | st.text(max_size=2)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(jobs.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return TextEncoder(Path(path).read_text("utf-8"))


@settings(deadline=None)
@given(
    st.integers(0, 2**32), st.integers(0, 700), st.integers(0, 31), st.floats(0, 0.3)
)
def test_pfor_blocks_round_trip(seed, count, bits, outlier_fraction):
    rng = np.random.default_rng(seed)
    inliers = rng.integers(2**31) + rng.integers(2**bits, size=count)
    outliers = inliers + (rng.integers(2**32 - inliers) >> rng.integers(32))
    values = np.where(rng.random(count) < outlier_fraction, outliers, inliers)
    data, offsets = pfor.pack(values)
    assert pfor.unpack(data, offsets[:-1])[:count].tolist() == values.tolist()


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = 70_000 + np.arange(pfor.BLOCK_SIZE) % 8
    values[5] += 1 << 18
    data, _ = pfor.pack(values)
    assert data[: pfor.HEADER_DTYPE.itemsize].view(pfor.HEADER_DTYPE).tolist() == [
        (70_000, 3, 1, 2)
    ]
    assert len(data) == pfor.HEADER_DTYPE.itemsize + 3 * pfor.PLANE_BYTES + 1 + 2


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=14).map("".join), min_size=1, max_size=5)
)
def test_word_splitting_preserves_token_ids(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_job_report_matches_file_contents(spark, sample_dir, ids_of, tmp_path):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    ids = [np.array([*ids_of(row.text), 2], "<u4") for row in docs]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row.doc_id, start, len(tokens), crc32(tokens))
        for row, start, tokens in zip(docs, starts, ids)
    ]
    report_df = jobs.binary_token_output(spark, sample_dir, str(tmp_path / "tokens"))
    assert to_multiset(report_df, "*") == Counter(expected)
    with pa.OSFile(str(min(tmp_path.glob("tokens/*.pfor")))) as source:
        assert (
            TokenFileReader(source).read(300, 555).tolist()
            == np.concatenate(ids)[300:555].tolist()
        )


def test_edge_case_rows_form_contiguous_stream_across_files(
    cramped_spark, path, ids_of, tmp_path
):
    rows = make_edge_case_rows() + [(90 - n, prose(n, n)) for n in range(60)]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        with_clashing_columns(documents(cramped_spark, rows)), output_dir, path, 9
    )
    stored_rows = read_token_files(cramped_spark, output_dir).orderBy("start").collect()
    assert len(list(tmp_path.glob("tokens/*.pfor"))) > 3
    actual = Counter((row.doc_id, *row.ids) for row in stored_rows)
    assert actual == Counter((doc_id, *ids_of(text), 9) for doc_id, text in rows)
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    end_offsets = list(accumulate(row.n_tokens for row in stored_rows))
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]


def test_empty_input_writes_empty_stream_and_rejects_overwrite(spark, path, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, []), output_dir, path, 2)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir, path, 2)
