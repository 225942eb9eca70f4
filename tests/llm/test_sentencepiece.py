import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from fleetfit.llm import jobs
from fleetfit.llm import sentencepiece_model as spec
from fleetfit.llm.fragments import resolve_tokenizer_path
from fleetfit.llm.sentencepiece_codec import Codec, SentencePiece, encode_documents
from fleetfit.llm.sentencepiece_model import PieceType
from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 13,
    "\n",
    "\r\n",
    "\t",
    "the",
    "ing",
    "ab",
    ");",
    "<s>",
    "<0x41>",
    "▁",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def original(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return Codec(Path(model_path).read_bytes())


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(number, value):
    if isinstance(value, bytes):
        return (
            encode_varint(number << 3 | spec.DELIMITED)
            + encode_varint(len(value))
            + value
        )
    if isinstance(value, float):
        return encode_varint(number << 3 | spec.FIXED32) + struct.pack("<f", value)
    return encode_varint(number << 3) + encode_varint(value)


def make_unigram_model(byte_fallback):
    """Build a synthetic unigram model that normalizes to NFKC and removes extra whitespace."""
    scores = {
        "▁": -2.0,
        "a": -3.1,
        "b": -3.3,
        "c": -3.7,
        "ab": -4.3,
        "bc": -3.9,
        "▁a": -4.6,
    }
    pieces = [("<unk>", 0.0, PieceType.UNKNOWN), ("<s>", 0.0, PieceType.CONTROL)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, score, PieceType.NORMAL) for text, score in scores.items()]
    pieces += [("[x]", 0.0, PieceType.USER_DEFINED)]
    entries = (
        field(spec.TEXT, text.encode())
        + field(spec.SCORE, score)
        + field(spec.KIND, kind)
        for text, score, kind in pieces
    )
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return (
        b"".join(field(spec.PIECES, entry) for entry in entries)
        + field(spec.TRAINER, field(spec.BYTE_FALLBACK, byte_fallback))
        + field(spec.NORMALIZER, normalizer.serialized_normalizer_spec())
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_reference_library(codec, original, texts):
    for text, row in zip(texts, codec.encode(pa.array(texts)).to_pylist()):
        assert row == {
            "ids": original.encode(text),
            "parity": True,
            "round_trip": "▁" not in text,
        }


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(3, 400) | st.integers(3, 31_999), max_size=9), min_size=1
    )
)
def test_decode_matches_reference_library(codec, original, rows):
    rows = [[1, *ids, 2] for ids in rows]
    assert codec.decode(pa.array(rows)).to_pylist() == [
        original.decode(ids) for ids in rows
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_rebuilds_unigram_model_with_normalizer(byte_fallback):
    model_proto = make_unigram_model(byte_fallback)
    codec = Codec(model_proto)
    original = SentencePieceProcessor(model_proto=model_proto)
    texts = ["abc ab  cab ", "  ａｂｃ\tbé€a", "a[x]b <s> <0x41>", " ", "", "ca\nbcabc"]
    encoded = codec.encode(pa.array(texts))
    assert encoded.field("ids").to_pylist() == original.encode(texts)
    assert all(encoded.field("parity").to_pylist())
    assert codec.decode(encoded.field("ids")).to_pylist() == original.decode(
        original.encode(texts)
    )


def test_parity_mismatch_is_reported_only_for_affected_texts(model_path, monkeypatch):
    def build_with_disabled_piece(model, build=spec.build_tokenizer):
        pieces = [
            p._replace(kind=PieceType.UNUSED) if p.text == "▁the" else p
            for p in model.pieces
        ]
        return build(model._replace(pieces=pieces))

    monkeypatch.setattr(spec, "build_tokenizer", build_with_disabled_piece)
    encoded = Codec(Path(model_path).read_bytes()).encode(
        pa.array(["a cat", "the cat", "", "cat"])
    )
    assert encoded.field("parity").to_pylist() == [True, False, True, True]
    assert all(encoded.field("round_trip").to_pylist())


def test_rejects_invalid_model_file():
    with pytest.raises(ValueError):
        spec.parse_model(b'{"not": "a model"}')


def test_edge_case_rows_round_trip(spark, model_path, original):
    encoded_df = encode_documents(
        with_clashing_columns(documents(spark, make_edge_case_rows())), model_path
    )
    rows = encoded_df.withColumn(
        "back", SentencePiece(spark, model_path).decode("ids")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    for row in rows:
        assert row.ids == original.encode(row.text or "") and row.n_tokens == len(
            row.ids
        )
        assert row.parity and row.round_trip and row.back == (row.text or "")


def test_invalid_ids_decode_as_unknown(spark, model_path):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([264, None, -3, 10**6],)], "ids array<int>"
    )
    decoded = ids_df.select(SentencePiece(spark, model_path).decode("ids")).collect()
    assert [row[0] for row in decoded] == ["", "", "a" + " ⁇ " * 3]


def test_empty_input_returns_no_rows(spark, model_path):
    assert encode_documents(documents(spark, []), model_path).collect() == []
