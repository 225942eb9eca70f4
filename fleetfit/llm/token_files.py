"""Store a corpus as a single stream of token ids in compact, random-access binary files.

The output directory contains the token files and a Parquet ``manifest``, written last, that records
each ``file`` name, its ``n_docs`` and ``n_tokens``, and its ``first_token`` offset in the stream.
File layout (little-endian):

    blocks of 128 ids, encoded by ``fleetfit.llm.pfor``; documents may span blocks
    i64 offset of each block, plus the end offset
    per document: i64 doc_id | u8 has_id | u32 n_tokens
    footer: i64 n_blocks | i64 n_docs | 8-byte magic ``PFORIDS1``
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from fleetfit.llm import pfor
from fleetfit.llm.batches import (
    from_bytes,
    to_list_array,
    sizes_to_offsets,
    cache_per_worker,
    chunk_by_size,
    split_text_batches,
)
from fleetfit.llm.prefix_sums import compute_prefix_sums, sort_across_partitions
from fleetfit.llm.text_encoder import TextEncoder
from fleetfit.runtime import StrategyThreshold, materialize
from fleetfit.sources.files import SharedPath

MAGIC = b"PFORIDS1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
FOOTER_DTYPE = np.dtype([("n_blocks", "<i8"), ("n_docs", "<i8"), ("magic", "S8")])
OFFSET_DTYPE = np.dtype("<i8")
TOKENS_PER_FILE = StrategyThreshold("spark.fleetfit.fileTokens", 1 << 27)
TOKENS_PER_READ = 1 << 19


class _EncodedBatch(NamedTuple):
    documents: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs_df: DataFrame, output_dir: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenize each document, append ``eos_id``, and write the token ids to a new ``output_dir``.

    Rows are sorted by ascending ``doc_id``, nulls first. Rows with duplicate ids are all written,
    ordered by text hash. Null text is treated as empty, and empty input produces an empty manifest.
    Files are renamed into place only once complete, and task retries are idempotent. Texts are
    never truncated, and extra columns are ignored regardless of name.
    """
    if not 0 <= eos_id < 2**31:
        raise ValueError("end_id must be a token id")
    spark = docs_df.sparkSession
    output_path = SharedPath(docs_df.sparkSession, output_dir)
    if output_path.exists():
        raise FileExistsError(output_dir)
    get_encoder = cache_per_worker(
        spark, TextEncoder, Path(tokenizer_path).read_text("utf-8")
    )
    output_path.make_folder()
    uri = output_path.arrow_uri()
    tokens_per_file = TOKENS_PER_FILE.of(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        encoded_batches = _encode(batches, get_encoder(), eos_id)
        for file_index, first_batch in enumerate(encoded_batches):
            file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}.pfor"
            temp_path = f"{root}/.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temp_path) as stream:
                n_docs, n_tokens = _write_file(
                    stream, chain([first_batch], encoded_batches), tokens_per_file
                )
            filesystem.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch(
                {"file": [file_name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS text_hash"
    )
    sorted_df = sort_across_partitions(texts_df, "doc_id", "text_hash")
    sorted_df = sorted_df.select("doc_id", make_valid_utf8("text").alias("text"))
    file_stats_df = materialize(
        sorted_df.mapInArrow(write_partition, "file string, n_docs long, n_tokens long")
    )
    manifest_df, _ = compute_prefix_sums(file_stats_df, col("n_tokens"), ["file"])
    manifest_df.selectExpr("row.*", "start AS first_token").write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an integer array, or packed little-endian uint32 values if ``as_bytes`` is set.
    """
    uri = SharedPath(spark, input_dir).arrow_uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as source:
                yield from _read_documents(
                    TokenFileReader(source), entry["first_token"], as_bytes
                )

    manifest_df = spark.read.parquet(f"{input_dir}/manifest")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


class TokenFileReader:
    """Random-access token file reader. Also usable outside Spark, e.g. in a training data loader."""

    def __init__(self, source: pa.NativeFile):
        self._source, self._unread = source, source.size()
        footer = self._take_last(FOOTER_DTYPE, 1)[0]
        if footer["magic"] != MAGIC:
            raise ValueError("not a token file")
        self.documents = self._take_last(DOCUMENT_DTYPE, footer["n_docs"])
        self._block_offsets = self._take_last(OFFSET_DTYPE, footer["n_blocks"] + 1)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token ids in ``[start, stop)``, reading only the blocks needed."""
        offsets = self._block_offsets[
            start // pfor.BLOCK_SIZE : -(-stop // pfor.BLOCK_SIZE) + 1
        ]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.unpack(data, offsets[:-1] - offsets[0])[start % pfor.BLOCK_SIZE :][
            : stop - start
        ]

    def _take_last(self, kind: np.dtype, count: int) -> np.ndarray:
        self._unread -= count * kind.itemsize
        return np.frombuffer(
            self._source.read_at(count * kind.itemsize, self._unread), kind
        )


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, eos_id: int
) -> Iterator[_EncodedBatch]:
    for batch in split_text_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        documents = np.empty(len(batch), DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0)
        documents["has_id"] = batch["doc_id"].is_valid()
        documents["n_tokens"] = np.diff(offsets) + 1
        yield _EncodedBatch(documents, np.insert(token_ids, offsets[1:], eos_id))


def _write_file(
    stream: pa.NativeFile, batches: Iterator[_EncodedBatch], target_tokens: int
) -> tuple[int, int]:
    """Write batches until ``target_tokens`` is reached; return the document and token counts."""
    documents, block_sizes, n_tokens = [], [], 0
    buffer = np.empty(0, np.int32)

    def write_blocks(token_ids: np.ndarray) -> None:
        data, offsets = pfor.pack(token_ids)
        stream.write(data)
        block_sizes.append(np.diff(offsets))

    for batch in batches:
        documents.append(batch.documents)
        buffer = np.concatenate([buffer, batch.ids])
        full_blocks, buffer = np.split(
            buffer, [len(buffer) // pfor.BLOCK_SIZE * pfor.BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        if (n_tokens := n_tokens + len(batch.ids)) >= target_tokens:
            break
    write_blocks(buffer)
    documents, block_sizes = np.concatenate(documents), np.concatenate(block_sizes)
    footer = np.array([(len(block_sizes), len(documents), MAGIC)], FOOTER_DTYPE)
    for section in (
        sizes_to_offsets(block_sizes).astype(OFFSET_DTYPE),
        documents,
        footer,
    ):
        stream.write(section.tobytes())
    return len(documents), n_tokens


def _read_documents(
    reader: TokenFileReader, first_token: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    doc_offsets = sizes_to_offsets(reader.documents["n_tokens"])
    for chunk in chunk_by_size(doc_offsets, TOKENS_PER_READ):
        documents = reader.documents[chunk]
        offsets = doc_offsets[chunk.start : chunk.stop + 1]
        token_ids = reader.read(offsets[0], offsets[-1])
        if as_bytes:
            ids_column = from_bytes(
                token_ids.astype("<u4"), 4 * (offsets - offsets[0])
            ).cast(pa.binary())
        else:
            ids_column = to_list_array(token_ids.astype(np.int32), offsets - offsets[0])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": first_token + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids_column,
            }
        )
