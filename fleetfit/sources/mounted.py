"""List and read files on a mounted file system directly from executor tasks.

Spark's file sources keep an entry per file on the driver, which does not scale to one file per
series. This module keeps the file listing in a DataFrame instead.
"""

import os
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetfit.functions.sql import with_column_exprs
from fleetfit.runtime import new_scratch_path, shuffle_partitions

BATCH_ROWS = 10_000
# Opening a file takes about as long as reading and parsing this many bytes.
FILE_OPEN_COST_BYTES = 1_024


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's relative ``path`` and ``size``, with one job per folder level."""
    folders = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    files_by_level = []
    while True:
        # A checkpoint would inherit the size estimate of the single seed row and get broadcast.
        schema = "path string, size bigint"
        scratch_path = new_scratch_path(spark)
        folders.mapInArrow(partial(_list_folders, folder), schema).write.parquet(
            scratch_path, compression="none"
        )
        entries = spark.read.schema(schema).parquet(scratch_path)
        files_by_level.append(entries.where("size IS NOT NULL"))
        folders = entries.where("size IS NULL").select("path")
        if not (n_folders := folders.count()):
            return reduce(DataFrame.union, files_by_level)
        folders = folders.repartition(min(n_folders, shuffle_partitions(spark)))


def _list_folders(
    root: str, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    paths = (path for batch in folders for path in batch["path"].to_pylist())
    entries = (entry for path in paths for entry in _scan_folder(root, path))
    return _to_record_batches(entries, path=pa.string(), size=pa.int64())


def _scan_folder(root: str, folder: str) -> Iterator[tuple[str, int | None]]:
    """Yield each entry's path and size (None for folders), skipping deleted files and broken links."""
    with os.scandir(os.path.join(root, folder).encode()) as entries:
        for entry in entries:
            try:
                size = None if entry.is_dir() else entry.stat().st_size
            except FileNotFoundError:
                continue
            yield os.path.join(folder, entry.name.decode(errors="replace")), size


def read_lines(
    files: DataFrame, folder: str, split_bytes: int, task_bytes: int
) -> DataFrame:
    """Read each line of ``files`` as ``value``, with ``path``, ``size`` and its split's ``start``.

    As with Spark's text source, a split's lines are contiguous and ordered, with trailing LFs and
    each file's byte order mark stripped. At least one task runs per ``task_bytes`` of input.
    """
    spark = files.sparkSession
    files = files.where("size > 0").select("path", "size")
    n_splits, cost_bytes = files.selectExpr(
        f"coalesce(sum(ceil(size / {split_bytes})), 1)",
        f"coalesce(sum(size + {FILE_OPEN_COST_BYTES}), 0)",
    ).first()
    n_tasks = max(min(n_splits, shuffle_partitions(spark)), cost_bytes // task_bytes)
    splits = with_column_exprs(
        files, start=f"explode(sequence(0L, size - 1, {split_bytes}L))"
    )
    splits = with_column_exprs(
        splits, stop=f"least(start + {split_bytes}, size)"
    ).repartition(n_tasks)
    schema = "path string, size bigint, start bigint, value binary"
    return with_column_exprs(
        splits.mapInArrow(partial(_read, folder), schema), value="string(value)"
    )


def _read(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splits = (split for batch in batches for split in batch.to_pylist())
    lines = (line for split in splits for line in _read_split_lines(root, **split))
    return _to_record_batches(
        lines, path=pa.string(), size=pa.int64(), start=pa.int64(), value=pa.binary()
    )


def _read_split_lines(
    root: str, path: str, size: int, start: int, stop: int
) -> Iterator[tuple]:
    """Yield the lines that begin in ``[start, stop)``, within the file's first ``size`` bytes."""
    with open(os.path.join(root, path).encode(), "rb") as stream:
        if start:
            stream.seek(start - 1)
            stream.readline(stop - start + 1)
        offset = stream.tell()
        while offset < stop and (line := stream.readline(size - offset)):
            if text := line if offset else line.removeprefix(BOM_UTF8):
                yield path, size, start, text.removesuffix(b"\n")
            offset += len(line)


def _to_record_batches(
    rows: Iterator[tuple], **column_types: pa.DataType
) -> Iterator[pa.RecordBatch]:
    for batch in batched(rows, BATCH_ROWS):
        yield pa.record_batch(
            list(map(list, zip(*batch))), schema=pa.schema(column_types)
        )
