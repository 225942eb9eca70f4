"""Read and write folders of text files using the Spark session's file systems and settings."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.partitioning.joins import skew_join
from fleetfit.partitioning.walk import process_sorted_groups
from fleetfit.runtime import (
    BROADCAST_SPLITS,
    map_concurrently,
    materialize,
    shuffle_partitions,
)
from fleetfit.sources.files import (
    SharedPath,
    literal_path,
    scanned_bytes,
    decode_uri_path,
)
from fleetfit.sources.mounted import read_lines

RENAME_BATCH_SIZE = 1_000
# Spark packs only about 30 files into a task, however small, which would produce tiny output files.
MIN_TASK_BYTES = 16 * 1024 * 1024

_BOM_SQL = r"'\uFEFF'"
_BOM_BYTES = 3
_SPLIT_KEYS = ["_uri", "_start"]
_SCAN_COLUMNS = {
    "line": r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)",
    "_had_return": r"endswith(value, '\r')",
    "_uri": "_metadata.file_path",
    "_start": "_metadata.file_block_start",
    "_size": "_metadata.file_size",
    "_serial": "monotonically_increasing_id()",
}
_MOUNTED_SCAN_COLUMNS = _SCAN_COLUMNS | {
    "_uri": "path",
    "_start": "start",
    "_size": "size",
}


class LineScan:
    """Line reader for all files in a folder, or only the given relative ``paths``.

    Files are read in splits, ``parse`` derives columns from each ``line`` in the same pass, and the
    result is materialized once in the shared folder. Lines end in LF or CRLF.

    In a mounted folder, tasks open the requested files without listing them on the driver. Other
    folders use Spark's text source, which opens every file that matches ``name_glob``, so the
    requested files must match it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name_glob: str = "*",
        paths: Sequence[str] | None = None,
        parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    ):
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._name_glob = name_glob
        self._paths = paths
        self._parse = parse

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Expand ``files``, a listing with ``path`` and ``size``, to one row per ``line``.

        ``line_no`` starts at 1. The text source strips the byte order mark (BOM) and does not report
        whether the last line was terminated, so both are inferred by comparing the bytes read with
        the file size. Parsed columns are null for lines whose BOM or final bare CR is restored.
        """
        scanned, path = (
            self._scan_mounted(files) if self._folder.is_mounted() else self._scan()
        )
        # Spark cannot estimate the number of lines per file, so hint the join strategies explicitly.
        splits = materialize(
            files.join(self._splits(scanned, path).hint("merge"), "path", "left")
        )
        can_broadcast = splits.count() <= BROADCAST_SPLITS.of(files.sparkSession)
        strategy = "broadcast" if can_broadcast else "shuffle_hash"
        lines = skew_join(scanned, splits.hint(strategy), _SPLIT_KEYS, "inner")
        is_terminated = f"(line_no < _n_lines OR _unseen IN (0, {_BOM_BYTES}))"
        lines = with_column_exprs(
            with_column_exprs(lines, line_no="_serial + _shift"),
            _lost_mark="line_no = 1 AND _unseen > 0",
            _lost_return=f"_had_return AND NOT {is_terminated}",
        )
        restored_line = (
            rf"IF(_lost_mark, {_BOM_SQL}, '') || line || IF(_lost_return, '\r', '')"
        )
        parsed_cols = scanned.drop(*_SCAN_COLUMNS).columns
        parsed_exprs = {
            name: f"IF(_lost_mark OR _lost_return, NULL, `{name}`)"
            for name in parsed_cols
        }
        bom_only = splits.where(f"_uri IS NULL AND size = {_BOM_BYTES}")
        bom_only = bom_only.select(
            *files.columns, *to_aliased_columns(line_no="1L", line=_BOM_SQL)
        )
        lines = lines.select(
            *files.columns,
            "line_no",
            *to_aliased_columns(line=restored_line, **parsed_exprs),
        )
        return lines.unionByName(bom_only, allowMissingColumns=True)

    def _scan(self) -> tuple[DataFrame, Column]:
        """Return parsed lines from Spark's text source, and a column for the relative file path."""
        spark = self._spark
        folder = str(self._folder)
        paths = self._paths
        sources = [folder] if paths is None else [f"{folder}/{path}" for path in paths]
        reader = spark.read.schema("value string").option(
            "pathGlobFilter", self._name_glob
        )
        scan = reader.text(
            list(map(literal_path, sources)), lineSep="\n", recursiveFileLookup=True
        )
        n_tasks = max(shuffle_partitions(spark), scanned_bytes(scan) // MIN_TASK_BYTES)
        lines = materialize(
            self._parse(scan.select(*to_aliased_columns(**_SCAN_COLUMNS))).coalesce(
                n_tasks
            )
        )
        return lines, self._folder.relative(decode_uri_path("_uri"))

    def _scan_mounted(self, files: DataFrame) -> tuple[DataFrame, Column]:
        if self._paths is not None:
            paths = pa.table({"path": pa.array(self._paths, pa.string())})
            files = files.join(self._spark.createDataFrame(paths), "path", "semi")
        max_partition_bytes = (
            self._spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        split_bytes = min(max_partition_bytes, MIN_TASK_BYTES)
        scan = read_lines(
            files, self._folder.mounted_path(), split_bytes, MIN_TASK_BYTES
        )
        return materialize(
            self._parse(scan.select(*to_aliased_columns(**_MOUNTED_SCAN_COLUMNS)))
        ), col("_uri")

    @staticmethod
    def _splits(scanned: DataFrame, path: Column) -> DataFrame:
        """Compute each split's line number offset, and its file's line count and unaccounted bytes."""
        n_bytes = "sum(octet_length(line) + int(_had_return) + 1L)"
        aggregates = to_aliased_columns(
            n="count(*)", first="min(_serial)", n_bytes=n_bytes
        )
        file_window = "PARTITION BY path"
        return (
            scanned.groupBy(*_SPLIT_KEYS, "_size")
            .agg(*aggregates)
            .withColumn("path", path)
            .selectExpr(
                "path",
                *_SPLIT_KEYS,
                f"sum(n) OVER ({file_window} ORDER BY _start) - n - first + 1 AS _shift",
                f"sum(n) OVER ({file_window}) AS _n_lines",
                f"_size - sum(n_bytes) OVER ({file_window}) AS _unseen",
            )
        )


def write_text_files(
    pieces: DataFrame, folder: str, order_by: Sequence[str] = ()
) -> None:
    """Write one file per relative ``path``, concatenating its ``text`` values sorted by ``order_by``.

    Each value must consist of complete lines. Files are written under a hidden name and renamed on
    completion, so task retries leave nothing half written and readers never see a partial file.

    Files are written by Spark's text sink, which adds a trailing newline if it is missing. Mounted
    folders are the exception: tasks write to them directly, because Hadoop would store a checksum
    next to every file and refuse to read any file that was edited afterwards.
    """
    destination = SharedPath(pieces.sparkSession, folder)
    destination.make_folder()
    if destination.is_mounted():
        write_file = partial(write_mounted_file, destination.mounted_path())
        written = process_sorted_groups(
            pieces, ["path"], ["path", "text"], write_file, "size bigint", order_by
        )
        written.write.format("noop").mode("append").save()
    else:
        with destination.staging_folder() as staging:
            _write_and_rename(materialize(pieces), staging, destination, order_by)


def write_mounted_file(
    folder: str, pieces: Iterator[tuple[str, str]]
) -> Iterator[tuple[int]]:
    first = next(pieces)
    target = Path(folder, first[0])
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_path = target.with_name(f".{uuid.uuid4().hex}.tmp")
    with temp_path.open("xb") as stream:
        size = sum(stream.write(text.encode()) for _, text in chain([first], pieces))
    temp_path.replace(target)
    yield (size,)


def _write_and_rename(
    pieces: DataFrame,
    staging: SharedPath,
    destination: SharedPath,
    order_by: Sequence[str],
) -> None:
    """Write each file as a partition and then rename it, since Spark's sink cannot name files."""
    spark = pieces.sparkSession
    # The sink adds an LF to every row. A bare CR stays part of its line if a CRLF follows it.
    text_expr = r"""CASE WHEN endswith(text, '\n') THEN left(text, length(text) - 1)
              WHEN endswith(text, '\r') THEN text || '\r' ELSE text END"""
    df = with_column_exprs(
        pieces.where("text <> ''"), file="sha2(path, 256)", text=text_expr
    )
    df = df.repartition(shuffle_partitions(spark), "file").sortWithinPartitions(
        "file", *order_by
    )
    writer = (
        df.select("file", "text")
        .write.partitionBy("file")
        .option("maxRecordsPerFile", 0)
    )
    writer.mode("append").text(str(staging), compression="none", lineSep="\n")

    def rename_file(path_and_hash: tuple[str, str]) -> None:
        partition = staging / f"file={path_and_hash[1]}"
        if not partition.exists():
            partition.create_text("empty", "")
        (partition / partition.names()[0]).take_place_of(destination / path_and_hash[0])

    files = pieces.select("path").distinct().selectExpr("path", "sha2(path, 256)")
    for batch in batched(files.toLocalIterator(), RENAME_BATCH_SIZE):
        map_concurrently(spark, rename_file, batch)
