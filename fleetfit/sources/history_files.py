"""Folders of usage history text files, such as ``cpu_42_history.txt``."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetfit.functions.history_format import (
    EXPORT_FILENAME_PATTERN,
    FILENAME_EXPR,
    IMPORT_FILENAME_PATTERN,
    LINE_PATTERN,
    NAMED_IMPORT_FILENAME_PATTERN,
    format_line,
)
from fleetfit.functions.resources import RESOURCES
from fleetfit.functions.sql import (
    with_column_exprs,
    is_finite,
    to_aliased_columns,
    is_in,
)
from fleetfit.partitioning.joins import skew_join
from fleetfit.partitioning.timeline import Timeline, position
from fleetfit.runtime import materialize, shuffle_partitions
from fleetfit.sources.files import SharedPath
from fleetfit.sources.text_files import LineScan, write_text_files

LINES_PER_BLOCK = 256
MAX_NAME_LENGTH = 200

_ENCODED_SUFFIX = "%%"
_CONTINUATION_MARKER = "%/%"
_HISTORY_FILE_GLOB = f"*{{_history.txt,{_ENCODED_SUFFIX}}}"
_IS_MALFORMED_LINE = "NOT valid AND line <> ''"


class HistoryImport(NamedTuple):
    """An import result. ``loaded_files`` has each file's line counts, time range and last usage."""

    samples: DataFrame
    bad_lines: DataFrame
    skipped_files: DataFrame
    loaded_files: DataFrame


def history_file_predicate(name_pattern: str = IMPORT_FILENAME_PATTERN) -> str:
    """Return a SQL predicate that checks whether ``file_name`` is a history file name."""
    return f"file_name RLIKE r'{name_pattern}'"


def unpack_archive(
    archive_df: DataFrame, directory: str, subdir_expr: str = "NULL"
) -> None:
    """Write ``file_name`` and ``content`` rows as files; ``subdir_expr`` is the subdirectory's SQL.

    File names come from the data, so any that could cause path traversal, hide a file or be invalid
    in Hadoop are marked and percent-encoded. Names too long for a file system are split across
    subdirectories. :func:`list_folder_files` restores the original names.
    """
    is_safe_name = history_file_predicate(
        rf"\A[A-Za-z0-9][\w.-]{{0,{MAX_NAME_LENGTH}}}\z"
    )
    encoded_name = "replace(url_encode(file_name), '*', '%2A')"
    encoded_name = f"'{_ENCODED_SUFFIX}' || regexp_replace({encoded_name}, '.{{{MAX_NAME_LENGTH}}}', '$0{_CONTINUATION_MARKER}')"
    path_expr = f"concat_ws('/', {subdir_expr}, IF({is_safe_name}, file_name, {encoded_name} || '{_ENCODED_SUFFIX}'))"
    write_text_files(
        archive_df.select(
            *to_aliased_columns(path=path_expr, text="coalesce(content, '')")
        ),
        directory,
    )


def list_folder_files(spark: SparkSession, directory: str) -> DataFrame:
    """List files recursively, with ``file_name``, ``size``, relative ``path`` and ``hidden``."""
    return with_file_names(SharedPath(spark, directory).files())


def with_file_names(files_df: DataFrame) -> DataFrame:
    """Add the original, decoded ``file_name`` and filter out temporary and checksum files."""
    files_df = files_df.where(r"path NOT RLIKE r'(\A|/)\.[^/]*\.(tmp|crc)(/|\z)'")
    files_df = with_column_exprs(
        files_df,
        name=f"substring_index(replace(path, '{_CONTINUATION_MARKER}', ''), '/', -1)",
    )
    encoded_name = rf"nullif(regexp_extract(name, r'\A{_ENCODED_SUFFIX}(.*){_ENCODED_SUFFIX}\z', 0), '')"
    original_name = f"coalesce(try_url_decode(replace({encoded_name}, '{_ENCODED_SUFFIX}', '')), name) AS file_name"
    return files_df.selectExpr(original_name, "size", "path", "hidden")


def read_usage_history(
    spark: SparkSession, directory: str, by_name: bool = False
) -> HistoryImport:
    """Read all history files under a directory, reporting malformed lines and skipped files.

    The directory can be on any file system available to the session. File names contain a numeric
    ``user_id`` or, with ``by_name``, an arbitrary ``user_name``. Files that Spark treats as hidden
    (a file or directory name starting with a dot or an underscore) are reported as skipped.
    """
    return import_files(list_folder_files(spark, directory), directory, by_name)


def import_files(
    listing_df: DataFrame,
    directory: str,
    by_name: bool = False,
    paths: Sequence[str] | None = None,
) -> HistoryImport:
    """Read the listed files like :func:`read_usage_history`, opening only ``paths`` if given."""
    listing_df = materialize(listing_df)
    scan = LineScan(
        listing_df.sparkSession, directory, _HISTORY_FILE_GLOB, paths, _parse
    )
    is_history = f"(NOT hidden AND {history_file_predicate(NAMED_IMPORT_FILENAME_PATTERN if by_name else IMPORT_FILENAME_PATTERN)})"
    files_df = _with_series_keys(listing_df.where(is_history).drop("hidden"), by_name)
    lines = _parse_and_validate_lines(scan.lines_of(files_df))
    file_stats_df = lines.groupBy("path").agg(
        *to_aliased_columns(
            n_valid="count_if(valid)",
            n_bad=f"count_if({_IS_MALFORMED_LINE})",
            first_ts="min(ts) FILTER (WHERE valid)",
            last="max(struct(ts AS last_ts, usage AS last_usage)) FILTER (WHERE valid)",
        )
    )
    loaded_df = (
        files_df.join(file_stats_df, "path", "left")
        .fillna(0)
        .select("*", "last.*")
        .drop("last")
    )
    skipped_df = listing_df.where(f"NOT {is_history}")
    return HistoryImport(
        select_valid_samples(lines), bad_lines(lines), skipped_df, loaded_df
    )


def parse_archived_lines(archive_df: DataFrame) -> DataFrame:
    """Parse the lines of history files stored as ``file_name`` and ``content`` rows."""
    lines = _explode_lines(
        _with_series_keys(archive_df.where(history_file_predicate()))
    )
    # Parsing dominates the cost, so repartition by block to parallelize it even within one file.
    block_id = expr(f"line_no DIV {LINES_PER_BLOCK}")
    lines = lines.repartition(
        shuffle_partitions(archive_df.sparkSession), "file_name", block_id
    )
    return _parse_and_validate_lines(_parse(lines))


def _with_series_keys(files_df: DataFrame, by_name: bool = False) -> DataFrame:
    resource_expr, user_expr = (
        f"regexp_extract(file_name, r'{NAMED_IMPORT_FILENAME_PATTERN}', {group})"
        for group in (1, 2)
    )
    user_column = (
        {"user_name": user_expr}
        if by_name
        else {"user_id": f"try_cast({user_expr} AS bigint)"}
    )
    return with_column_exprs(files_df, **user_column, resource=resource_expr)


def _explode_lines(files_df: DataFrame) -> DataFrame:
    explode_expr = r"posexplode(split(string(content), '\r?\n')) AS (line_no, line)"
    return with_column_exprs(
        files_df.selectExpr(*files_df.drop("content").columns, explode_expr),
        line_no="line_no + 1L",
    )


def _parse(lines: DataFrame) -> DataFrame:
    fields_df = with_column_exprs(
        lines, _fields=f"IF(line RLIKE r'{LINE_PATTERN}', line, NULL)"
    )
    return with_column_exprs(
        fields_df,
        ts="try_cast(substring_index(_fields, ';', 1) AS timestamp_ntz)",
        usage="try_cast(substring_index(_fields, ';', -1) AS double)",
    ).drop("_fields")


def _parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    return with_column_exprs(lines, valid=f"ts IS NOT NULL AND {is_finite('usage')}")


def select_valid_samples(lines: DataFrame) -> DataFrame:
    user_col = "user_name" if "user_name" in lines.columns else "user_id"
    return lines.where("valid").select(user_col, "resource", "ts", "usage")


def bad_lines(lines: DataFrame) -> DataFrame:
    return lines.where(_IS_MALFORMED_LINE).selectExpr(
        "file_name", "make_valid_utf8(line) AS line"
    )


def read_exported_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the non-empty lines of an export directory, with a 1-based ``line_no`` per file."""
    files_df = list_folder_files(spark, directory).where(
        f"NOT hidden AND {history_file_predicate(EXPORT_FILENAME_PATTERN)}"
    )
    scan = LineScan(spark, directory, _HISTORY_FILE_GLOB, parse=_parse)
    return _parse_and_validate_lines(
        scan.lines_of(_with_series_keys(files_df)).where("line <> ''")
    )


def write_usage_history(
    usage_df: DataFrame, directory: str, mode: str = "overwrite"
) -> None:
    """Write one file per cpu, ram and disk series with its distinct finite samples, newest first.

    ``overwrite`` replaces the files of the given series. ``append`` merges new samples with the
    existing lines by timestamp. Files of other series are unchanged in both modes.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    spark = usage_df.sparkSession
    lines = usage_df.where(
        f"{is_in('resource', RESOURCES)} AND {is_finite('usage')}"
    ).select(
        *to_aliased_columns(path=FILENAME_EXPR, is_new="true"), "ts", "seq", "usage"
    )
    text_expr = format_line("ts", "usage")
    if mode == "append" and SharedPath(spark, directory).exists():
        existing_df = read_exported_lines(spark, directory).select(
            *to_aliased_columns(path="file_name", is_new="false", seq="-line_no"),
            "ts",
            "line",
        )
        # Checkpoint before any file is replaced, so that a retried task cannot append twice.
        existing_df = materialize(
            skew_join(existing_df, lines.select("path").distinct(), ["path"], "semi")
        )
        lines = lines.unionByName(existing_df, allowMissingColumns=True)
        text_expr = rf"IF(is_new, {text_expr}, line || '\n')"

    # Each file has a single writer, so sort the lines and concatenate them into blocks upstream.
    newest_first = Timeline.of(lines, ["path"], ["ts", "is_new", "seq"]).reversed()
    numbered_df = newest_first.scan(lines, distinct=True, n=position())
    by_block = with_column_exprs(
        numbered_df, block=f"n DIV {LINES_PER_BLOCK}", text=text_expr
    ).groupBy("path", "block")
    agg_exprs = to_aliased_columns(
        text="array_join(sort_array(collect_list(struct(n, text))).text, '')"
    )
    write_text_files(by_block.agg(*agg_exprs), directory, ["block"])
