"""Write, read and validate dumps of the host, VM and task tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.runtime import map_concurrently
from fleetfit.schemas import ENTITIES, Inventory, SchemaError, Table
from fleetfit.sources.jdbc import read_jdbc_partitioned

# Escape line breaks in strings so that each row is one line and files stay splittable.
_CSV_ESCAPES = {"%": "%25", r"\n": "%0A", r"\r": "%0D"}

# Preserve whitespace and quotes in strings. An empty field is null; "" is an empty string.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"csv": _CSV_OPTIONS}
_CSV_READ_OPTIONS = _CSV_OPTIONS | {
    "nullValue": "\0",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def write_inventory(
    inventory: Inventory, directory: str, file_format: str = "parquet"
) -> None:
    """Write each table as ``<table>.<format>``. An existing dump is never overwritten."""

    def write_table(name: str) -> None:
        df = getattr(inventory, name)
        if file_format == "csv":
            df = _replace_in_string_columns(df, _CSV_ESCAPES.items())
        writer = df.write.options(**_WRITE_OPTIONS.get(file_format, {}))
        writer.save(f"{directory}/{name}.{file_format}", file_format)

    map_concurrently(inventory.hosts.sparkSession, write_table, Inventory._fields)


def read_inventory(
    spark: SparkSession, source: str, file_format: str = "parquet", **options: str
) -> Inventory:
    """Load and validate the inventory from a dump directory or, for ``jdbc``, a database URL.

    Raises :class:`SchemaError` for a missing column, a null in a required column or a duplicate
    key. Values are never repaired. An external CSV dump with line breaks in quoted fields requires
    the ``multiLine`` option; strings are then not unescaped, and each file is read by one task.
    JDBC reads use balanced key ranges, with at most ``numPartitions`` connections per table.
    """

    def load_table(table: Table) -> DataFrame:
        df = _read_dump(spark, source, file_format, table, options)
        if missing_columns := [
            column for column in table.columns if column not in df.columns
        ]:
            raise SchemaError(
                f"{table.name} lacks the columns {', '.join(missing_columns)}"
            )
        cast_exprs = {
            column: f"CAST({column} AS {dtype})"
            for column, dtype in table.types.items()
        }
        df = df.select(*to_aliased_columns(**cast_exprs))
        _validate_rows(df, table)
        return df

    return Inventory(*map_concurrently(spark, load_table, ENTITIES.values()))


def _read_dump(
    spark: SparkSession,
    source: str,
    file_format: str,
    table: Table,
    options: dict[str, str],
) -> DataFrame:
    if file_format == "jdbc":
        return read_jdbc_partitioned(spark, source, table.name, table.key, options)
    path = f"{source}/{table.name}.{file_format}"
    if file_format != "csv":
        return spark.read.load(path, file_format, **options)
    reader = spark.read.options(**_CSV_READ_OPTIONS | options)
    header = reader.csv(path).columns
    schema_ddl = ", ".join(
        f"`{column}` {table.types.get(column, 'string')}" for column in header
    )
    df = reader.schema(schema_ddl).csv(path) if header else reader.csv(path)
    if str(options.get("multiLine")).lower() == "true":
        return df
    return _replace_in_string_columns(
        df, [pair[::-1] for pair in reversed(_CSV_ESCAPES.items())]
    )


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_exprs = {
        column: f"`{column}`" for column, dtype in df.dtypes if dtype == "string"
    }
    for old, new in replacements:
        string_exprs = {
            column: f"replace({expr}, '{old}', '{new}')"
            for column, expr in string_exprs.items()
        }
    return with_column_exprs(df, **string_exprs)


def _validate_rows(df: DataFrame, table: Table) -> None:
    null_checks = ", ".join(
        f"IF({column} IS NULL, '{column}', NULL)" for column in table.required
    )
    key_stats_df = df.groupBy(table.key).agg(
        *to_aliased_columns(n="count(*)", gap=f"max(coalesce({null_checks}))")
    )
    if violation := key_stats_df.where("n > 1 OR gap IS NOT NULL").first():
        reason = f"has no {violation.gap}" if violation.gap else "is repeated"
        raise SchemaError(
            f"in {table.name}, {table.key} {violation[table.key]} {reason}"
        )
