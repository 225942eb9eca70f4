"""Resolve a job's tables from its input folder, overlaid with those published by earlier jobs."""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetfit.runtime import map_concurrently
from fleetfit.schemas import TABLES, Inventory, SchemaError
from fleetfit.sources.files import SharedPath
from fleetfit.sources.history_files import unpack_archive
from fleetfit.sources.store import Draft, Store, filter_matching_rows


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(TABLES[name].ddl).parquet(table_path(data_dir, name))


def validate_schemas(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` if a table is unreadable or a declared column is missing or mistyped.

    A missing column would otherwise be read as nulls.
    """

    def find_errors(name: str) -> list[str]:
        try:
            actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in TABLES[name].types.items()
            if actual_types.get(column) != expected_type
        ]

    if errors := [
        message
        for messages in map_concurrently(spark, find_errors, names)
        for message in messages
    ]:
        raise SchemaError("; ".join(errors))


class Workspace(Store):
    """A store that falls back to read-only input for tables that it has not published.

    Jobs that share an ``out_dir`` therefore see each other's inventory updates. The input is a
    data folder or another workspace.
    """

    def __init__(
        self, spark: SparkSession, source: "str | Workspace", out_dir: str | None = None
    ):
        super().__init__(spark, out_dir)
        self._data = source

    def table(self, name: str, among: DataFrame | None = None) -> DataFrame:
        if self.has(name):
            return super().table(name, among)
        if isinstance(self._data, Workspace):
            return self._data.table(name, among)
        if name in TABLES:
            return filter_matching_rows(read_table(self.spark, self._data, name), among)
        return super().table(name)

    def can_read(self, name: str) -> bool:
        if self.has(name):
            return True
        if isinstance(self._data, Workspace):
            return self._data.can_read(name)
        return SharedPath(self.spark, table_path(self._data, name)).exists()

    def inventory(self) -> Inventory:
        return Inventory(*(self.table(name) for name in Inventory._fields))

    def history_folder(self) -> str:
        """Unpack the ``history_files`` archive table into a new folder and return its path."""
        folder = self.new_folder("unpacked")
        unpack_archive(self.table("history_files"), folder)
        return folder

    def extend(self, draft: Draft, appends: Mapping[str, DataFrame]) -> None:
        """Append to tables, seeding any unpublished table with its input rows."""
        appends = dict(appends)
        for name, df in appends.items():
            if name in TABLES and not draft.store.has(name) and self.can_read(name):
                appends[name] = self.table(name).unionByName(
                    df, allowMissingColumns=True
                )
        draft.write(append=appends)


# A job's input: a data folder or a workspace.
DataLocation = str | Workspace
