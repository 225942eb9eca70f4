"""File and directory operations on any file system available to the Spark session."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit, regexp_replace, substr

from fleetfit.sources.mounted import list_files

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Matches paths with a file or directory name that Spark's file listing skips.
_HIDDEN_PATH_PATTERN = (
    r"(\A|/)(?!_(common_)?metadata)(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|\z)"
)


def literal_path(path: str) -> str:
    """Escape glob characters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def decode_uri_path(uri_col: str) -> Column:
    """Percent-decode a column of URIs, preserving plus signs."""
    return expr(f"url_decode(replace({uri_col}, '+', '%2B'))")


def scanned_bytes(scan_df: DataFrame) -> int:
    """Return the total size in bytes of the files Spark listed for a plain file scan."""
    return int(str(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


class SharedPath:
    """A file or directory path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def __str__(self) -> str:
        return self._text

    def is_mounted(self) -> bool:
        """Return whether this path is on a locally mounted file system."""
        return self._fs.getUri().getScheme() == "file"

    def mounted_path(self) -> str:
        """Return the local OS path of a mounted file or directory."""
        return unquote(urlsplit(self.arrow_uri()).path)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, failing if it already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self._text} to {target._text}")

    def take_place_of(self, target: "SharedPath") -> None:
        """Rename this file to ``target``, overwriting it and creating parent directories."""
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._fs.mkdirs(target._path.getParent())
        file_util = self._java("org.apache.hadoop.fs.FileUtil")
        file_util.rename(self._fs, self._path, target._path, options)

    @contextmanager
    def staging_folder(self) -> Iterator["SharedPath"]:
        """Yield a new hidden staging subdirectory and delete it on exit."""
        staging_dir = self / f".{uuid.uuid4().hex}.tmp"
        staging_dir.make_folder()
        try:
            yield staging_dir
        finally:
            self._fs.delete(staging_dir._path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory, failing if it already exists."""
        temp_file = self / f".{uuid.uuid4().hex}.tmp"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def arrow_uri(self) -> str:
        """Return the fully qualified, Arrow-compatible URI, for use without a Hadoop client."""
        uri = self._fs.makeQualified(self._path).toUri().toASCIIString()
        return uri.replace("s3a://", "s3://", 1)

    def relative(self, path: Column) -> Column:
        """Convert a column of fully qualified paths to paths relative to this directory."""
        base_path = self._fs.makeQualified(self._path).toUri().getPath().rstrip("/")
        return substr(
            regexp_replace(path, r"\A[^:/]+:(//[^/]*)?", ""), lit(len(base_path) + 2)
        )

    def files(self) -> DataFrame:
        """List files recursively, with relative ``path``, ``size`` and a ``hidden`` flag.

        ``hidden`` marks files that Spark skips. Mounted directories are listed by Spark tasks.
        Other paths use Spark's own listing, where empty files come from the file index because
        scans omit them.
        """
        if self.is_mounted() and self._fs.isDirectory(self._path):
            files_df = list_files(self._spark, self.mounted_path())
            return files_df.withColumn(
                "hidden", col("path").rlike(_HIDDEN_PATH_PATTERN)
            )
        reader = self._spark.read.option("recursiveFileLookup", True)
        scan_df = reader.load(
            literal_path(self._text), "binaryFile", BINARY_FILE_SCHEMA
        )
        uris = scan_df._jdf.inputFiles()
        string_encoder = self._java("org.apache.spark.sql.Encoders").STRING()
        indexed_jdf = self._spark._jsparkSession.createDataset(
            self._as_list(uris), string_encoder
        ).toDF()
        files_df = scan_df.selectExpr(
            "path", "length AS size", "false AS hidden"
        ).union(
            DataFrame(indexed_jdf, self._spark).select(
                decode_uri_path("value"), lit(0), lit(False)
            )
        )
        if hidden_files := self._files_other_than(uris):
            # Pass these rows as an Arrow table to avoid starting a Python worker on every core.
            hidden_table = pa.table(
                list(map(list, zip(*hidden_files))), files_df.columns
            )
            files_df = files_df.union(self._spark.createDataFrame(hidden_table))
        by_path = files_df.groupBy(self.relative(col("path")).alias("path"))
        return by_path.agg(
            F.max("size").alias("size"), bool_and("hidden").alias("hidden")
        )

    def _files_other_than(self, uris: JavaObject) -> list[tuple[str, int, bool]]:
        """List files not in ``uris``, filtering in the JVM to avoid a Py4J call per known file."""
        paths = self._java("org.apache.hadoop.util.StringUtils").stringToPath(uris)
        known_paths = self._java("java.util.HashSet")(self._as_list(paths))
        statuses_to_paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths
        hidden_files, pending_dirs = [], [self._path]
        while pending_dirs:
            entries = self._as_list(
                statuses_to_paths(self._fs.listStatus(pending_dirs.pop()))
            )
            entries.removeAll(known_paths)
            for status in map(self._fs.getFileStatus, entries):
                if status.isDirectory():
                    pending_dirs.append(status.getPath())
                else:
                    hidden_files.append(
                        (status.getPath().toString(), status.getLen(), True)
                    )
        return hidden_files

    def _as_list(self, array: JavaObject) -> JavaObject:
        # Convert via Scala, since Py4J cannot pass a typed array to Arrays.asList.
        wrapped = self._java("scala.Predef").genericWrapArray(array)
        items = self._java("scala.jdk.javaapi.CollectionConverters").asJavaCollection(
            wrapped
        )
        return self._java("java.util.ArrayList")(items)

    def _java(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, name)
