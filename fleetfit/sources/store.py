"""Publish multiple Parquet tables atomically, so that a job that fails midway changes nothing.

Every write goes to a new folder. A versioned JSON manifest, written last, lists each table's
folders and holds the job's progress marks. Readers use the latest manifest. Nothing is overwritten
or deleted; expiring old folders is left to the storage's retention policy. A store supports one
writer at a time.

A table consists of base ``parts`` from its last full write and a ``tail`` of delta folders, one per
append or upsert. Every eight delta folders at one level are merged into one at the next, so the
folder count and write amplification grow only logarithmically.

A keyed table is compacted once its tail is larger than its base, which drops superseded rows. A
large table is then hash-partitioned by key, as are its later deltas, so that Spark can prune a
lookup to the buckets that may contain the keys.
"""

import copy
import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fleetfit.functions.sql import with_column_exprs
from fleetfit.partitioning.joins import skew_join
from fleetfit.runtime import BUCKET_BYTES, new_scratch_path, run_concurrently
from fleetfit.sources.files import SharedPath

VERSIONS_FOLDER = "_versions"
VERSIONS_PER_SUBFOLDER = 1_000
MERGE_FAN_IN = 8
MAX_BUCKETS = 4_096
# A tail smaller than this fraction of a bucket is not worth a compaction job.
MIN_FOLDED_SHARE = 1 / 64


class Store:
    """The tables published under ``root``, which defaults to a new shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.version = 0
        self.marks: dict = {}
        self._tables: dict[str, dict] = {}
        if root is not None:
            self.root = str(root).rstrip("/")
            self._open_newest(self._versions())

    @cached_property
    def root(self) -> str:
        return new_scratch_path(self.spark)

    def names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def table(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read a published table, optionally filtered to the keys in ``among``."""
        if not self.has(name):
            raise KeyError(f"no table {name!r} has been published in {self.root}")
        entry = self._tables[name]
        parts = list(entry["parts"].values())
        tail = list(entry.get("tail", {}))
        read = partial(self._read, name, buckets=self._buckets_of(name, among))
        if not (tail and entry.get("keys")):
            return filter_matching_rows(read(parts + tail), among)
        changes = self._latest(
            name, filter_matching_rows(read(tail, as_changes=True), among)
        )
        base = filter_matching_rows(read(parts), among)
        unchanged = base.join(changes, entry["keys"], "left_anti").select(*base.columns)
        return unchanged.union(changes.where("_removed IS NULL").select(*base.columns))

    def unseen(self, df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not yet recorded in the table ``name``."""
        if not self.has(name):
            return df
        lookup_keys = (
            df.select(*keys).distinct() if "buckets" in self._tables[name] else None
        )
        return skew_join(df, self.table(name, lookup_keys).select(*keys), keys, "anti")

    def new_folder(self, name: str) -> str:
        """Return a unique folder path in the store, for output that is not a table."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    @contextmanager
    def publish(self) -> Iterator["Draft"]:
        """Stage writes and marks in a draft, and commit them atomically if the block succeeds."""
        draft, version = Draft(self), self.version + 1
        yield draft
        if not draft.has_changes():
            return
        manifest = json.dumps(
            {"marks": draft.marks, "tables": draft.store._tables}, indent=1
        )
        subfolder = (
            self._versions() / f"from-{version - version % VERSIONS_PER_SUBFOLDER:012d}"
        )
        subfolder.create_text(f"{version:012d}.json", manifest)
        self.version, self.marks, self._tables = (
            version,
            draft.marks,
            draft.store._tables,
        )

    def _read(
        self,
        name: str,
        paths: list[str],
        as_changes: bool = False,
        buckets: list | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        if as_changes:
            schema = schema.add("_write", "long").add("_removed", "boolean")
        folders = (f"{self.root}/{path}" for path in paths)
        if "buckets" not in self._tables[name]:
            return self.spark.read.schema(schema).parquet(*folders)
        # This option lets several partitioned folders be read as one table.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        df = reader.schema(schema.add("_bucket", "integer")).parquet(*folders)
        if buckets is not None:
            df = df.where(col("_bucket").isin(buckets))
        return df.drop("_bucket")

    def _buckets_of(self, name: str, among: DataFrame | None) -> list[int] | None:
        """Return the buckets for the keys in ``among``, or None if pruning is not possible."""
        entry = self._tables[name]
        if (
            among is None
            or "buckets" not in entry
            or not set(entry["by"]) <= set(among.columns)
        ):
            return None
        return [row[0] for row in among.selectExpr(_bucket(entry)).distinct().collect()]

    def _latest(self, name: str, changes: DataFrame) -> DataFrame:
        if not (keys := self._tables[name].get("keys")):
            return changes
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _write DESC, _removed)"
        return with_column_exprs(changes, _age=rank_expr).where("_age = 1").drop("_age")

    def _versions(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{VERSIONS_FOLDER}")

    def _open_newest(self, folder: SharedPath) -> None:
        for name in reversed(folder.names()):
            if name.endswith(".json"):
                manifest = json.loads((folder / name).read_text())
                self.version = int(name.removesuffix(".json"))
                self.marks, self._tables = manifest["marks"], manifest["tables"]
            else:
                self._open_newest(folder / name)
            if self.version:
                return


def _bucket(entry: dict) -> str:
    """Build the SQL for a row's bucket. Keys are hashed as strings, so type width is irrelevant."""
    key_exprs = ", ".join(f"string({key})" for key in entry["by"])
    return f"int(pmod(xxhash64({key_exprs}), {entry['buckets']}))"


def filter_matching_rows(df: DataFrame, among: DataFrame | None) -> DataFrame:
    """Semi-join ``df`` on all columns of ``among``, or return it unchanged if ``among`` is None."""
    if among is None:
        return df
    return df.join(among, among.columns, "left_semi").select(*df.columns)


class Draft:
    """The uncommitted next version of a store. Reads through its ``store`` see the staged writes."""

    def __init__(self, published: Store):
        root, self._published = published.root, published
        self.store = copy.copy(published)
        self.store.root = root
        self.store._tables = self._tables = copy.deepcopy(published._tables)
        self.store.marks = self.marks = copy.deepcopy(published.marks)

    def has_changes(self) -> bool:
        return (self.marks, self._tables) != (
            self._published.marks,
            self._published._tables,
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        self._write_whole(name, df)
        return self.store.table(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        if name not in self._tables:
            return self.replace(name, df)
        return self.store._read(name, [self._extend_tail(name, df)])

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
        by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Upsert ``df`` into the table on ``keys`` and return the written rows.

        Keys must be unique and non-null. Keys in ``removed`` are deleted unless also in ``df``.
        On the first upsert, ``by`` sets the key columns used for lookups (default: all of them).
        """
        if is_new := name not in self._tables:
            written = self.replace(name, df)
        entry = self._tables[name]
        entry |= {"schema": df.schema.jsonValue(), "keys": list(keys)}
        entry.setdefault("by", list(by or keys))
        if not is_new:
            changes = df
            if removed is not None:
                tombstones = removed.selectExpr(*keys, "true AS _removed")
                changes = df.unionByName(tombstones, allowMissingColumns=True)
            written = self.store._read(
                name, [self._extend_tail(name, changes)], as_changes=True
            )
            written = written.where("_removed IS NULL").select(*df.columns)
        (base_bytes, tail_bytes), bucket_bytes = self._sizes(name), BUCKET_BYTES.of(
            self.store.spark
        )
        needs_bucketing = base_bytes > bucket_bytes and "buckets" not in entry
        if needs_bucketing or tail_bytes > max(
            base_bytes, MIN_FOLDED_SHARE * bucket_bytes
        ):
            self.compact(name)
        return written

    def compact(self, name: str) -> None:
        """Rewrite the full table, dropping superseded rows and tombstones."""
        entry = self._tables[name]
        layout = {field: entry[field] for field in ("keys", "by") if field in entry}
        n_buckets = math.ceil(
            max(self._sizes(name)) / BUCKET_BYTES.of(self.store.spark)
        )
        if "by" in layout and n_buckets > 1:
            layout["buckets"] = min(n_buckets, MAX_BUCKETS)
        if entry.get("tail") and entry.get("keys"):
            df = self._folded(name, layout)
        else:
            df = self.store.table(name)
            df = df if "buckets" in layout else df.hint("rebalance")
        self._write_whole(name, df, **layout)

    def write(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write several tables concurrently."""
        writes = [partial(self.replace, *table) for table in (replace or {}).items()]
        writes += [partial(self.append, *table) for table in (append or {}).items()]
        run_concurrently(self.store.spark, *writes)

    def _folded(self, name: str, layout: dict) -> DataFrame:
        """Merge a keyed table's base and tail; one sort both deduplicates and orders the output."""
        entry, keys = self._tables[name], layout["keys"]
        base = self.store._read(name, list(entry["parts"].values()))
        changes = self.store._read(name, list(entry["tail"]), as_changes=True)
        df = base.unionByName(changes, allowMissingColumns=True)
        partition_cols = keys
        if "buckets" in layout:
            df = with_column_exprs(df, _bucket=_bucket(layout))
            partition_cols = list(dict.fromkeys(["_bucket", *layout["by"], *keys]))
        key_window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY _write DESC, _removed)"
        # Unlike hashing on the bucket, range partitioning spreads a skewed bucket across tasks.
        df = with_column_exprs(
            df.repartitionByRange(*partition_cols),
            _latest=f"IF(_write IS NULL, rank() {key_window}, row_number() {key_window}) = 1",
        )
        return df.where("_latest AND _removed IS NULL").drop(
            "_latest", "_write", "_removed"
        )

    def _extend_tail(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new delta folder; the tail maps each folder to its merge level."""
        entry = self._tables[name]
        entry["writes"] = entry.get("writes", 0) + 1
        path, level = (
            self._write(
                name, with_column_exprs(df, _write=f"{entry['writes']}L"), entry
            ),
            0,
        )
        if "keys" in entry:
            entry["tail_bytes"] = entry.get("tail_bytes", 0) + self._size(path)
        tail = entry.get("tail", {}) | {path: level}
        while (
            len(to_merge := [folder for folder in tail if tail[folder] == level])
            >= MERGE_FAN_IN
        ):
            merged = self.store._latest(
                name, self.store._read(name, to_merge, as_changes=True)
            )
            tail = {folder: tail[folder] for folder in tail if folder not in to_merge}
            tail[self._write(name, merged.hint("rebalance"), entry)] = level = level + 1
        entry["tail"] = tail
        return path

    def _sizes(self, name: str) -> tuple[int, int]:
        """Return the sizes in bytes of the table's base and of the upserts written since."""
        entry = self._tables[name]
        if "bytes" not in entry:
            entry["bytes"] = sum(map(self._size, entry["parts"].values()))
        return entry["bytes"], entry.get("tail_bytes", 0)

    def _size(self, path: str) -> int:
        return SharedPath(self.store.spark, f"{self.store.root}/{path}").size()

    def _write_whole(self, name: str, df: DataFrame, **layout: object) -> None:
        schema = (df.drop("_bucket") if "buckets" in layout else df).schema
        entry = {"schema": schema.jsonValue(), **layout}
        self._tables[name] = entry | {"parts": {"whole": self._write(name, df, entry)}}

    def _write(self, name: str, df: DataFrame, entry: dict) -> str:
        """Write a new folder. If ``df`` has a ``_bucket`` column, it is already clustered by it."""
        partition_cols = ["_bucket"] if "buckets" in entry else []
        if partition_cols and "_bucket" not in df.columns:
            df = with_column_exprs(df, _bucket=_bucket(entry)).hint(
                "rebalance", "_bucket"
            )
            df = df.sortWithinPartitions("_bucket", *entry["by"])
        path = f"{name}/v{self.store.version + 1}-{uuid.uuid4().hex[:12]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(f"{self.store.root}/{path}", partitionBy=partition_cols)
        return path
