"""Ingest usage history files as they arrive in a folder."""

import math
import time
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.runtime import materialize, set_default, run_concurrently
from fleetfit.sources.files import BINARY_FILE_SCHEMA, SharedPath, literal_path
from fleetfit.sources.history_files import (
    history_file_predicate,
    list_folder_files,
    import_files,
    with_file_names,
)
from fleetfit.sources.store import Draft, Store
from fleetfit.streaming.sink import Trigger, publish_batches

MAX_FILES_PER_BATCH = 10_000
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SWEEP_INTERVAL = timedelta(hours=1)
SUMMARY_TABLE = "history_file_summary"
SUMMARY_COLUMNS = {
    "path": "string",
    "file_name": "string",
    "status": "string",
    "n_valid": "bigint",
    "n_bad": "bigint",
    "first_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz",
}


def read_file_summary(store: Store) -> DataFrame:
    """Return one row per file seen so far: LOADED, with its counts and time range, or SKIPPED."""
    if store.has(SUMMARY_TABLE):
        return store.table(SUMMARY_TABLE)
    return store.spark.createDataFrame(
        [], ", ".join(map(" ".join, SUMMARY_COLUMNS.items()))
    )


def start_history_ingest(
    folder: str,
    store: Store,
    trigger: Trigger = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
    sweep_interval: timedelta = SWEEP_INTERVAL,
) -> StreamingQuery:
    """Load each file once into ``arrived_samples``, ``arrived_bad_lines`` and the file summary.

    Files are identified by their path under ``folder`` and must be placed there atomically. Spark's
    file source discovers new files, up to ``max_files_per_batch`` at a time, and each batch opens
    only its own files. That source ignores empty and hidden files, so a sweep adds them to the
    summary at startup and then with the first batch after each ``sweep_interval``.
    """
    last_sweep_time = -math.inf

    def sweep_if_due(draft: Draft) -> None:
        nonlocal last_sweep_time
        if time.monotonic() - last_sweep_time >= sweep_interval.total_seconds():
            _record_untracked_files(folder, draft)
            last_sweep_time = time.monotonic()

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        _ingest_batch(batch, folder, draft)
        sweep_if_due(draft)

    with store.publish() as draft:
        sweep_if_due(draft)
    # Cap listing parallelism, or Spark runs one task per file, each reporting to the driver.
    set_default(
        store.spark,
        LISTING_PARALLELISM_SETTING,
        store.spark.sparkContext.defaultParallelism,
    )
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": max_files_per_batch}
    # By default the source ignores files last modified more than a week before the newest one.
    reader = store.spark.readStream.options(**options, maxFileAge="36500d")
    files = reader.load(literal_path(folder), "binaryFile", BINARY_FILE_SCHEMA)
    path = SharedPath(store.spark, folder).relative(col("path")).alias("path")
    new_files = with_file_names(
        files.select(path, *to_aliased_columns(size="length", hidden="false"))
    )
    return publish_batches(new_files, store, "history_ingest", process_batch, trigger)


def _ingest_batch(batch: DataFrame, folder: str, draft: Draft) -> None:
    paths = [
        row.path
        for row in batch.where(history_file_predicate()).select("path").collect()
    ]
    imported = import_files(batch, folder, paths=paths)
    files = with_column_exprs(imported.loaded_files, status="'LOADED'").unionByName(
        with_column_exprs(imported.skipped_files, status="'SKIPPED'"),
        allowMissingColumns=True,
    )
    run_concurrently(
        draft.store.spark,
        lambda: draft.append("arrived_samples", imported.samples),
        lambda: draft.append("arrived_bad_lines", imported.bad_lines),
        lambda: draft.upsert(
            SUMMARY_TABLE, files.fillna(0).select(*SUMMARY_COLUMNS), ["path"]
        ),
    )


def _record_untracked_files(folder: str, draft: Draft) -> None:
    ignored_files = list_folder_files(draft.store.spark, folder).where(
        "hidden OR size = 0"
    )
    untracked = materialize(draft.store.unseen(ignored_files, SUMMARY_TABLE, ["path"]))
    if not untracked.isEmpty():
        status = f"IF(NOT hidden AND {history_file_predicate()}, 'LOADED', 'SKIPPED')"
        null_ts = "CAST(NULL AS timestamp_ntz)"
        untracked = with_column_exprs(
            untracked,
            status=status,
            n_valid="0L",
            n_bad="0L",
            first_ts=null_ts,
            last_ts=null_ts,
        )
        draft.upsert(SUMMARY_TABLE, untracked.select(*SUMMARY_COLUMNS), ["path"])
