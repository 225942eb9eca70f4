"""Spark session utilities: shared scratch storage, tuning thresholds and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class StrategyThreshold(NamedTuple):
    """A size threshold at which an operator switches strategy. It never affects results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


SLICE_ROWS = StrategyThreshold("spark.fleetfit.sliceRows", 200_000)
TASK_ROWS = StrategyThreshold("spark.fleetfit.taskRows", 500_000)
CORE_FRAMES = StrategyThreshold("spark.fleetfit.coreFrames", 1_000_000)
JOIN_MACHINES = StrategyThreshold("spark.fleetfit.joinMachines", 1_024)
SHARD_MACHINES = StrategyThreshold("spark.fleetfit.shardMachines", 100_000)
LANE_PAIRS = StrategyThreshold("spark.fleetfit.lanePairs", 2_000_000)
BROADCAST_SPLITS = StrategyThreshold("spark.fleetfit.broadcastSplits", 100_000)
BUCKET_BYTES = StrategyThreshold("spark.fleetfit.bucketBytes", 16 * 1024 * 1024)
RANGE_ROWS = StrategyThreshold("spark.fleetfit.rangeRows", 1_000_000)
CONCURRENT_ACTIONS = StrategyThreshold("spark.fleetfit.concurrentActions", 16)


def build_session(
    app_name: str = "fleetfit", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for these jobs, overridden by ``settings``."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def set_default(spark: SparkSession, setting: str, value: int) -> None:
    """Set a config value that Spark reads at execution time, unless it is already set."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where Spark cannot choose one adaptively.

    Uses the session's setting. If it is unset, a local session uses one partition per core.
    """
    sc = spark.sparkContext
    if spark.conf.get(PARTITIONS_SETTING, None) is None and sc.master.startswith(
        "local"
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (``spark.checkpoint.dir``).

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by all executors"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetfit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/fleetfit-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent Spark actions concurrently so none waits on another's straggler tasks."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(
        min(CONCURRENT_ACTIONS.of(spark), max_workers or len(items))
    ) as thread_pool:
        # Wrap each submission separately so it gets its own copy of the caller's job group and tags.
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    return map_concurrently(spark, lambda action: action(), actions)
