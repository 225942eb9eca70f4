"""Jobs that compute load and utilisation metrics for VMs, hosts and pools."""

from pyspark.sql import DataFrame, SparkSession

from fleetfit.functions.resources import (
    FREE,
    HIGH_LOAD_THRESHOLD,
    LOW_LOAD_THRESHOLD,
    expand_per_resource,
)
from fleetfit.operators import load
from fleetfit.sources.workspace import DataLocation, Workspace


def host_utilization(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Return each host's CPU, RAM and disk utilisation and its bottleneck resource."""
    hosts = Workspace(spark, data_dir, out_dir).table("hosts")
    host_metrics = load.with_host_bottleneck(load.host_utilization(hosts))
    return host_metrics.select(
        "host_id", "pool_id", *expand_per_resource("util_$r"), "in_use", "bottleneck"
    )


def classify_host_load(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Flag the hosts that are above the high or below the low threshold in any resource."""
    hosts = load.classify_host_load(
        Workspace(spark, data_dir, out_dir).table("hosts"), low, high
    )
    return hosts.select("host_id", "pool_id", "state", "overloaded", "underloaded")


def vm_load(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Recompute each VM's free capacity and state from its tasks, and flag stale counters."""
    tables = Workspace(spark, data_dir, out_dir)
    vms = load.vm_load(tables.table("vms"), tables.table("tasks"))
    return vms.select("vm_id", "n_tasks", "state", *FREE, "drifted")


def host_load(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Recompute each host's free capacity and state from its active VMs, and flag stale counters."""
    tables = Workspace(spark, data_dir, out_dir)
    hosts = load.host_load(tables.table("hosts"), tables.table("vms"))
    return hosts.select("host_id", "active_vms", "state", *FREE, "drifted")


def fleet_bottleneck(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Return each pool's overall utilisation and its bottleneck resource."""
    return load.fleet_bottleneck(Workspace(spark, data_dir, out_dir).table("hosts"))


def fleet_load_rollup(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Aggregate load from tasks through VMs and hosts to pools, ignoring stored counters."""
    return load.fleet_load_rollup(
        Workspace(spark, data_dir, out_dir).inventory(), low, high
    )
