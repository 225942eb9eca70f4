"""Historical reports on user, task and host activity, built from the logs."""

from pyspark.sql import DataFrame, SparkSession

from fleetfit.functions.resources import HIGH_LOAD_THRESHOLD, expand_per_resource
from fleetfit.operators import host_log, metering, task_reports, usage, usage_reports
from fleetfit.operators.reconciliation import (
    build_correction_events,
    reconcile_reservations,
)
from fleetfit.runtime import materialize
from fleetfit.sources.workspace import DataLocation, Workspace


def task_outcomes(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Match each task submission to its end event and compute outcome, turnaround and delay."""
    return usage.task_outcomes(Workspace(spark, data_dir, out_dir).table("task_events"))


def task_turnaround_percentiles(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Estimate the median and tail turnaround of finished tasks per hour of submission."""
    tables = Workspace(spark, data_dir, out_dir)
    return task_reports.compute_turnaround_percentiles(tables.table("task_events"))


def fleet_demand_peaks(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Compute hourly peak concurrent demand across all users, for fleet capacity planning."""
    return task_reports.fleet_demand_peaks(
        Workspace(spark, data_dir, out_dir).table("task_events")
    )


def lost_work_report(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Report each user's work lost to VM failures, and how much is still recorded as open."""
    tables = Workspace(spark, data_dir, out_dir)
    return task_reports.summarize_lost_work(
        tables.table("vm_events"), tables.table("task_events")
    )


def usage_daily_profile(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Aggregate irregular usage samples into daily time-weighted means and peaks."""
    tables = Workspace(spark, data_dir, out_dir)
    return usage_reports.usage_daily_profile(tables.table("usage_samples"))


def usage_percentiles(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Estimate the median and tail usage per user and resource."""
    tables = Workspace(spark, data_dir, out_dir)
    return usage_reports.usage_percentiles(tables.table("usage_samples"))


def user_demand_vs_capacity(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Find users whose VM capacity is over- or under-provisioned relative to their demand."""
    tables = Workspace(spark, data_dir, out_dir)
    return usage_reports.demand_vs_capacity(
        tables.table("vms"), tables.table("usage_samples")
    )


def host_overload_episodes(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Extract overload episodes from the host reservation log, with start, end and peak."""
    tables = Workspace(spark, data_dir, out_dir)
    return host_log.find_overload_episodes(
        tables.table("host_events"), tables.table("hosts"), high
    )


def active_host_hours(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Compute active host hours and the number of host activations per pool and day."""
    tables = Workspace(spark, data_dir, out_dir)
    return host_log.active_host_hours(
        tables.table("host_events"), tables.table("hosts")
    )


def reservation_metering(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Meter the host capacity reserved by each user's VMs per day, in resource hours."""
    tables = Workspace(spark, data_dir, out_dir)
    spans = materialize(
        metering.build_reservation_spans(
            tables.table("host_events"), tables.table("vms")
        )
    )
    with tables.publish() as draft:
        draft.write(
            replace={
                "reserved_hours": metering.compute_daily_reserved_hours(spans),
                "unowned_reservations": spans.where("user_id IS NULL").drop("user_id"),
            }
        )
    return tables.table("reserved_hours")


def reservation_reconciliation(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Find leaked and missing reservations in the host log, and write correction events.

    The log itself is not modified. Each run fully overwrites ``reservation_corrections``.
    """
    tables = Workspace(spark, data_dir, out_dir)
    host_events = tables.table("host_events")
    vms = tables.table("vms")
    with tables.publish() as draft:
        findings = draft.replace(
            "reservation_findings", reconcile_reservations(host_events, vms)
        )
        draft.replace(
            "reservation_corrections", build_correction_events(findings, host_events)
        )
    return findings.select(
        "host_id", "vm_id", "finding", "opened_at", *expand_per_resource("excess_$r")
    )


def vm_migration_history(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Reconstruct VM migrations from the host log, and flag those that are immediately reversed."""
    return host_log.build_migration_history(
        Workspace(spark, data_dir, out_dir).table("host_events")
    )


def woken_vms_estimate(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Estimate how many distinct VMs reserved capacity in each pool, per day and trailing week."""
    tables = Workspace(spark, data_dir, out_dir)
    return host_log.estimate_distinct_allocated_vms(
        tables.table("host_events"), tables.table("hosts")
    )
