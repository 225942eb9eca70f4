"""Backtest the effect of responding to load alerts against a historical host log.

The log is replayed with the migrations that the alerts would have triggered. The same batch
reports then run on both the original log and the replayed one.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    HIGH_LOAD_THRESHOLD,
    LOW_LOAD_THRESHOLD,
    RESOURCES,
)
from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.functions.times import EPOCH
from fleetfit.operators.alert_response import (
    respond_to_alerts,
    remap_events_to_current_hosts,
    compute_load_deltas,
)
from fleetfit.operators.host_log import (
    compute_busy_and_overloaded_hours,
    load_alerts,
    get_reservation_deltas,
)
from fleetfit.operators.migration import Fleet
from fleetfit.partitioning.joins import skew_join
from fleetfit.runtime import materialize, new_scratch_path, run_concurrently

RESPONSE_INTERVAL = timedelta(days=3)
_EVENT_COLUMNS = ["seq", "ts", "host_id", "vm_id", "kind", *RESOURCES]
# Migrations sort before all events with the same timestamp, which belong to the next period.
_MIGRATION_SEQ = -(2**63) + 1


def backtest_alert_responses(
    host_events: DataFrame,
    hosts: DataFrame,
    interval: timedelta = RESPONSE_INTERVAL,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Compare busy and overloaded host hours per pool with alerts ignored (baseline) and handled.

    Time is split into epoch-aligned periods of length ``interval``, matching the streaming job's
    trigger. :func:`respond_to_alerts` runs once at the end of each period that ends within the log,
    so no migration depends on later events. Any VM in the log can be migrated. ``n_alerts`` and
    ``n_moves`` refer to this managed scenario. The backtest ends at the last event across all
    pools, and pools without activity report zeros.
    """
    if interval < timedelta(seconds=1):
        raise ValueError("answers must be at least a second apart")
    host_pools = hosts.select("host_id", "pool_id")
    reservation_events = get_reservation_deltas(host_events, *RESOURCES).select(
        *_EVENT_COLUMNS
    )
    log, period_ends, log_end = _partition_by_period(
        skew_join(reservation_events, host_pools, ["host_id"], "semi"), interval
    )
    # Replay rounds run sequentially and leave cores idle, so compute the baseline concurrently.
    managed_log, baseline_hours = run_concurrently(
        hosts.sparkSession,
        lambda: _replay_with_migrations(
            log, period_ends, Fleet(hosts, None), low, high
        ),
        lambda: materialize(
            compute_busy_and_overloaded_hours(log, hosts, log_end, high)
        ),
    )
    alerts, managed_hours = run_concurrently(
        hosts.sparkSession,
        lambda: load_alerts(managed_log, hosts, low, high).where(
            f"seq <> {_MIGRATION_SEQ}"
        ),
        lambda: compute_busy_and_overloaded_hours(managed_log, hosts, log_end, high),
    )
    counts = alerts.selectExpr("host_id", "1 AS n_alerts", "0 AS n_moves").unionByName(
        managed_log.where("n_moves > 0").selectExpr(
            "host_id", "0 AS n_alerts", "n_moves"
        )
    )
    totals = to_aliased_columns(n_alerts="sum(n_alerts)", n_moves="sum(n_moves)")
    report = host_pools.join(counts.groupBy("host_id").agg(*totals), "host_id", "left")
    report = report.groupBy("pool_id").agg(*totals)
    scenarios = {"baseline": baseline_hours, "managed": managed_hours}
    metrics = ("busy_hours", "overloaded_hours")
    for scenario, hours in scenarios.items():
        hours = hours.withColumnsRenamed(
            {name: f"{name}_{scenario}" for name in metrics}
        )
        report = report.join(hours, "pool_id", "left")
    metric_columns = (
        f"{name}_{scenario}" for name in metrics for scenario in scenarios
    )
    return report.fillna(0).select("pool_id", "n_alerts", "n_moves", *metric_columns)


def _partition_by_period(
    events: DataFrame, interval: timedelta
) -> tuple[DataFrame, dict[int, str | None], str]:
    """Write the events partitioned by ``period`` and read them back.

    Also returns SQL for each period's end (None if the log stops earlier) and for the log's end.
    """
    spark = events.sparkSession
    interval_seconds = int(interval.total_seconds())
    elapsed = f"(ts - {EPOCH})"
    interval_expr = f"INTERVAL {interval_seconds} SECONDS"
    # Interval division is much faster than decimal division, but truncates towards zero, which
    # rounds up before 1970.
    quotient = f"({elapsed} DIV {interval_expr})"
    events = with_column_exprs(
        events,
        period=f"{quotient} - int(ts < {EPOCH} AND {quotient} * {interval_expr} > {elapsed})",
    )
    path = new_scratch_path(spark)
    events.write.partitionBy("period").parquet(path)
    log = spark.read.schema(events.schema).parquet(path)
    periods = sorted(
        log.groupBy("period").agg(*to_aliased_columns(last="string(max(ts))")).collect()
    )
    if not periods:
        return log, {}, EPOCH
    period_ends = {
        n: f"({EPOCH} + INTERVAL {(n + 1) * interval_seconds} SECONDS)"
        for n, _ in periods
    }
    return (
        log,
        period_ends | {periods[-1].period: None},
        f"TIMESTAMP_NTZ '{periods[-1].last}'",
    )


def _replay_with_migrations(
    log: DataFrame,
    period_ends: dict[int, str | None],
    fleet: Fleet,
    low: float,
    high: float,
) -> DataFrame:
    """Remap each event to its VM's host at the time, adding an event per host a round affects."""
    batches = [log.limit(0)]
    migration_events = []
    allocations = None
    for period, end in period_ends.items():
        events = remap_events_to_current_hosts(
            log.where(f"period = {period}").select(*_EVENT_COLUMNS), allocations
        )
        batches.append(events if allocations is None else _stored(events))
        if end is None:
            break
        response = respond_to_alerts(batches[-1], allocations, fleet, low, high)
        allocations = _stored(response.claims)
        load_deltas = compute_load_deltas(response._replace(claims=allocations))
        migration_events.append(
            with_column_exprs(
                load_deltas,
                seq=str(_MIGRATION_SEQ),
                ts=end,
                vm_id="NULL",
                kind="'ALLOCATE'",
            )
        )
    replayed = reduce(
        DataFrame.union,
        (batch.selectExpr(*_EVENT_COLUMNS, "0L AS n_moves") for batch in batches),
    )
    return (
        replayed.unionByName(materialize(reduce(DataFrame.union, migration_events)))
        if migration_events
        else replayed
    )


def _stored(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading back.

    A checkpoint would propagate the plan's size estimate, which every round raises to a power.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
