"""Monitor host load in a stream: emit alerts, or respond to them by migrating VMs."""

from datetime import timedelta

from pyspark.sql import DataFrame

from fleetfit.functions.resources import HIGH_LOAD_THRESHOLD, LOW_LOAD_THRESHOLD
from fleetfit.functions.sql import with_column_exprs
from fleetfit.operators.alert_response import (
    ALLOCATION_KEYS,
    IS_OPEN_ALLOCATION,
    respond_to_alerts,
    remap_events_to_current_hosts,
)
from fleetfit.operators.host_log import compute_closing_loads, load_alerts
from fleetfit.operators.migration import Fleet
from fleetfit.partitioning.joins import skew_join
from fleetfit.runtime import materialize
from fleetfit.sources.store import filter_matching_rows
from fleetfit.streaming.ordered_log import MAX_DELAY, Change, OrderedLog, Past, Step

_POOL_KEY_SQL = "concat('pool ', pool_id)"


def stream_load_alerts(
    hosts: DataFrame,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
    max_delay: timedelta = MAX_DELAY,
) -> OrderedLog:
    """Emit overload and underload alerts from host events, keeping each host's load as state."""

    def process_batch(events: DataFrame, previous: Past) -> Step:
        loads = previous.state("loads", among=events.select("host_id"))
        changes = {"loads": Change(compute_closing_loads(events, loads), ["host_id"])}
        return Step(load_alerts(events, hosts, low, high, loads), changes)

    return OrderedLog("load_alerts", process_batch, max_delay)


def stream_alert_rebalancing(
    hosts: DataFrame,
    vms: DataFrame,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
    max_delay: timedelta = MAX_DELAY,
) -> OrderedLog:
    """Run overload relief and consolidation on each batch's alerts, carrying placements forward.

    Hosts start empty and are updated from the log. Every batch of finalized events gets one round
    of :func:`respond_to_alerts`, so the trigger interval determines the response latency.

    The state holds every open or migrated allocation with its current host, keyed by pool.
    Migrations never cross pools, so a round reads only the pools that its events reference, and
    writes only changed rows. A VM that also has an allocation in another pool must not be migrated;
    a second state table, keyed by VM, identifies those VMs.
    """

    def process_batch(events: DataFrame, previous: Past) -> Step:
        pools = materialize(
            _with_pool(events.select("host_id"), hosts).select("pool").distinct()
        )
        fleet = Fleet(
            filter_matching_rows(
                with_column_exprs(hosts, pool=_POOL_KEY_SQL), pools
            ).drop("pool"),
            vms,
        )
        if (before := previous.state("claims", among=pools)) is not None:
            before = materialize(before)
            vm_pools = previous.state(
                "holdings", among=_get_migration_candidates(events, before)
            )
            pinned_vms = skew_join(vm_pools, pools, ["pool"], "anti")
            fleet = Fleet(fleet.hosts, vms.join(pinned_vms, "vm_id", "anti"))
        allocations = None if before is None else before.drop("pool")
        responses, after = respond_to_alerts(events, allocations, fleet, low, high)
        after = materialize(_with_pool(after, hosts))
        before = after.limit(0) if before is None else before.select(*after.columns)
        changes = {
            "claims": _diff_rows(before, after, ["pool", *ALLOCATION_KEYS]),
            "holdings": _diff_rows(
                _get_open_claim_pools(before),
                _get_open_claim_pools(after),
                ["vm_id", "pool"],
            ),
        }
        return Step(responses, changes)

    return OrderedLog("alert_answers", process_batch, max_delay)


def _with_pool(df: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add a string ``pool`` key for each row's host. Each unknown host gets its own key."""
    joined = skew_join(
        df, hosts.selectExpr("host_id", f"{_POOL_KEY_SQL} AS pool"), ["host_id"]
    )
    return with_column_exprs(joined, pool="coalesce(pool, concat('host ', host_id))")


def _get_migration_candidates(events: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the VMs that a round might migrate: those on a host affected by its events."""
    affected_hosts = (
        remap_events_to_current_hosts(events, allocations).select("host_id").distinct()
    )
    colocated = skew_join(allocations, affected_hosts, ["host_id"], "semi")
    return colocated.select("vm_id").union(events.select("vm_id"))


def _get_open_claim_pools(allocations: DataFrame) -> DataFrame:
    return allocations.where(IS_OPEN_ALLOCATION).select("vm_id", "pool").distinct()


def _diff_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> Change:
    """Diff two sets of rows into upserts and deletes. The first key is the table's lookup key."""
    return Change(
        after.subtract(before), keys, before.join(after, keys, "anti"), by=keys[:1]
    )
