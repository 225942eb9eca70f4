"""Reports built from the log of host capacity reservations and releases. All hosts start empty."""

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    HIGH_LOAD_THRESHOLD,
    LOW_LOAD_THRESHOLD,
    RESOURCES,
    all_resources,
    any_resource,
    expand_per_resource,
    max_across_resources,
    overloaded,
    named_resource_exprs,
    capacity_ratio,
    underloaded,
)
from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.functions.times import (
    end_of_day,
    day_of,
    exact_seconds_between,
    start_of_day,
    seconds_between,
)
from fleetfit.partitioning.joins import skew_join
from fleetfit.partitioning.timeline import Timeline, position, previous, running_total
from fleetfit.runtime import materialize

# HyperLogLog sketches use 2^15 buckets, for a standard error of about 0.5%.
HLL_LG_CONFIG_K = 15

_LOAD_MEASURES = {
    f"load_{resource}": running_total(f"step_{resource}") for resource in RESOURCES
}
_UTILISATION = capacity_ratio("load_$r")


def get_reservation_deltas(host_events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ALLOCATE and FREE events with no null amounts, as signed ``step_<r>`` deltas."""
    valid_events = host_events.where(
        f"kind IN ('ALLOCATE', 'FREE') AND {all_resources('$r IS NOT NULL')}"
    )
    delta_exprs = expand_per_resource("IF(kind = 'ALLOCATE', $r, -$r) AS step_$r")
    return valid_events.selectExpr(
        "seq", "ts", "host_id", "vm_id", "kind", *delta_exprs, *extra_columns
    )


def _join_hosts(df: DataFrame, hosts: DataFrame) -> DataFrame:
    return skew_join(df, hosts, ["host_id"], "inner")


def _compute_running_loads(
    host_events: DataFrame, hosts: DataFrame, host_timeline: Timeline
) -> DataFrame:
    deltas = _join_hosts(get_reservation_deltas(host_events).drop("vm_id"), hosts)
    return host_timeline.scan(deltas, distinct=True, **_LOAD_MEASURES)


def load_alerts(
    host_events: DataFrame,
    hosts: DataFrame,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
    opening_loads: DataFrame | None = None,
) -> DataFrame:
    """Emit OVERLOADED if an ALLOCATE leaves a host above ``high``, UNDERLOADED if a FREE leaves it below ``low``.

    Repeats are not suppressed. ``opening_loads`` comes from :func:`compute_closing_loads` on earlier events.
    """
    hosts = hosts.select("host_id", *RESOURCES)
    opening_expr = "0"
    if opening_loads is not None:
        renamed = opening_loads.selectExpr(
            "host_id", *expand_per_resource("load_$r AS opening_$r")
        )
        hosts = hosts.join(renamed, "host_id", "left")
        opening_expr = "coalesce(opening_$r, 0)"
    loads = _compute_running_loads(
        host_events, hosts, Timeline.of(host_events, ["host_id"])
    )
    loads = with_column_exprs(
        loads,
        **named_resource_exprs("util_$r", capacity_ratio(f"{opening_expr} + load_$r")),
    )
    alert_expr = f"""CASE WHEN kind = 'ALLOCATE' AND {overloaded(high, "util_$r")} THEN 'OVERLOADED'
                WHEN kind = 'FREE' AND {underloaded(low, "util_$r")} THEN 'UNDERLOADED' END"""
    alerts = with_column_exprs(loads, alert=alert_expr).where("alert IS NOT NULL")
    return alerts.select(
        "seq", "host_id", "ts", "alert", *expand_per_resource("util_$r")
    )


def compute_closing_loads(
    host_events: DataFrame, opening_loads: DataFrame | None = None
) -> DataFrame:
    """Compute each host's ``load_<r>`` after applying the events."""
    deltas = (
        get_reservation_deltas(host_events)
        .distinct()
        .selectExpr("host_id", *expand_per_resource("step_$r AS load_$r"))
    )
    if opening_loads is not None:
        deltas = deltas.unionByName(opening_loads)
    return deltas.groupBy("host_id").agg(
        *to_aliased_columns(**named_resource_exprs("load_$r", "sum(load_$r)"))
    )


def find_overload_episodes(
    host_events: DataFrame, hosts: DataFrame, high: float = HIGH_LOAD_THRESHOLD
) -> DataFrame:
    """Return one row per continuous overload period, from its start event to its end event."""
    host_timeline = Timeline.of(host_events, ["host_id"])
    events = _compute_running_loads(
        host_events, hosts.select("host_id", *RESOURCES), host_timeline
    ).selectExpr(
        "host_id",
        "ts",
        "seq",
        f"{max_across_resources(_UTILISATION)} AS util",
        f"{overloaded(high, _UTILISATION)} AS is_over",
        f"{overloaded(high, capacity_ratio('load_$r - step_$r'))} AS was_over",
    )
    events = host_timeline.scan(
        events.where("is_over OR was_over"),
        last_start=previous("IF(was_over, NULL, seq)"),
    )
    return events.groupBy(
        "host_id", *to_aliased_columns(start_seq="IF(was_over, last_start, seq)")
    ).agg(
        *to_aliased_columns(
            started_at="min(ts)",
            ended_at="max(ts) FILTER (WHERE NOT is_over)",
            n_events="count_if(is_over)",
            peak_util="max(util)",
        )
    )


def compute_busy_and_overloaded_hours(
    host_events: DataFrame,
    hosts: DataFrame,
    end_ts_expr: str,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Sum host ``busy_hours`` and ``overloaded_hours`` per pool with events, up to ``end_ts_expr``.

    Entering a state adds the remaining time and leaving it subtracts the time remaining then, which
    avoids pairing each event with the next.
    """

    def build_hours_expr(in_state: str, was_in_state: str) -> str:
        transition = f"int({in_state}) - int({was_in_state})"
        total_seconds = f"sum(({transition}) * {exact_seconds_between('ts', end_ts_expr)}) FILTER (WHERE {transition} <> 0)"
        return f"coalesce(double({total_seconds}), 0) / 3600"

    hosts = hosts.select("host_id", "pool_id", *RESOURCES)
    loads = _compute_running_loads(
        host_events, hosts, Timeline.of(host_events, ["host_id"])
    )
    was_overloaded = overloaded(high, capacity_ratio("load_$r - step_$r"))
    return loads.groupBy("pool_id").agg(
        *to_aliased_columns(
            busy_hours=build_hours_expr(
                any_resource("load_$r <> 0"), any_resource("load_$r <> step_$r")
            ),
            overloaded_hours=build_hours_expr(
                overloaded(high, _UTILISATION), was_overloaded
            ),
        )
    )


def active_host_hours(host_events: DataFrame, hosts: DataFrame) -> DataFrame:
    """Compute busy host-hours, wakeups and peak busy hosts for each pool and day of the log."""
    deltas = get_reservation_deltas(host_events).drop("vm_id", "kind")
    deltas = _join_hosts(deltas, hosts.select("host_id", "pool_id"))
    transitions = materialize(
        _find_busy_transitions(deltas, Timeline.of(host_events, ["host_id"], ["ts"]))
    )

    pool_day_keys = ["pool_id", "day"]
    pool_timeline = Timeline.of(transitions, pool_day_keys, ["ts"])
    transitions_by_ts = pool_timeline.gather(transitions).groupBy(*pool_day_keys, "ts")
    transitions_by_ts = transitions_by_ts.agg(
        *to_aliased_columns(flip="sum(flip)", wakeups="count_if(flip > 0)")
    )
    daily_stats = (
        pool_timeline.scan(transitions_by_ts, rise=running_total("flip"))
        .groupBy(*pool_day_keys)
        .agg(
            *to_aliased_columns(
                net="sum(flip)",
                wakeups="sum(wakeups)",
                extra_s=f"sum(int(flip) * {exact_seconds_between('ts', end_of_day('day'))})",
                top=f"IF(min(ts) = {start_of_day('day')}, max(rise), greatest(max(rise), 0))",
            )
        )
    )

    daily_stats = (
        _build_pool_date_spine(host_events, hosts)
        .join(daily_stats, pool_day_keys, "left")
        .fillna(0)
    )
    daily_stats = with_column_exprs(
        daily_stats, before="sum(net) OVER (PARTITION BY pool_id ORDER BY day) - net"
    )
    return daily_stats.selectExpr(
        *pool_day_keys,
        "double(before * 86400 + extra_s) / 3600 AS busy_hours",
        "wakeups",
        "before + top AS peak_busy_hosts",
    )


def _build_pool_date_spine(host_events: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return one row per pool and day, from the first to the last event date across known hosts."""
    date_ranges = get_reservation_deltas(host_events).groupBy("host_id")
    date_ranges = date_ranges.agg(
        *to_aliased_columns(since=day_of("min(ts)"), until=day_of("max(ts)"))
    )
    calendar = date_ranges.join(hosts.select("host_id"), "host_id").selectExpr(
        "struct(min(since) AS start, datediff(max(until), min(since)) AS span)"
    )
    pools = hosts.select("pool_id").distinct().withColumn("calendar", calendar.scalar())
    pool_days = with_column_exprs(pools, later="explode(sequence(0, calendar.span))")
    return pool_days.selectExpr("pool_id", "date_add(calendar.start, later) AS day")


def _find_busy_transitions(deltas: DataFrame, host_timeline: Timeline) -> DataFrame:
    """Return the timestamps at which a host becomes busy (``flip`` 1) or idle (-1)."""
    deltas_by_ts = (
        host_timeline.gather(deltas).distinct().groupBy("host_id", "pool_id", "ts")
    )
    deltas_by_ts = deltas_by_ts.agg(
        *to_aliased_columns(**named_resource_exprs("step_$r", "sum(step_$r)"))
    )
    transition_expr = f"bigint({any_resource('load_$r <> 0')}) - bigint({any_resource('load_$r <> step_$r')})"
    transitions = with_column_exprs(
        host_timeline.scan(deltas_by_ts, **_LOAD_MEASURES),
        day=day_of("ts"),
        flip=transition_expr,
    )
    return transitions.where("flip <> 0").select("pool_id", "day", "ts", "flip")


def build_migration_history(host_events: DataFrame) -> DataFrame:
    """Return each ALLOCATE that changes a VM's host, with ``bounced`` set if it reverses the last move."""
    allocations = host_events.where("kind = 'ALLOCATE'")
    allocations = allocations.selectExpr("seq", "vm_id", "ts", "host_id AS target_id")
    vm_timeline = Timeline.of(host_events, ["vm_id"])
    placements = vm_timeline.scan(
        allocations, distinct=True, source_id=previous("target_id")
    )
    moves = vm_timeline.scan(
        placements.where("source_id <> target_id"),
        move_no=position(),
        last_ts=previous("ts"),
        last_source=previous("source_id"),
    )
    return moves.selectExpr(
        "seq",
        "vm_id",
        "ts",
        "source_id",
        "target_id",
        "move_no",
        f"{seconds_between('last_ts', 'ts')} AS since_last_s",
        "target_id <=> last_source AS bounced",
    )


def estimate_distinct_allocated_vms(
    host_events: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Estimate daily and trailing 7-day distinct allocated VMs for each pool and day with an allocation.

    Each day is aggregated into one HyperLogLog sketch, and a trailing week merges seven sketches.
    """
    allocations = host_events.where("kind = 'ALLOCATE'")
    allocations = allocations.selectExpr(
        "seq", "host_id", "vm_id", f"{day_of('ts')} AS day"
    )
    daily_sketches = (
        _join_hosts(allocations.distinct(), hosts.select("host_id", "pool_id"))
        .groupBy("pool_id", "day")
        .agg(
            *to_aliased_columns(
                n="count(*)", sketch=f"hll_sketch_agg(vm_id, {HLL_LG_CONFIG_K})"
            )
        )
    )
    trailing_sketches = with_column_exprs(
        with_column_exprs(daily_sketches, ago="explode(sequence(0, 6))"),
        day="date_add(day, ago)",
    )
    estimates = trailing_sketches.groupBy("pool_id", "day").agg(
        *to_aliased_columns(
            n_allocations="max(n) FILTER (WHERE ago = 0)",
            vms_day="max(hll_sketch_estimate(sketch)) FILTER (WHERE ago = 0)",
            vms_week="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )
    return estimates.where("n_allocations IS NOT NULL")
