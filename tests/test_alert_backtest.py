"""Test the alert response backtest against hand-computed scenarios and an event log replay."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest

from fleetfit.functions.resources import RESOURCES
from fleetfit.operators.alert_response import (
    respond_to_alerts,
    remap_events_to_current_hosts,
)
from fleetfit.operators.migration import Fleet
from fleetfit.plans.rebalancing import periodic_rebalancing_backtest
from tests.tables import event, make_df, host, read_rows, values, write_tables


def compute_hours_from_events(data_dir):
    """Compute busy and overloaded hours per pool by replaying each host's events."""
    hosts = {row["host_id"]: row for row in read_rows(data_dir, "hosts")}
    logs = defaultdict(list)
    for row in read_rows(data_dir, "host_events"):
        size, sign = [row[r] for r in RESOURCES], {"ALLOCATE": 1, "FREE": -1}.get(
            row["kind"]
        )
        if sign and None not in size and row["host_id"] in hosts:
            logs[row["host_id"]].append((row["ts"], [sign * amount for amount in size]))
    last_event = max(map(max, logs.values()))
    busy = Counter()
    overloaded = Counter()
    for host_id, log in logs.items():
        pool, load = hosts[host_id]["pool_id"], np.zeros(3)
        capacity = [hosts[host_id][r] for r in RESOURCES]
        for (start_ts, delta), (end_ts, _) in pairwise([*sorted(log), last_event]):
            load, hours = load + delta, (end_ts - start_ts).total_seconds() / 3600
            busy[pool] += hours * load.any()
            overloaded[pool] += hours * any(
                c > 0 and n / c > 0.9 for n, c in zip(load, capacity)
            )
    return busy, overloaded


@pytest.mark.parametrize("last_hour", [10, 70])
def test_migration_resolves_overload_regardless_of_log_duration(
    spark, tmp_path, last_hour
):
    def make_host_event(seq, kind, vm_id, size, hour):
        return event(seq, kind, size, minute=60 * hour, host_id=1, vm_id=vm_id)

    log = [
        make_host_event(1, "ALLOCATE", 1, 6, hour=0),
        make_host_event(2, "ALLOCATE", 2, 4, hour=1),
        make_host_event(3, "FREE", 2, 4, hour=6),
        make_host_event(4, "FREE", 1, 6, hour=last_hour),
        make_host_event(5, "ATTACH", 1, 6, hour=99),
    ]
    hosts = [host(1, 10), host(2, 10), host(3, 10, pool=2)]
    data_dir = write_tables(tmp_path, host_events=log + log[1:2], hosts=hosts)
    # VM 2 migrates to host 2 at hour 2, so its FREE event at hour 6 empties that host.
    assert values(periodic_rebalancing_backtest(spark, data_dir, every_hours=2)) == [
        (1, 3, 1, last_hour, last_hour + 4, 5.0, 1.0),
        (2, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_baseline_matches_log_replay_and_managed_differs_only_with_migrations(
    tight_spark, odd_dir
):
    busy, overloaded = compute_hours_from_events(odd_dir)
    report = periodic_rebalancing_backtest(
        tight_spark, odd_dir, every_hours=48
    ).collect()
    pools = {row["pool_id"] for row in read_rows(odd_dir, "hosts")}
    assert sorted(row.pool_id for row in report) == sorted(pools)
    for row in report:
        baseline = row.busy_hours_baseline, row.overloaded_hours_baseline
        assert baseline == pytest.approx((busy[row.pool_id], overloaded[row.pool_id]))
        assert row.n_moves or baseline == (
            row.busy_hours_managed,
            row.overloaded_hours_managed,
        )


def test_single_timestamp_log_has_alerts_but_zero_hours(spark, tmp_path):
    log = [event(1, "ALLOCATE", 10, host_id=1, vm_id=1)]
    data_dir = write_tables(tmp_path, host_events=log, hosts=[host(1, 10)])
    assert values(periodic_rebalancing_backtest(spark, data_dir)) == [
        (1, 1, 0, 0.0, 0.0, 0.0, 0.0)
    ]


def test_alert_response_without_vm_table_skips_vms_on_multiple_hosts(spark):
    allocations = [(1, 1, 4), (2, 1, 6), (1, 3, 1)]
    log = [
        event(seq, "ALLOCATE", size, vm_id=vm_id, host_id=host_id)
        for seq, (vm_id, host_id, size) in enumerate(allocations)
    ]
    hosts = make_df(spark, "hosts", [host(1, 10), host(2, 10), host(3, 10, pool=2)])
    responses, placements = respond_to_alerts(
        make_df(spark, "host_events", log), None, Fleet(hosts, None)
    )
    assert values(responses, "source_id", "outcome", "vm_id", "target_id") == [
        (1, "MOVED", 2, 2)
    ]
    assert values(placements, "vm_id", "logged_host_id", "host_id") == [
        (1, 1, 1),
        (1, 3, 3),
        (2, 1, 2),
    ]


def test_remapping_skips_join_for_already_remapped_events(spark):
    log = make_df(spark, "host_events", [event(1, "FREE", 6, vm_id=2, host_id=1)])
    placements = spark.sql("SELECT 2L AS vm_id, 1L AS logged_host_id, 2L AS host_id")
    remapped_df = remap_events_to_current_hosts(log, placements)
    assert values(remapped_df, "logged_host_id", "host_id") == [(1, 2)]
    assert remap_events_to_current_hosts(remapped_df, placements) is remapped_df


def test_unix_epoch_is_a_regular_period_boundary(spark, tmp_path):
    event_specs = [("ALLOCATE", 1, 6, -2), ("ALLOCATE", 2, 4, -1), ("FREE", 2, 4, 1)]
    log = [
        event(seq, kind, size, host_id=1, vm_id=vm_id)
        | {"ts": datetime(1970, 1, 1) + timedelta(hours=hour)}
        for seq, (kind, vm_id, size, hour) in enumerate(event_specs)
    ]
    data_dir = write_tables(tmp_path, host_events=log, hosts=[host(1, 10), host(2, 10)])
    report = periodic_rebalancing_backtest(spark, data_dir, every_hours=2)
    assert values(
        report, "n_moves", "overloaded_hours_baseline", "overloaded_hours_managed"
    ) == [(1, 2.0, 1.0)]
