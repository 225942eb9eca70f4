"""Compare the executor-side planners with brute force on far more fleets than Spark tests allow."""

import random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfit.functions.resources import FREE, RESOURCES
from fleetfit.kernels import backlog, packing, rack, sweeps
from tests import brute_force
from tests.tables import host, request, task, vm

fleet_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
seeds = st.integers(0, 2**32)


@pytest.fixture(autouse=True, scope="module", params=[1, rack.PROBE_LENGTH])
def probe_length(request):
    """Vary the probe length. A length of 1 makes even small racks use the vectorised scan."""
    with patch.object(rack, "PROBE_LENGTH", request.param):
        yield


def fields(rows, *names):
    return [tuple(row[name] for name in names) for row in rows]


def random_size(rng, choices):
    return tuple(rng.choices(choices, k=3))


def random_fleet(seed):
    rng = random.Random(seed)
    states = ["ACTIVE"] * 5 + ["IDLE", "IDLE", "DEAD", "other"]
    hosts = []
    for n in rng.sample(range(30), rng.randint(1, 30)):
        size = (20, 20, 20) if rng.random() < 0.8 else random_size(rng, [0, 10, 20])
        free = rng.choice(
            [(level, level, level + 1) for level in (-2, 1, 5, 7, 9, 14, 19)]
        )
        hosts.append(host(n, size, free, rng.choice(states)))
    vms = [
        vm(
            n,
            random_size(rng, [2, 2, 3, 3, 3, 4, 9, 0, -1]),
            rng.choice(hosts)["host_id"],
        )
        | {"state": rng.choice(states)}
        for n in range(rng.randint(1, 50))
    ]
    return hosts, vms, fields(hosts, "host_id", "state", *RESOURCES, *FREE)


def iter_hosted_vms(vms, *states):
    matching_vms = [
        vm | {"busy": vm["state"] == "ACTIVE"} for vm in vms if vm["state"] in states
    ]
    return iter(fields(matching_vms, "host_id", "vm_id", "busy", *RESOURCES))


@fleet_settings
@given(seeds)
def test_request_reservation_matches_brute_force(seed):
    hosts, _, host_rows = random_fleet(seed)
    rng = random.Random(seed)
    requests = [request(n, random_size(rng, [0, 1, 2, 5, 9, 18])) for n in range(60)]
    placements = packing.reserve_in_order(
        host_rows, iter(fields(requests, "request_id", *RESOURCES)), 0.9
    )
    expected = brute_force.vm_placement_reserving(hosts, requests)
    assert list(placements) == [(row[0], *row[2:]) for row in expected]


@fleet_settings
@given(seeds)
def test_relief_sweeps_match_brute_force(seed):
    hosts, vms, host_rows = random_fleet(seed)
    moves = sweeps.relieve(host_rows, iter_hosted_vms(vms, "ACTIVE", "IDLE"), 0.9)
    assert list(moves) == [
        row[1:] for row in brute_force.overload_relief_until_stable(hosts, vms)
    ]


@fleet_settings
@given(seeds)
def test_consolidation_sweeps_match_brute_force(seed):
    hosts, vms, host_rows = random_fleet(seed)
    moves = sweeps.consolidate(host_rows, iter_hosted_vms(vms, "ACTIVE"), 0.7, 0.9)
    assert list(moves) == [
        row[1:] for row in brute_force.consolidation_until_stable(hosts, vms)
    ]


@fleet_settings
@given(seeds)
def test_backlog_waves_match_brute_force(seed):
    rng = random.Random(seed)
    vms = random_fleet(seed)[1][: rng.randint(1, 12)]
    tasks = [task(n, random_size(rng, [1, 1, 2, 2, 3, 5, 0, -1])) for n in range(50)]
    queue = [
        task | {"top": RESOURCES.index(brute_force.dominant(task, vms))}
        for task in tasks
    ]
    usable_vms = [machine for machine in vms if machine["state"] in ("ACTIVE", "IDLE")]
    assignments = backlog.assign_backlog(
        fields(usable_vms, "vm_id", "state", *RESOURCES, *FREE),
        iter(fields(queue, "task_id", "seq", "top", *RESOURCES)),
        drain=True,
    )
    expected = brute_force.backlog_drain_waves(tasks, vms)
    assert [row[2:] for row in sorted(assignments)] == [row[3:] for row in expected]


@pytest.mark.parametrize("spread", [1, 400])
def test_drain_search_count_scales_linearly_with_queue_length(spread):
    def count_searches(n_tasks):
        rng = random.Random(0)
        vm_row = (1, "IDLE", *[1_000] * 6)
        queue = [
            (n, n, 0, *random_size(rng, range(501, 501 + spread)))
            for n in range(n_tasks)
        ]
        with patch.object(
            rack.MachineIndex, "tightest", autospec=True, side_effect=original_search
        ) as search_spy:
            assignments = list(
                backlog.assign_backlog([vm_row], iter(queue), drain=True)
            )
        assert [row[2] for row in assignments] == list(range(1, n_tasks + 1))
        return search_spy.call_count

    original_search = rack.MachineIndex.tightest
    assert count_searches(600) < 2.4 * count_searches(300)
