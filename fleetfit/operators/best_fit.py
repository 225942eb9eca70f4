"""Best-fit placement by dominant resource, used to assign VMs to hosts and tasks to VMs."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    EXHAUSTED_IMPORTANCE,
    FREE,
    HIGH_LOAD_THRESHOLD,
    RESOURCES,
    USABLE_STATES,
    all_resources,
    any_resource,
    expand_per_resource,
    named_resource_exprs,
    resource_index,
    tier,
    argmax_resource,
    resource_value,
)
from fleetfit.functions.sql import (
    with_column_exprs,
    double,
    to_aliased_columns,
    is_in,
    get_column_type,
)
from fleetfit.kernels.rack import MachineIndex
from fleetfit.partitioning.joins import skew_join, salt_skewed_groups
from fleetfit.partitioning.walk import process_sorted_groups
from fleetfit.runtime import JOIN_MACHINES, SHARD_MACHINES, materialize

GUARDS = (None, "size", "projected")


class FitRule(NamedTuple):
    """Placement options: state priority, overload guard, and the column of machine IDs to skip."""

    states: tuple[str, ...] = USABLE_STATES
    guard: str | None = None
    high: float = HIGH_LOAD_THRESHOLD
    exclude: str | None = None


def normalize_machines(
    machines: DataFrame, id_column: str, keys: Sequence[str]
) -> DataFrame:
    """Project hosts or VMs to one schema: keys, ``machine_id``, state, total and free capacity."""
    return machines.selectExpr(
        *keys, f"{id_column} AS machine_id", "state", *RESOURCES, *FREE
    )


def add_dominant_resource(
    requests: DataFrame, machines: DataFrame, only_if: str = "true"
) -> DataFrame:
    """Add ``importance_<r>`` (the request's share of its pool's free capacity) and ``dominant``.

    A resource with exactly zero free capacity in the pool outranks all others. All four columns
    are null for pools without machines, and for requests that fail the SQL predicate ``only_if``.
    """
    pool_totals = machines.groupBy("pool_id").agg(
        *to_aliased_columns(**named_resource_exprs("_pool_$r", "sum(free_$r)"))
    )
    importance = f"IF(_pool_$r = 0, {double(EXHAUSTED_IMPORTANCE)}, $r / _pool_$r)"
    scored = with_column_exprs(
        skew_join(requests, pool_totals, ["pool_id"]),
        **named_resource_exprs("importance_$r", f"IF({only_if}, {importance}, NULL)"),
    )
    return with_column_exprs(scored, dominant=argmax_resource("importance_$r")).drop(
        *expand_per_resource("_pool_$r")
    )


def violates_guard(guard: str | None, high: float, size: str, free: str) -> str:
    """Build a SQL predicate for a guard violation, given templates for total and free capacity.

    The ``size`` guard is violated if the request alone uses at least ``high`` of any capacity.
    The ``projected`` guard also counts the machine's current load.
    """
    if guard not in GUARDS:
        raise ValueError(f"guard must be one of {GUARDS}, not {guard!r}")
    if guard is None:
        return "false"
    load = "$r" if guard == "size" else f"({size} - {free} + $r)"
    return any_resource(f"IF({size} > 0, {load} / {size} >= {double(high)}, false)")


def find_best_fit(
    requests: DataFrame,
    machines: DataFrame,
    keys: Sequence[str],
    rule: FitRule = FitRule(),
) -> DataFrame:
    """Add ``fit``, each request's best machine with matching ``keys``; null if none has capacity.

    ``requests`` must be distinct rows with three resource amounts and a ``dominant`` resource; rows
    missing these get no machine. ``machines`` comes from :func:`normalize_machines`. ``fit`` holds
    the ``tier``, ``guarded`` and ``machine_id`` of the top machine, ranked by the rule's state
    order, then passing the guard, then least free capacity in the dominant resource.

    The strategy depends on group size. In small groups, each request is joined to every machine
    and aggregated before any shuffle. Large groups are searched through a sorted index instead,
    so the cost never scales with requests times machines.
    """
    keys = list(keys)
    machines = machines.where(is_in("state", rule.states))
    group_sizes = machines.groupBy(*keys).agg(*to_aliased_columns(_machines="count(*)"))
    large_groups = group_sizes.where(
        f"_machines > {JOIN_MACHINES.of(requests.sparkSession)}"
    )
    if large_groups.isEmpty():
        return _fit_by_join(requests, machines, keys, rule)
    large_groups = materialize(large_groups)
    requests = materialize(skew_join(requests, large_groups, keys))
    machines = skew_join(machines, large_groups, keys)
    in_small_group = "_machines IS NULL"
    in_large_group = "_machines IS NOT NULL"
    by_join = _fit_by_join(
        requests.where(in_small_group), machines.where(in_small_group), keys, rule
    )
    by_index = _fit_by_index(
        requests.where(in_large_group), machines.where(in_large_group), keys, rule
    )
    return by_join.unionByName(by_index).drop("_machines")


def _fit_by_join(
    requests: DataFrame, machines: DataFrame, keys: list[str], rule: FitRule
) -> DataFrame:
    """Rank machines once and encode preference as one number, so the minimum needs no sort."""
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY free_$r, machine_id)"
    candidates = machines.selectExpr(
        *keys,
        "machine_id AS _machine_id",
        f"{tier(rule.states)} AS _tier",
        *expand_per_resource("$r AS _size_$r"),
        *expand_per_resource("free_$r AS _free_$r"),
        *expand_per_resource(f"{rank} AS _rank_$r"),
    )
    join_condition = f"dominant IS NOT NULL AND {all_resources('_free_$r >= $r')}"
    if rule.exclude:
        join_condition += f" AND NOT _machine_id <=> {rule.exclude}"
    guard_violated = violates_guard(rule.guard, rule.high, "_size_$r", "_free_$r")
    # Bits 0 to 31 hold the rank, bit 32 the guard violation flag, and the higher bits the tier.
    preference = f"shiftleft(2 * _tier + int({guard_violated}), 32) + {resource_value('dominant', '_rank_$r')}"
    best = (
        with_column_exprs(
            skew_join(requests, candidates, keys, where=join_condition),
            _preference=preference,
        )
        .groupBy(*requests.columns)
        .agg(
            *to_aliased_columns(
                _best="min(_preference)", _machine_id="min_by(_machine_id, _preference)"
            )
        )
    )
    fit_expr = """struct(shiftright(_best, 33) AS tier, getbit(_best, 32) = 1 AS guarded,
                    _machine_id AS machine_id)"""
    return best.selectExpr(
        *requests.columns, f"IF(_best IS NULL, NULL, {fit_expr}) AS fit"
    )


def _fit_by_index(
    requests: DataFrame, machines: DataFrame, keys: list[str], rule: FitRule
) -> DataFrame:
    """Run each distinct query against every shard of its group and keep the best match."""
    id_type = get_column_type(machines, "machine_id")
    num_shards = f"int(ceil(_machines / {SHARD_MACHINES.of(requests.sparkSession)}))"
    query_expr = (
        f"struct({resource_index('dominant')} AS resource, "
        f"CAST({rule.exclude or 'NULL'} AS {id_type}) AS excluded, {', '.join(RESOURCES)})"
    )
    requests = with_column_exprs(requests, _question=query_expr)
    queries = requests.where("dominant IS NOT NULL").select(
        *keys, "_machines", "_question.*"
    )
    queries = with_column_exprs(
        queries.distinct(), _shard=f"explode(sequence(0, {num_shards} - 1))"
    )
    machines = with_column_exprs(
        machines, _shard=f"pmod(xxhash64(machine_id), {num_shards})"
    )
    shard_keys = [*keys, "_shard"]
    queries, machines = salt_skewed_groups(
        queries.drop("_machines"),
        machines.drop("_machines"),
        shard_keys,
        ["excluded", *RESOURCES],
    )
    shard_matches = process_sorted_groups(
        queries,
        keys=[*shard_keys, "_lane"],
        fields=["resource", "excluded", *RESOURCES],
        decide=partial(_search, rule=rule),
        output=f"_question {get_column_type(requests, '_question')}, tier bigint, guarded boolean, "
        f"free bigint, machine_id {id_type}",
        context=[machines],
    )
    best = shard_matches.groupBy(*keys, "_question").agg(
        *to_aliased_columns(
            fit="min_by(struct(tier, guarded, machine_id), (tier, guarded, free, machine_id))"
        )
    )
    return skew_join(requests, best, [*keys, "_question"]).drop("_question")


def _search(
    machines: list[tuple], questions: Iterator[tuple], rule: FitRule
) -> Iterator[tuple]:
    index = MachineIndex(machines, rule.guard, rule.high)
    for query in questions:
        resource, excluded, *demand = query
        best, guard_violated = index.tightest(demand, resource, excluded, rule.states)
        if best:
            yield query, rule.states.index(best.state), guard_violated, best.free[
                resource
            ], best.id
