"""Search the inventory. Filters are optional and combine with AND.

An ID filter accepts a single value or a list, which is pushed down to the scan, or a single-column
DataFrame of any size, which is applied as a semi join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from fleetfit.functions.resources import FREE
from fleetfit.partitioning.joins import skew_join

FilterValues = DataFrame | Sequence | int | str | None


def find_hosts(
    hosts: DataFrame,
    host_id: FilterValues = None,
    state: FilterValues = None,
    min_free: Sequence[int] | None = None,
    exclude_id: FilterValues = None,
) -> DataFrame:
    """Filter hosts by ID, state and minimum free (cpu, ram, disk), omitting any excluded IDs."""
    matching_hosts = _apply_filters(
        _filter_by_free_capacity(hosts, min_free), state=state, host_id=host_id
    )
    return _filter_by_values(matching_hosts, "host_id", exclude_id, keep=False)


def find_vms(
    vms: DataFrame,
    vm_id: FilterValues = None,
    user_id: FilterValues = None,
    host_id: FilterValues = None,
    state: FilterValues = None,
    min_free: Sequence[int] | None = None,
) -> DataFrame:
    """Filter VMs by ID, owner, host, state and minimum free (cpu, ram, disk)."""
    vms_with_capacity = _filter_by_free_capacity(vms, min_free)
    return _apply_filters(
        vms_with_capacity, state=state, vm_id=vm_id, user_id=user_id, host_id=host_id
    )


def find_tasks(
    tasks: DataFrame,
    user_id: FilterValues = None,
    vm_id: FilterValues = None,
    waiting: bool | None = None,
) -> DataFrame:
    """Filter tasks by owner, VM and waiting status. Waiting means that ``vm_id`` is null."""
    if waiting is not None:
        tasks = tasks.where("vm_id IS NULL" if waiting else "vm_id IS NOT NULL")
    return _apply_filters(tasks, user_id=user_id, vm_id=vm_id)


def get_top_owner(df: DataFrame) -> DataFrame:
    """Return the ``user_id`` with the most rows, for use as an ID filter."""
    ranked_users = df.groupBy("user_id").count().orderBy(desc("count"), "user_id")
    return ranked_users.limit(1).select("user_id")


def _filter_by_free_capacity(
    machines: DataFrame, min_free: Sequence[int] | None
) -> DataFrame:
    if min_free is not None:
        for column, minimum in zip(FREE, min_free, strict=True):
            machines = machines.where(col(column) >= minimum)
    return machines


def _apply_filters(df: DataFrame, **filters: FilterValues) -> DataFrame:
    for column, values in filters.items():
        df = _filter_by_values(df, column, values, keep=True)
    return df


def _filter_by_values(
    df: DataFrame, column: str, values: FilterValues, keep: bool
) -> DataFrame:
    if values is None:
        return df
    if isinstance(values, DataFrame):
        ids = values.toDF(column).where(f"{column} IS NOT NULL").distinct()
        return skew_join(df, ids, [column], "semi" if keep else "anti")
    is_match = col(column).isin(
        [values] if isinstance(values, (int, str)) else list(values)
    )
    return df.where(is_match if keep else ~is_match)
