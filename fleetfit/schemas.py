"""Explicit schemas for the input tables. Schemas are never inferred from the data."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """Raised when a table does not match its declared columns, types or keys."""


@dataclass(frozen=True)
class Table:
    """A table schema as DDL. The first column is the primary key, or a log's sequence number."""

    name: str
    ddl: str
    optional: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]


_RESOURCE_DDL = "cpu bigint, ram bigint, disk bigint"
_FREE_RESOURCE_DDL = "free_cpu bigint, free_ram bigint, free_disk bigint"
_EVENT_DDL = "seq bigint, ts timestamp_ntz, logged_at timestamp_ntz"

HOSTS = Table(
    "hosts",
    f"host_id bigint, pool_id bigint, state string, {_RESOURCE_DDL}, {_FREE_RESOURCE_DDL}",
)
VMS = Table(
    "vms",
    f"vm_id bigint, pool_id bigint, state string, {_RESOURCE_DDL}, user_id bigint, host_id bigint, "
    f"{_FREE_RESOURCE_DDL}",
    optional=("host_id",),
)
TASKS = Table(
    "tasks",
    f"task_id bigint, pool_id bigint, user_id bigint, duration_s bigint, {_RESOURCE_DDL}, seq bigint, "
    "vm_id bigint",
    optional=("vm_id",),
)
HISTORY_FILES = Table(
    "history_files", "file_name string, content string", optional=("content",)
)
USAGE_SAMPLES = Table(
    "usage_samples",
    "seq bigint, ts timestamp_ntz, user_id bigint, resource string, usage double",
    optional=("usage",),
)
VM_REQUESTS = Table(
    "vm_requests",
    f"request_id bigint, ts timestamp_ntz, pool_id bigint, user_id bigint, {_RESOURCE_DDL}",
    optional=("cpu", "ram", "disk"),
)
TASK_EVENTS = Table(
    "task_events",
    f"{_EVENT_DDL}, user_id bigint, task_id bigint, kind string, duration_s bigint, {_RESOURCE_DDL}",
    optional=("duration_s", "cpu", "ram", "disk"),
)
VM_EVENTS = Table(
    "vm_events",
    f"{_EVENT_DDL}, user_id bigint, vm_id bigint, kind string, lost_task_ids array<bigint>",
    optional=("lost_task_ids",),
)
HOST_EVENTS = Table(
    "host_events",
    f"{_EVENT_DDL}, host_id bigint, vm_id bigint, kind string, {_RESOURCE_DDL}",
    optional=("cpu", "ram", "disk"),
)
_CHANGED_ROW = Table(
    "changed_row",
    "host_id bigint, vm_id bigint, task_id bigint, pool_id bigint, user_id bigint, state string, "
    f"{_RESOURCE_DDL}, {_FREE_RESOURCE_DDL}, duration_s bigint",
)
INVENTORY_CHANGES = Table(
    "inventory_changes",
    f"change_seq bigint, ts timestamp_ntz, entity string, op string, {_CHANGED_ROW.ddl}",
    optional=tuple(_CHANGED_ROW.columns),
)
FAILURE_REPORTS = Table(
    "failure_reports",
    "report_id bigint, ts timestamp_ntz, host_id bigint, vm_id bigint, detail string",
    optional=("host_id", "vm_id", "detail"),
)
MIGRATION_ORDERS = Table(
    "migration_orders",
    "order_id bigint, ts timestamp_ntz, vm_id bigint, target_id bigint",
    optional=("target_id",),
)

TABLES = {
    table.name: table
    for table in (
        HOSTS,
        VMS,
        TASKS,
        HISTORY_FILES,
        USAGE_SAMPLES,
        VM_REQUESTS,
        TASK_EVENTS,
        VM_EVENTS,
        HOST_EVENTS,
        INVENTORY_CHANGES,
        FAILURE_REPORTS,
        MIGRATION_ORDERS,
    )
}

# Inventory tables, keyed by their entity name in the change log.
ENTITIES = {"host": HOSTS, "vm": VMS, "task": TASKS}


class Inventory(NamedTuple):
    """A snapshot of the fleet's hosts, VMs and tasks."""

    hosts: DataFrame
    vms: DataFrame
    tasks: DataFrame
