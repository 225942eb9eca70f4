"""List the inventory and audit the integrity rules that no foreign key enforces."""

from functools import reduce

from pyspark.sql import DataFrame

from fleetfit.functions.resources import FREE, RESOURCES, any_resource
from fleetfit.partitioning.joins import skew_join
from fleetfit.schemas import Inventory

MACHINE_AUDIT_RULES = {
    "BAD_SIZE": any_resource("$r <= 0"),
    "OVERCOMMITTED": any_resource("free_$r < 0"),
    "FREE_ABOVE_SIZE": any_resource("free_$r > $r"),
}
VM_AUDIT_RULES = MACHINE_AUDIT_RULES | {
    "UNKNOWN_PARENT": "host_id IS NOT NULL AND parent IS NULL",
    "DEAD_PARENT": "parent.state = 'DEAD' AND state <> 'DEAD'",
    "POOL_MISMATCH": "parent.pool_id <> pool_id",
    "NO_HOST": "host_id IS NULL AND state NOT IN ('MIGRATING', 'DEAD')",
}
RUNNING_TASK_AUDIT_RULES = {
    "UNKNOWN_PARENT": "parent IS NULL",
    "DEAD_PARENT": "parent.state = 'DEAD'",
    "POOL_MISMATCH": "parent.pool_id <> pool_id",
    "OWNER_MISMATCH": "parent.user_id <> user_id",
}


def list_inventory(inventory: Inventory) -> DataFrame:
    """Return one row per host, VM and task, with ``parent_id`` for a VM's host or a task's VM."""
    hosts, vms, tasks = inventory
    tables = [
        hosts.selectExpr("'host' AS entity", "host_id AS id", "*"),
        vms.selectExpr("'vm' AS entity", "vm_id AS id", "host_id AS parent_id", "*"),
        tasks.selectExpr(
            "'task' AS entity", "task_id AS id", "vm_id AS parent_id", "*"
        ),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    base_columns = ["entity", "id", "pool_id", "state", "user_id", "parent_id"]
    return combined.select(*base_columns, *RESOURCES, *FREE, "duration_s", "seq")


def audit_inventory(inventory: Inventory) -> DataFrame:
    """Return ``entity``, ``id`` and ``issue`` for each rule violation; valid rows are omitted."""
    hosts, vms, tasks = inventory
    host_parents = hosts.selectExpr("host_id", "struct(state, pool_id) AS parent")
    vm_parents = vms.selectExpr("vm_id", "struct(state, pool_id, user_id) AS parent")
    running_tasks = skew_join(tasks.where("vm_id IS NOT NULL"), vm_parents, ["vm_id"])
    return (
        _find_rule_violations(hosts, "host", MACHINE_AUDIT_RULES)
        .union(
            _find_rule_violations(
                skew_join(vms, host_parents, ["host_id"]), "vm", VM_AUDIT_RULES
            )
        )
        .union(_find_rule_violations(running_tasks, "task", RUNNING_TASK_AUDIT_RULES))
    )


def _find_rule_violations(
    df: DataFrame, entity: str, rules: dict[str, str]
) -> DataFrame:
    issue_exprs = ", ".join(
        f"IF({condition}, '{issue}', NULL)" for issue, condition in rules.items()
    )
    issues = df.selectExpr(
        f"'{entity}' AS entity",
        f"{entity}_id AS id",
        f"explode(array({issue_exprs})) AS issue",
    )
    return issues.where("issue IS NOT NULL")
