"""Load, update, search and audit the host, VM and task tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fleetfit.functions.resources import FREE, RESOURCES
from fleetfit.functions.sql import with_column_exprs
from fleetfit.operators import search
from fleetfit.operators.audit import audit_inventory, list_inventory
from fleetfit.operators.changes import get_inserted_rows, classify_inserts
from fleetfit.runtime import map_concurrently
from fleetfit.schemas import Inventory, SchemaError
from fleetfit.sources.inventory import read_inventory, write_inventory
from fleetfit.sources.workspace import DataLocation, Workspace
from fleetfit.streaming.inventory import get_last_task_seq, merge_changes

# Minimum free (cpu, ram, disk) required by the standard "with_room" searches.
HOST_ROOM = (8, 32, 320)
VM_ROOM = (1, 4, 40)


def inventory_snapshot_load(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Dump the inventory to CSV and Parquet, verify that the dumps match, then restore and list it."""
    tables = Workspace(spark, data_dir, out_dir)
    dump_dir = tables.new_folder("dumps")
    inventory = tables.inventory()

    def dump_and_restore(file_format: str) -> Inventory:
        write_inventory(inventory, dump_dir, file_format)
        return read_inventory(spark, dump_dir, file_format)

    from_csv, from_parquet = map_concurrently(
        spark, dump_and_restore, ["csv", "parquet"]
    )
    listing = list_inventory(from_parquet)
    combined = with_column_exprs(listing, copies="1").union(
        with_column_exprs(list_inventory(from_csv), copies="-1")
    )
    if (
        not combined.groupBy(*listing.columns)
        .sum("copies")
        .where("`sum(copies)` <> 0")
        .isEmpty()
    ):
        raise SchemaError(f"the CSV and Parquet dumps in {dump_dir} differ")
    with tables.publish() as draft:
        draft.write(replace=from_parquet._asdict())
    return list_inventory(tables.inventory())


def inventory_registration(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Register the change log's new hosts, VMs and tasks; reject duplicates and incomplete rows."""
    tables = Workspace(spark, data_dir, out_dir)
    changes = tables.unseen(
        tables.table("inventory_changes"), "registrations", ["change_seq"]
    )
    classified_inserts = classify_inserts(
        tables.inventory(), changes, get_last_task_seq(tables)
    )
    with tables.publish() as draft:
        classified_inserts = draft.append("registrations", classified_inserts)
        rejects = {
            "registration_rejects": classified_inserts.where("outcome <> 'INSERTED'")
        }
        tables.extend(draft, get_inserted_rows(classified_inserts)._asdict() | rejects)
    outcomes = tables.table("registrations")
    return outcomes.select(
        "change_seq", "entity", "id", "outcome", "state", *FREE, "seq"
    )


def host_table_merge(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Merge the change log's inserts, full-row updates and deletes into the host table."""
    return _merge(Workspace(spark, data_dir, out_dir), "host").table("hosts")


def task_table_merge(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the task table, preserving the queue's arrival order."""
    return _merge(Workspace(spark, data_dir, out_dir), "task").table("tasks")


def _merge(tables: Workspace, entity: str) -> Workspace:
    with tables.publish() as draft:
        merge_changes(tables.table("inventory_changes"), draft, entity)
    return tables


def find_hosts(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Run the standard host searches: with free capacity, dead, and reported unreachable."""
    tables = Workspace(spark, data_dir, out_dir)
    find = partial(search.find_hosts, tables.table("hosts"))
    reported_host_ids = tables.table("failure_reports").select("host_id")
    return _union_searches(
        ["host_id", "pool_id", "state", *FREE],
        active_with_room=find(state="ACTIVE", min_free=HOST_ROOM),
        idle_with_room=find(state="IDLE", min_free=HOST_ROOM),
        active_with_room_unreported=find(
            state="ACTIVE", min_free=HOST_ROOM, exclude_id=reported_host_ids
        ),
        dead=find(state="DEAD"),
        reported=find(host_id=reported_host_ids),
    )


def find_vms(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Run the standard VM searches: the top owner's VMs, and VMs affected by failure reports."""
    tables = Workspace(spark, data_dir, out_dir)
    vms = tables.table("vms")
    reports = tables.table("failure_reports")
    find = partial(search.find_vms, vms)
    top_owner = search.get_top_owner(vms)
    return _union_searches(
        ["vm_id", "user_id", "host_id", "state", *FREE],
        top_owner=find(user_id=top_owner),
        top_owner_active_with_room=find(
            user_id=top_owner, state="ACTIVE", min_free=VM_ROOM
        ),
        top_owner_idle_with_room=find(
            user_id=top_owner, state="IDLE", min_free=VM_ROOM
        ),
        active_on_reported_host=find(host_id=reports.select("host_id"), state="ACTIVE"),
        reported=find(vm_id=reports.select("vm_id")),
    )


def find_tasks(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Run the standard task searches: pending, pending for the top user, and on reported VMs."""
    tables = Workspace(spark, data_dir, out_dir)
    tasks = tables.table("tasks")
    find = partial(search.find_tasks, tasks)
    return _union_searches(
        ["task_id", "user_id", "vm_id", "seq", *RESOURCES],
        waiting=find(waiting=True),
        top_user_waiting=find(waiting=True, user_id=search.get_top_owner(tasks)),
        on_reported_vm=find(
            waiting=False, vm_id=tables.table("failure_reports").select("vm_id")
        ),
    )


def _union_searches(columns: list[str], **results: DataFrame) -> DataFrame:
    labeled_dfs = (
        df.selectExpr(f"'{name}' AS search_name", *columns)
        for name, df in results.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def inventory_audit(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Find rows that violate the integrity constraints of the host, VM and task hierarchy."""
    return audit_inventory(Workspace(spark, data_dir, out_dir).inventory())
