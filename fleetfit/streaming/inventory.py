"""Process inventory change records and failure reports in micro-batches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetfit.operators.changes import (
    apply_changes,
    deduplicate_and_flag_late_changes,
    validate_changes,
)
from fleetfit.operators.failures import exposed_vms, build_failure_notices
from fleetfit.runtime import materialize, run_concurrently
from fleetfit.schemas import ENTITIES, Inventory
from fleetfit.sources.store import Draft, Store
from fleetfit.streaming.sink import Trigger, publish_batches

LAST_TASK_SEQ_KEY = "tasks.last_seq"


def get_last_task_seq(store: Store) -> int:
    """Return the highest task sequence number ever assigned, including to deleted tasks."""
    tasks = store.table("tasks")
    stored_seq = store.marks.get(LAST_TASK_SEQ_KEY)
    # File statistics record the maximum seq, so this filter skips files with no higher value.
    newer_tasks = tasks if stored_seq is None else tasks.where(f"seq > {stored_seq}")
    return newer_tasks.selectExpr(f"coalesce(max(seq), {stored_seq or 0})").first()[0]


def merge_changes(changes: DataFrame, draft: Draft, entity: str) -> None:
    """Merge an entity's changes into its table exactly once, writing only the affected rows.

    Malformed changes go to ``<entity>_change_rejects`` with their rejection reason. A late change
    is rejected as OUT_OF_ORDER if its row already has a newer change; otherwise it is applied.
    """
    store = draft.store
    table = ENTITIES[entity].name
    key = ENTITIES[entity].key
    seen_table = f"{entity}_changes_seen"
    last_seq_key = f"{entity}_changes.last_seq"
    checked = validate_changes(changes, entity)
    min_seq, max_seq = checked.selectExpr("min(change_seq)", "max(change_seq)").first()
    if max_seq is not None:
        if min_seq <= draft.marks.get(last_seq_key, min_seq - 1):
            seen = store.table(seen_table).where(f"change_seq >= {min_seq}")
            checked = materialize(deduplicate_and_flag_late_changes(checked, seen, key))
        draft.marks[last_seq_key] = max(max_seq, draft.marks.get(last_seq_key, max_seq))
    valid_changes = checked.where("fault IS NULL")
    last_task_seq = get_last_task_seq(store) if entity == "task" else 0

    def merge() -> None:
        # Only the first merge writes the whole table, if it has to copy over the input rows.
        affected_keys = (
            valid_changes.select(key).distinct() if store.has(table) else None
        )
        merged = apply_changes(
            store.table(table, affected_keys), valid_changes, entity, last_task_seq
        )
        draft.upsert(
            table, merged.table, [key], removed=merged.applied.where("op = 'DELETE'")
        )
        if entity == "task":
            draft.marks[LAST_TASK_SEQ_KEY] = (
                last_task_seq + merged.applied.where("op = 'INSERT'").count()
            )

    audit_records = {
        seen_table: checked.select("change_seq", key, "fault"),
        f"{entity}_change_rejects": checked.where("fault IS NOT NULL").distinct(),
    }
    run_concurrently(store.spark, merge, partial(draft.write, append=audit_records))


def start_table_merge(
    changes: DataFrame, store: Store, entity: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that merges changes, arriving in ``change_seq`` order, into an entity's table."""
    entity_changes = changes.where(f"entity = '{entity}'")
    merge = partial(merge_changes, entity=entity)
    return publish_batches(entity_changes, store, f"{entity}_merge", merge, trigger)


def start_failure_notices(
    reports: DataFrame, inventory: Inventory, store: Store, trigger: Trigger = None
) -> StreamingQuery:
    """Append one notice per VM to ``failure_notices``, from the first report that affects it.

    Each VM's failure impact is precomputed on the first start, so no batch reads the tasks. It is
    stored keyed both by VM and by host, since reports look it up by either key.
    """
    if not store.has("exposed_vms"):
        with store.publish() as draft:
            exposed = draft.upsert("exposed_vms", exposed_vms(inventory), ["vm_id"])
            hosted = exposed.where("host_id IS NOT NULL")
            draft.upsert(
                "exposed_by_host", hosted, ["host_id", "vm_id"], by=["host_id"]
            )

    def write_notices(batch: DataFrame, draft: Draft) -> None:
        vm_matches = store.table("exposed_vms", among=batch.select("vm_id").distinct())
        host_matches = store.table(
            "exposed_by_host", among=batch.select("host_id").distinct()
        )
        notices = materialize(
            build_failure_notices(batch, vm_matches.union(host_matches))
        )
        draft.upsert(
            "failure_notices",
            store.unseen(notices, "failure_notices", ["vm_id"]),
            ["vm_id"],
        )

    return publish_batches(
        reports.drop("detail"), store, "failure_notices", write_notices, trigger
    )
