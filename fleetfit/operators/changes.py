"""Merge a change log (CDC) of inserts, full-row updates and deletes into the inventory tables."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetfit.functions.resources import FREE, named_resource_exprs
from fleetfit.functions.sql import with_column_exprs, to_aliased_columns, is_in
from fleetfit.partitioning.joins import skew_join
from fleetfit.partitioning.timeline import Timeline, position, previous
from fleetfit.runtime import materialize
from fleetfit.schemas import ENTITIES, Inventory

# Initial state of a new machine, which starts with all of its capacity free.
INITIAL_STATES = {"host": "IDLE", "vm": "CREATED"}

# Columns that an insert never supplies, because the inventory generates them.
_INSERT_ONLY_COLUMNS = ("state", *FREE, "seq")


class MergeResult(NamedTuple):
    """The table after merging a batch of changes, and the changes that took effect."""

    table: DataFrame
    applied: DataFrame


def _has_required_values(entity: str, op: str) -> str:
    """Build a SQL predicate checking that all columns required by the operation are non-null."""
    table = ENTITIES[entity]
    exempt_columns = {
        "INSERT": _INSERT_ONLY_COLUMNS,
        "UPDATE": ("seq",),
        "DELETE": table.columns[1:],
    }[op]
    required_columns = (
        column for column in table.required if column not in exempt_columns
    )
    return f"({' AND '.join(f'{column} IS NOT NULL' for column in required_columns)})"


def _case_by_entity(values: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN '{entity}' THEN {value}" for entity, value in values.items()
    )
    return f"CASE entity {branches} END"


def validate_changes(changes: DataFrame, entity: str) -> DataFrame:
    """Return an entity's changes with ``fault``: UNKNOWN_OP, MISSING_VALUE, or null if valid."""
    checks = " ".join(
        f"WHEN '{op}' THEN IF({_has_required_values(entity, op)}, NULL, 'MISSING_VALUE')"
        for op in ("INSERT", "UPDATE", "DELETE")
    )
    entity_changes = changes.where(f"entity = '{entity}'")
    return with_column_exprs(
        entity_changes, fault=f"CASE op {checks} ELSE 'UNKNOWN_OP' END"
    )


def deduplicate_and_flag_late_changes(
    validated: DataFrame, processed: DataFrame, key: str
) -> DataFrame:
    """Drop changes that are already in ``processed`` and flag late arrivals.

    A valid change is OUT_OF_ORDER if a later valid change for its key was already processed.
    """
    new_changes = skew_join(
        validated, processed.select("change_seq").distinct(), ["change_seq"], "anti"
    )
    high_watermarks = (
        processed.where("fault IS NULL")
        .groupBy(key)
        .agg(*to_aliased_columns(_reached="max(change_seq)"))
    )
    fault_expr = "coalesce(fault, IF(change_seq < _reached, 'OUT_OF_ORDER', NULL))"
    return with_column_exprs(
        skew_join(new_changes, high_watermarks, [key]), fault=fault_expr
    ).drop("_reached")


def apply_changes(
    table: DataFrame, changes: DataFrame, entity: str, last_seq: int = 0
) -> MergeResult:
    """Apply an entity's changes in ``change_seq`` order, adding ``last_change_seq`` to its table.

    Inserting an existing key, or updating or deleting a missing one, is a no-op. Inserted tasks
    get a ``seq`` after ``last_seq`` and keep it when updated.

    No replay loop is needed: a key exists if and only if its most recent preceding INSERT or DELETE
    is an INSERT, whether or not that change took effect.
    """
    key = ENTITIES[entity].key
    columns = ENTITIES[entity].columns
    payload_columns = [column for column in columns if column != "seq"]
    valid_changes = validate_changes(changes, entity).where("fault IS NULL")
    valid_changes = valid_changes.select("change_seq", "op", *payload_columns)
    seq_expr = "seq" if entity == "task" else "0L"
    existing = table.selectExpr(key, f"{seq_expr} AS _stored_place")

    timeline = Timeline.of(valid_changes, [key], ["change_seq"])
    log = timeline.gather(skew_join(valid_changes, existing, [key])).distinct()
    log = timeline.scan(
        log, _present=previous("IF(op = 'UPDATE', NULL, op = 'INSERT')")
    )
    applied = materialize(
        log.where("(op = 'INSERT') <> coalesce(_present, _stored_place IS NOT NULL)")
    )

    if entity == "task":
        applied = Timeline.of(applied, ["op"], ["change_seq"]).scan(
            applied, _nth=position()
        )
        new_seq_expr = f"{last_seq}L + max(_nth) FILTER (WHERE op = 'INSERT')"
        seq_agg = {"seq": f"coalesce({new_seq_expr}, max(_stored_place))"}
    else:
        applied = with_column_exprs(
            applied,
            state=f"IF(op = 'INSERT', '{INITIAL_STATES[entity]}', state)",
            **named_resource_exprs("free_$r", "IF(op = 'INSERT', $r, free_$r)"),
        )
        seq_agg = {}
    latest_expr = f"max(struct(change_seq AS last_change_seq, op, {', '.join(payload_columns[1:])}))"
    latest_changes = applied.groupBy(key).agg(
        *to_aliased_columns(last=latest_expr, **seq_agg)
    )
    upserts = (
        latest_changes.select(key, *seq_agg, "last.*")
        .where("op <> 'DELETE'")
        .drop("op")
    )
    unchanged = table.join(latest_changes.select(key), key, "anti")
    merged = unchanged.unionByName(upserts, allowMissingColumns=True)
    return MergeResult(merged.select(*columns, "last_change_seq"), applied)


def classify_inserts(
    inventory: Inventory, changes: DataFrame, last_seq: int = 0
) -> DataFrame:
    """Return each distinct INSERT with its ``id`` and ``outcome``: INSERTED, DUPLICATE or INVALID.

    Inserted rows get their initial values, and inserted tasks get a ``seq`` after ``last_seq``.
    """
    key_columns = {entity: table.key for entity, table in ENTITIES.items()}
    completeness_checks = {
        entity: _has_required_values(entity, "INSERT") for entity in ENTITIES
    }
    inserts = changes.where(f"op = 'INSERT' AND {is_in('entity', ENTITIES)}")
    inserts = inserts.drop("ts", "op", *_INSERT_ONLY_COLUMNS).distinct()
    inserts = with_column_exprs(
        inserts,
        id=_case_by_entity(key_columns),
        _complete=_case_by_entity(completeness_checks),
    )

    join_keys = ["id", "entity"]
    existing_keys = (
        table.selectExpr(f"{key} AS id", f"'{entity}' AS entity")
        for (entity, key), table in zip(key_columns.items(), inventory)
    )
    first_inserts = (
        inserts.where("_complete")
        .groupBy(*join_keys)
        .agg(*to_aliased_columns(_first="min(change_seq)"))
    )
    first_inserts = first_inserts.join(
        reduce(DataFrame.union, existing_keys), join_keys, "anti"
    )
    classified = with_column_exprs(
        skew_join(inserts, first_inserts, join_keys),
        outcome="""CASE WHEN NOT _complete THEN 'INVALID' WHEN change_seq = _first THEN 'INSERTED'
                   ELSE 'DUPLICATE' END""",
    )
    initial_state = _case_by_entity(
        {entity: repr(state) for entity, state in INITIAL_STATES.items()}
    )
    classified = with_column_exprs(
        classified, state=f"IF(outcome = 'INSERTED', {initial_state}, NULL)"
    )
    classified = with_column_exprs(
        classified, **named_resource_exprs("free_$r", "IF(state IS NULL, NULL, $r)")
    )
    classified = materialize(classified.drop("_complete", "_first"))

    by_outcome = Timeline.of(classified, ["entity", "outcome"], ["change_seq"])
    seq_expr = f"IF(entity = 'task' AND outcome = 'INSERTED', {last_seq}L + _nth, NULL)"
    return with_column_exprs(
        by_outcome.scan(classified, _nth=position()), seq=seq_expr
    ).drop("_nth")


def get_inserted_rows(classified: DataFrame) -> Inventory:
    """Extract each table's new rows from the result of :func:`classify_inserts`."""
    return Inventory(
        *(
            classified.where(f"entity = '{entity}' AND outcome = 'INSERTED'").select(
                *table.columns
            )
            for entity, table in ENTITIES.items()
        )
    )


def register_inventory(
    inventory: Inventory, changes: DataFrame
) -> tuple[Inventory, DataFrame]:
    """Append the change log's new rows; return the updated inventory and the rejected inserts."""
    last_seq = inventory.tasks.selectExpr("coalesce(max(seq), 0)").first()[0]
    classified = classify_inserts(inventory, changes, last_seq)
    tables = zip(inventory, get_inserted_rows(classified))
    updated_inventory = Inventory(
        *(old.unionByName(new, allowMissingColumns=True) for old, new in tables)
    )
    return updated_inventory, classified.where("outcome <> 'INSERTED'")
