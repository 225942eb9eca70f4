"""Build migration orders idempotently, so that a rerun reuses pending orders."""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetfit.operators.migration import to_migration_orders, reuse_pending_orders
from fleetfit.sources.store import Store


def build_migration_orders(
    store: Store, table: str, moves: DataFrame, ordered_at: datetime | None = None
) -> DataFrame:
    """Build the orders for ``moves`` that will replace ``table``; ``ordered_at`` defaults to now.

    A move that already has a pending order in the table reuses that order, so downstream
    consumers can recognise a retry.
    """
    orders = to_migration_orders(moves, ordered_at or datetime.now())
    if not store.has(table):
        return orders
    return reuse_pending_orders(orders, get_pending_orders(store, store.table(table)))


def get_pending_orders(store: Store, orders: DataFrame) -> DataFrame:
    """Return the orders newer than the last one applied to their VM. Expects one order per VM."""
    if not store.has("migration_outcomes"):
        return orders
    applied = store.table("migration_outcomes").selectExpr(
        "vm_id", "struct(ts, order_id) AS done"
    )
    pending = orders.join(applied, "vm_id", "left").where(
        "done IS NULL OR done < struct(ts, order_id)"
    )
    return pending.drop("done")
