"""Helpers for building small test tables and reading tables back as Python objects."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetfit.functions.resources import FREE, RESOURCES
from fleetfit.schemas import TABLES
from fleetfit.sources.store import Store

START = datetime(2025, 3, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[name].types.items()
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name].ddl)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows, deduplicated by its key."""
    rows = pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
    return list({row[TABLES[name].key]: row for row in rows}.values())


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def count_last_written_rows(store: Store, table: str) -> int:
    files = Path(store.root, table).glob(f"v{store.version}-*/**/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def amounts(size: int | tuple | None, names: tuple = RESOURCES) -> dict:
    """Map the three resource columns to amounts; a scalar ``size`` applies to all three."""
    return dict(zip(names, size if isinstance(size, tuple) else (size,) * 3))


def _machine(
    size: int | tuple, free: int | tuple | None, state: str | None, pool: int
) -> dict:
    state = state or ("IDLE" if free is None else "ACTIVE")
    free = size if free is None else free
    return {"pool_id": pool, "state": state} | amounts(size) | amounts(free, FREE)


def host(host_id, size, free=None, state=None, pool=1) -> dict:
    return {"host_id": host_id} | _machine(size, free, state, pool)


def vm(vm_id, size, host_id, free=None, state=None, pool=1, user=1) -> dict:
    return {"vm_id": vm_id, "host_id": host_id, "user_id": user} | _machine(
        size, free, state, pool
    )


def task(task_id, size, vm_id=None, pool=1, user=1) -> dict:
    foreign_keys = {"pool_id": pool, "user_id": user, "vm_id": vm_id}
    return (
        {"task_id": task_id, "seq": task_id, "duration_s": 60}
        | foreign_keys
        | amounts(size)
    )


def request(request_id, size, minute=0, pool=1, user=1) -> dict:
    metadata = {
        "request_id": request_id,
        "ts": timestamp_at(minute),
        "pool_id": pool,
        "user_id": user,
    }
    return metadata | amounts(size)


def report(report_id, host_id=None, vm_id=None) -> dict:
    return {
        "report_id": report_id,
        "ts": timestamp_at(report_id),
        "host_id": host_id,
        "vm_id": vm_id,
    }


def order(order_id, vm_id, target_id) -> dict:
    return {
        "order_id": order_id,
        "ts": timestamp_at(order_id),
        "vm_id": vm_id,
        "target_id": target_id,
    }


def event(seq, kind, size=None, minute=None, delay=0, **ids) -> dict:
    minute = seq if minute is None else minute
    metadata = {
        "seq": seq,
        "ts": timestamp_at(minute),
        "logged_at": timestamp_at(minute + delay),
    }
    return metadata | {"kind": kind, "user_id": 1} | amounts(size) | ids


def usage_series(
    usages, user=1, resource="cpu", first_seq=0, minutes_apart=1
) -> list[dict]:
    series_key = {"user_id": user, "resource": resource}
    return [
        series_key
        | {
            "seq": first_seq + n,
            "ts": timestamp_at(n * minutes_apart),
            "usage": float(usage),
        }
        for n, usage in enumerate(usages)
    ]
