"""Generate a small synthetic fleet that covers the edge cases the schemas allow.

Amounts and timestamps have low cardinality, so ties are common. Pool, user, host, VM and task ids
are each skewed towards one hot key. Timestamps span a daylight-saving gap and a week boundary.
"""

import random
from datetime import datetime, timedelta

from fleetfit.functions.resources import FREE, RESOURCES

FIRST_DAY = datetime(2025, 3, 8)

# Synthetic history lines: valid edge cases first, then deliberately malformed lines.
VALID_LINES = [
    "2025-03-09T02:30;3",
    "2025-03-09T02:30:01.123456789;-0.5",
    "2024-02-29T23:59:59.9;1.0E7",
    "2025-03-08T00:00:00;2e-3",
]
BAD_LINES = [
    "timestamp;value",
    "2025-02-30T10:00;1.0",
    "2025-03-08T24:00;1.0",
    "2025-03-08T10:00:60;1.0",
    "2025-03-08T10:00:00.;1.0",
    "2025-03-08T10:00.5;1.0",
    "2025-03-08 10:00;1.0",
    "2025-03-08T10:00;1,5",
    "2025-03-08T10:00;1e999",
    "2025-03-08T10:00;NaN",
    "2025-03-08T10:00;+1",
    "2025-03-08T10:00;.5",
    "2025-03-08T10:00;٣",
    "2025-03-08T10:00;1.0 ",
    "2025-03-08T10:00;1.0\r2025-03-08T10:01;2.0",
    "2025-03-08T10:00;1.0;1.0",
    " ",
]
INVALID_FILE_NAMES = [
    "CPU_1_history.txt",
    "cpu_1_history.txt.gz",
    "cpu_1_history.txt\n",
    "cpu_-1_history.txt",
    f"cpu_{'9' * 19}_history.txt",
    "../cpu_1_history.txt",
    "_notes",
    ".hidden.tmp",
    "a b+c%20:[*]ż",
    "n" * 300,
    "",
]


class _RandomDataGenerator(random.Random):
    def id(self, count: int) -> int:
        """Return hot key 1 a third of the time, else a random id; the top two are orphan keys."""
        return 1 if self.random() < 1 / 3 else self.randint(1, count + 2)

    def maybe(self, value: object, null_rate: float = 0.04) -> object:
        return None if self.random() < null_rate else value

    def mostly(self, common: list, rare: list) -> object:
        return self.choice(rare if self.random() < 0.1 else common)

    def time(self) -> datetime:
        micros = self.mostly([0], [1, 250_000, 7_000_000])
        return FIRST_DAY + timedelta(
            minutes=30 * self.randrange(150), microseconds=micros
        )

    def amounts(self, common: list[int], nullable: bool = False) -> dict:
        sampled = {
            r: self.mostly(common, [0, -1, *common, 9 * max(common)]) for r in RESOURCES
        }
        return (
            {r: self.maybe(amount, 0.02) for r, amount in sampled.items()}
            if nullable
            else sampled
        )

    def machine(self, sizes: list[int], states: list[str]) -> dict:
        size = self.amounts(sizes)
        state = self.mostly(states, ["DEAD", "active", " IDLE", ""])
        free_ratio = self.mostly(
            [1] if state == "IDLE" else [0, 0.1, 0.3, 0.4, 0.5], [-0.2, 1, 1.5]
        )
        free = (round(size[r] * self.mostly([free_ratio], [0, 0.6])) for r in RESOURCES)
        return {"pool_id": self.id(4), "state": state} | size | dict(zip(FREE, free))

    def event(self) -> dict:
        ts = self.time()
        delay = timedelta(minutes=self.mostly([0, 1, 59, 60], [61, 3000, -200, -2000]))
        return {"ts": ts, "logged_at": ts + delay}

    def log(self, key_column: str, rows: list[dict]) -> list[dict]:
        """Assign sequential keys, add duplicates (including one hot key) and shuffle the rows."""
        rows = [row | {key_column: n} for n, row in enumerate(rows, 1)]
        rows += self.choices(rows, k=len(rows) // 20) + [rows[0]] * (len(rows) // 4)
        self.shuffle(rows)
        return rows


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    n_hosts, n_vms, n_tasks, n_users = 60, 200, 400, 5
    vm_states = ["ACTIVE", "ACTIVE", "ACTIVE", "IDLE", "IDLE", "MIGRATING", "CREATED"]

    def make_task() -> dict:
        return rng.amounts([1, 1, 2, 3]) | {
            "pool_id": rng.id(5),
            "user_id": rng.id(n_users),
            "duration_s": rng.randrange(4000),
            "vm_id": rng.maybe(rng.id(n_vms), 0.5),
        }

    def make_vm() -> dict:
        host_id = rng.maybe(
            rng.mostly([rng.randint(1, n_hosts)], [1, n_hosts + 1]), 0.15
        )
        foreign_keys = {"user_id": rng.id(n_users), "host_id": host_id}
        return rng.machine([2, 3, 4], vm_states) | foreign_keys

    def make_change() -> dict:
        row = (
            make_vm()
            | make_task()
            | {"host_id": rng.id(n_hosts + 9), "task_id": rng.id(n_tasks + 60)}
        )
        return {column: rng.maybe(value, 0.02) for column, value in row.items()} | {
            "ts": rng.time(),
            "entity": rng.mostly(["host", "vm", "task"], ["Host"]),
            "op": rng.mostly(["INSERT", "UPDATE", "DELETE"], ["update", "UPSERT"]),
        }

    def make_task_event() -> dict:
        task = tasks[rng.id(n_tasks - 2) - 1]
        kinds = ["SUBMITTED"] * 4 + ["FINISHED", "FINISHED", "REJECTED", "LOST"]
        return {
            **rng.event(),
            **rng.amounts([1, 2, 5], nullable=True),
            "user_id": rng.mostly([task["user_id"]], [1]),
            "task_id": task["task_id"],
            "kind": rng.mostly(kinds, ["finished", "SUBMITTED "]),
            "duration_s": rng.maybe(rng.randrange(4000), 0.2),
        }

    def make_vm_event() -> dict:
        lost_task_ids = [rng.maybe(rng.id(n_tasks)) for _ in range(rng.randrange(6))]
        return rng.event() | {
            "user_id": rng.id(n_users),
            "vm_id": rng.id(6),
            "kind": rng.mostly(["CREATED", "CREATED", "DEAD"], ["created"]),
            "lost_task_ids": rng.maybe(lost_task_ids, 0.2),
        }

    def make_host_event() -> dict:
        return {
            **rng.event(),
            **rng.mostly(
                [dict.fromkeys(RESOURCES, 4)], [rng.amounts([1, 8], nullable=True)]
            ),
            "host_id": rng.id(n_hosts),
            "vm_id": rng.id(12),
            "kind": rng.mostly(
                ["ALLOCATE", "ALLOCATE", "ALLOCATE", "FREE", "FREE"], ["ATTACH"]
            ),
        }

    def make_sample() -> dict:
        edge_values = [
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
            -30.0,
            0.25,
            1e7,
        ]
        return {
            "ts": rng.time(),
            "user_id": rng.mostly([rng.id(n_users - 2)], [-4, 2**62]),
            "resource": rng.mostly(RESOURCES, ["CPU", "", "live_vms"]),
            "usage": rng.mostly([float(rng.randrange(40))], edge_values),
        }

    def make_vm_request() -> dict:
        metadata = {"ts": rng.time(), "pool_id": rng.id(5), "user_id": rng.id(n_users)}
        return metadata | rng.amounts([1, 2, 4, 9, 18], nullable=True)

    def make_failure_report() -> dict:
        fields = {
            "host_id": rng.id(n_hosts),
            "vm_id": rng.id(n_vms),
            "detail": "no\nanswer",
        }
        return {"ts": rng.time()} | {
            name: rng.maybe(value, 0.4) for name, value in fields.items()
        }

    def make_migration_order() -> dict:
        target_id = rng.maybe(rng.id(n_hosts))
        return {"ts": rng.time(), "vm_id": rng.id(n_vms), "target_id": target_id}

    def make_history_file(name: str) -> dict:
        lines = [f"{rng.time().isoformat()};{rng.randrange(40)}.0" for _ in range(70)]
        lines = lines[: rng.choice([3, 70])] + VALID_LINES + BAD_LINES + ["", lines[0]]
        rng.shuffle(lines)
        newline = rng.choice(["\n", "\r\n"])
        return {
            "file_name": name,
            "content": newline.join(lines) + rng.choice(["", newline]),
        }

    tasks = [
        make_task() | {"task_id": n, "seq": rng.randrange(150)}
        for n in range(1, n_tasks + 1)
    ]
    file_names = [
        f"{r}_{user}_history.txt" for r in RESOURCES for user in ("1", "001", "2")
    ]
    blank_files = {
        "cpu_7_history.txt": None,
        "ram_7_history.txt": "",
        "disk_7_history.txt": "\n\r\n",
    }
    return {
        "hosts": [
            rng.machine([10, 20, 20], ["ACTIVE", "ACTIVE", "ACTIVE", "IDLE"])
            | {"host_id": n}
            for n in range(1, n_hosts + 1)
        ],
        "vms": [make_vm() | {"vm_id": n} for n in range(1, n_vms + 1)],
        "tasks": tasks,
        "history_files": [
            make_history_file(name) for name in file_names + INVALID_FILE_NAMES
        ]
        + [
            {"file_name": name, "content": content}
            for name, content in blank_files.items()
        ],
        "usage_samples": rng.log("seq", [make_sample() for _ in range(900)]),
        "vm_requests": rng.log("request_id", [make_vm_request() for _ in range(250)]),
        "task_events": rng.log("seq", [make_task_event() for _ in range(900)]),
        "vm_events": rng.log("seq", [make_vm_event() for _ in range(200)]),
        "host_events": rng.log("seq", [make_host_event() for _ in range(900)]),
        "inventory_changes": rng.log("change_seq", [make_change() for _ in range(600)]),
        "failure_reports": rng.log(
            "report_id", [make_failure_report() for _ in range(40)]
        ),
        "migration_orders": rng.log(
            "order_id", [make_migration_order() for _ in range(200)]
        ),
    }
