"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` first cast to a zoned timestamp, which shifts
any time that falls into a daylight-saving gap.
"""

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_of(ts: str) -> str:
    return f"CAST({ts} AS date)"


def start_of_day(day: str) -> str:
    return f"CAST({day} AS timestamp_ntz)"


def end_of_day(ts: str) -> str:
    """Return midnight at the start of the day after ``ts``, a timestamp or date."""
    return start_of_day(f"date_add({day_of(ts)}, 1)")


def hour_start(ts: str) -> str:
    return f"({start_of_day(day_of(ts))} + make_dt_interval(0, hour({ts})))"


def start_of_week(ts: str) -> str:
    """Truncate ``ts`` to the Monday of its week, as a date."""
    return f"trunc({day_of(ts)}, 'week')"


def exact_seconds_between(start: str, end: str) -> str:
    """Compute seconds from ``start`` to ``end`` as a decimal, so sums keep exact microseconds."""
    return f"CAST({end} - {start} AS decimal(18, 6))"


def seconds_between(start: str, end: str) -> str:
    return f"CAST({exact_seconds_between(start, end)} AS double)"
