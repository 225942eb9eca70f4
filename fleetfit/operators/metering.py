"""Meter the host capacity reserved by each user's VMs, for fleet cost allocation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fleetfit.functions.resources import named_resource_exprs
from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.functions.times import end_of_day, day_of, start_of_day, seconds_between
from fleetfit.operators.host_log import get_reservation_deltas
from fleetfit.partitioning.joins import skew_join
from fleetfit.partitioning.timeline import Timeline, next_non_null, previous


def pair_reservation_events(host_events: DataFrame) -> DataFrame:
    """Build reservations by pairing each ALLOCATE with the next FREE, if any, for that VM and host.

    An ALLOCATE during an open reservation is ignored.
    """
    paired = Timeline.of(host_events, ["host_id", "vm_id"]).scan(
        get_reservation_deltas(host_events),
        distinct=True,
        was_open=previous("kind = 'ALLOCATE'"),
        freed_at=next_non_null("IF(kind = 'FREE', ts, NULL)"),
    )
    reservation_columns = to_aliased_columns(
        **named_resource_exprs("$r", "step_$r"),
        unclosed="freed_at IS NULL",
        opened_at="ts",
    )
    start_events = paired.where("kind = 'ALLOCATE' AND was_open IS NOT TRUE")
    return start_events.select(
        "seq", "host_id", "vm_id", *reservation_columns, "freed_at"
    )


def build_reservation_spans(host_events: DataFrame, vms: DataFrame) -> DataFrame:
    """Return reservation intervals, extending ``unclosed`` ones to the end of the log's last day.

    ``user_id`` is the VM's owner, or null for an unknown VM.
    """
    log_end = (
        get_reservation_deltas(host_events).selectExpr(end_of_day("max(ts)")).scalar()
    )
    spans = pair_reservation_events(host_events).withColumnRenamed(
        "freed_at", "closed_at"
    )
    spans = spans.withColumn("closed_at", coalesce("closed_at", log_end))
    return skew_join(spans, vms.select("vm_id", "user_id"), ["vm_id"])


def compute_daily_reserved_hours(spans: DataFrame) -> DataFrame:
    """Compute reserved VM-hours and resource-hours per user and day."""
    day_offsets_expr = (
        f"explode(sequence(0, datediff({day_of('closed_at')}, {day_of('opened_at')})))"
    )
    daily_spans = with_column_exprs(
        spans.where("user_id IS NOT NULL"), later=day_offsets_expr
    )
    daily_spans = with_column_exprs(
        daily_spans, day=f"date_add({day_of('opened_at')}, later)"
    )
    clipped_bounds = (
        f"greatest(opened_at, {start_of_day('day')})",
        f"least(closed_at, {end_of_day('day')})",
    )
    daily_spans = with_column_exprs(
        daily_spans, hours=f"{seconds_between(*clipped_bounds)} / 3600"
    ).where("hours > 0")
    return daily_spans.groupBy("user_id", "day").agg(
        *to_aliased_columns(
            n_vms="count(DISTINCT vm_id)",
            vm_hours="sum(hours)",
            unclosed_hours="sum(IF(unclosed, hours, 0))",
            **named_resource_exprs("$r_hours", "sum(hours * $r)"),
        )
    )
