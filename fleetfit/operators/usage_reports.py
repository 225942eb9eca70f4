"""Usage history summaries for sizing VMs."""

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    IS_ALIVE,
    RESOURCES,
    named_resource_exprs,
    explode_resources,
    capacity_ratio,
)
from fleetfit.functions.sql import with_column_exprs, to_aliased_columns, is_in
from fleetfit.functions.times import (
    end_of_day,
    day_of,
    exact_seconds_between,
    start_of_day,
)
from fleetfit.operators.features import SERIES_KEYS, clean_samples, filter_finite_usage
from fleetfit.partitioning.timeline import Timeline, next_non_null

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def quantile_aggregates(value_expr: str, suffix: str = "") -> dict[str, str]:
    """Build median and tail quantile aggregates of ``value_expr`` that share one mergeable sketch."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantiles_expr = (
        f"percentile_approx({value_expr}, array({probabilities}), {SKETCH_ACCURACY})"
    )
    return {
        f"{name}{suffix}": f"{quantiles_expr}[{index}]"
        for index, name in enumerate(QUANTILES)
    }


def usage_percentiles(usage: DataFrame) -> DataFrame:
    """Compute the exact sample count, exact maximum and approximate quantiles of each series."""
    agg_cols = to_aliased_columns(
        n_samples="count(*)", max_usage="max(usage)", **quantile_aggregates("usage")
    )
    return clean_samples(usage).groupBy(*SERIES_KEYS).agg(*agg_cols)


def usage_daily_profile(usage: DataFrame) -> DataFrame:
    """Compute the daily time-weighted mean and peak of each irregularly sampled series.

    Each sample is forward-filled until the next, including across days without samples. The last
    sample is forward-filled until midnight.
    """
    intervals = Timeline.of(usage, SERIES_KEYS).scan(
        filter_finite_usage(usage), distinct=True, until=next_non_null("ts")
    )
    intervals = with_column_exprs(
        intervals, until=f"coalesce(until, {end_of_day('ts')})"
    ).where("until > ts")
    last_day = day_of("until - INTERVAL 1 MICROSECOND")
    daily_intervals = with_column_exprs(
        intervals, later=f"explode(sequence(0, datediff({last_day}, {day_of('ts')})))"
    )
    daily_intervals = with_column_exprs(
        daily_intervals, day=f"date_add({day_of('ts')}, later)"
    )
    duration_expr = exact_seconds_between(
        f"greatest(ts, {start_of_day('day')})", f"least(until, {end_of_day('day')})"
    )
    return (
        with_column_exprs(daily_intervals, held=duration_expr)
        .groupBy(*SERIES_KEYS, "day")
        .agg(
            *to_aliased_columns(
                n_samples="count_if(later = 0)",
                covered_s="double(sum(held))",
                mean_usage="sum(usage * double(held)) / double(sum(held))",
                peak_usage="max(usage)",
            )
        )
    )


def demand_vs_capacity(vms: DataFrame, usage: DataFrame) -> DataFrame:
    """Compare live VM capacity with peak and latest demand for each user and resource."""
    capacity = vms.where(IS_ALIVE).groupBy("user_id")
    capacity = capacity.agg(
        *to_aliased_columns(
            live_vms="count(*)", **named_resource_exprs("held_$r", "sum($r)")
        )
    )
    series_stats = (
        filter_finite_usage(usage)
        .where(is_in("resource", RESOURCES))
        .groupBy(*SERIES_KEYS)
    )
    series_stats = series_stats.agg(
        *to_aliased_columns(peak="max(usage)", latest="max_by(usage, (ts, seq))")
    )
    demand = series_stats.groupBy("user_id").agg(
        *to_aliased_columns(
            **named_resource_exprs(
                "peak_$r", "max(peak) FILTER (WHERE resource = '$r')"
            ),
            **named_resource_exprs(
                "latest_$r", "max(latest) FILTER (WHERE resource = '$r')"
            ),
        )
    )
    comparison = capacity.join(demand, "user_id", "full").selectExpr(
        "user_id",
        explode_resources(
            live_vms="coalesce(live_vms, 0)",
            provisioned="coalesce(held_$r, 0)",
            peak_usage="peak_$r",
            latest_usage="latest_$r",
        ),
    )
    return with_column_exprs(
        comparison, peak_ratio=capacity_ratio("peak_usage", "provisioned")
    )
