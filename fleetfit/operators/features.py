"""Build forecasting features from usage series. A series is one user's samples of one resource."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetfit.functions.sql import with_column_exprs, is_finite, to_aliased_columns
from fleetfit.partitioning.joins import skew_join
from fleetfit.partitioning.timeline import Timeline, position
from fleetfit.runtime import materialize

SERIES_KEYS = ["user_id", "resource"]

# Forecasts use NUM_LAGS prior samples. Training uses a series' latest MAX_SAMPLES and requires at least
# MIN_TRAINING_SAMPLES. Below MIN_SCORING_SAMPLES the forecast falls back to the latest value.
NUM_LAGS = 10
MAX_SAMPLES = 1_000
MIN_TRAINING_SAMPLES = 50
MIN_SCORING_SAMPLES = 12


def lag_columns(num_lags: int = NUM_LAGS) -> list[str]:
    return [f"lag_{n}" for n in range(1, num_lags + 1)]


def filter_finite_usage(usage: DataFrame) -> DataFrame:
    """Return the rows with a finite usage value, without deduplicating."""
    return usage.where(is_finite("usage")).select("seq", *SERIES_KEYS, "ts", "usage")


def clean_samples(usage: DataFrame) -> DataFrame:
    """Return the distinct rows with a finite usage value."""
    return filter_finite_usage(usage).distinct()


def _latest_first_window(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY ts DESC, seq DESC"


def get_latest_samples(
    samples: DataFrame, count: int, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the latest ``count`` samples per series, ranked by ``age`` (1 is the most recent).

    Spark also applies rank limits of up to 1,000 before the shuffle, which reduces skew from hot keys.
    """
    ranked = with_column_exprs(
        samples, age=f"row_number() OVER ({_latest_first_window(keys)})"
    )
    return ranked.where(f"age <= {count}")


def build_lag_windows(
    samples: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    num_lags: int = NUM_LAGS,
    max_samples: int = MAX_SAMPLES,
) -> DataFrame:
    """Build lag features from each series' latest clean samples, dropping rows with incomplete lags."""
    lag_exprs = {
        name: f"lead(usage, {n}) OVER ({_latest_first_window(keys)})"
        for n, name in enumerate(lag_columns(num_lags), 1)
    }
    latest_samples = get_latest_samples(samples, max_samples, keys)
    features = latest_samples.select(
        "seq", *keys, "ts", *to_aliased_columns(label="usage", **lag_exprs)
    )
    return features.where(f"lag_{num_lags} IS NOT NULL")


def _rank_by_recency(usage: DataFrame) -> tuple[Timeline, DataFrame]:
    """Return the reversed timeline and the clean samples ranked by ``age`` (1 is a series' latest)."""
    reversed_timeline = Timeline.of(usage, SERIES_KEYS, by_rows=True).reversed()
    return reversed_timeline, reversed_timeline.scan(
        filter_finite_usage(usage), distinct=True, age=position()
    )


def lag_features(
    usage: DataFrame, num_lags: int = NUM_LAGS, max_samples: int = MAX_SAMPLES
) -> DataFrame:
    """Build training rows with each sample as ``label``, the previous one as ``lag_1``, and so on."""
    timeline, ranked = _rank_by_recency(usage)
    if not timeline.tasks:
        return build_lag_windows(
            clean_samples(usage), SERIES_KEYS, num_lags, max_samples
        )
    # Spark won't push the limit below an explicit shuffle, so filter skewed series while still sliced.
    latest_samples = timeline.reunite(ranked.where(f"age <= {max_samples}").drop("age"))
    return build_lag_windows(latest_samples, SERIES_KEYS, num_lags, max_samples)


def build_series_windows(usage: DataFrame, count: int = MAX_SAMPLES) -> DataFrame:
    """Return one row per series with its total ``n_samples`` and a ``window`` of its latest samples.

    The window holds at most ``count`` structs of ``ts``, ``seq`` and ``usage``, newest first.
    """
    _, ranked = _rank_by_recency(usage)
    latest_samples_expr = (
        f"collect_list(struct(ts, seq, usage)) FILTER (WHERE age <= {count})"
    )
    aggregations = to_aliased_columns(
        n_samples="count(*)", window=f"sort_array({latest_samples_expr}, false)"
    )
    return ranked.groupBy(*SERIES_KEYS).agg(*aggregations)


def build_point_in_time_windows(
    usage: DataFrame, cutoffs: DataFrame, count: int = MAX_SAMPLES
) -> DataFrame:
    """Add to each ``cutoffs`` row its series' ``window`` as of the first ``n_samples`` samples.

    Each series is split into blocks of ``count`` samples; a window is sliced from two adjacent blocks.
    Overlapping windows are far larger than the input, so each is one plain array, ``window.usage``.
    """
    numbered = Timeline.of(usage, SERIES_KEYS).scan(
        filter_finite_usage(usage), distinct=True, place=position()
    )
    blocks = numbered.groupBy(
        *SERIES_KEYS, *to_aliased_columns(block=f"(place - 1) DIV {count}")
    )
    latest_first_expr = "sort_array(collect_list(struct(place, usage)), false).usage"
    blocks = materialize(blocks.agg(*to_aliased_columns(values=latest_first_expr)))
    block_keys = [*SERIES_KEYS, "block"]
    previous_blocks = blocks.selectExpr(
        *SERIES_KEYS, "block + 1 AS block", "values AS older"
    )
    block_pairs = blocks.join(previous_blocks, block_keys, "left").selectExpr(
        *block_keys,
        "size(values) AS n_newer",
        "concat(values, coalesce(older, array())) AS values",
    )
    # Use a sort-merge join: Spark underestimates the array sizes and would broadcast the whole history.
    block_cutoffs = with_column_exprs(cutoffs, block=f"(n_samples - 1) DIV {count}")
    block_cutoffs = skew_join(
        block_cutoffs, block_pairs.hint("merge"), block_keys, "inner"
    )
    offset_expr = f"int(greatest(n_newer - (n_samples - 1) % {count} - 1, 0))"
    window_expr = (
        f"named_struct('usage', slice(values, {offset_expr} + 1, {count})) AS window"
    )
    return block_cutoffs.selectExpr(*cutoffs.columns, window_expr)


def latest_features(usage: DataFrame, num_lags: int = NUM_LAGS) -> DataFrame:
    """Build one scoring row per series with its sample count and latest values. Missing lags are null."""
    lag_exprs = {
        name: f"get(window, {n}).usage" for n, name in enumerate(lag_columns(num_lags))
    }
    windows = build_series_windows(usage, num_lags)
    return windows.select(
        *SERIES_KEYS,
        "n_samples",
        *to_aliased_columns(last_ts="window[0].ts", **lag_exprs),
    )
