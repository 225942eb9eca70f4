"""Refresh forecasts as samples arrive, and right-size incoming requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetfit.functions.resources import expand_per_resource
from fleetfit.operators.features import (
    NUM_LAGS,
    MAX_SAMPLES,
    SERIES_KEYS,
    filter_finite_usage,
    build_series_windows,
)
from fleetfit.operators.forecast import Forecasters, weeks_of
from fleetfit.operators.series_models import fit_series_trees, series_forecasts
from fleetfit.operators.sizing import (
    context_from_facts,
    facts_for,
    index_facts,
    place_adjusted,
    right_size_requests,
    user_facts,
)
from fleetfit.sources.models import request_models
from fleetfit.sources.store import Draft, Store
from fleetfit.streaming.sink import Trigger, publish_batches

RECOMMENDATION_COLUMNS = [
    "request_id",
    "user_id",
    "live_vms",
    *expand_per_resource("adjusted_$r"),
    "status",
    "host_id",
]


def start_forecast_refresh(
    usage: DataFrame, store: Store, trigger: Trigger = None
) -> StreamingQuery:
    """Refit the tree model of each series with new samples in a batch, and upsert its forecast.

    ``series_models`` stores each series' sample count, latest 1,000 samples and trees, so batches
    never rescan the history. There is no watermark, since arbitrarily late samples are accepted,
    so Spark keeps every ``seq`` in its deduplication state.
    """

    def refresh_forecasts(samples: DataFrame, draft: Draft) -> None:
        windows = build_series_windows(samples)
        if draft.store.has("series_models"):
            existing = draft.store.table(
                "series_models", among=samples.select(*SERIES_KEYS).distinct()
            )
            existing = existing.selectExpr(
                *SERIES_KEYS, "n_samples AS n_known", "window AS known"
            )
            merged_window = (
                "sort_array(concat(window, coalesce(known, array())), false)"
            )
            windows = windows.join(existing, SERIES_KEYS, "left").selectExpr(
                *SERIES_KEYS,
                "n_samples + coalesce(n_known, 0) AS n_samples",
                f"slice({merged_window}, 1, {MAX_SAMPLES}) AS window",
            )
        saved_models = draft.upsert(
            "series_models", fit_series_trees(windows), SERIES_KEYS
        )
        draft.upsert("series_forecasts", series_forecasts(saved_models), SERIES_KEYS)

    deduplicated = filter_finite_usage(usage).dropDuplicates(["seq"])
    return publish_batches(
        deduplicated, store, "forecast_refresh", refresh_forecasts, trigger
    )


def _index_name(use_models: bool) -> str:
    return "history_index_for_models" if use_models else "history_index"


def index_history(
    usage: DataFrame, vm_events: DataFrame, store: Store, use_models: bool = False
) -> None:
    """Publish the history index used by :func:`stream_right_size`. Call again to refresh it."""
    indexed = index_facts(
        user_facts(usage, vm_events), depth=NUM_LAGS if use_models else 1
    )
    with store.publish() as draft:
        draft.replace(_index_name(use_models), indexed)


def stream_right_size(
    requests: DataFrame,
    usage: DataFrame,
    vm_events: DataFrame,
    hosts: DataFrame,
    store: Store,
    use_models: bool = False,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append each request's adjusted size and host to ``recommendations``, once per request.

    The forecast is the latest usage or, with ``use_models``, the prediction of boosted trees that
    are fitted and saved when a week's first request arrives. History is indexed on the first run.
    """
    if not store.has(_index_name(use_models)):
        index_history(usage, vm_events, store, use_models)
    forecasters = Forecasters({}) if use_models else None
    fitted_weeks = set()

    def write_recommendations(batch: DataFrame, draft: Draft) -> None:
        if use_models and (new_weeks := sorted(set(weeks_of(batch)) - fitted_weeks)):
            forecasters.models.update(request_models(draft, usage, new_weeks).models)
            fitted_weeks.update(new_weeks)
        facts = facts_for(batch, store.table(_index_name(use_models)))
        sized = right_size_requests(context_from_facts(batch, facts, forecasters))
        draft.append(
            "recommendations",
            place_adjusted(sized, hosts).select(*RECOMMENDATION_COLUMNS),
        )

    deduplicated = requests.dropDuplicates(["request_id"])
    return publish_batches(
        deduplicated, store, "recommendations", write_recommendations, trigger
    )
