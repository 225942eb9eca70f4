"""Cache weekly forecast models in a store, refitting each only when its training data changes."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from fleetfit.functions.resources import RESOURCES
from fleetfit.operators.features import MIN_TRAINING_SAMPLES
from fleetfit.operators.forecast import (
    FRAME_SAMPLES,
    Forecasters,
    TrainingSets,
    placed_samples,
    weekly_frames,
)
from fleetfit.sources.store import Draft


def get_weekly_models(
    draft: Draft, mark_name: str, samples: DataFrame, weeks: Sequence[date]
) -> Forecasters:
    """Return a model per week and resource, trained on the placed samples as of the week's start.

    The mark ``mark_name`` records each model's location and a fingerprint of its training data, so
    late or corrected samples trigger a refit only for the models they affect.
    """
    if not weeks:
        return Forecasters({})
    spark = draft.store.spark
    registry = draft.marks.setdefault(mark_name, {})
    frames = weekly_frames(samples, weeks, min_samples=MIN_TRAINING_SAMPLES)
    training_sets = TrainingSets(frames, min_samples=FRAME_SAMPLES)
    fingerprints = training_sets.fingerprints()
    keys_by_folder = defaultdict(set)
    models = {}
    for key, fingerprint in fingerprints.items():
        if key in registry and registry[key]["fingerprint"] == fingerprint:
            keys_by_folder[registry[key]["folder"]].add(key)
    for folder, cached_keys in keys_by_folder.items():
        models |= Forecasters.load(spark, folder, only=cached_keys).models
    if stale_keys := fingerprints.keys() - models.keys():
        fitted, folder = training_sets.fit(only=stale_keys), draft.store.new_folder(
            "models"
        )
        fitted.save(spark, folder)
        registry |= {
            key: {"fingerprint": fingerprints[key], "folder": folder}
            for key in stale_keys
        }
        models |= fitted.models
    return Forecasters(models)


def request_models(
    draft: Draft, usage: DataFrame, weeks: Sequence[date]
) -> Forecasters:
    """Return the weekly cpu, ram and disk models for VM requests in batch and streaming jobs."""
    if not weeks:
        return Forecasters({})
    samples = placed_samples(usage.where(usage.resource.isin(*RESOURCES)))
    return get_weekly_models(draft, "request_models", samples, weeks)
