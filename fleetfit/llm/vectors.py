"""Embeddings as whole numbers, whose inner products are exact and so rank alike everywhere.

The whole numbers are held as doubles, which can hold the floor of any scaled float without loss.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, raise_error, transform, when

from fleetfit.llm.batches import ranges

# Scores that a long cannot hold count as this much, or its negative, until one is to be returned.
SCORE_LIMIT = 2**63 - 2
NO_SCORE = -SCORE_LIMIT - 1
NO_ID = 2**63 - 1
# Up to here sums of doubles are exact, and from here on every double is a whole number.
WHOLE_DOUBLES = 2.0**52
# Far beyond any 32-bit float, and small enough for squared lengths to stay finite.
MAX_COMPONENT = 2.0**400


def quantize(vector: Column | str, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null where ``x`` is not finite."""

    def whole(component: Column) -> Column:
        component = component.cast("double")
        scaled = component * scale
        return (
            when(F.abs(scaled) < WHOLE_DOUBLES, floor(scaled).cast("double"))
            .when(F.abs(scaled) < MAX_COMPONENT, scaled)
            .when(
                F.abs(component) < math.inf,
                raise_error("a component is too large to score"),
            )
        )

    return transform(vector, whole)


def is_complete(vector: str) -> Column:
    """Whether a quantised vector is there, with all its components."""
    return forall(vector, lambda component: component.isNotNull())


def checked_score(score: str) -> Column:
    """The score, or an error if it has overflowed."""
    overflow = raise_error("an inner product overflows 64 bits; use a smaller scale")
    return when(F.abs(score) < SCORE_LIMIT, col(score)).otherwise(overflow)


def matrix(
    vectors: pa.Array, width: int, kind: type = np.float64, fill: int = 0
) -> np.ndarray:
    """The lists as rows, short ones filled up."""
    rows = np.full((len(vectors), width), fill, kind)
    places = ranges(np.arange(len(vectors)) * width, vectors.value_lengths().to_numpy())
    rows.flat[places] = vectors.flatten().to_numpy()
    return rows


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact inner product of each row of ``left`` with each of ``right``, as 64-bit integers.

    Only where floating point might round a partial sum are they worked out in integers.
    """
    rounded = left @ right.T
    largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if largest < WHOLE_DOUBLES:
        return rounded.astype(np.int64)
    unsure = np.abs(left) @ np.abs(right).T >= WHOLE_DOUBLES
    exact = np.where(unsure, 0, rounded).astype(np.int64)
    for row, column in zip(*np.nonzero(unsure)):
        total = math.sumprod(map(int, left[row]), map(int, right[column]))
        exact[row, column] = max(-SCORE_LIMIT, min(total, SCORE_LIMIT))
    return exact


def best_hits(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``k`` highest scores with their ids, ties going to the smaller id."""
    best = np.lexsort((ids, -scores))[:, :k]
    return np.take_along_axis(scores, best, axis=1), np.take_along_axis(
        ids, best, axis=1
    )
