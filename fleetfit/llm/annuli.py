"""The geometry of inner-product search among vectors ordered by their distance from a pivot."""

import numpy as np
import pyarrow as pa

from fleetfit.llm.vectors import (
    NO_ID,
    NO_SCORE,
    SCORE_LIMIT,
    best_hits,
    matrix,
    products,
)

ANNULUS_VECTORS = 128
# Far more than the rounding error of a distance or bound, relative to the lengths involved.
SLACK = 1e-6


def member_type(dimensions: int) -> np.dtype:
    return np.dtype(
        [("vec_id", "<i8"), ("distance", "<f8"), ("vector", "<f8", (dimensions,))]
    )


def query_type(dimensions: int) -> np.dtype:
    """A query wants only hits that rank no lower than ``floor_score`` with ``floor_id``."""
    numbers = [(name, "<i8") for name in ("query", "vec_id", "floor_score", "floor_id")]
    return np.dtype([*numbers, ("vector", "<f8", (dimensions,))])


def records(batch: pa.RecordBatch, kind: np.dtype) -> np.ndarray:
    rows = np.empty(len(batch), kind)
    for name in kind.names[:-1]:
        rows[name] = batch[name]
    rows["vector"] = matrix(batch["vector"], *kind["vector"].shape)
    return rows


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=-1)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = lengths(pivots) ** 2
    runs = np.array_split(vectors, len(vectors) // ANNULUS_VECTORS + 1)
    return np.concatenate(
        [(squares - 2 * run @ pivots.T).argmin(axis=1) for run in runs]
    )


def reach(
    queries: np.ndarray, floors: np.ndarray, pivot: np.ndarray, longest: float
) -> tuple[np.ndarray, np.ndarray]:
    """Per query, the distances from ``pivot`` outside which no vector can score its floor.

    A vector x no longer than ``longest`` scores (|q|² + |x|² - d(q, x)²) / 2, so it must lie within
    some radius of q, and by the triangle inequality d(x, pivot) is then within that radius of
    d(q, pivot). It also scores at most q·pivot + |q| d(x, pivot).
    """
    floors = np.where(floors > -SCORE_LIMIT, floors, -np.inf)
    own = lengths(queries)
    centre = lengths(queries - pivot)
    slack = SLACK * (own + lengths(pivot) + longest + 1)
    radius = np.sqrt(np.maximum(own**2 + longest**2 - 2 * floors, 0))
    to_gain = (floors - queries @ pivot) / np.maximum(own, 1)
    return np.maximum(centre - radius, to_gain) - slack, centre + radius + slack


def search(
    queries: np.ndarray, members: np.ndarray, pivot: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each query's ``k`` best scores and their ids among ``members``, sorted by their distance.

    Annuli are visited outwards from the queries' own distance. Hits raise a query's floor, which
    narrows its reach, and the search stops when no query reaches an annulus that is left.
    """
    scores = np.full((len(queries), k), NO_SCORE)
    ids = np.full((len(queries), k), NO_ID)
    starts = np.arange(0, len(members), ANNULUS_VECTORS)
    inner = members["distance"][starts]
    outer = np.maximum.reduceat(members["distance"], starts)
    longest = lengths(members["vector"]).max()
    near, far = reach(queries["vector"], queries["floor_score"], pivot, longest)
    centre = lengths(queries["vector"] - pivot).sum() / max(len(queries), 1)
    waiting = np.argsort(np.abs((inner + outer) / 2 - centre))
    while True:
        reached = (near[:, None] <= outer[waiting]) & (inner[waiting] <= far[:, None])
        if not (wanted := np.flatnonzero(reached.any(axis=0))).size:
            break
        annulus = members[starts[waiting[wanted[0]]] :][:ANNULUS_VECTORS]
        rows = np.flatnonzero(reached[:, wanted[0]])
        waiting = waiting[wanted[1:]]
        found = products(queries["vector"][rows], annulus["vector"])
        found[queries["vec_id"][rows, None] == annulus["vec_id"]] = NO_SCORE
        gains = (
            found.max(axis=1) >= np.maximum(queries["floor_score"], scores[:, -1])[rows]
        )
        rows = rows[gains]
        all_scores = np.hstack([scores[rows], found[gains]])
        all_ids = np.hstack([ids[rows], np.tile(annulus["vec_id"], (len(rows), 1))])
        scores[rows], ids[rows] = best_hits(all_scores, all_ids, k)
        floors = np.maximum(queries["floor_score"][rows], scores[rows, -1])
        near[rows], far[rows] = reach(queries["vector"][rows], floors, pivot, longest)
    return scores, ids
