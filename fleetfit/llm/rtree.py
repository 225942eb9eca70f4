"""One packed R-tree of labelled vectors, and best-first search in it for scores within windows.

Trees are packed by sort-tile-recursive (Leutenegger et al., 1997). Along each coordinate a box
confines a product to an interval, and the intervals add up to bounds on the inner product of a
probe with anything in the box. A block of probes shares one queue, so boxes are judged in bulk.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fleetfit.llm.vectors import NO_ID, NO_SCORE, best_hits, products

LEAF_VECTORS = 64
FAN_OUT = 16


def member_type(dimensions: int) -> np.dtype:
    return np.dtype(
        [("vec_id", "<i8"), ("label", "<i8"), ("vector", "<f8", (dimensions,))]
    )


def probe_type(dimensions: int, windows: int) -> np.dtype:
    """A member that asks for scores from each of its ``lows`` to each of its ``highs``."""
    limits = [(name, "<i8", (windows,)) for name in ("lows", "highs")]
    return np.dtype([*member_type(dimensions).descr, ("probe", "<i8"), *limits])


def box_type(dimensions: int) -> np.dtype:
    """From ``start`` to ``stop`` lie a box's members at ``height`` 0, and else its boxes."""
    numbers = [
        (name, "<i8") for name in ("height", "start", "stop", "low_label", "high_label")
    ]
    return np.dtype(
        [*numbers, *((name, "<f8", (dimensions,)) for name in ("low", "high"))]
    )


class Tree(NamedTuple):
    """Members in the order of their leaves, and the boxes of all levels, the root's last."""

    members: np.ndarray
    boxes: np.ndarray


def pack(members: np.ndarray) -> Tree:
    """Tile the members into leaves, and each level's boxes by their centres into the next."""
    members = members[tile_order(members["vector"], LEAF_VECTORS)]
    points = np.zeros(len(members), box_type(members["vector"].shape[1]))
    points["low"] = points["high"] = members["vector"]
    points["low_label"] = points["high_label"] = members["label"]
    levels, level = [], enclose(points, LEAF_VECTORS)
    while len(level) > 1:
        first = sum(map(len, levels))
        levels.append(level[tile_order(level["low"] + level["high"], FAN_OUT)])
        level = enclose(levels[-1], FAN_OUT, first, height=len(levels))
    return Tree(members, np.concatenate([*levels, level]))


def tile_order(points: np.ndarray, capacity: int) -> np.ndarray:
    """The order in which each run of ``capacity`` points is a tile.

    Points are sorted by one coordinate and cut into slabs, each of which is tiled by the other
    coordinates. There are seldom tiles enough to use them all, so the widest comes first.
    """

    def tiles(rows: np.ndarray, axes: np.ndarray) -> Iterator[np.ndarray]:
        n_tiles = math.ceil(len(rows) / capacity)
        if n_tiles <= 1 or not len(axes):
            yield rows
            return
        axis = axes[points[np.ix_(rows, axes)].var(axis=0).argmax()]
        rows = rows[points[rows, axis].argsort(kind="stable")]
        slab = capacity * math.ceil(n_tiles / math.ceil(n_tiles ** (1 / len(axes))))
        for start in range(0, len(rows), slab):
            yield from tiles(rows[start : start + slab], axes[axes != axis])

    return np.concatenate(list(tiles(*map(np.arange, points.shape))))


def enclose(boxes: np.ndarray, run: int, first: int = 0, height: int = 0) -> np.ndarray:
    """The minimum bounding box of each ``run`` of boxes, which are stored from ``first`` on."""
    starts = np.arange(0, len(boxes), run)
    parents = np.zeros(len(starts), boxes.dtype)
    parents["height"], parents["start"] = height, first + starts
    parents["stop"] = first + np.minimum(starts + run, len(boxes))
    for side, outermost in (("low", np.minimum), ("high", np.maximum)):
        for field in (side, f"{side}_label"):
            parents[field] = outermost.reduceat(boxes[field], starts)
    return parents


def ceilings(probes: np.ndarray, boxes: np.ndarray, same_label: bool) -> np.ndarray:
    """By probe, window and box: the best score that may lie in both, or else ``NO_SCORE``."""
    signed = np.hstack(
        [np.maximum(probes["vector"], 0), np.minimum(probes["vector"], 0)]
    )
    most = products(signed, np.hstack([boxes["high"], boxes["low"]]))[:, None]
    least = products(signed, np.hstack([boxes["low"], boxes["high"]]))[:, None]
    label = probes["label"][:, None, None]
    if same_label:
        has_label = (boxes["low_label"] <= label) & (label <= boxes["high_label"])
    else:
        has_label = (boxes["low_label"] != label) | (boxes["high_label"] != label)
    top = np.minimum(most, probes["highs"][..., None])
    bottom = np.maximum(least, probes["lows"][..., None])
    return np.where(has_label & (bottom <= top), top, NO_SCORE)


class Search:
    """The ``k`` best ``scores`` and ``ids`` in each window of some probes, over trees seen so far.

    A probe takes only members of its own label, or only those of others, and none with its id.
    """

    def __init__(self, probes: np.ndarray, k: int, same_label: bool):
        self.probes = probes
        self.scores = np.full((*probes["lows"].shape, k), NO_SCORE)
        self.ids = np.full(self.scores.shape, NO_ID)
        self.pairs_scored = 0
        self._same_label = same_label

    def visit(self, tree: Tree) -> None:
        """Open the most promising box first, for the probes that can still gain from it.

        A box that can only equal a k-th score is opened too, as it may hold a smaller id.
        """
        queue = []

        def enqueue(start: int, stop: int, rows: np.ndarray) -> None:
            hopes = ceilings(
                self.probes[rows], tree.boxes[start:stop], self._same_label
            )
            for box, hope in enumerate(np.moveaxis(hopes, 2, 0), start):
                if (keen := (hope >= self._floors(rows)).any(axis=1)).any():
                    heapq.heappush(
                        queue, (-hope[keen].max(), box, rows[keen], hope[keen])
                    )

        enqueue(len(tree.boxes) - 1, len(tree.boxes), np.arange(len(self.probes)))
        while queue:
            _, box, rows, hope = heapq.heappop(queue)
            if not len(rows := rows[(hope >= self._floors(rows)).any(axis=1)]):
                continue
            height, start, stop = (
                tree.boxes[name][box] for name in ("height", "start", "stop")
            )
            if height:
                enqueue(start, stop, rows)
            else:
                self._score(rows, tree.members[start:stop])

    def _floors(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.probes["lows"][rows], self.scores[rows, :, -1])

    def _score(self, rows: np.ndarray, leaf: np.ndarray) -> None:
        probes = self.probes[rows]
        scores = products(probes["vector"], leaf["vector"])
        self.pairs_scored += scores.size
        scores[(probes["label"][:, None] == leaf["label"]) != self._same_label] = (
            NO_SCORE
        )
        scores[probes["vec_id"][:, None] == leaf["vec_id"]] = NO_SCORE
        floors = self._floors(rows)[..., None]
        highs = probes["highs"][..., None]
        inside = (floors <= scores[:, None]) & (scores[:, None] <= highs)
        row, window = np.nonzero(inside.any(axis=2))
        gainers = rows[row], window
        self.scores[gainers], self.ids[gainers] = best_hits(
            np.hstack(
                [
                    self.scores[gainers],
                    np.where(inside[row, window], scores[row], NO_SCORE),
                ]
            ),
            np.hstack([self.ids[gainers], np.tile(leaf["vec_id"], (len(row), 1))]),
            self.scores.shape[2],
        )
