"""A distributed, STR-packed R-tree of labelled vectors.

Spark performs the top levels of sort-tile-recursive: one range partitioning creates slabs, a second
splits them into branches, and each branch is sorted into subtrees of bounded size, which tasks
bulk-load and store as rows. Only the branch bounding boxes are collected to the driver. Each block
of probes is routed to the branches whose boxes may contain matches, then equi-joined with their
subtrees; neither side is broadcast.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    get,
    max_by,
    posexplode,
    row_number,
    spark_partition_id,
    var_pop,
)

from fleetfit.llm import rtree
from fleetfit.llm.prefix_sums import sort_across_partitions
from fleetfit.llm.vectors import NO_SCORE, check_score_overflow, to_padded_matrix
from fleetfit.runtime import StrategyThreshold, materialize, shuffle_partitions

TREE_BYTES = StrategyThreshold("spark.fleetfit.treeBytes", 2 << 20)
# Number of subtrees a task buffers while probe blocks stream through the join.
TREES_PER_LANE = 32
MAX_BRANCH_BYTES = 32 << 20


class BoxIndex:
    """An index over rows with a non-null ``vec_id``, ``label`` and quantised ``vector``.

    Short vectors are treated as zero-padded.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        components = df.select(posexplode("vector").alias("axis", "value"))
        variances = dict(
            components.groupBy("axis").agg(var_pop("value")).collect()
        ) or {0: 0.0}
        self._axes = sorted(variances, key=lambda axis: (-variances[axis], axis))
        self._tree_bytes = TREE_BYTES.of(spark)
        self._partitions = shuffle_partitions(spark)
        box_dtype = rtree.box_type(len(self._axes))
        tiled = self._tiled(
            df, min(self._partitions, MAX_BRANCH_BYTES // box_dtype.itemsize + 1)
        )
        build_subtrees = partial(
            _build_subtrees,
            kind=rtree.member_type(len(self._axes)),
            size=self._tree_bytes,
        )
        schema = "branch long, tree long, lane long, so_far binary, members binary, boxes binary"
        self._trees = materialize(tiled.mapInArrow(build_subtrees, schema))
        branch_aggs = F.max("lane"), max_by("so_far", "tree")
        branches = self._trees.groupBy("branch").agg(*branch_aggs).collect()
        boxes = np.frombuffer(b"".join(branch[2] for branch in branches), box_dtype)
        self._branches = spark.sparkContext.broadcast(
            ([row[:2] for row in branches], boxes)
        )

    def search(
        self, probes: DataFrame, n_windows: int, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` ``vec_id``, ``score`` and ``rank`` per ``probe`` and ``window``.

        Probes have the same columns as the indexed rows, plus a unique ``probe`` id and up to
        ``n_windows`` score bounds in the arrays ``lows`` and ``highs``. Both bounds are inclusive.
        """
        dimensions = len(self._axes)
        branches = self._branches
        block_bytes = self._tree_bytes
        probe_dtype = rtree.probe_dtype(dimensions, n_windows)

        def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, block in _iter_record_blocks(batches, probe_dtype, block_bytes):
                yield from _requests(block, *branches.value, same_label)

        # Sort similar probes into the same block, since they tend to visit the same boxes.
        probes = probes.withColumn("vector", F.slice("vector", 1, dimensions))
        probes = sort_across_partitions(probes, "label", self._coordinate(0), "probe")
        schema = "branch long, last_lane long, block long, probes binary"
        requests = probes.mapInArrow(route_probes, schema)
        requests = requests.withColumn("lane", expr("explode(sequence(0, last_lane))"))
        # Pin the partition count: sizing it by input would leave too few for the large join output.
        requests = requests.repartition(self._partitions, "branch", "lane")
        joined = requests.join(self._trees.hint("merge"), ["branch", "lane"])
        joined = joined.selectExpr(
            "(branch, block) AS request", "probes", "members", "boxes"
        )
        search_subtrees = partial(
            _search_subtrees, kind=probe_dtype, k=k, same_label=same_label
        )
        hits = joined.mapInArrow(
            search_subtrees, "probe long, window long, vec_id long, score long"
        )
        rank_window = Window.partitionBy("probe", "window").orderBy(
            desc("score"), "vec_id"
        )
        ranked = hits.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )
        return ranked.withColumn("score", check_score_overflow("score"))

    def _coordinate(self, level: int) -> Column:
        return get("vector", self._axes[level % len(self._axes)])

    def _tiled(self, df: DataFrame, n_branches: int) -> DataFrame:
        """Range-partition rows into slabs, then into sorted branches.

        The label sorts first at every level, so most boxes hold a single label. Row-level
        tie-breakers spread duplicate vectors across partitions.
        """
        df = df.withColumn("origin", spark_partition_id())
        tie_breakers = "vec_id", "origin"
        slabs = df.repartitionByRange(
            n_branches, "label", self._coordinate(0), *tie_breakers
        )
        slabs = slabs.withColumn(
            "slab", floor(spark_partition_id() / math.isqrt(n_branches))
        )
        return (
            slabs.repartitionByRange(
                n_branches, "slab", "label", self._coordinate(1), *tie_breakers
            )
            .sortWithinPartitions("slab", "label", self._coordinate(2))
            .select(spark_partition_id().alias("branch"), "vec_id", "label", "vector")
        )


def _iter_record_blocks(
    batches: Iterator[pa.RecordBatch], kind: np.dtype, size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices with their records of dtype ``kind``, about ``size`` bytes at a time."""
    # Pad missing windows with an empty range (lower bound above upper bound).
    fill_values = {"vector": 0, "lows": 1, "highs": 0}
    rows_per_block = size // kind.itemsize + 1
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            rows = batch.slice(start, rows_per_block)
            records = np.empty(len(rows), kind)
            for name in kind.names:
                if shape := kind[name].shape:
                    records[name] = to_padded_matrix(
                        rows[name], *shape, kind[name].base, fill_values[name]
                    )
                else:
                    records[name] = rows[name]
            yield rows, records


def _build_subtrees(
    batches: Iterator[pa.RecordBatch], kind: np.dtype, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield a branch's subtrees, each with the cumulative bounding box up to and including it."""
    cumulative_box = []
    for tree_id, (rows, members) in enumerate(_iter_record_blocks(batches, kind, size)):
        tree = rtree.bulk_load(members)
        cumulative_box = [
            rtree.compute_bounding_boxes(
                np.concatenate([*cumulative_box, tree.boxes[-1:]]), 2
            )
        ]
        metadata = {
            "branch": rows["branch"][0].as_py(),
            "tree": tree_id,
            "lane": tree_id // TREES_PER_LANE,
        }
        arrays = {"so_far": cumulative_box[0], **tree._asdict()}
        yield pa.RecordBatch.from_pylist(
            [metadata | {k: v.tobytes() for k, v in arrays.items()}]
        )


def _requests(
    block: np.ndarray,
    branches: list[tuple[int, int]],
    boxes: np.ndarray,
    same_label: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a request per branch with the probes whose score windows overlap its bounding box."""
    for start in range(0, len(boxes), rtree.FAN_OUT):
        upper_bounds = rtree.compute_score_upper_bounds(
            block, boxes[start : start + rtree.FAN_OUT], same_label
        )
        for (branch, last_lane), may_match in zip(
            branches[start:], (upper_bounds > NO_SCORE).any(axis=1).T
        ):
            if may_match.any():
                metadata = {
                    "branch": branch,
                    "last_lane": last_lane,
                    "block": block["probe"][0],
                }
                yield pa.RecordBatch.from_pylist(
                    [metadata | {"probes": block[may_match].tobytes()}]
                )


def _search_subtrees(
    batches: Iterator[pa.RecordBatch], kind: np.dtype, k: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    """Search each request's subtrees sequentially, so earlier hits can prune later subtrees."""
    tree_dtypes = [
        make_dtype(*kind["vector"].shape)
        for make_dtype in (rtree.member_type, rtree.box_type)
    ]
    joined_rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
    for _, request_rows in groupby(joined_rows, lambda row: row[0].as_py()):
        search = None
        for _, probes, *tree_buffers in request_rows:
            search = search or rtree.TopKSearch(
                np.frombuffer(probes.as_py(), kind), k, same_label
            )
            arrays = (
                np.frombuffer(data.as_py(), dtype)
                for data, dtype in zip(tree_buffers, tree_dtypes)
            )
            search.visit(rtree.RTree(*arrays))
        is_hit = search.scores > NO_SCORE
        probe_indices, windows, _ = np.nonzero(is_hit)
        columns = [
            search.probes["probe"][probe_indices],
            windows,
            search.ids[is_hit],
            search.scores[is_hit],
        ]
        yield pa.record_batch(columns, ["probe", "window", "vec_id", "score"])
