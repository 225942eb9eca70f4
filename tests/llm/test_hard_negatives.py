import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfit.llm import rtree
from fleetfit.llm.hard_negatives import mine_hard_negatives
from fleetfit.llm.vectors import NO_SCORE
from tests.llm.corpora import to_multiset, with_clashing_columns

SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force(rows, anchors, k=5, percent=(80, 100)):
    def quantized_dot(left, right):
        return sum(
            math.floor(256 * x) * math.floor(256 * y) for x, y in zip(left, right)
        )

    triplets = Counter()
    for anchor_id, anchor_label, vector in anchors:
        ranked = sorted(
            (-quantized_dot(vector, v), n, label == anchor_label)
            for n, label, v in rows
            if n != anchor_id
        )
        for cost, positive_id, _ in [row for row in ranked if row[2]][:k]:
            low, high = (-cost * pct for pct in percent)
            negatives = [
                (n, -c)
                for c, n, same_label in ranked
                if not same_label and low <= -100 * c <= high
            ]
            for rank, (n, score) in enumerate(negatives[:k], 1):
                triplets[anchor_id, positive_id, rank, n, -cost, score] += 1
    return triplets


def run_mining(spark, rows, anchors, **options):
    tables = (
        with_clashing_columns(spark.createDataFrame(r, SCHEMA)) for r in (rows, anchors)
    )
    return to_multiset(mine_hard_negatives(*tables, **options), "*")


def build_members(vectors, labels):
    members = np.zeros(len(vectors), rtree.member_type(vectors.shape[1]))
    members["vec_id"], members["label"], members["vector"] = (
        range(len(vectors)),
        labels,
        vectors,
    )
    return members


def search_window(members, vector, low, high, k):
    probe = np.array(
        [(-1, 0, vector, 0, [low], [high])], rtree.probe_dtype(len(vector), 1)
    )
    search = rtree.TopKSearch(probe, k, same_label=False)
    search.visit(rtree.bulk_load(members))
    scores = members["vector"] @ vector
    candidates = np.flatnonzero(
        (members["label"] != 0) & (low <= scores) & (scores <= high)
    )
    expected = sorted(candidates, key=lambda n: (-scores[n], n))[:k]
    assert search.ids[search.scores > NO_SCORE].tolist() == expected
    return search.pairs_scored / len(members)


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 999), st.integers(1, 2_500), st.integers(1, 6), st.integers(-40, 40)
)
def test_rtree_finds_top_k_in_score_window_with_ties(seed, n_vectors, dimensions, low):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-5, 6, (n_vectors + 1, dimensions))
    members = build_members(vectors[1:], rng.integers(3, size=n_vectors))
    search_window(members, vectors[0], low, low + seed % 9, 4)


def test_prunes_boxes_outside_window_or_below_kth_score():
    members = build_members(
        np.random.default_rng(1).integers(-999, 999, (40_000, 2)), 1
    )
    assert search_window(members, [3, -4], 1_000, 1_200, k=40_000) < 0.15
    assert search_window(members, [3, -4], -9_999, 9_999, k=5) < 0.01


def test_bulk_load_builds_full_non_overlapping_leaves():
    grid = np.random.default_rng(2).permutation(np.indices((32, 32)).reshape(2, -1).T)
    boxes = rtree.bulk_load(build_members(grid, 1)).boxes
    leaves = boxes[boxes["height"] == 0]
    assert (leaves["high"] - leaves["low"]).tolist() == [[7, 7]] * 16


def test_skewed_vectors_and_labels_match_brute_force_across_subtrees(cramped_spark):
    rng = random.Random(3)
    rows = [(n, n % 4, [rng.randint(-9, 9) / 8 for _ in range(3)]) for n in range(500)]
    rows += [(n, int(n % 9 == 0), [1.0, 0.5, -1.0]) for n in range(500, 800)]
    options = {"n_positives": 3, "n_negatives": 3, "percent": (50, 95)}
    expected = brute_force(rows, rows[::130], 3, (50, 95))
    assert (
        expected and run_mining(cramped_spark, rows, rows[::130], **options) == expected
    )


def test_excludes_only_rows_that_cannot_be_scored(spark):
    valid = [
        (1, 1, [0.5, 0.5]),
        (2, 1, [0.5]),
        (3, 2, [0.4, 0.0]),
        (4, 2, [0.399, 0.0, 9.0]),
    ]
    valid += [
        (5, 2, []),
        (6, 1, [0.0]),
        (7, 1, [-1.0, 0.0]),
        (8, 2, [-0.9, 0.0]),
        (9, 7, [1.0]),
    ]
    valid += [
        (10, 1, [1e7, 1e-3]),
        (11, 2, [9e6, 3.0]),
        (12, 3, [-1e30, 0.0]),
        *valid[:3],
    ]
    invalid = [
        (20, 1, None),
        (21, 2, [None, 1.0]),
        (22, 2, [math.nan]),
        (23, 1, [math.inf, 0.0]),
    ]
    invalid += [(24, None, [0.5, 0.5]), (None, 2, [0.5, 0.0])]
    assert run_mining(spark, valid + invalid, valid + invalid) == brute_force(
        valid, valid
    )


def test_raises_when_score_overflows_int64(spark):
    rows = [(1, 1, [1e9]), (2, 1, [1e9])]
    with pytest.raises(Exception, match="overflows"):
        run_mining(spark, rows, rows)


def test_empty_input_returns_no_triplets(spark):
    rows = [(1, 1, [1.0]), (2, 1, [1.0]), (3, 2, [1.0])]
    assert not run_mining(spark, [], rows) and not run_mining(spark, rows, [])
