import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetfit.llm import annuli
from fleetfit.llm.vector_search import PivotIndex
from fleetfit.llm.vectors import quantize
from tests.llm.corpora import to_multiset, with_clashing_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, rows, k):
    hits = Counter()
    for query_id, query in queries:
        costs = sorted(
            (-sum(map(math.prod, zip(query, v))), n) for n, v in rows if n != query_id
        )
        hits.update(
            (query_id, rank, n, -cost) for rank, (cost, n) in enumerate(costs[:k], 1)
        )
    return hits


def make_clustered_vectors(count, seed):
    rng = random.Random(seed)
    centroids = [(400, 0, 0), (0, -300, 90), (5, 5, 5), (-900, 700, 0)]
    return [
        (n, [x + rng.randint(-9, 9) for x in rng.choice(centroids)])
        for n in range(count)
    ]


def test_pruned_search_is_exact_with_clusters_duplicates_and_ties(cramped_spark):
    rows = make_clustered_vectors(400, 1) + [
        (1_000 + n, [400, 1, 1]) for n in range(200)
    ]
    queries = rows[::23] + [(-1, [0, 0, 0]), (-2, [1, 0, 0]), (-3, [-5_000, -5_000, 7])]
    index = PivotIndex(cramped_spark.createDataFrame(rows, SCHEMA), n_pivots=6)
    hits = index.top_k(cramped_spark.createDataFrame(queries, SCHEMA), 4)
    assert to_multiset(hits, "*") == brute_force(queries, rows, 4)


def test_most_pairs_are_pruned_when_every_cluster_has_a_pivot(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centroids = rng.normal(0, 100, (40, 64))
    vectors = (
        centroids[np.arange(3_000) % 40] + rng.normal(0, 10, (3_000, 64))
    ).astype(int)
    rows = list(enumerate(vectors.tolist()))
    queries = rows[::149]
    n_scored = spark.sparkContext.accumulator(0)
    original_products = annuli.products

    def spy_products(left, right):
        n_scored.add(len(left) * len(right))
        return original_products(left, right)

    monkeypatch.setattr(annuli, "products", spy_products)
    index = PivotIndex(spark.createDataFrame(rows, SCHEMA), n_pivots=256)
    hits = to_multiset(index.top_k(spark.createDataFrame(queries, SCHEMA), 5), "*")
    assert hits == brute_force(queries, rows, 5)
    assert 0 < n_scored.value < 0.2 * len(queries) * len(rows)


def test_search_prunes_distant_annuli(monkeypatch):
    angles = np.linspace(0, np.pi, 20 * annuli.ANNULUS_VECTORS)
    members = np.zeros(len(angles), annuli.member_dtype(2))
    members["vec_id"] = np.arange(len(angles))
    members["vector"] = np.trunc(
        10**6 * np.column_stack([np.cos(angles), np.sin(angles)])
    )
    pivot = members["vector"][0]
    members["distance"] = annuli.l2_norms(members["vector"] - pivot)
    query = (0, -1, annuli.NO_SCORE, annuli.NO_ID, members["vector"][700])
    visited = []
    monkeypatch.setattr(annuli, "products", lambda a, b: visited.append(b) or a @ b.T)
    scores, _ = annuli.search(
        np.array([query], annuli.query_dtype(2)), members, pivot, 3
    )
    assert scores[0].tolist() == sorted(members["vector"] @ query[-1], reverse=True)[:3]
    assert len(visited) == 1


def test_search_excludes_only_invalid_vectors(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (2, [0.25]),
        (3, []),
        (4, [3e6, 1e6]),
        (5, [4e6, -7.0]),
    ]
    valid_rows += [valid_rows[0], (2, [1.0, 1.0, 1.0])]
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    embeddings = with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, x array<double>")
    )
    vectors = embeddings.withColumn("vector", quantize("x", 256))
    quantized = [(n, [math.floor(256 * x) for x in vector]) for n, vector in valid_rows]
    assert to_multiset(PivotIndex(vectors).top_k(vectors, 9), "*") == brute_force(
        quantized, quantized, 9
    )


def test_large_scores_are_exact_and_overflow_raises_only_within_top_k(spark):
    rows = [
        (1, [0.5, 0.5]),
        (2, [1e7, 0.0]),
        (3, [1e14, 0.01]),
        (4, [-1e30, 0.0]),
        (5, [0.1]),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, x array<double>")
    vectors = vectors.withColumn("vector", quantize("x", 256))
    index = PivotIndex(vectors)
    query = vectors.where("vec_id = 1")
    quantized = [(n, [math.floor(256 * x) for x in vector]) for n, vector in rows]
    assert to_multiset(index.top_k(query, 3), "*") == brute_force(
        quantized[:1], quantized, 3
    )
    with pytest.raises(Exception, match="overflows"):
        index.top_k(query, 4).collect()


def test_empty_index_returns_no_results(spark):
    queries = spark.createDataFrame(make_clustered_vectors(3, 2), SCHEMA)
    assert PivotIndex(queries.limit(0)).top_k(queries, 5).collect() == []
