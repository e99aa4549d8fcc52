"""Tests for the learned partition index against brute-force nearest neighbour search."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import stored, with_clashing_columns
from tests.support import assert_same_rows
from tickerloom.llm import queries
from tickerloom.llm.search.graph import partition_graph, nearest
from tickerloom.llm.search.index import PartitionIndex

SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count, n_clusters=16, seed=0):
    rng = np.random.default_rng(seed)
    centres = 4 * rng.normal(size=(n_clusters, 12))
    return (
        centres[np.arange(count) % n_clusters] + rng.normal(size=(count, 12))
    ).astype("f4")


def brute_force_neighbours(vectors, query_ids, k=10):
    hits = []
    for query_id in query_ids:
        neighbours = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
        )
        neighbours = [
            neighbour for neighbour in neighbours if neighbour[1] != query_id
        ][:k]
        hits += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(neighbours, 1)
        ]
    return hits


def assert_recall(results, vectors, query_ids):
    hits_by_query = defaultdict(list)
    for hit in sorted(results):
        assert hit.score == pytest.approx(
            math.dist(vectors[hit.query_id], vectors[hit.vec_id])
        )
        hits_by_query[hit.query_id].append((hit.score, hit.vec_id))
    assert list(hits_by_query) == list(query_ids)
    assert all(
        len(hits) == 10 and hits == sorted(hits) for hits in hits_by_query.values()
    )
    ground_truth = {hit[::2] for hit in brute_force_neighbours(vectors, query_ids)}
    assert len(ground_truth & {hit[::2] for hit in results}) >= 0.9 * len(ground_truth)


@pytest.fixture(scope="module")
def crowded(spark):
    """Clustered vectors with their queries and index. A third of the rows share one vector."""
    matrix = make_clustered_vectors(1800)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = spark.createDataFrame(list(vectors.items()), SCHEMA)
    index = PartitionIndex.build(embeddings, max_sample=900)
    return vectors, embeddings.filter("vec_id % 20 = 0"), index


def test_partitions_are_balanced_and_preserve_clusters():
    vectors = make_clustered_vectors(1003).astype(float)
    ids = np.arange(1003)
    sources, targets, _ = nearest(vectors, ids, vectors, ids, 10)
    partition_ids = partition_graph(sources, targets, len(ids), levels=3, seed=1)
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert np.mean(partition_ids[sources] == partition_ids[targets]) > 0.9


def test_resolves_near_ties_for_large_magnitude_vectors():
    vectors = 1e8 + np.random.default_rng(0).integers(0, 3, (300, 4)) * 1e-3
    ids = np.arange(300)[::-1]
    query_indices, neighbour_indices, distances = nearest(
        vectors[:20], ids[:20], vectors, ids, 10
    )
    expected = brute_force_neighbours(dict(zip(ids, vectors)), ids[:20])
    assert distances == pytest.approx([hit[3] for hit in expected], abs=1e-12)
    assert not (ids[query_indices] == ids[neighbour_indices]).any()


def test_indexes_every_row_and_meets_recall_with_few_probes(crowded):
    vectors, query_df, index = crowded
    assert index.entries.count() == len(vectors)
    assert index.probes < len(index.router.output_bias) / 3 and index.recall >= 0.97
    assert_recall(index.search(query_df).collect(), vectors, range(0, 1800, 20))


def test_probing_all_partitions_with_small_shards_is_exact(crowded):
    vectors, query_df, index = crowded
    results_df = replace(index, probes=10**6).search(query_df, shard_rows=50)
    assert_same_rows(results_df, brute_force_neighbours(vectors, range(0, 1800, 20)))


def test_handles_edge_case_rows(spark):
    valid = {
        0: [1.0, 0.0],
        100: [0.0, 1.0],
        -7: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [2.0**100, 0.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid.items(), (3, valid[3]), (None, [1.0, 0.0]), *enumerate(invalid, 200)]
    embeddings = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(
        PartitionIndex.build(embeddings).search(embeddings),
        brute_force_neighbours(valid, valid),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_fewer_than_two_vectors_returns_no_neighbours(spark, rows):
    embeddings = spark.createDataFrame(rows, SCHEMA)
    assert PartitionIndex.build(embeddings).search(embeddings).collect() == []


def test_recall_on_sample_data(spark, sample_dir):
    vectors = stored(sample_dir, "embeddings", "vec_id", "embedding")
    results = (
        queries.nearest_neighbours(spark, sample_dir).drop("index_recall").collect()
    )
    assert_recall(
        results, vectors, sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    )
