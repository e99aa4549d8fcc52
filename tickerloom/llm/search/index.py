"""Approximate nearest-neighbour search using learned partitions.

See Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (2020). The k-NN graph of a
sample is split into balanced partitions, and a small network learns to predict a vector's
partition. Each row is assigned to its most probable partition. A query probes its top few
partitions, whose rows are ranked by exact distance.

The number of probes needed depends on how clustered the vectors are, so it is tuned: the index
uses the fewest probes that reach the target recall against a brute-force search for sample queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.cluster import broadcast_model, stage_as_parquet, task_count
from tickerloom.llm.frames import sample_ids
from tickerloom.llm.network import MLPClassifier
from tickerloom.llm.search.graph import partition_graph, nearest
from tickerloom.llm.texts import to_list_array, sliced_udf
from tickerloom.operators.groups import iter_groups

GRAPH_NEIGHBOURS = 10
HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class PartitionIndex:
    """All vectors with their ``partition``, the router, and the number of partitions to probe.

    ``recall`` is the fraction of true neighbours found with ``probes``, measured at build time.
    """

    entries: DataFrame
    router: MLPClassifier
    probes: int = 1
    recall: float = 1.0

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        target_recall: float = 0.97,
        max_sample: int = 16_384,
        n_tuning_queries: int = 500,
        seed: int = 42,
    ) -> PartitionIndex:
        """Index the ``(vec_id, embedding)`` rows that pass :func:`filter_valid_vectors`.

        Partitions are learned from at most ``max_sample`` rows, and their number is roughly the
        square root of the sample size. ``n_tuning_queries`` rows are searched against all rows by
        brute force to tune the number of probes.
        """
        dimensions = _infer_dimensions(embeddings)
        vectors = stage_as_parquet(
            filter_valid_vectors(embeddings, dimensions), "vectors"
        )
        router = _train_router(
            _sample_vectors(vectors, max_sample, seed), dimensions, seed
        )
        entries = stage_as_parquet(
            vectors.withColumn("partition", _top_partitions(router, 1)[0]),
            "vector-index",
        )
        return cls(entries, router)._tuned(
            _sample_vectors(vectors, n_tuning_queries, seed + 1), target_recall
        )

    def search(
        self, queries: DataFrame, k: int = 10, shard_rows: int = 4096
    ) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the Euclidean distance in double precision, with ties broken by the smaller id.
        Self-matches are excluded, and invalid queries return no rows. A query probes additional
        partitions if the first ones are too small, so it gets ``k`` hits if that many exist.

        Neither side is broadcast, so the query set can be as large as the index. Even for skewed
        partitions, a task holds one shard of about ``shard_rows`` rows and streams its queries.
        """
        sizes = np.zeros(len(self.router.output_bias), np.int64)
        for partition, count in self.entries.groupBy("partition").count().collect():
            sizes[partition] = count
        n_shards = F.lit((-(-sizes // shard_rows)).tolist())[F.col("partition")].cast(
            "long"
        )
        sharded_entries = self.entries.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), n_shards)
        )
        routed_queries = (
            filter_valid_vectors(queries, len(self.router.center))
            .withColumn(
                "partition",
                F.explode(_partitions_to_probe(self.router, self.probes, sizes, k)),
            )
            .withColumn("shard", F.explode(F.sequence(F.lit(0), n_shards - 1)))
        )

        def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loaded_key = shard = None
            for (*shard_key, is_query), group_batches in iter_groups(
                batches, group_key
            ):
                if not is_query:
                    loaded_key, shard = shard_key, _VectorBatch(
                        pa.Table.from_batches(group_batches)
                    )
                elif shard_key == loaded_key:
                    yield from (
                        _VectorBatch(batch).nearest_in(shard, k)
                        for batch in group_batches
                    )

        group_key = ("partition", "shard", "is_query")
        combined = sharded_entries.withColumn("is_query", F.lit(False))
        combined = combined.unionByName(
            routed_queries.withColumn("is_query", F.lit(True))
        )
        repartitioned = combined.repartition(
            task_count(queries.sparkSession), "partition", "shard"
        )
        return _top_k_hits(
            repartitioned.sortWithinPartitions(*group_key).mapInArrow(
                rerank, HIT_SCHEMA
            ),
            k,
        )

    def _tuned(self, queries: DataFrame, target_recall: float) -> PartitionIndex:
        """Return the index with the fewest probes that reach ``target_recall`` on a small query set."""
        ground_truth = exact_neighbours(queries, self.entries, GRAPH_NEIGHBOURS)
        routes = queries.select(
            F.col("vec_id").alias("query_id"),
            _top_partitions(self.router, len(self.router.output_bias)).alias("route"),
        )
        probes_needed = (
            self.entries.join(
                F.broadcast(ground_truth.join(routes, "query_id")), "vec_id"
            )
            .groupBy(F.array_position("route", F.col("partition")))
            .count()
            .collect()
        )
        if not probes_needed:
            return self
        probes, counts = np.array(sorted(probes_needed)).T
        recalls = np.cumsum(counts) / counts.sum()
        target_idx = np.searchsorted(recalls, target_recall)
        return replace(
            self, probes=int(probes[target_idx]), recall=float(recalls[target_idx])
        )


def filter_valid_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Return the valid ``(vec_id, embedding)`` rows, deduplicated by id.

    Drops null ids, and vectors that are null, all zero, of the wrong length, or contain a null or
    non-finite value. For duplicate ids, the lexicographically smallest vector is kept.
    """
    valid_df = _drop_invalid_embeddings(embeddings).filter(
        F.size("embedding") == dimensions
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Find exact neighbours in one scan of valid ``vectors``. ``queries`` must fit in a broadcast."""
    broadcast_queries = broadcast_model(
        queries.sparkSession, _VectorBatch(queries.toArrow())
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(broadcast_queries.value.ids):
                yield broadcast_queries.value.nearest_in(_VectorBatch(batch), k)

    return _top_k_hits(
        vectors.select("vec_id", "embedding").mapInArrow(scan, HIT_SCHEMA), k
    )


class _VectorBatch:
    """A batch of ``(vec_id, embedding)`` rows as NumPy arrays."""

    def __init__(self, rows: pa.Table | pa.RecordBatch) -> None:
        table = pa.table(rows)
        self.ids = table["vec_id"].to_numpy()
        self.matrix = _to_matrix(table["embedding"].combine_chunks())

    def nearest_in(self, candidates: _VectorBatch, k: int) -> pa.RecordBatch:
        query_idx, vector_idx, distances = nearest(
            self.matrix, self.ids, candidates.matrix, candidates.ids, k
        )
        hits = {
            "query_id": self.ids[query_idx],
            "vec_id": candidates.ids[vector_idx],
            "score": distances,
        }
        return pa.record_batch(hits)


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    values = embeddings.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(embeddings), -1 if len(embeddings) else 1)


def _drop_invalid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)


def _infer_dimensions(embeddings: DataFrame) -> int:
    return (
        _drop_invalid_embeddings(embeddings)
        .agg(F.mode(F.size("embedding"), deterministic=True))
        .head()[0]
        or 1
    )


def _sample_vectors(vectors: DataFrame, max_rows: int, seed: int) -> DataFrame:
    sampled_ids = F.broadcast(sample_ids(vectors, "vec_id", max_rows, seed))
    return stage_as_parquet(vectors.join(sampled_ids, "vec_id"), "vector-sample")


def _train_router(sample: DataFrame, dimensions: int, seed: int) -> MLPClassifier:
    """Train the router, using the partitions of each vector and its neighbours as soft labels."""
    nodes = _VectorBatch(sample.toArrow().sort_by("vec_id"))
    repartitioned = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism
    )
    broadcast_nodes = broadcast_model(sample.sparkSession, nodes)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _VectorBatch(batch).nearest_in(broadcast_nodes.value, GRAPH_NEIGHBOURS)
            for batch in batches
        )

    edges = repartitioned.mapInArrow(build_edges, HIT_SCHEMA).toArrow()
    edges = edges.sort_by([("query_id", "ascending"), ("vec_id", "ascending")])
    sources, targets = (
        np.searchsorted(nodes.ids, edges[column]) for column in ("query_id", "vec_id")
    )

    n_nodes = len(nodes.ids)
    levels = n_nodes.bit_length() // 2
    partition_ids = partition_graph(sources, targets, n_nodes, levels, seed)
    soft_labels = np.eye(1 << levels, dtype=np.float32)[partition_ids]
    np.add.at(soft_labels, (sources, partition_ids[targets]), 1)
    soft_labels /= soft_labels.sum(axis=1, keepdims=True)
    inputs = nodes.matrix.reshape(n_nodes, dimensions)
    return MLPClassifier.fit(
        inputs, soft_labels, hidden_units=128, steps=600, decay=1e-4, seed=seed
    )


def _rank_partitions(router: MLPClassifier, embeddings: pa.ListArray) -> np.ndarray:
    return np.argsort(-router.logits(_to_matrix(embeddings)), kind="stable").astype(
        np.int32
    )


def _top_partitions(router: MLPClassifier, count: int) -> Column:
    """Return the ``count`` most probable partitions for each row's embedding, best first."""

    def predict_partitions(embeddings: pa.ListArray) -> pa.Array:
        return to_list_array(_rank_partitions(router, embeddings)[:, :count])

    return sliced_udf(predict_partitions, "array<int>")("embedding")


def _partitions_to_probe(
    router: MLPClassifier, probes: int, sizes: np.ndarray, k: int
) -> Column:
    """Select the top ``probes`` partitions, plus more until they exceed ``k`` rows; skip empty ones."""

    def select_partitions(embeddings: pa.ListArray) -> pa.Array:
        ranked = _rank_partitions(router, embeddings)
        ranked_sizes = sizes[ranked]
        should_probe = (np.arange(len(sizes)) < probes) | (
            np.cumsum(ranked_sizes, axis=1) - ranked_sizes <= k
        )
        routes = [
            route[mask]
            for route, mask in zip(ranked, should_probe & (ranked_sizes > 0))
        ]
        return pa.array(routes, pa.list_(pa.int32()))

    return sliced_udf(select_partitions, "array<int>")("embedding")


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
