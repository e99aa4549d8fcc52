"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges are rewired
towards smaller nodes until every component is a star rooted at its smallest node. The number of
iterations is logarithmic in the length of the longest path, and the edge count never increases.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.cluster import checkpoint, stage_as_parquet
from tickerloom.functions.aggregates import alias_columns
from tickerloom.operators.skew import salted_lookup_join
from tickerloom.session import temporary_defaults

# Contracting more edges per batch reduces the number of distributed iterations.
EDGES_PER_TASK = 500_000
CONTRACTION_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(EDGES_PER_TASK)
}


def find_component_roots(
    input_edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A root is its component's smallest node."""
    endpoints = alias_columns(
        high=F.greatest(source_col, target_col), low=F.least(source_col, target_col)
    )
    edges = stage_as_parquet(input_edges.select(*endpoints), "links")
    n_cores = input_edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, edges.count() // EDGES_PER_TASK + 1)
    # Range partitioning co-locates a node's edges but, unlike hashing, splits high-degree nodes.
    edges = edges.repartitionByRange(n_partitions, "low", "high")
    with temporary_defaults(input_edges.sparkSession, CONTRACTION_SETTINGS):
        edges = checkpoint(
            edges.mapInPandas(_contract_batches, edges.schema).distinct()
        )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.select(*alias_columns(node=F.col("high"), root=F.col("low")))


def _contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregate each batch of edges into a star forest with the same connectivity."""
    for edges in batches:
        node_ids, nodes = pd.factorize(
            pd.concat([edges["high"], edges["low"]]), sort=True
        )
        high, low = node_ids.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[high] != root[low]).any():
            endpoint_roots = np.stack([root[high], root[low]])
            np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pd.DataFrame({"high": nodes[leaves], "low": nodes[root[leaves]]})


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = _find_parents(edges).withColumnRenamed("high", "low")
    joined = salted_lookup_join(edges, parents, ["low"], spread_by="high", how="left")
    return joined.select("high", F.coalesce("parent", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_lookup_join(edges, _find_parents(edges), ["high"], spread_by="low")
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(*alias_columns(high=child, low=F.col("parent"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        *alias_columns(
            n_edges=F.count("*"), n_smaller=F.count_if(F.col("end") == "high")
        )
    )
    return degrees.where((F.col("n_smaller") > 0) & (F.col("n_edges") > 1)).isEmpty()
