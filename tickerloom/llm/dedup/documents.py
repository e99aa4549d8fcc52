"""Exact and near-duplicate document detection.

1. **Sketch** every text with Order MinHash. Exact duplicates are linked to their first occurrence
   and skip the remaining steps.
2. **Bucket** the sketches. A candidate pair shares ``min_agreeing`` buckets, so each document can
   skip its ``min_agreeing - 1`` largest buckets without losing any candidates. This avoids
   comparing documents that only share a common passage.
3. **Group** the buckets into cells. A bucket's hub is its shortest document, and a cell is all
   buckets with the same hub, so near duplicates are compared once rather than once per sketch.
4. **Align** candidates within each cell. A task skips pairs it has already connected and emits only
   a spanning forest. An oversized cell is split into blocks, with the hub replicated to each.
5. **Resolve** oversized cells exactly. Members outside the cell's largest class are compared with
   all other members in tiles of two blocks. Cells with a single class skip this step.

Duplicate classes are the connected components of the edges. No candidate pair is ever dropped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.cluster import stage_as_parquet
from tickerloom.functions.aggregates import alias_columns
from tickerloom.llm.dedup.order_minhash import (
    SKETCH_TYPE,
    OrderMinHash,
    has_common_subsequence,
    min_required_matches,
    hash_with_occurrence_index,
)
from tickerloom.llm.frames import pack_rows, unpack_rows
from tickerloom.llm.texts import sizes_to_offsets, sliced_udf
from tickerloom.operators.components import find_component_roots
from tickerloom.operators.groups import map_groups
from tickerloom.operators.skew import TILE_KEY, salted_lookup_join, replicate_to_tiles

EDGE_SCHEMA = "doc_id bigint, other bigint"


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Transitively groups texts whose shingle alignment meets the ``similarity`` threshold.

    Matching ignores differences in case and whitespace. A block holds about ``block_docs``
    documents or ``block_shingles`` shingles, whichever comes first; neither affects the result.
    """

    similarity: float = 0.8
    sketcher: OrderMinHash = OrderMinHash()
    block_docs: int = 1000
    block_shingles: int = 250_000

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``class_id``, the smallest ``doc_id`` in the document's duplicate class.

        Texts with no words, including nulls, form one class. A text shorter than a shingle matches
        only its exact duplicates. Rows that share an id are treated as one document. Rows with a
        null id are excluded from matching and get a null class.
        """
        return unpack_rows(self._with_roots(docs), class_id=F.coalesce("root", "node"))

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per class, keeping the smallest id and all rows with a null id."""
        root_docs = self._with_roots(docs.filter(F.isnotnull("doc_id"))).filter(
            F.isnull("root")
        )
        row_number = F.row_number().over(
            Window.partitionBy("node").orderBy(F.xxhash64("row.text"))
        )
        deduplicated = unpack_rows(
            root_docs.withColumn("place", row_number).filter(F.col("place") == 1)
        )
        return deduplicated.union(docs.filter(F.isnull("doc_id")))

    def _with_roots(self, docs: DataFrame) -> DataFrame:
        doc_id = F.col("doc_id").cast("long")
        roots = self._roots(docs.select(doc_id, "text").filter(F.isnotnull("doc_id")))
        return pack_rows(docs, node=doc_id).join(roots, "node", "left")

    def _roots(self, texts: DataFrame) -> DataFrame:
        sketch = sliced_udf(self.sketcher.sketch, SKETCH_TYPE)("text").alias("sketch")
        sketches = stage_as_parquet(
            texts.select("doc_id", sketch).select("doc_id", "sketch.*"), "sketches"
        )
        min_aggs = {name: F.min(name) for name in ("doc_id", "n_shingles", "buckets")}
        unique_docs = sketches.groupBy("digest").agg(
            *alias_columns(**min_aggs, count=F.count("*"))
        )
        unique_docs = stage_as_parquet(unique_docs, "originals")
        members = self._members(texts, self._cells(unique_docs))
        near_duplicate_edges = stage_as_parquet(
            self._links(_build_hub_tiles(members)), "near-links"
        )
        edges = _exact_duplicate_edges(sketches, unique_docs).union(
            near_duplicate_edges
        )
        roots = find_component_roots(edges, *edges.columns)

        multi_block_members = members.filter(F.col("n_blocks") > 1)
        if multi_block_members.isEmpty():
            return roots
        edges = self._links(_build_unresolved_tiles(multi_block_members, roots)).union(
            roots
        )
        return find_component_roots(edges, *edges.columns)

    def _cells(self, unique_docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, hub, load)`` for each cell in which a document must be compared."""
        doc_buckets = unique_docs.select(
            "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
        )
        hub_sort_key = F.shiftleft("n_shingles", 32) + F.shiftrightunsigned(
            F.xxhash64("doc_id"), 32
        )
        shared_buckets = stage_as_parquet(
            doc_buckets.groupBy("bucket")
            .agg(
                *alias_columns(count=F.count("*"), hub=F.min_by("doc_id", hub_sort_key))
            )
            .filter(F.col("count") > 1),
            "buckets",
        )
        buckets_by_size = F.sort_array(
            F.collect_list(F.struct("count", "bucket", "hub"))
        )
        n_required = F.greatest(F.count("*") - self.sketcher.min_agreeing + 1, F.lit(0))
        load = F.greatest(
            F.col("n_shingles") / self.block_shingles, F.lit(1 / self.block_docs)
        )
        return stage_as_parquet(
            salted_lookup_join(
                doc_buckets, shared_buckets, ["bucket"], "doc_id", counts=shared_buckets
            )
            .groupBy("doc_id", "n_shingles")
            .agg(
                F.array_distinct(F.slice(buckets_by_size, 1, n_required)["hub"]).alias(
                    "hubs"
                )
            )
            .select("doc_id", F.explode("hubs").alias("hub"), load.alias("load")),
            "cells",
        )

    def _members(self, texts: DataFrame, cells: DataFrame) -> DataFrame:
        """Join each row of ``cells`` with its text and its cell's ``n_blocks``."""
        sizes = cells.groupBy("hub").agg(
            *alias_columns(count=F.count("*"), n_blocks=F.ceil(F.sum("load")))
        )
        sizes = stage_as_parquet(sizes.filter(F.col("count") > 1), "cell-sizes")
        members = salted_lookup_join(
            cells, sizes, ["hub"], "doc_id", counts=sizes
        ).drop("count")
        return stage_as_parquet(members.join(texts, "doc_id").distinct(), "candidates")

    def _links(self, tiles: DataFrame) -> DataFrame:
        group_key = ["hub", *TILE_KEY]
        rows = tiles.select(*group_key, "block", "doc_id", "class_id", "text")
        return map_groups(
            rows, group_key, self._link_tile, EDGE_SCHEMA, order=["doc_id"]
        )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        """Return spanning edges connecting each document in the lower block to its near duplicates."""
        shingles = list(self.sketcher.shingles(tile["text"].combine_chunks()))
        lengths = np.array([len(doc_shingles) for doc_shingles in shingles])
        offsets = sizes_to_offsets(lengths)
        hashes = np.concatenate(
            [hash_with_occurrence_index(doc_shingles) for doc_shingles in shingles]
        )
        codes = np.unique(hashes, return_inverse=True)[1]
        component = tile["class_id"].to_numpy().copy()

        edges = []
        for i in np.flatnonzero(
            tile["block"].to_numpy() == tile[TILE_KEY[0]].to_numpy()
        ):
            unconnected = component != component[i]
            if not unconnected.any():
                break
            # The number of shared shingles is a cheap upper bound on the matches in any alignment.
            in_doc = np.zeros(len(codes), bool)
            in_doc[codes[offsets[i] : offsets[i + 1]]] = True
            n_shared = np.add.reduceat(in_doc[codes], offsets[:-1], dtype=np.int32)
            min_matches = min_required_matches(lengths[i], lengths, self.similarity)
            for j in np.flatnonzero(unconnected & (n_shared >= min_matches)):
                if component[j] == component[i]:
                    continue
                if has_common_subsequence(
                    shingles[i], shingles[j], int(min_matches[j])
                ):
                    component[component == component[j]] = component[i]
                    edges.append((i, j))
        endpoints = tile["doc_id"].to_numpy()[np.array(edges, int).reshape(-1, 2)]
        return pa.table({"doc_id": endpoints[:, 0], "other": endpoints[:, 1]})


def _exact_duplicate_edges(sketches: DataFrame, unique_docs: DataFrame) -> DataFrame:
    """Return an edge from each exact duplicate to the first document with the same text."""
    canonical = unique_docs.filter(F.col("count") > 1).withColumnRenamed(
        "doc_id", "other"
    )
    digests = sketches.select("digest", "doc_id").distinct()
    matches = salted_lookup_join(
        digests,
        canonical.select("digest", "other"),
        ["digest"],
        "doc_id",
        counts=canonical,
    )
    return matches.filter(F.col("doc_id") != F.col("other")).select("doc_id", "other")


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the hub to every block to connect them."""
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    blocks = F.when(F.col("doc_id") == F.col("hub"), all_blocks)
    return members.withColumn(
        "block", F.explode(blocks.otherwise(F.array(_assign_block("n_blocks"))))
    ).withColumns(
        {"class_id": F.col("doc_id"), **dict.fromkeys(TILE_KEY, F.col("block"))}
    )


def _build_unresolved_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside its cell's largest class with every other member.

    These unresolved members are assigned to the first blocks, and the largest class to the rest.
    """
    classified = members.join(roots, F.col("doc_id") == F.col("node"), "left")
    classified = stage_as_parquet(
        classified.withColumn("class_id", F.coalesce("root", "doc_id")), "crowded"
    )
    largest = F.max(F.struct("count", "class_id", "load"))
    cells = stage_as_parquet(
        classified.groupBy("hub", "class_id")
        .agg(*alias_columns(count=F.count("*"), load=F.sum("load")))
        .groupBy("hub")
        .agg(
            *alias_columns(
                count=F.sum("count"),
                n_classes=F.count("*"),
                main_class=largest["class_id"],
            ),
            *alias_columns(
                n_loose=F.ceil(F.sum("load") - largest["load"]),
                n_main=F.ceil(largest["load"]),
            ),
        )
        .filter(F.col("n_classes") > 1),
        "open-cells",
    )
    is_unresolved = F.col("class_id") != F.col("main_class")
    n_unresolved_blocks = F.col("n_loose")
    block = F.when(is_unresolved, _assign_block("n_loose")).otherwise(
        n_unresolved_blocks + _assign_block("n_main")
    )
    n_partners = F.when(is_unresolved, n_unresolved_blocks + F.col("n_main")).otherwise(
        n_unresolved_blocks
    )
    blocks = salted_lookup_join(
        classified, cells, ["hub"], "doc_id", counts=cells
    ).withColumn("block", block)
    return replicate_to_tiles(blocks, n_partners)


def _assign_block(n_blocks_column: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "hub"), n_blocks_column)
