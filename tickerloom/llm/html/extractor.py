"""Extract the main text of HTML pages by classifying DOM nodes with boosted trees.

The model predicts the log-odds that each node contains main text. Independent predictions can be
inconsistent, for example keeping a paragraph inside a dropped comment thread. Each page is
therefore decoded jointly, by choosing the highest-scoring set of nodes that includes the parent of
every selected node. Extraction runs within each partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.frames import sample_ids
from tickerloom.llm.html.boosting import BoostedTrees
from tickerloom.llm.html.dom import ARTICLE_CUE, CUE_BITS, DomForest, is_boilerplate
from tickerloom.llm.html.features import node_features
from tickerloom.llm.html.layouts import MAIN_WORD, SyntheticPageGenerator
from tickerloom.llm.texts import to_list_array, sliced_udf

# Cap the examples per sampled page so that one huge page can't dominate the training set.
EXAMPLES_PER_PAGE = 200


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts article text, dropping menus, headers, footers, sidebars, adverts and comments."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = 400,
        n_synthetic: int = 700,
        n_trees: int = 80,
        depth: int = 6,
        seed: int = 42,
    ) -> MainTextExtractor:
        """Train on ``pages`` with columns ``(page_id, html)``, without manual labels.

        Samples up to ``max_pages`` pages and derives weak labels from those with article markup.
        Adds ``n_synthetic`` generated pages, which suffice if no sampled page can be labelled.
        """
        sampled_ids = F.broadcast(sample_ids(pages, "page_id", max_pages, seed))
        crawled = (
            pages.select("page_id", "html")
            .join(sampled_ids, "page_id")
            .groupBy("page_id")
            .agg(F.max("html").alias("html"))
            .select(F.xxhash64("page_id").alias("page"), "html")
            .mapInArrow(
                _extract_weakly_labelled_examples,
                "page bigint, features array<float>, is_main boolean",
            )
            .toArrow()
            .sort_by("page")
        )
        generator = SyntheticPageGenerator(seed)
        synthetic = DomForest(generator.page() for _ in range(n_synthetic))
        is_main = np.array([MAIN_WORD in text for text in synthetic.texts])
        features = node_features(synthetic)
        crawled_features = (
            crawled["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(features))
        )
        features = np.ascontiguousarray(np.hstack([features, crawled_features.T]))
        labels = np.concatenate(
            [synthetic.subtree_sum(is_main) > 0, crawled["is_main"].to_numpy()]
        )
        return cls(BoostedTrees.fit(features, labels, n_trees, depth, seed))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add ``text``, the main text of the full ``html``, and ``n_chars``, its code point count.

        Character references are decoded, whitespace within a block is collapsed, and blocks are
        joined by a space in document order. A page that is null, empty or has no main text yields
        an empty string. Malformed markup is repaired, and nesting depth is unlimited. Rows are
        processed independently, so ids may be null or duplicated.
        """
        extracted = pages.withColumn(
            "text", sliced_udf(self.main_texts, "string")("html")
        )
        return extracted.withColumn("n_chars", F.length("text").cast("long"))

    def main_texts(self, htmls: pa.Array) -> pa.Array:
        """Return the main text of each page in a batch."""
        forest = DomForest(htmls.to_pylist())
        margins = self.trees.margins(node_features(forest))
        is_main = select_best_subtrees(forest, margins) & forest.is_kind("text")
        page_slices = map(slice, forest.roots, forest.end[forest.roots])
        texts = [
            " ".join(compress(forest.texts[page], is_main[page]))
            for page in page_slices
        ]
        return pa.array(texts, pa.string())


def select_best_subtrees(forest: DomForest, margins: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total ``margins`` and includes each node's parent.

    A bottom-up pass scores each node as its own margin plus its children's positive scores. A
    top-down pass selects a node if it and all its ancestors have positive scores.
    """
    scores = margins.tolist()
    parents = forest.parent.tolist()
    for node in reversed(range(len(forest))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    return forest.path_sum(np.array(scores) <= 0) == 0


def _extract_weakly_labelled_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield training examples labelled from each page's own article and boilerplate markup."""
    for batch in batches:
        for page_hash, html in zip(*batch.to_pydict().values()):
            forest = DomForest([html])
            is_main = forest.subtree_sum(_main_content_mask(forest)) > 0
            if is_main.any():
                rng = np.random.default_rng(abs(page_hash))
                nodes = rng.permutation(len(forest))[:EXAMPLES_PER_PAGE]
                features = to_list_array(node_features(forest).T[nodes])
                yield pa.record_batch(
                    {
                        "page": [page_hash] * len(nodes),
                        "features": features,
                        "is_main": is_main[nodes],
                    }
                )


def _main_content_mask(forest: DomForest) -> np.ndarray:
    """Return a mask of non-boilerplate article text nodes. Article headers count as content."""
    in_article = forest.path_sum(forest.cues & ARTICLE_CUE) > 0
    boilerplate = is_boilerplate(forest.cues) & ~(
        in_article & (forest.cues == CUE_BITS["header"])
    )
    return forest.is_kind("text") & in_article & (forest.path_sum(boilerplate) == 0)
