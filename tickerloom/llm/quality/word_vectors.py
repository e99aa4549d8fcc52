"""Random-indexing word vectors, pooled into one vector per document.

Every word has a fixed, sparse index vector with a few random +1 and -1 entries. A word's vector is
the sum of the index vectors of its context words across the corpus (Sahlgren, "An Introduction to
Random Indexing", 2005). Fitting takes one pass, and since the sums are integers they don't depend
on partitioning. Words are hashed into buckets, so the table has a fixed size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.texts import TextBuffer, offsets_to_segment_ids, iter_slices

# Signs of the non-zero entries of an index vector.
INDEX_SIGNS = (1, 1, -1, -1)

# Long documents are pooled in chunks of this many words.
POOLING_WORDS = 2048


@dataclass(frozen=True)
class WordVectors:
    """One vector per word bucket. Half precision is sufficient for storage and broadcast."""

    stored: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        buckets: int = 1 << 15,
        dimensions: int = 64,
        window: int = 2,
        seed: int = 42,
    ) -> WordVectors:
        """Fit on ``docs`` by summing each word's context, ``window`` words on either side."""
        rng = np.random.default_rng(seed)
        shuffled = rng.permuted(
            np.tile(np.int16(range(dimensions)), (buckets, 1)), axis=1
        )
        nonzero_dims = shuffled[:, : len(INDEX_SIGNS)].T.copy()
        dim_columns = [f"d{dimension}" for dimension in range(dimensions)]

        def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((buckets, dimensions), np.int64)
            for batch in batches:
                for row_slice in iter_slices(batch["text"]):
                    _accumulate_contexts(
                        sums, nonzero_dims, window, batch["text"][row_slice]
                    )
            nonzero_buckets = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                [nonzero_buckets, *sums[nonzero_buckets].T], ["bucket", *dim_columns]
            )

        schema = ", ".join(f"{name} bigint" for name in ("bucket", *dim_columns))
        sums = docs.select("text").mapInArrow(sum_contexts, schema)
        totals = sums.groupBy("bucket").agg(
            F.array(*map(F.sum, dim_columns)).cast("array<float>")
        )
        contexts = np.zeros((buckets, dimensions), np.float32)
        for batch in totals.toArrow().to_batches():
            contexts[batch[0]] = batch[1].flatten().to_numpy().reshape(-1, dimensions)

        # A few frequent words dominate every context, so project out the mean direction.
        # Then add each word's own index vector to distinguish words with similar contexts.
        (mean_direction,) = _l2_normalise(contexts.sum(axis=0, keepdims=True))
        for chunk in np.array_split(contexts, 32):
            chunk[:] = _l2_normalise(
                chunk - np.outer(chunk @ mean_direction, mean_direction)
            )
        for dims, sign in zip(nonzero_dims, INDEX_SIGNS):
            contexts[np.arange(buckets), dims] += sign / np.sqrt(len(INDEX_SIGNS))
        return cls(contexts.astype(np.float16))

    @cached_property
    def table(self) -> np.ndarray:
        """The vectors as float32, for computation in tasks."""
        return self.stored.astype(np.float32)

    @property
    def pooled_size(self) -> int:
        """The number of dimensions in a pooled document vector."""
        return 2 * self.stored.shape[1]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool all word vectors of each text into one row, or zeros if it has no words.

        The first half is the normalised mean vector, which captures the text's vocabulary. The
        second measures the typical difference between consecutive words in each dimension, which
        is small when words repeat.
        """
        words, offsets = word_buckets(texts, len(self.table))
        sums = np.zeros((len(texts), 3, self.table.shape[1]))
        for (total, squares, products), (start, end) in zip(
            sums, pairwise(offsets.tolist())
        ):
            for chunk_start in range(start, end, POOLING_WORDS):
                with_next = self.table.take(
                    words[chunk_start : min(chunk_start + POOLING_WORDS + 1, end)], 0
                )
                vectors = with_next[:POOLING_WORDS]
                total += np.einsum("wd->d", vectors)
                squares += np.einsum("wd,wd->d", vectors, vectors)
                products += np.einsum("wd,wd->d", with_next[:-1], with_next[1:])
        mean, mean_square, mean_product = (
            sums.swapaxes(0, 1) / np.maximum(np.diff(offsets), 1)[:, None]
        )
        return np.hstack(
            [_l2_normalise(mean), np.sqrt(np.abs(mean_square - mean_product))],
            dtype=np.float32,
        )


def word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each word and punctuation run, and the per-text offsets."""
    buffer = TextBuffer(texts)
    words = buffer.words(marks=string.punctuation)
    return (buffer.hashes(words) % buckets).view(np.int64), words.bounds


def _accumulate_contexts(
    sums: np.ndarray, places: np.ndarray, window: int, texts: pa.Array
) -> None:
    words, offsets = word_buckets(texts, len(sums))
    text_ids = offsets_to_segment_ids(offsets)
    for distance in range(1, window + 1):
        same_text = text_ids[:-distance] == text_ids[distance:]
        left = words[:-distance][same_text]
        right = words[distance:][same_text]
        for word, neighbour in ((left, right), (right, left)):
            row_offsets = word * sums.shape[1]
            for dims, sign in zip(places, INDEX_SIGNS):
                np.add.at(sums.reshape(-1), row_offsets + dims[neighbour], sign)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
