"""Order MinHash sketches of word shingles, and banded alignment to verify candidate pairs.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Plain MinHash treats
a text as a set. Order MinHash labels each shingle with its occurrence index to capture repetition,
and keeps the few smallest shingles under each hash function in text order to capture ordering.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tickerloom.llm.texts import (
    STRIDE,
    TextBuffer,
    to_list_array,
    mix64,
    rolling_hashes,
    iter_slices,
)

SKETCH_TYPE = "struct<digest: binary, n_shingles: bigint, buckets: array<bigint>>"

# Number of matrix cells processed per chunk when sketching and aligning, regardless of text length.
CELLS_AT_ONCE = 1 << 17

_LOW_HALF = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Builds ``n_sketches`` sketches per text, each of ``n_minima`` shingles of ``shingle_words`` words.

    Texts with similarity ``s`` match on a sketch with a probability of about ``s ** n_minima``, and
    become candidates if ``min_agreeing`` sketches match. With the defaults, the false negative rate
    is about 1 in 20,000 at a similarity of 0.8, and 1 in 10 million at 0.85.
    """

    shingle_words: int = 5
    n_minima: int = 3
    n_sketches: int = 40
    min_agreeing: int = 9
    seed: int = 42

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each lowercased text's shingle hashes in order. Texts below the shingle size yield one."""
        for chunk in iter_slices(texts):
            buffer = TextBuffer(pc.utf8_lower(texts[chunk]))
            words = buffer.words()
            word_hashes = buffer.hashes(words)
            shingle_hashes = rolling_hashes(word_hashes, self.shingle_words)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start < self.shingle_words:
                    yield rolling_hashes(word_hashes[start:end], end - start)
                else:
                    yield shingle_hashes[start : end - self.shingle_words + 1]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle digest, shingle count, and one LSH bucket per sketch."""
        hash_keys = (
            mix64(
                np.arange(1, self.n_sketches + 1, dtype=np.uint64) * STRIDE + self.seed
            )
            | 1
        )
        digests, shingle_counts = [], []
        minima = np.zeros((len(texts), self.n_sketches, self.n_minima), np.uint64)
        for row, shingles in enumerate(self.shingles(texts)):
            digests.append(xxhash.xxh3_128_digest(shingles))
            shingle_counts.append(len(shingles))
            occurrence_hashes = hash_with_occurrence_index(shingles)
            positions = self._smallest_positions(occurrence_hashes, hash_keys)
            minima[row, :, : positions.shape[1]] = occurrence_hashes[positions]
        buckets = mix64(
            rolling_hashes(minima, self.n_minima)[:, :, 0] + hash_keys
        ).view(np.int64)
        return pa.StructArray.from_arrays(
            [digests, shingle_counts, to_list_array(buckets)],
            ["digest", "n_shingles", "buckets"],
        )

    def _smallest_positions(
        self, occurrence_hashes: np.ndarray, hash_keys: np.ndarray
    ) -> np.ndarray:
        """Return the positions of the smallest shingles under each hash function, in text order."""
        chunk_size = CELLS_AT_ONCE // len(hash_keys)
        chunk_minima = []
        for start in range(0, len(occurrence_hashes), chunk_size):
            # The high 32 bits of the product rank the shingle. The low 32 bits store its position.
            sort_keys = (
                hash_keys[:, None] * occurrence_hashes[start : start + chunk_size]
            )
            sort_keys &= ~_LOW_HALF
            sort_keys |= np.arange(start, start + sort_keys.shape[1], dtype=np.uint64)
            sort_keys.partition(min(self.n_minima, sort_keys.shape[1]) - 1)
            chunk_minima.append(sort_keys[:, : self.n_minima].copy())
        return np.sort(np.sort(np.hstack(chunk_minima))[:, : self.n_minima] & _LOW_HALF)


def hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so hashes match only when both are equal."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence_indices = np.empty(len(shingles), np.uint64)
    occurrence_indices[order] = np.arange(len(shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return mix64(shingles + occurrence_indices * STRIDE)


def min_required_matches(left_length, right_length, similarity: float):
    """Return how many shingles must align for sequences of these lengths to reach ``similarity``.

    Similarity is the fraction of matching columns in the optimal insertion/deletion alignment. For
    texts with no reordering, it equals the Jaccard similarity of their shingles.
    """
    return np.ceil((left_length + right_length) * similarity / (1 + similarity) - 1e-9)


def has_common_subsequence(
    one: np.ndarray, other: np.ndarray, min_matches: int
) -> bool:
    """Return whether the sequences have a common subsequence of at least ``min_matches`` elements.

    Such an alignment must lie close to the diagonal. A narrow band resolves most pairs; otherwise
    the band is widened until it covers every alignment that could qualify.
    """
    shorter, longer = sorted((one, other), key=len)
    max_margin = len(shorter) - min_matches
    margin = 32
    while margin < max_margin:
        if banded_lcs_length(shorter, longer, margin) >= min_matches:
            return True
        margin *= 8
    return (
        max_margin >= 0
        and banded_lcs_length(shorter, longer, max_margin) >= min_matches
    )


def banded_lcs_length(shorter: np.ndarray, longer: np.ndarray, margin: int) -> int:
    """Return the longest common subsequence length within ``margin`` of the corner diagonals.

    Each dynamic programming row is an integer with one bit per band cell, set to 0 where the length
    increases (Crochemore et al., "A fast and practical bit-vector algorithm for the longest common
    subsequence problem", 2001). The band shifts by one cell per row.
    """
    width = len(longer) - len(shorter) + 2 * margin + 1
    bands = sliding_window_view(np.pad(longer, margin), width)
    in_bounds = sliding_window_view(np.pad(np.ones(len(longer), bool), margin), width)
    row = (1 << width) - 1
    high_bit = 1 << width - 1
    n_matches = 0
    chunk_size = max(CELLS_AT_ONCE // width, 1)
    for start in range(0, len(shorter), chunk_size):
        chunk = slice(start, start + chunk_size)
        match_mask = (bands[chunk] == shorter[chunk, None]) & in_bounds[chunk]
        for bits in np.packbits(match_mask, axis=1, bitorder="little"):
            match_bits = row & int.from_bytes(bits, "little")
            total = row + match_bits
            n_matches += total >> width
            row = (total | row - match_bits) >> 1 | high_bit
    return n_matches
