"""Vectorised word splitting and hashing for text batches, avoiding a Python object per word."""

from collections.abc import Callable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.llm.frames import WHITE_SPACE

# Tasks process about this many bytes at a time, which bounds memory use and suits the CPU cache.
SLICE_SIZE = 1 << 19

# Odd hash multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
STRIDE = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in a :class:`TextBuffer`. Text ``i`` has spans ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBuffer:
    """Newline-terminated texts in one UTF-8 byte array. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array, prefix: bytes = b"") -> None:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        self.raw = bytearray().join([prefix, (b"\n" + prefix).join(encoded), b"\n"])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = sizes_to_offsets(
            [len(prefix) + len(text) + 1 for text in encoded]
        )

    def classes(self, *alphabets: str) -> np.ndarray:
        """Map each byte to the 1-based index of the ASCII alphabet containing it, or 0 if none."""
        table = bytearray(256)
        for class_id, alphabet in enumerate(alphabets, 1):
            for byte in alphabet.encode():
                table[byte] = class_id
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def words(self, marks: str = "") -> Spans:
        """Split on whitespace. Each run of ASCII ``marks`` is treated as a separate word."""
        classes = self.classes(WHITE_SPACE, marks)
        boundaries = np.flatnonzero(
            classes != np.concatenate([classes[-1:], classes[:-1]])
        )
        if not marks:
            return self.spans(boundaries[::2], boundaries[1::2])
        start_idx = np.flatnonzero(classes[boundaries] != 1)
        return self.spans(boundaries[start_idx], boundaries[start_idx + 1])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group byte ranges, given in ascending order, by the text that contains them."""
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each full span, reading eight bytes at a time."""
        # Element i of this overlapping view is the eight bytes starting at offset i.
        uint64_view = np.ndarray(
            len(self.raw), "<u8", self.raw + bytes(7), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS.take(
                n_remaining, mode="clip"
            )
            return mix64(chunks + n_remaining.view(np.uint64) * STRIDE)

        lengths = spans.ends - spans.starts
        hashes = hash_chunks(spans.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        offsets = sizes_to_offsets(lengths[long_idx] - 1 >> 3)
        span_ids = offsets_to_segment_ids(offsets)
        starts = (spans.starts[long_idx] + 8 - 8 * offsets[:-1])[
            span_ids
        ] + 8 * np.arange(len(span_ids))
        tail_hashes = hash_chunks(starts, spans.ends[long_idx][span_ids] - starts)
        hashes[long_idx] += np.diff(sizes_to_offsets(tail_hashes, np.uint64)[offsets])
        return hashes


def mix64(values):
    """Apply the SplitMix64 finaliser to unsigned 64-bit values (an array or a single ``int``)."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
    values = (values ^ values >> 27) * 0x94D049BB133111EB & 0xFFFFFFFFFFFFFFFF
    return values ^ values >> 31


def rolling_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding ``window`` of hashes along the last axis."""
    n_windows = max(hashes.shape[-1] - window + 1, 0)
    combined = np.zeros((*hashes.shape[:-1], n_windows), np.uint64)
    for offset in range(window):
        combined = combined * STRIDE + hashes[..., offset : offset + n_windows]
    return mix64(combined)


def sizes_to_offsets(sizes, dtype=np.int64) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, dtype)
    np.cumsum(sizes, dtype=dtype, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a text or array column into row slices of about ``size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)[:-1]
    split_points = np.flatnonzero(np.diff(starts // size, prepend=-1)).tolist()
    return starmap(slice, pairwise([*split_points, len(values)]))


def sliced_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``function`` in an Arrow UDF, batched by :func:`iter_slices` on its first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice] for column in columns]
            for row_slice in iter_slices(columns[0])
        )
        return pa.concat_arrays(list(starmap(function, chunks)))

    return F.arrow_udf(apply, result_type)
