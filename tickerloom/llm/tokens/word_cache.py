"""Encode texts with a ``tokenizers`` tokenizer, caching the token ids of each distinct word."""

import os
import string
from collections.abc import Iterable
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from tickerloom.llm.frames import WHITE_SPACE
from tickerloom.llm.texts import Spans, TextBuffer, sizes_to_offsets, iter_slices

# The cache is direct-mapped and keyed by a 64-bit word hash. A slot collision evicts the old entry.
CACHE_SLOTS = 1 << 22

# The cache is cleared once it exceeds this many ids. Its total memory footprint is 128 MB.
CACHE_IDS = 1 << 24

# Uncached words are tokenized in batches, joined into one text by a rarely occurring separator.
WORDS_PER_TEXT = 100
PARTING_WORD = b"\x01"

# Punctuation that starts a new word when it follows a letter.
MARKS = ".,;:!?#$%&*"

# Word-level caching is enabled only if this text encodes the same word by word as it does whole.
PROBE = (
    " It's  12 O'clock,\tand\nAll is\r\n\fwell !\v( e ́ ) 3 4 U.S. a;b:c!d?e#f$g%h&i*"
)

_ENTRY = np.dtype([("hash", np.uint64), ("start", np.int32), ("length", np.int32)])


class CachingTokenizer:
    """Tokenizer wrapper that caches token ids per word.

    Caching requires a tokenizer that ignores spacing and case and splits on punctuation. Any other
    tokenizer falls back to encoding whole texts. Either way, the ids match the library's output
    with no special tokens added.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.entries, self.ids, self.n_ids = None, None, 0

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The lazily initialized tokenizer, with truncation and padding disabled."""
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def parting_id(self) -> int | None:
        """The id of the ``PARTING_WORD`` separator, or None if per-word encoding is unsupported."""
        buffer, words = _words(pa.array([PROBE]))
        per_word_ids, full_text_ids, separator_ids = (
            self._ask(texts)[0].tolist()
            for texts in (
                _get_word_bytes(buffer, words, slice(None)),
                [PROBE.encode()],
                [PARTING_WORD],
            )
        )
        return (
            separator_ids[0]
            if len(separator_ids) == 1 and per_word_ids == full_text_ids
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no ids."""
        if self.parting_id is None:
            ids, lengths = self._ask(
                texts.fill_null("").cast(pa.large_binary()).to_pylist()
            )
            return ids, sizes_to_offsets(lengths)
        ids, lengths = zip(
            *(
                self._encode_by_word(texts[row_slice])
                for row_slice in iter_slices(texts)
            )
        )
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(lengths))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.entries is None or self.n_ids > CACHE_IDS:
            self.entries, self.ids = np.zeros(CACHE_SLOTS, _ENTRY), np.zeros(
                CACHE_IDS, np.int32
            )
            self.n_ids = 0
        buffer, words = _words(texts)
        word_codes, hashes = pd.factorize(buffer.hashes(words))
        slots = (hashes & CACHE_SLOTS - 1).view(np.int64)
        entries = self.entries.take(slots)

        misses = np.flatnonzero(entries["hash"] != hashes)
        if len(misses):
            code_to_index = np.empty(len(hashes), np.int64)
            code_to_index[word_codes] = np.arange(len(word_codes))
            new_entries = self._learn(
                hashes[misses], _get_word_bytes(buffer, words, code_to_index[misses])
            )
            entries.put(misses, new_entries)
            self.entries.put(slots[misses], new_entries)

        # Gather the distinct words' ids into a contiguous array first, for better memory locality.
        lengths = entries["length"].astype(np.int64)
        ids, offsets = _concat_ranges(self.ids, entries["start"], lengths)
        ids, offsets = _concat_ranges(ids, offsets[word_codes], lengths[word_codes])
        return ids, np.diff(offsets[words.bounds])

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Tokenize uncached words, store their ids, and return their cache entries."""
        ids, lengths = self._ask_together(words)
        offsets = self.n_ids + sizes_to_offsets(lengths)
        self.n_ids = offsets[-1]
        if self.n_ids > len(self.ids):
            self.ids = np.pad(self.ids, (0, self.n_ids - len(self.ids)))
        self.ids[offsets[0] : self.n_ids] = ids
        return np.rec.fromarrays([hashes, offsets[:-1], lengths], _ENTRY)

    def _ask_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        separator = b" %b " % PARTING_WORD
        ids, _ = self._ask(
            separator.join(batch) + separator
            for batch in batched(words, WORDS_PER_TEXT)
        )
        is_separator = ids == self.parting_id
        word_ends = np.flatnonzero(is_separator)
        if len(word_ends) != len(words):
            return self._ask(words)
        return ids[~is_separator], np.diff(word_ends, prepend=-1) - 1

    def _ask(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize without the cache, returning the concatenated ids and per-text token counts."""
        encode = self.tokenizer.encode_batch_fast
        ids_per_text = [
            encode([text.decode()], add_special_tokens=False)[0].ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), np.int32), np.array(
            [*map(len, ids_per_text)]
        )


def _words(texts: pa.Array) -> tuple[TextBuffer, Spans]:
    """Split texts into normalised words, so that "The", "the" and "the," share a cache entry.

    A word's first letter is lowercased only if it is ASCII and can't combine with the next
    character.
    """
    buffer = TextBuffer(texts)
    classes = buffer.classes(WHITE_SPACE, string.ascii_letters, MARKS)
    prev_classes = np.roll(classes, 1)
    boundaries = np.flatnonzero(
        ((classes == 1) != (prev_classes == 1)) | (prev_classes == 2) & (classes == 3)
    )
    start_indices = np.flatnonzero(classes[boundaries] != 1)
    starts = boundaries[start_indices]
    data = buffer.data
    uppercase_starts = starts[data[starts] - ord("A") < 26]
    data[uppercase_starts[data[uppercase_starts + 1] < 0x80]] += ord("a") - ord("A")
    return buffer, buffer.spans(starts, boundaries[start_indices + 1])


def _get_word_bytes(
    buffer: TextBuffer, words: Spans, indices: np.ndarray | slice
) -> list[bytes]:
    ranges = zip(words.starts[indices].tolist(), words.ends[indices].tolist())
    return [buffer.raw[start:end] for start, end in ranges]


def _concat_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the given ranges of ``values``, returning the result and the range offsets."""
    offsets = sizes_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return values[indices], offsets
