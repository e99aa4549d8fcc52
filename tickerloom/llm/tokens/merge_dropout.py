"""SentencePiece's BPE merge algorithm with seeded dropout.

Text is first split into characters. A priority queue (the agenda) holds every adjacent pair that
forms a piece, ordered by highest score and then leftmost position. The top candidate is merged, and
the resulting adjacent pairs are enqueued. With dropout, a popped candidate may be skipped instead
(Provilkov et al., "BPE-Dropout: Simple and Effective Subword Regularization", 2020). Skips are
determined by a hash of the text's key, the position and the piece, so task retries produce the
same ids.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from tickerloom.llm.texts import (
    STRIDE,
    TextBuffer,
    sizes_to_offsets,
    mix64,
    offsets_to_segment_ids,
)

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# A model round-trips text losslessly if normalisation leaves this string unchanged, apart from
# escaping its spaces and adding a leading one.
NORMALISATION_PROBE = " Aﬁ  ①\té\n "

# Approximate number of symbols merged per window, regardless of text length.
WINDOW_SYMBOLS = 1 << 16

# Longer segments use a heap, since repeatedly scanning for the best candidate would be quadratic.
MAX_LINEAR_SCAN_LENGTH = 64

# An agenda entry packs the piece's rank (high bits) and its left symbol's position (low bits).
POSITION_BITS = 32
NO_CANDIDATE = 1 << 62

TOMBSTONE = -1


class Vocabulary:
    """Array-backed vocabulary of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = len(processor)
        self.unknown = processor.unk_id()
        self.byte_ids = np.int32(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        expected = f" {NORMALISATION_PROBE}".replace(" ", SPACE_MARK)
        if (
            self.unknown in self.byte_ids
            or processor.normalize(NORMALISATION_PROBE) != expected
        ):
            raise ValueError(
                "lossless coding needs byte fallback and no text normalisation"
            )

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_to_id = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        }
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self.size)]
        )

        code_point_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self.character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        self.character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

        merges = {
            piece_to_id[piece[:split]] * self.size
            + piece_to_id[piece[split:]]: piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in merges.values()]
        )
        ranks = np.unique(-scores, return_inverse=True)[1]
        # A missing pair has index -1, which selects the sentinel at the end of each array.
        self.pairs = pd.Index(list(merges))
        self.merged_ids = np.array([*merges.values(), self.unknown])
        self.priorities = np.append(ranks << POSITION_BITS, NO_CANDIDATE)
        bigrams = {
            pair
            for piece in piece_to_id
            for pair in pairwise(piece)
            if set(pair) <= piece_to_id.keys()
        }
        self.inner_pairs = pd.Index(
            [
                piece_to_id[left] * self.size + piece_to_id[right]
                for left, right in bigrams
            ]
        )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text, skipping merges with probability ``dropout``, seeded by its key."""
        symbols, offsets = self._characters(texts)
        base_keys = keys - offsets[:-1].view(np.uint64) * STRIDE
        for start, segment_ends in self._windows(symbols):
            end = start + segment_ends[-1]
            position_keys = np.arange(start, end, dtype=np.uint64) * STRIDE
            position_keys += base_keys[offsets_to_segment_ids(offsets.clip(start, end))]
            symbols[start:end] = _Merger(
                self, symbols[start:end], position_keys, dropout
            ).run(segment_ends)
        valid_indices = np.flatnonzero(
            (symbols != TOMBSTONE) & (symbols != self.unknown)
        )
        offsets = np.searchsorted(valid_indices, offsets).astype(np.int32)
        ids = symbols[valid_indices].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each array of ids to a string, ignoring ids that don't represent text."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.unknown
        )
        _, byte_offsets, data = self.spellings.take(flat_ids).buffers()
        token_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        texts = [
            bytes(data[start:end]).removeprefix(b" ").decode(errors="replace")
            for start, end in pairwise(
                np.frombuffer(byte_offsets, np.int32)[token_offsets].tolist()
            )
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one id per character (per byte if out of vocabulary) and the text offsets.

        Each text is terminated by the unknown id, which never merges.
        """
        buffer = TextBuffer(texts, prefix=b" ")
        code_points = np.frombuffer(buffer.raw.decode().encode("utf-32-le"), "<u4")
        char_ids = self.character_ids.take(code_points, mode="clip")
        is_lead_byte = buffer.data & 0xC0 != 0x80
        char_id_per_byte = char_ids[np.cumsum(is_lead_byte) - 1]
        symbols = np.where(
            char_id_per_byte >= 0, char_id_per_byte, self.byte_ids[buffer.data]
        )
        symbols[buffer.bounds[1:] - 1] = self.unknown
        symbols[buffer.bounds[:-1][np.diff(buffer.bounds) == 2]] = self.unknown
        valid_indices = np.flatnonzero(is_lead_byte | (char_id_per_byte < 0))
        return symbols[valid_indices], np.searchsorted(valid_indices, buffer.bounds)

    def _windows(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window's start and its segment end offsets, relative to that start.

        No merge can cross two characters that are never adjacent within a piece. Splitting at
        these boundaries gives segments, mostly words, that can be merged independently.
        """
        start, length = 0, WINDOW_SYMBOLS
        while start < len(symbols) - 1:
            window = symbols[start : start + length].astype(np.int64)
            is_boundary = (
                self.inner_pairs.get_indexer(window[:-1] * self.size + window[1:]) < 0
            )
            if len(segment_ends := np.flatnonzero(is_boundary) + 1):
                yield start, segment_ends
                start = start + segment_ends[-1]
                length = WINDOW_SYMBOLS
            else:
                length *= 2


class _Merger:
    """Doubly linked list of symbols that tracks the merge candidate for each adjacent pair."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        places: np.ndarray,
        dropout: float,
    ) -> None:
        # The list is circular, with a sentinel symbol that never merges.
        symbols = np.append(symbols, vocabulary.unknown)
        self.vocabulary = vocabulary
        self.symbols = symbols
        self.places = places
        self.skip_below = int(dropout * (1 << 53))
        positions = np.arange(len(symbols))
        self.before = np.roll(positions, 1)
        self.after = np.roll(positions, -1)
        self.merged, self.agenda = np.empty((2, len(symbols)), np.int64)
        self._propose(positions)

    def run(self, segment_ends: np.ndarray) -> np.ndarray:
        """Merge each segment until no candidates remain, and return the symbols."""
        segments = np.stack([np.append(0, segment_ends[:-1]), segment_ends], axis=1)
        lengths = segments[:, 1] - segments[:, 0]
        self._merge_together(
            segments[(lengths > 1) & (lengths <= MAX_LINEAR_SCAN_LENGTH)]
        )
        for start, end in segments[lengths > MAX_LINEAR_SCAN_LENGTH]:
            self._merge_by_heap(start, end)
        return self.symbols[:-1]

    def _merge_together(self, segments: np.ndarray) -> None:
        """Merge segments in vectorized passes, popping each segment's top candidate per pass."""
        while len(segments):
            top_entries = np.minimum.reduceat(self.agenda, segments.ravel())[::2]
            active = np.flatnonzero(top_entries < NO_CANDIDATE)
            segments = segments.take(active, axis=0)
            positions = top_entries[active] & (1 << POSITION_BITS) - 1
            self.agenda[positions] = NO_CANDIDATE
            positions = positions[
                ~self._skipped(
                    self.places[positions], self.merged[positions].view(np.uint64)
                )
            ]
            self._merge(positions)
            self._propose(np.concatenate([self.before[positions], positions]))

    def _merge_by_heap(self, start: int, end: int) -> None:
        vocabulary = self.vocabulary
        heap = np.sort(self.agenda[start:end]).tolist()
        while heap and heap[0] < NO_CANDIDATE:
            entry = heapq.heappop(heap)
            position = entry & (1 << POSITION_BITS) - 1
            is_stale = self.agenda[position] != entry
            if is_stale or self._skipped(
                self.places.item(position), self.merged.item(position)
            ):
                continue
            self._merge(position)
            for left in (self.before.item(position), position):
                pair = (
                    self.symbols[left] * vocabulary.size
                    + self.symbols[self.after[left]]
                )
                pair_index = (
                    vocabulary.pairs.get_loc(pair) if pair in vocabulary.pairs else -1
                )
                self._enter(left, pair_index)
                heapq.heappush(heap, self.agenda.item(left))

    def _skipped(self, position_key, piece_id):
        return mix64(position_key ^ piece_id) >> 11 < self.skip_below

    def _merge(self, left) -> None:
        right = self.after[left]
        self.symbols[left], self.symbols[right] = self.merged[left], TOMBSTONE
        self.agenda[right] = NO_CANDIDATE
        self.after[left] = successor = self.after[right]
        self.before[successor] = left

    def _propose(self, left: np.ndarray) -> None:
        pairs = (
            self.symbols[left] * self.vocabulary.size + self.symbols[self.after[left]]
        )
        self._enter(left, self.vocabulary.pairs.get_indexer(pairs))

    def _enter(self, left, pair_index) -> None:
        self.merged[left] = self.vocabulary.merged_ids[pair_index]
        self.agenda[left] = self.vocabulary.priorities[pair_index] | left
