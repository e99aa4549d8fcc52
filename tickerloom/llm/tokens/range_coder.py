"""An adaptive, context-mixing range coder for blocks of token ids.

Each id is coded using a mixture of three predictors: overall id frequencies (order 0), the id that
last followed the previous id (order 1), and the id that last followed the previous two (order 2).
The mixing weights adapt to each order's accuracy in the same mixing context. Only integer
arithmetic is used, so a block decodes identically on every machine.

A block is split into lanes that share one model but have separate coder state, which lets NumPy
vectorize each step across thousands of lanes. The model is reset for every block. It operates on
*symbols*, the dense ranks of the ids present in the block, so that its tables fit in the CPU cache.

Block layout (little-endian)::

    header    magic "TIDB", id count, bitmap size in bytes, CRC-32 of the ids as uint32
    bitmap    one bit per id, set if the block uses it; zlib-compressed
    lengths   uint16 per lane: number of words written by its coder
    words     uint32, interleaved: every lane's first word, then every lane's second, and so on
    trailer   CRC-32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

MAGIC = b"TIDB"
HEADER = "<4sIII"
HEADER_BYTES = struct.calcsize(HEADER)
IDS_PER_LANE = 512
ID_BITS = 19

# The three mixing weights sum to 2 ** WEIGHT_BITS. Order-0 frequencies sum to a power of two that
# is at least 2 ** MIN_COUNT_BITS and more than four times the number of symbols.
WEIGHT_BITS = 8
MIN_COUNT_BITS = 16

# Symbol pairs are hashed into 2 ** PAIR_BITS contexts using these two odd multipliers.
PAIR_BITS = 16
PAIR_HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)

# Each prediction has a confidence from 0 (unseen context) to 3. The two confidences, and whether
# the predictions agree, form the mixing context that selects the weights.
N_MIXING_CONTEXTS = 32
CREDIT_PER_ID = 1 << 12

# The model's tables are rebuilt when the step count is a power of two or a multiple of this value.
ADAPT_EVERY = 32

WORD_MODULUS = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids in the range ``[0, 2 ** ID_BITS)`` into a self-contained block."""
    if ids.max(initial=0) >> ID_BITS or ids.min(initial=0) < 0:
        raise ValueError(f"token ids must be from 0 to {(1 << ID_BITS) - 1}")
    n_lanes, n_steps = _lane_layout(len(ids))
    padded_ids = np.pad(ids, (0, n_lanes * n_steps - len(ids)))
    is_used = np.zeros(ids.max(initial=0) + 1, bool)
    is_used[0] = is_used[padded_ids] = True
    id_to_symbol = np.cumsum(is_used, dtype=np.int32) - 1
    model = _MixtureModel(int(is_used.sum()), n_lanes)
    words = np.zeros((n_steps + 2) * n_lanes, "<u4")
    write_pos = np.arange(n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, WORD_MODULUS * WORD_MODULUS - 1, np.uint64)

    def add_with_carry(delta: np.ndarray | int) -> None:
        np.add(low, delta, out=low)
        carry_pos = write_pos[(low < delta).nonzero()]
        while len(carry_pos):
            carry_pos -= n_lanes
            words[carry_pos] += 1
            carry_pos = carry_pos[words[carry_pos] == 0]

    for step_ids in padded_ids.reshape(n_lanes, n_steps).T.copy():
        start, size = model.learn(_take_unchecked(id_to_symbol, step_ids))
        width >>= model.total_bits
        add_with_carry(width * start)
        width *= size
        renorm_lanes = (width < WORD_MODULUS).nonzero()
        positions = write_pos[renorm_lanes]
        prev_low = low[renorm_lanes]
        words[positions], write_pos[renorm_lanes], low[renorm_lanes] = (
            prev_low >> 32,
            positions + n_lanes,
            prev_low << 32,
        )
        width[renorm_lanes] <<= 32

    # Flush: one more word, followed by zeros, identifies a point in each lane's final interval.
    add_with_carry(WORD_MODULUS - 1)
    words[write_pos] = low >> 32
    lengths = (write_pos // n_lanes + 1).astype("<u2")
    bitmap = zlib.compress(np.packbits(is_used))
    header = struct.pack(
        HEADER, MAGIC, len(ids), len(bitmap), zlib.crc32(ids.astype("<u4"))
    )
    body = b"".join(
        [header, bitmap, lengths, words[_written_word_mask(lengths, n_steps)]]
    )
    return body + _crc32_trailer(body)


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block to uint32 ids. Raises :class:`CorruptBlockError` on a checksum mismatch."""
    body, trailer = block[:-4], block[-4:]
    if not body.startswith(MAGIC) or trailer != _crc32_trailer(body):
        raise CorruptBlockError("the block's bytes don't match their checksum")
    _, n_ids, bitmap_bytes, checksum = struct.unpack_from(HEADER, body)
    n_lanes, n_steps = _lane_layout(n_ids)
    section_ends = np.cumsum([HEADER_BYTES, bitmap_bytes, 2 * n_lanes])
    _, bitmap, lengths, payload = np.split(np.frombuffer(body, np.uint8), section_ends)
    is_used = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    symbol_to_id = np.flatnonzero(is_used).astype("<u4")
    words = np.zeros((n_steps + 2) * n_lanes, "<u4")
    words[_written_word_mask(lengths.view("<u2"), n_steps)] = payload.view("<u4")

    model = _MixtureModel(len(symbol_to_id), n_lanes)
    offset = words[:n_lanes].astype(np.uint64) << 32 | words[n_lanes : 2 * n_lanes]
    read_pos = np.arange(n_lanes) + 2 * n_lanes
    width = np.full(n_lanes, WORD_MODULUS * WORD_MODULUS - 1, np.uint64)
    ids_by_step = np.empty((n_steps, n_lanes), "<u4")
    for step_ids in ids_by_step:
        width >>= model.total_bits
        symbols = model.symbols_at((offset // width).astype(np.int32))
        step_ids[:] = _take_unchecked(symbol_to_id, symbols)
        start, size = model.learn(symbols)
        offset -= width * start
        width *= size
        renorm_lanes = (width < WORD_MODULUS).nonzero()
        positions = read_pos[renorm_lanes]
        offset[renorm_lanes], read_pos[renorm_lanes] = (
            offset[renorm_lanes] << 32 | words[positions],
            positions + n_lanes,
        )
        width[renorm_lanes] <<= 32

    ids = ids_by_step.T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return ids


class _ContextPredictor:
    """Table of the last symbol seen in each context, with its confidence in the low two bits."""

    def __init__(self, n_contexts: int, n_lanes: int) -> None:
        self.table = np.zeros(n_contexts, np.int32)
        self.look_up(np.zeros(n_lanes, np.intp))

    def look_up(self, contexts: np.ndarray) -> None:
        entries = _take_unchecked(self.table, contexts)
        self.contexts, self.symbols = contexts, entries >> 2
        self.confidence = entries.astype(np.int8) & 3

    def learn(self, symbols: np.ndarray, hit: np.ndarray) -> None:
        """Store the observed symbols, incrementing confidence on a hit and resetting it on a miss.

        When several lanes share a context, the last lane's update overwrites the others.
        """
        capped_confidence = self.confidence - (self.confidence == 3).view(np.int8)
        self.table[self.contexts] = (
            symbols << 2 | capped_confidence * hit.view(np.int8) + 1
        )


class _MixtureModel:
    """Next-symbol distribution per lane, as contiguous intervals that sum to ``2 ** total_bits``.

    A symbol's interval size is its order-0 frequency times the order-0 weight, plus the full
    probability mass of each higher order that predicts it.
    """

    def __init__(self, n_symbols: int, n_lanes: int) -> None:
        self.step = 0
        self.count_bits = max(n_symbols.bit_length() + 2, MIN_COUNT_BITS)
        self.total_bits = self.count_bits + WEIGHT_BITS
        self.counts = np.ones(n_symbols, np.int64)
        self.first = _ContextPredictor(n_symbols, n_lanes)
        self.second = _ContextPredictor(1 << PAIR_BITS, n_lanes)
        self.previous_hash = np.zeros(n_lanes, np.uint32)
        # Each order's contribution to the probability of recent symbols, per mixing context.
        self.credit = np.full((3, N_MIXING_CONTEXTS), CREDIT_PER_ID)
        self._rebuild()
        self._weigh()

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``points``."""
        # Subtract both predictions' masses to map each point onto the order-0 distribution.
        order1 = self.first.symbols
        order2 = self.second.symbols
        order1_start = _take_unchecked(
            self.starts, order1
        ) * self.weight + self.second_mass * (order2 < order1)
        order2_start = _take_unchecked(
            self.starts, order2
        ) * self.weight + self.first_mass * (order1 <= order2)
        excluded_mass = np.minimum(
            np.maximum(points, order1_start) - order1_start, self.first_mass
        )
        excluded_mass += np.minimum(
            np.maximum(points, order2_start) - order2_start, self.second_mass
        )
        return _take_unchecked(
            self.symbol_of_slot, (points - excluded_mass) // self.weight
        )

    def learn(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model and return each symbol's pre-update interval start and size."""
        order1 = self.first
        order2 = self.second
        indices = symbols.astype(np.intp)
        order1_hit = order1.symbols == symbols
        order2_hit = order2.symbols == symbols
        start = _take_unchecked(self.starts, indices) * self.weight
        start += self.first_mass * (order1.symbols < symbols)
        start += self.second_mass * (order2.symbols < symbols)
        contributions = (
            _take_unchecked(self.sizes, indices) * self.weight,
            self.first_mass * order1_hit,
            self.second_mass * order2_hit,
        )
        size = contributions[0] + contributions[1] + contributions[2]

        self.step += 1
        np.add.at(self.counts, indices, 4)
        if self.step.bit_count() == 1 or self.step % ADAPT_EVERY == 0:
            self.credit -= self.credit >> 1
            for credit, contribution in zip(self.credit, contributions):
                np.add.at(
                    credit,
                    self.situation,
                    contribution.astype(np.int64) * CREDIT_PER_ID // size,
                )
            self._rebuild()
        order1.learn(symbols, order1_hit)
        order2.learn(symbols, order2_hit)
        symbol_hash, prefix_hash = (
            symbols.view(np.uint32) * multiplier for multiplier in PAIR_HASH_MULTIPLIERS
        )
        pair_hash, self.previous_hash = symbol_hash + self.previous_hash, prefix_hash
        order1.look_up(indices)
        order2.look_up((pair_hash >> 32 - PAIR_BITS).astype(np.intp))
        self._weigh()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _weigh(self) -> None:
        predictions_agree = (self.first.symbols == self.second.symbols).view(np.int8)
        mixing_context = (
            self.first.confidence * 8 + self.second.confidence * 2 + predictions_agree
        )
        self.situation = mixing_context.astype(np.intp)
        self.first_mass, self.second_mass = (
            _take_unchecked(masses, self.situation) for masses in self.masses
        )
        self.weight = (1 << WEIGHT_BITS) - (
            self.first_mass + self.second_mass >> self.count_bits
        )

    def _rebuild(self) -> None:
        """Rebuild the tables from counts and credit, keeping every frequency and weight nonzero."""
        total, counts = 1 << self.count_bits, self.counts
        self.sizes = (1 + counts * (total - len(counts)) // counts.sum()).astype(
            np.int32
        )
        self.sizes[np.argmax(counts)] += total - self.sizes.sum()
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.symbol_of_slot = np.repeat(
            np.arange(len(counts), dtype=np.int32), self.sizes
        )
        weights = 1 + self.credit[1:] * ((1 << WEIGHT_BITS) - 3) // self.credit.sum(
            axis=0
        )
        self.masses = (weights << self.count_bits).astype(np.int32)


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` without the overhead of bounds checking."""
    return table.take(indices, mode="wrap")


def _crc32_trailer(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")


def _lane_layout(n_ids: int) -> tuple[int, int]:
    """Return a block's lane count and number of ids per lane. The last lane is zero-padded."""
    n_lanes = max(-(-n_ids // IDS_PER_LANE), 1)
    return n_lanes, -(-n_ids // n_lanes)


def _written_word_mask(lengths: np.ndarray, n_steps: int) -> np.ndarray:
    """Return a mask of the words actually written, over a buffer sized for the worst case."""
    return (np.arange(n_steps + 2, dtype=np.uint16)[:, None] < lengths).ravel()
