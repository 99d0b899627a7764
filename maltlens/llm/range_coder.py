"""Compress one block of token ids by range coding with an adaptive order-0/1/2 context mixer.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all advance
in lockstep, one id at a time, sharing one model that is updated from all lanes. The model is reset
for every block, so blocks decode independently. Only integer arithmetic is used.

Block layout, little-endian:

    uint32    CRC-32 of all the bytes that follow
    4 bytes   "MLR1"
    uint32    alphabet size, number of ids, and CRC-32 of the ids as uint32
    uint16    number of code words in each lane
    uint32    code words, concatenated in lane order
"""

import struct
import zlib

import numpy as np

from maltlens.llm.flat import lengths_to_bounds

_MAGIC = b"MLR1"
_HEADER_FORMAT = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_IDS_PER_LANE = 512
# Probabilities are fixed-point: a 10-bit mixing weight times a 20-bit per-context probability.
_WEIGHT_BITS, _SHARE_BITS = 10, 20
_TOTAL_BITS = np.uint64(_WEIGHT_BITS + _SHARE_BITS)
_WORD_BITS = np.uint64(32)
_WORD_MASK = np.uint64(0xFFFFFFFF)
_ORDER2_SLOTS = 1 << 18
_TRAINING_LANES = 256


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextMixer:
    """Model the distribution of each lane's next id as a weighted sum of three predictions.

    Order 0 is the frequency of every id seen so far. Orders 1 and 2 each predict the dominant
    successor of the last one or two ids, with a confidence from 0 to 3. The two confidences, and
    whether the predictions agree, select a set of weights, which online expectation-maximization
    fits to each order's past accuracy in that mixing context.
    """

    def __init__(self, alphabet: int, num_lanes: int):
        self._alphabet = alphabet
        self._counts = np.zeros(alphabet, np.int64)
        self._uncounted: list[np.ndarray] = []
        # A table entry is id * 4 + confidence. Lookups have one row each for orders 1 and 2.
        self._table = np.zeros(alphabet + _ORDER2_SLOTS, np.int32)
        self._slots = np.repeat([[0], [alphabet]], num_lanes, axis=1)
        self._credit = np.full((3, 32), 1 << _WEIGHT_BITS, np.int64)
        self._steps = 0
        self._refresh_frequencies()
        self._refresh_weights()
        self._predict()

    def _refresh_frequencies(self) -> None:
        smoothed = 16 * self._counts + 1
        freqs = 1 + smoothed * ((1 << _SHARE_BITS) - self._alphabet) // smoothed.sum()
        self._shares, self._below = freqs.astype(np.int32), lengths_to_bounds(
            freqs
        ).astype(np.int32)
        self._owners = None

    def _refresh_weights(self) -> None:
        weights = 1 + self._credit * ((1 << _WEIGHT_BITS) - 3) // self._credit.sum(
            axis=0
        )
        weights[1:] <<= _SHARE_BITS
        self._weights = weights.astype(np.int32)

    def _predict(self) -> None:
        self._entries = self._table.take(self._slots)
        self._guesses, self._trust = self._entries >> 2, self._entries & 3
        orders_agree = self._guesses[0] == self._guesses[1]
        self._situations = 8 * self._trust[0] + 2 * self._trust[1] + orders_agree
        weights = self._weights.take(self._situations, axis=1)
        self._scale, self._bonuses = weights[0], weights[1:]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative probability intervals contain the targets."""
        if self._owners is None:
            ids = np.arange(self._alphabet, dtype=np.min_scalar_type(self._alphabet))
            self._owners = ids.repeat(self._shares)
        offsets = targets - self._scale * self._below.take(self._guesses)
        swapped = self._guesses[1] < self._guesses[0]
        offsets[0] -= self._bonuses[1] * swapped
        offsets[1] -= self._bonuses[0] * ~swapped
        clipped = np.minimum(np.maximum(offsets, 0), self._bonuses)
        return self._owners.take(
            (targets - clipped[0] - clipped[1]) // self._scale
        ).astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval, and update the model with the ids."""
        indexes = ids.astype(np.intp)
        hits = self._guesses == ids
        mass_below = self._bonuses * (self._guesses < ids)
        hit_mass = self._bonuses * hits
        order0_mass = self._scale * self._shares.take(indexes)
        starts = self._scale * self._below.take(indexes) + mass_below[0] + mass_below[1]
        sizes = order0_mass + hit_mass[0] + hit_mass[1]

        self._steps += 1
        if self._steps % 4 == 1:
            self._reward(
                np.vstack(
                    [order0_mass[:_TRAINING_LANES], hit_mass[:, :_TRAINING_LANES]]
                )
            )
        self._uncounted.append(ids)
        if self._steps.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=self._alphabet
            )
            self._uncounted = []
            self._refresh_frequencies()

        # A hit raises the confidence and a miss lowers it. A miss at zero replaces the prediction.
        misses = ~hits
        entries = self._entries + (hits & (self._trust < 3)) - misses
        entries += ((ids << 2) - entries) * (misses & (self._trust == 0))
        self._table.put(self._slots, entries)
        self._slots[1] = self._alphabet + (
            (self._slots[0] * 40503 + indexes) & (_ORDER2_SLOTS - 1)
        )
        self._slots[0] = indexes
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _reward(self, masses: np.ndarray) -> None:
        """Update the mixing weights from each order's share of the observed ids' probability."""
        posteriors = (masses.astype(np.int64) << _WEIGHT_BITS) // masses.sum(axis=0)
        for totals, posterior in zip(self._credit, posteriors):
            np.add.at(totals, self._situations[:_TRAINING_LANES], posterior)
        self._refresh_weights()


def _lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and of ids per lane, assuming zero padding at the end."""
    num_lanes = max(1, -(-num_ids // _IDS_PER_LANE))
    return num_lanes, -(-num_ids // num_lanes)


def encode_block(ids: np.ndarray, alphabet: int) -> bytes:
    """Encode ids in the range [0, `alphabet`) as a block. `alphabet` must not exceed 524,288."""
    if not 0 < alphabet <= 1 << (_SHARE_BITS - 1):
        raise ValueError(f"an alphabet of {alphabet} ids can't be coded")
    if len(ids) and not 0 <= ids.min() <= ids.max() < alphabet:
        raise ValueError(f"ids must lie in an alphabet of {alphabet}")
    lanes, steps = _lane_shape(len(ids))
    by_step = (
        np.pad(ids.astype(np.int32), (0, lanes * steps - len(ids)))
        .reshape(lanes, steps)
        .T
    )
    model = _ContextMixer(alphabet, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    carry = np.zeros(lanes, bool)
    # A word's 33rd bit holds its carry into the previous word until all words have been emitted.
    words = np.zeros(lanes * (steps + 1), np.uint64)
    lane_starts = np.arange(lanes) * (steps + 1)
    cursors = lane_starts.copy()

    def add_to_low(amounts: np.ndarray | np.uint64) -> None:
        np.add(low, amounts, out=low)
        np.logical_or(carry, low < amounts, out=carry)

    def emit_words(ready: np.ndarray) -> None:
        lows, positions = low[ready], cursors[ready]
        words[positions] = (lows >> _WORD_BITS) + (
            carry[ready].astype(np.uint64) << _WORD_BITS
        )
        low[ready], cursors[ready], carry[ready] = (
            lows << _WORD_BITS,
            positions + 1,
            False,
        )
        width[ready] <<= _WORD_BITS

    for step_ids in np.ascontiguousarray(by_step):
        starts, sizes = model.advance(step_ids)
        width >>= _TOTAL_BITS
        add_to_low(width * starts)
        width *= sizes
        emit_words((width <= _WORD_MASK).nonzero()[0])
    # Rounding `low` up to a whole word keeps it inside the interval; the decoder pads with zeros.
    add_to_low(_WORD_MASK)
    emit_words(np.arange(lanes))

    lengths = cursors - lane_starts
    words = words[(np.arange(steps + 1) < lengths[:, None]).ravel()]
    while (carries := words >> _WORD_BITS).any():
        words &= _WORD_MASK
        words[:-1] += carries[1:]
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, alphabet, len(ids), zlib.crc32(ids.astype("<u4"))
    )
    body = header + lengths.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into uint32 ids. Raises `CorruptBlockError` if the block is corrupt."""
    body = memoryview(block)[4:]
    if body[:4] != _MAGIC or zlib.crc32(body).to_bytes(4, "little") != block[:4]:
        raise CorruptBlockError("the stored bytes don't match their checksum")
    _, alphabet, num_ids, checksum = struct.unpack_from(_HEADER_FORMAT, body)
    lanes, steps = _lane_shape(num_ids)
    bounds = lengths_to_bounds(np.frombuffer(body, "<u2", lanes, _HEADER_BYTES))
    stored_words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + 2 * lanes)
    words = np.insert(stored_words, bounds[1:], 0).astype(np.uint64)
    cursors = bounds[:-1] + np.arange(lanes) + 2

    model = _ContextMixer(alphabet, lanes)
    code = (words[cursors - 2] << _WORD_BITS) | words[cursors - 1]
    width = np.full(lanes, 2**64 - 1, np.uint64)
    by_step = np.empty((steps, lanes), np.int32)
    for step_ids in by_step:
        width >>= _TOTAL_BITS
        step_ids[:] = model.find((code // width).astype(np.int32))
        starts, sizes = model.advance(step_ids)
        code -= width * starts
        width *= sizes
        ready = (width <= _WORD_MASK).nonzero()[0]
        positions = cursors[ready]
        code[ready], cursors[ready] = (code[ready] << _WORD_BITS) | words[
            positions
        ], positions + 1
        width[ready] <<= _WORD_BITS

    ids = by_step.T.astype("<u4", order="C").ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return ids
