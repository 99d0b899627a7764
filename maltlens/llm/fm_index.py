"""FM-index (Ferragina and Manzini 2000) for batched pattern search over one shard's symbols.

The index stores the Burrows-Wheeler transform in a wavelet tree, along with a suffix array sampled
at every 16th text position. All operations are vectorized, so each search step advances every
pattern by one symbol.
"""

import numpy as np

from maltlens.llm import flat

_SAMPLE_INTERVAL = 16


class _RankBitVector:
    """Bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = flat.lengths_to_bounds(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self._words[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """Level-wise wavelet tree that concatenates the nodes of each level into one bit vector."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        height = max(1, (alphabet - 1).bit_length())
        self._smaller = flat.lengths_to_bounds(
            np.bincount(symbols, minlength=1 << height)
        )
        self._levels = {}
        symbols = symbols.astype(np.min_scalar_type(alphabet))
        for shift in reversed(range(height)):
            prefixes = symbols >> shift
            self._levels[shift] = _RankBitVector((prefixes & 1).astype(bool))
            sort_keys = prefixes.astype(np.min_scalar_type(alphabet >> shift))
            symbols = (
                symbols[np.argsort(sort_keys, kind="stable")] if shift else symbols
            )

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping for each pair of position and symbol.

        The result is the number of smaller symbols plus the symbol's occurrences before the
        position. If `symbols` is omitted, the symbols at `positions` are read during traversal.
        """
        nodes = np.zeros(len(positions), np.int64)
        for shift, bits in self._levels.items():
            is_right_child = (
                bits.at(positions) if symbols is None else (symbols >> shift) & 1 == 1
            )
            ones = bits.rank(positions) - bits.rank(self._smaller[nodes])
            nodes += is_right_child << shift
            positions = np.where(
                is_right_child, self._smaller[nodes] + ones, positions - ones
            )
        return positions


class FMIndex:
    """FM-index over a text of integer symbols in the range `[1, alphabet)`."""

    def __init__(self, text: np.ndarray, alphabet: int):
        text = np.append(text, 0)
        suffix_array = _build_suffix_array(text, alphabet)
        self._rows = len(text)
        self._last_column = WaveletTree(text[suffix_array - 1], alphabet)
        is_sampled = suffix_array % _SAMPLE_INTERVAL == 0
        self._is_sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match.

        Each row of `patterns` is one pattern, left-padded with zeros.
        """
        candidates = np.arange(len(patterns))
        row_ranges = np.repeat([[0], [self._rows]], len(patterns), axis=1)
        for column in patterns.T[::-1]:
            active = np.flatnonzero(column[candidates])
            for bound in row_ranges:
                bound[active] = self._last_column.sorted_place(
                    bound[active], column[candidates[active]]
                )
            has_match = row_ranges[0] < row_ranges[1]
            candidates = candidates[has_match]
            row_ranges = row_ranges[:, has_match]
        return candidates.repeat(row_ranges[1] - row_ranges[0]), self._locate(
            flat.concatenate_ranges(*row_ranges)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Map rows to text positions by applying the LF mapping until a sampled suffix is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_INTERVAL):
            is_sampled = self._is_sampled.at(rows)
            sampled_positions = self._samples[self._is_sampled.rank(rows[is_sampled])]
            positions[pending[is_sampled]] = sampled_positions + steps
            pending = pending[~is_sampled]
            rows = self._last_column.sorted_place(rows[~is_sampled])
        return positions


def _build_suffix_array(text: np.ndarray, alphabet: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    `text` must end with a 0 sentinel that occurs nowhere else.
    """
    length = len(text)
    bits_per_symbol = alphabet.bit_length()
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(text.astype(np.int64), (0, prefix_length))
    keys = np.zeros(length, np.int64)
    for offset in range(prefix_length):
        keys = (keys << bits_per_symbol) | padded[offset : offset + length]

    suffix_array = np.arange(length)
    ranks = np.empty(length, np.int64)
    tied = np.arange(length)
    while len(tied):
        order = keys.argsort()
        suffixes = suffix_array[tied[order]]
        group_bounds = flat.run_bounds(keys[order])
        sizes = np.diff(group_bounds)
        suffix_array[tied], ranks[suffixes] = suffixes, tied[group_bounds[:-1]].repeat(
            sizes
        )
        still_tied = np.flatnonzero((sizes > 1).repeat(sizes))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * length + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
