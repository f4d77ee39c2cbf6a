"""An FM-index (Ferragina and Manzini, 2000) over a sequence of word ids, in NumPy.

The index stores the Burrows-Wheeler transform in a wavelet tree and samples every `SAMPLE_RATE`th
suffix position. All methods are vectorized, so many phrases can be searched in one batch.
"""

import numpy as np

from priceloom.llm.texts import lengths_to_offsets

SAMPLE_RATE = 16


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & self._own_bit(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        lower_bits = self._words[positions >> 6] & (self._own_bit(positions) - 1)
        return self._ones_before[positions >> 6] + np.bitwise_count(lower_bits)

    @staticmethod
    def _own_bit(positions: np.ndarray) -> np.ndarray:
        return 1 << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A symbol sequence supporting rank and access queries, with one level per symbol bit.

    Each level is a single bit vector with all left children before all right children, which avoids
    storing node offsets (the wavelet matrix layout of Claude and Navarro, 2012).
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            is_right = (symbols & (1 << level)).astype(bool)
            left = symbols.compress(~is_right)
            right = symbols.compress(is_right)
            self._levels.append((BitVector(is_right), len(left)))
            symbols = np.concatenate([left, right])
        leaf_offsets = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_start = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_start[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for level, (bits, num_left) in enumerate(self._levels):
            ones = bits.rank(positions)
            positions = np.where(
                symbols & (1 << level), num_left + ones, positions - ones
            )
        return positions - self._leaf_start[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its `rank` at that position."""
        symbols = np.zeros_like(positions)
        for level, (bits, num_left) in enumerate(self._levels):
            is_right = bits[positions]
            ones = bits.rank(positions)
            symbols += is_right * (1 << level)
            positions = np.where(is_right, num_left + ones, positions - ones)
        return symbols, positions - self._leaf_start[symbols]


class FMIndex:
    """An FM-index over a sequence of non-negative symbols. The last symbol must be unique.

    A *row* is an index into the suffix array.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._first_row = lengths_to_offsets(np.bincount(symbols))
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the half-open range of rows prefixed by each phrase, using backward search.

        Phrase `i` is `symbols[starts[i] : starts[i] + lengths[i]]`. Symbols missing from the
        indexed sequence must be passed as -1. A phrase with no matches gets equal bounds.
        """
        bounds = np.tile([[0], [self._first_row[-1]]], len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((lengths >= step) & (bounds[0] < bounds[1]))
            symbol = symbols[starts[active] + lengths[active] - step]
            bounds[:, active[symbol < 0]] = 0
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            ranks = self._preceding.rank(symbol, bounds[:, active])
            bounds[:, active] = self._first_row[symbol] + ranks
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix offset by following the LF mapping to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        while len(active):
            is_sampled = self._is_sampled[rows]
            positions[active[is_sampled]] += self._samples[
                self._is_sampled.rank(rows[is_sampled])
            ]
            active = active[~is_sampled]
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            positions[active] += 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence whose last symbol is unique.

    Suffixes are first sorted by as many symbols as fit in one int64 key. Remaining ties are
    resolved by prefix doubling (Larsson and Sadakane, 2007).
    """
    n = len(symbols)
    bit_width = max(1, int(symbols.max()).bit_length())
    prefix_len = min(63 // bit_width, n)
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_len):
        keys <<= bit_width
        keys[: n - offset] |= symbols[offset:]

    suffixes = np.arange(n)
    rank = np.empty(n, np.int64)
    tied = np.arange(n)
    while len(tied):
        order = keys.argsort()
        suffixes[tied] = suffixes[tied[order]]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = rank[suffixes[tied]] * n + rank[suffixes[tied] + prefix_len]
        prefix_len *= 2
    return suffixes
