"""An FM-index over one shard's sequence of integer symbols. All queries are vectorized."""

import numpy as np

from tillflow.llm.ragged import (
    Ragged,
    expand_ranges,
    lengths_to_offsets,
    mark_run_starts,
)


class BitVector:
    """Bits packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        lower_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & lower_mask
        )


class WaveletTree:
    """Answers rank queries over a symbol sequence, using one bit vector per symbol bit.

    Uses the pointerless wavelet matrix layout: the nodes of each level are stored contiguously,
    with all left children before all right children.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: list[tuple[BitVector, int]] = []
        for bit in reversed(range(max(alphabet_size - 1, 1).bit_length())):
            is_right = (symbols >> bit) & 1 == 1
            left = symbols.compress(~is_right)
            self._levels.append((BitVector(is_right), len(left)))
            symbols = np.concatenate([left, symbols.compress(is_right)])
        run_starts = np.flatnonzero(mark_run_starts(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, (level, n_left) in zip(
            reversed(range(len(self._levels))), self._levels
        ):
            right_ranks = level.rank(positions)
            positions = np.where(
                (symbols >> bit) & 1, n_left + right_ranks, positions - right_ranks
            )
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(positions)
        for level, n_left in self._levels:
            is_right = level[positions]
            right_ranks = level.rank(positions)
            symbols = symbols * 2 + is_right
            positions = np.where(
                is_right, n_left + right_ranks, positions - right_ranks
            )
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols, with a sampled suffix array.

    One text position in every `sample_interval` is stored.
    """

    def __init__(self, symbols: np.ndarray, sample_interval: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        counts = np.bincount(text)
        is_sampled = suffixes % sample_interval == 0
        self._first_rows = lengths_to_offsets(counts)
        self._transform = WaveletTree(text[suffixes - 1], len(counts))
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, patterns: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's pattern index and start position. Patterns must be non-empty."""
        low, high = self._search(patterns)
        pattern_indices = np.repeat(np.arange(len(patterns)), high - low)
        return pattern_indices, self._locate(expand_ranges(low, high - low))

    def _search(self, patterns: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Find the suffix array range matching each pattern using backward search."""
        alphabet_size = len(self._first_rows) - 1
        is_present = np.append(np.diff(self._first_rows) > 0, False)
        is_present[0] = False
        lengths = patterns.lengths
        low = np.zeros_like(lengths)
        high = np.full_like(lengths, self._first_rows[-1])
        high[patterns.owners[~is_present[patterns.values.clip(0, alphabet_size)]]] = 0
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (step < lengths))
            symbols = patterns.values[patterns.offsets[active + 1] - 1 - step]
            for bound in (low, high):
                bound[active] = self._first_rows[symbols] + self._transform.rank(
                    symbols, bound[active]
                )
        return low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by following the LF-mapping to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            samples = self._samples[self._is_sampled.rank(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end in a unique 0 sentinel.

    The first sort compares several symbols packed into one machine word. Later rounds sort only
    the suffixes that are still tied.
    """
    size = len(text)
    bits = max(int(text.max()).bit_length(), 1)
    depth = min(63 // bits, 4)
    padded = np.pad(text, (0, depth)).astype(np.int64)
    keys = sum(padded[i : i + size] << bits * (depth - 1 - i) for i in range(depth))
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    while len(tied_rows):
        order = np.argsort(keys)
        suffixes[tied_rows] = sorted_suffixes = suffixes[tied_rows[order]]
        is_run_start = mark_run_starts(keys[order])
        ranks[sorted_suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows[~(is_run_start & np.append(is_run_start[1:], True))]
        tied_suffixes = suffixes[tied_rows]
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + depth]
        depth *= 2
    return suffixes
