"""Column-wise Burrows-Wheeler transform (BWT) and LCP array construction for many short strings.

Iteration `t` inserts the length-`t` suffix of every string at once. The partial BWT and longest
common prefix (LCP) array are stored in files, which each iteration reads sequentially while writing
the next version. Only one page and a few values per string are held in memory. See Cox, Garofalo,
Rosone and Sciortino, "Lightweight LCP construction for very large collections of strings" (2016).
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tillflow.llm.ragged import Ragged, lengths_to_offsets

# BWT symbol for a suffix that spans its entire string. Regular symbols are numbered from 1.
_TERMINATOR = 0


@dataclass(frozen=True)
class CollectionIndex:
    """BWT and LCP array with one row per suffix, sorted with ties broken by string order.

    `transform` holds the symbol preceding each suffix, and `common` the length of its longest
    common prefix with the previous row.
    """

    transform: np.ndarray
    common: np.ndarray

    def suffix_array(self, strings: Ragged) -> np.ndarray:
        """Return each suffix's start in `strings.values`, walking backwards with LF-mapping."""
        lf_mapping = np.empty(len(self.transform), np.int32)
        lf_mapping[np.argsort(self.transform, kind="stable")] = np.arange(
            len(lf_mapping), dtype=np.int32
        )
        starts = np.empty_like(lf_mapping)
        rows = np.arange(len(strings))
        positions = strings.offsets[1:]
        while len(rows):
            starts[rows] = positions
            is_active = self.transform[rows] != _TERMINATOR
            rows = lf_mapping[rows[is_active]]
            positions = positions[is_active] - 1
        return starts


@dataclass(frozen=True)
class _SuffixColumn:
    """The suffixes inserted in one iteration, in ascending row order.

    `positions` holds their start offsets; `above` and `below` hold their LCP with the previous and
    next row.
    """

    strings: np.ndarray
    positions: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_index(
    strings: Ragged, scratch_dir: str, page_rows: int = 1 << 17
) -> CollectionIndex:
    """Index byte strings, writing intermediate files to `scratch_dir` (a path or URI)."""
    is_used = np.bincount(strings.values, minlength=256) > 0
    alphabet_size = int(is_used.sum()) + 1
    dtype = np.min_scalar_type(max(alphabet_size - 1, int(strings.lengths.max()) + 1))
    symbols = np.append(
        np.cumsum(is_used).astype(dtype)[strings.values], dtype.type(_TERMINATOR)
    )

    string_ids = np.arange(len(strings))
    zero_lcp = np.zeros(len(strings), dtype)
    column = _SuffixColumn(
        string_ids, strings.offsets[1:], string_ids, zero_lcp, zero_lcp
    )
    n_rows = 0
    with _PageFiles(scratch_dir, dtype) as files:
        while len(column.rows):
            is_full_string = column.positions == strings.offsets[column.strings]
            preceding = np.where(
                is_full_string, dtype.type(_TERMINATOR), symbols[column.positions - 1]
            )
            n_rows += len(column.rows)
            merge_pass = _MergePass(column, preceding, alphabet_size)
            with files.rewrite() as (read, write):
                for low in range(0, n_rows, page_rows):
                    write(*merge_pass.page(low, min(low + page_rows, n_rows), read))
            column = merge_pass.next_column(len(strings))
        with files.rewrite() as (read, _):
            return CollectionIndex(*read(n_rows))


class _MergePass:
    """A single pass over the files that merges in one suffix column and computes the next.

    Prepending its BWT symbol to a suffix preserves its rank among suffixes with that symbol. Its
    new LCP with a neighbour in that group is one more than the minimum LCP between their rows.
    """

    def __init__(self, column: _SuffixColumn, symbols: np.ndarray, alphabet_size: int):
        self.column, self.symbols = column, symbols
        self.ranks = np.zeros(len(symbols), np.int64)
        # The last entry is a dummy slot that absorbs writes for rows outside this column.
        self.above, self.below = np.zeros((2, len(symbols) + 1), symbols.dtype)
        self.unbounded = np.iinfo(symbols.dtype).max
        # Per-symbol state: its count, the minimum LCP since its last row, and that row's suffix.
        self.seen = np.zeros(alphabet_size, np.int64)
        self.least_since = np.zeros(alphabet_size, symbols.dtype)
        self.last_suffix = np.full(alphabet_size, -1)

    def page(self, low: int, high: int, read) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged BWT and LCP rows in `[low, high)`, loading old rows with `read`."""
        rows = self.column.rows
        in_page = slice(*np.searchsorted(rows, [low, high]))
        successor_in_page = slice(*np.searchsorted(rows, [low - 1, high - 1]))
        new_rows = rows[in_page] - low
        is_old = np.ones(high - low, bool)
        is_old[new_rows] = False
        bwt, lcp = np.empty((2, high - low), self.symbols.dtype)
        bwt[is_old], lcp[is_old] = read(high - low - len(new_rows))
        bwt[new_rows] = self.symbols[in_page]
        lcp[rows[successor_in_page] + 1 - low] = self.column.below[successor_in_page]
        lcp[new_rows] = self.column.above[in_page]
        self._measure(
            bwt, np.append(lcp, lcp.dtype.type(self.unbounded)), is_old, in_page
        )
        return bwt, lcp

    def next_column(self, n_strings: int) -> _SuffixColumn:
        """Extend the suffixes by one symbol. Empty suffixes occupy the first `n_strings` rows."""
        order = np.argsort(self.symbols, kind="stable")
        order = order[self.symbols[order] != _TERMINATOR]
        first_rows = n_strings + lengths_to_offsets(self.seen[1:])
        return _SuffixColumn(
            self.column.strings[order],
            self.column.positions[order] - 1,
            first_rows[self.symbols[order] - 1] + self.ranks[order],
            self.above[order],
            self.below[order],
        )

    def _measure(
        self, bwt: np.ndarray, lcp: np.ndarray, is_old: np.ndarray, in_page: slice
    ) -> None:
        def min_lcp(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """Return the minimum LCP in each `(low, high]`. Reverse order avoids scanning gaps."""
            bounds = np.stack([low[::-1], high[::-1]], axis=1).ravel() + 1
            return np.minimum.reduceat(lcp, bounds)[-2::-2]

        by_symbol = np.argsort(bwt, kind="stable")
        alphabet = np.arange(len(self.seen), dtype=bwt.dtype)
        bucket_starts = np.append(
            np.searchsorted(bwt, alphabet, sorter=by_symbol), len(bwt)
        )
        indices = np.flatnonzero(~is_old.take(by_symbol))
        suffixes = in_page.start + np.argsort(self.symbols[in_page], kind="stable")
        symbols = self.symbols[suffixes].astype(np.int64)
        self.ranks[suffixes] = self.seen[symbols] + indices - bucket_starts[symbols]

        is_first = indices == bucket_starts[symbols]
        is_last = indices + 1 == bucket_starts[symbols + 1]
        with_prev = indices[~is_first]
        with_next = indices[~is_last]
        self.above[suffixes[~is_first]] = (
            min_lcp(by_symbol[with_prev - 1], by_symbol[with_prev]) + 1
        )
        self.below[suffixes[~is_last]] = (
            min_lcp(by_symbol[with_next], by_symbol[with_next + 1]) + 1
        )

        # The first row of each symbol on this page follows its last row on earlier pages.
        present = np.flatnonzero(np.diff(bucket_starts))
        heads = by_symbol[bucket_starts[present]]
        tails = by_symbol[bucket_starts[present + 1] - 1]
        boundary_lcp = np.zeros_like(self.least_since)
        boundary_lcp[present] = (
            np.minimum(self.least_since[present], min_lcp(heads * 0 - 1, heads)) + 1
        )
        boundary_lcp[self.seen == 0] = 0
        self.above[suffixes[is_first]] = boundary_lcp[symbols[is_first]]
        self.below[self.last_suffix[present]] = boundary_lcp[present]

        self.seen += np.diff(bucket_starts)
        self.least_since = np.minimum(self.least_since, lcp.min())
        self.least_since[present] = min_lcp(tails, np.full_like(tails, len(bwt) - 1))
        self.last_suffix[present] = -1
        self.last_suffix[symbols[is_last]] = suffixes[is_last]


class _PageFiles:
    """Manages the temporary BWT and LCP files for the current iteration.

    File names are unique, so a retried task never reads a stale file. Each file is deleted once it
    has been read.
    """

    def __init__(self, scratch_dir: str, kind: np.dtype):
        self.file_system, self.folder = fs.FileSystem.from_uri(scratch_dir)
        self.file_system.create_dir(self.folder)
        self.kind = kind
        self.made: list[str] = []

    def __enter__(self) -> "_PageFiles":
        for stream in self._create():
            stream.close()
        return self

    def __exit__(self, *_) -> None:
        self._delete(list(self.made))

    @contextmanager
    def rewrite(self) -> Iterator[tuple]:
        """Yield functions to read the next rows of the old files and append to the new ones."""

        def read(n_rows: int) -> list[np.ndarray]:
            n_bytes = n_rows * self.kind.itemsize
            return [
                np.frombuffer(source.read(n_bytes), self.kind) for source in sources
            ]

        def write(*pages: np.ndarray) -> None:
            for target, page in zip(targets, pages):
                target.write(page)

        old_paths = list(self.made)
        sources = list(map(self.file_system.open_input_stream, old_paths))
        targets = self._create()
        try:
            yield read, write
        finally:
            for stream in (*sources, *targets):
                stream.close()
        self._delete(old_paths)

    def _create(self) -> list[pa.NativeFile]:
        paths = [
            f"{self.folder}/{uuid.uuid4().hex}.{suffix}" for suffix in ("bwt", "lcp")
        ]
        streams = list(map(self.file_system.open_output_stream, paths))
        self.made += paths
        return streams

    def _delete(self, paths: list[str]) -> None:
        for path in paths:
            self.file_system.delete_file(path)
            self.made.remove(path)
