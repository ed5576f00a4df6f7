"""Ragged arrays: variable-length rows stored as a flat values array plus row offsets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]` and `offsets[0]` is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array) -> "Ragged":
        """Wrap the bytes of an Arrow string or binary array zero-copy. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_lists(cls, array: pa.ListArray) -> "Ragged":
        """Build from a numeric Arrow list array, which must not contain nulls."""
        return cls(
            array.flatten().to_numpy(),
            lengths_to_offsets(array.value_lengths().to_numpy()),
        )

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Group `values` into `num_rows` rows by `row_indices`, which must be sorted ascending."""
        return cls(values, np.searchsorted(row_indices, np.arange(num_rows + 1)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged(
            self.values[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Return a new ragged array with the rows of `other` appended."""
        offsets = np.append(self.offsets, other.offsets[1:] + len(self.values))
        return Ragged(np.append(self.values, other.values), offsets)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array, encoding each row's values as little-endian bytes."""
        values = np.ascontiguousarray(self.values, self.values.dtype.newbyteorder("<"))
        offsets = self.offsets.astype(np.int64) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
