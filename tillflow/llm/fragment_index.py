"""A hash index for looking up text fragments that a worker has already seen."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.ragged import Ragged

_SLOT_BITS = 22
# Fragments of up to 15 bytes are stored inline in the key: data, zero padding, then a length byte.
_KEY_BYTES = 16
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view("<u8")
_KEY_MASKS[_KEY_BYTES] = 0
# Small enough for a batch of keys to stay in the CPU cache during lookup.
_KEY_BATCH_SIZE = 8_192


class FragmentIndex:
    """Assigns sequential ids to distinct byte strings in insertion order.

    Short fragments are looked up by probing two hash slots and comparing the full key. Long
    fragments, and those whose slots are both occupied, go to an overflow list searched with Arrow.
    """

    def __init__(self):
        self._slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        self._keys = np.empty((0, 2), "<u8")
        self._listed = pa.array([], pa.binary())
        self._listed_numbers = np.empty(0, np.int32)

    @property
    def listed_bytes(self) -> int:
        """The size of the overflow list in bytes. All other entries have a fixed size."""
        return self._listed.nbytes

    def add(self, fragments: pa.Array) -> None:
        """Assign the next ids to `fragments`, which must be distinct and not yet indexed."""
        data = Ragged.from_binary(fragments)
        keys = _keys(_sliding_windows(data), data.offsets)
        ids = np.arange(len(self._keys), len(self._keys) + len(data), dtype=np.int32)
        primary_slots = _slots(keys)
        is_overflow = np.ones(len(data), bool)
        for slots in (primary_slots, primary_slots ^ 1):
            can_insert = (
                is_overflow & (self._slots[slots] < 0) & (data.lengths < _KEY_BYTES)
            )
            self._slots[slots[can_insert]] = ids[can_insert]
            is_overflow &= self._slots[slots] != ids
        self._keys = np.concatenate([self._keys, keys])
        self._listed = pa.concat_arrays([self._listed, fragments.filter(is_overflow)])
        self._listed_numbers = np.append(self._listed_numbers, ids[is_overflow])

    def find(self, fragments: Ragged) -> np.ndarray:
        """Return the id of each fragment, or -1 if it is not in the index."""
        ids = np.full(len(fragments), -1, np.int32)
        if not len(self._keys):
            return ids
        windows = _sliding_windows(fragments)
        for start in range(0, len(fragments), _KEY_BATCH_SIZE):
            keys = _keys(
                windows, fragments.offsets[start : start + _KEY_BATCH_SIZE + 1]
            )
            slots = _slots(keys)
            batch_ids = self._in_slots(keys, slots)
            to_reprobe = np.flatnonzero(batch_ids < 0)
            batch_ids[to_reprobe] = self._in_slots(
                keys.take(to_reprobe, axis=0), slots[to_reprobe] ^ 1
            )
            ids[start : start + _KEY_BATCH_SIZE] = batch_ids
        misses = np.flatnonzero(ids < 0)
        overflow_indices = pc.index_in(fragments.take(misses).to_binary(), self._listed)
        ids[misses] = (
            pa.array(self._listed_numbers)
            .take(overflow_indices)
            .fill_null(-1)
            .to_numpy()
        )
        return ids

    def _in_slots(self, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        candidate_ids = self._slots.take(slots)
        difference = keys ^ self._keys.take(candidate_ids, axis=0)
        return candidate_ids | -((difference[:, 0] | difference[:, 1]) != 0).astype(
            np.int32
        )


def _sliding_windows(data: Ragged) -> np.ndarray:
    """Return a strided view of the `_KEY_BYTES` bytes starting at each position."""
    padded = np.append(data.values, np.zeros(_KEY_BYTES, np.uint8))
    return np.ndarray(len(data.values) + 1, f"V{_KEY_BYTES}", padded, strides=1)


def _keys(windows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each fragment as two 64-bit words. All long fragments share one reserved key."""
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = windows[offsets[:-1]].view("<u8").reshape(-1, 2)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def _slots(keys: np.ndarray) -> np.ndarray:
    hashes = keys[:, 0] * 0x9E3779B97F4A7C15 + keys[:, 1] * 0xC2B2AE3D27D4EB4F
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)
