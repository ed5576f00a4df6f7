"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes that are coded in lockstep, one id per lane per step, so each step takes
only a few vectorized operations. All lanes share one model, which starts empty and adapts online.
All arithmetic is integer-only, so the decoder reproduces the encoder's state on any platform.
"""

import numpy as np

_IDS_PER_LANE = 512
_ORDER_2_SLOT_BITS = 18
# Order-0 frequencies sum to at most 2^20 and mixing weights to 2^10, so a mixture uses 30 bits.
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_WORD_BITS = 32
_WORD_MODULUS = 1 << _WORD_BITS
_REFRESH_STEPS = 32
_MAX_STREAK = 3
_MIXER_CONTEXTS = 2 * (_MAX_STREAK + 1) ** 2
_FULL_CREDIT = 256
# Each id's count starts at 1 and increases by this amount per occurrence.
_COUNT_INCREMENT = 64
_ID_BITS = _FREQUENCY_BITS - 1

MAX_VOCABULARY = 1 << _ID_BITS


class _ContextMixingModel:
    """Mixes order-0, order-1 and order-2 predictions of each lane's next id.

    Order 0 is the unigram frequency. Orders 1 and 2 each predict a single id from the previous one
    or two ids, with a saturating confidence counter (`streaks`). Mixing weights are selected by the
    mixer context (both counters and whether the predictions agree) and are re-estimated online.
    """

    def __init__(self, vocab_size: int, num_lanes: int):
        self.counts = np.ones(vocab_size, np.uint64)
        self.credit = np.full((3, _MIXER_CONTEXTS), _FULL_CREDIT, np.int64)
        self.tables = [
            np.zeros(size, np.int32) for size in (vocab_size, 1 << _ORDER_2_SLOT_BITS)
        ]
        self.slots = [np.zeros(num_lanes, np.int64)] * 2
        self.last_hash = np.zeros(num_lanes, np.uint64)
        self.entries = np.empty((2, num_lanes), np.int32)
        self.every_id = np.arange(vocab_size, dtype=np.min_scalar_type(vocab_size))
        self.unlearned: list[tuple[np.ndarray, ...]] = []
        self.steps = 0
        self._refresh()

    def predict(self) -> None:
        """Compute each lane's mixture distribution for the next step."""
        for table, slots, entries in zip(self.tables, self.slots, self.entries):
            table.take(slots, out=entries, mode="clip")
        self.guesses = self.entries >> 2
        self.streaks = self.entries.astype(np.int8) & _MAX_STREAK
        orders_agree = (self.guesses[0] == self.guesses[1]).view(np.int8)
        self.situation = self.streaks[0] * 8 + self.streaks[1] * 2 + orders_agree
        weights = self.weights.take(self.situation, axis=1, mode="clip")
        self.scale, self.masses = weights[0], weights[1:]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose cumulative frequency interval contains each lane's target."""
        if self.id_at is None:
            self.id_at = np.repeat(self.every_id, self.frequencies)
        # A prediction's mass is at the start of its interval. Subtract any that is below the target.
        mass_below = targets - self.scale * self.below.take(self.guesses, mode="clip")
        order_2_first = _sign_mask(self.guesses[1] - self.guesses[0])
        mass_below[0] -= self.masses[1] & order_2_first
        mass_below[1] -= self.masses[0] & ~order_2_first
        mass_below = np.minimum(mass_below & ~_sign_mask(mass_below), self.masses)
        order_0_targets = (targets - mass_below[0] - mass_below[1]).view(
            np.uint32
        ) // self.scale.view(np.uint32)
        return self.id_at.take(order_0_targets, mode="clip").astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with `ids` and return their pre-update interval starts and widths."""
        indices = ids.astype(np.int64)
        errors = self.guesses - ids
        hits = errors == 0
        mass_below = self.masses & _sign_mask(errors)
        hit_mass = self.masses * hits.astype(np.int32)
        start = (
            self.scale * self.below.take(indices, mode="clip")
            + mass_below[0]
            + mass_below[1]
        )
        width = (
            self.scale * self.frequencies.take(indices, mode="clip")
            + hit_mass[0]
            + hit_mass[1]
        )

        self._follow(indices, errors, hits)
        self.unlearned.append((indices, self.situation, *hits))
        self.steps += 1
        if self.steps % _REFRESH_STEPS == 0 or self.steps.bit_count() == 1:
            self._refresh()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _follow(self, ids: np.ndarray, errors: np.ndarray, hits: np.ndarray) -> None:
        """Update the prediction tables. If lanes share a context, the last lane's write wins."""
        # Increment the counter on a hit and decrement it on a miss. If already 0, replace the id.
        is_replaceable = self.streaks == 0
        increment = hits & (self.streaks < _MAX_STREAK)
        decrement = ~(hits | is_replaceable)
        self.entries += (increment.view(np.int8) - decrement.view(np.int8)).astype(
            np.int32
        )
        self.entries -= errors * (is_replaceable.view(np.int8) * 4).astype(np.int32)
        for table, slots, entries in zip(self.tables, self.slots, self.entries):
            table[slots] = entries
        id_hash = ids.view(np.uint64) * 0x9E3779B97F4A7C15
        bigram_hash = (self.last_hash << _ID_BITS) + id_hash
        self.slots = [ids, (bigram_hash >> (64 - _ORDER_2_SLOT_BITS)).view(np.int64)]
        self.last_hash = id_hash

    def _refresh(self) -> None:
        """Recompute frequencies and weights. Runs often at first, then at a fixed interval."""
        if self.unlearned:
            ids, contexts, *hits = map(np.concatenate, zip(*self.unlearned))
            np.add.at(self.counts, ids, np.uint64(_COUNT_INCREMENT))
            self.credit += self._credit(ids, contexts, hits) - self.credit // 2
            self.unlearned = []
        frequency_budget = (1 << _FREQUENCY_BITS) - len(self.counts)
        self.frequencies = (self.counts * frequency_budget // self.counts.sum()).astype(
            np.int32
        ) + 1
        self.below = np.cumsum(self.frequencies, dtype=np.int32) - self.frequencies
        self.id_at = None
        normalized_credit = (
            self.credit * ((1 << _WEIGHT_BITS) - 1) // self.credit.sum(axis=0)
        )
        self.weights = normalized_credit.astype(np.int32)
        self.weights[0] = (1 << _WEIGHT_BITS) - self.weights[1:].sum(axis=0)
        self.weights[1:] <<= _FREQUENCY_BITS

    def _credit(self, ids: np.ndarray, contexts: np.ndarray, hits: list) -> np.ndarray:
        """Sum each order's share of the probability assigned to `ids`, per mixer context."""
        credit = np.zeros_like(self.credit)
        weights = self.weights.astype(np.int64)
        # Orders 1 and 2 agree in odd-numbered contexts, so a hit for one is a hit for both.
        predicted_mass = weights[1:] + weights[:0:-1] * (np.arange(_MIXER_CONTEXTS) % 2)
        for order_credit, is_hit, order_weights, mass in zip(
            credit[1:], hits, weights[1:], predicted_mass
        ):
            hit_indices = np.flatnonzero(is_hit)
            hit_contexts = contexts.take(hit_indices).astype(np.int64)
            frequencies = self.frequencies.take(ids.take(hit_indices))
            likelihood = weights[0].take(hit_contexts) * frequencies + mass.take(
                hit_contexts
            )
            np.add.at(
                order_credit,
                hit_contexts,
                (order_weights * _FULL_CREDIT).take(hit_contexts) // likelihood,
            )
        total_credit = np.bincount(contexts, minlength=_MIXER_CONTEXTS) * _FULL_CREDIT
        credit[0] = total_credit - credit.sum(axis=0)
        return credit


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode one or more ids below `vocab_size` as the lane lengths followed by the code words."""
    if vocab_size > MAX_VOCABULARY or ids.max() >= vocab_size:
        raise ValueError(
            f"Ids must be below a vocabulary size of at most {MAX_VOCABULARY}"
        )
    num_lanes, num_steps = _get_lane_shape(len(ids))
    model = _ContextMixingModel(vocab_size, num_lanes)
    id_matrix = np.zeros((num_lanes, num_steps), model.every_id.dtype)
    id_matrix.ravel()[: len(ids)] = ids
    low = np.zeros(num_lanes, np.uint64)
    span = np.full(num_lanes, 2**64 - 1, np.uint64)
    # `low` overflows at most once between consecutive output words of a lane.
    lengths = np.zeros(num_lanes, np.int64)
    overflowed = np.zeros(num_lanes, bool)
    emitted = []
    for step_ids in np.ascontiguousarray(id_matrix.T, np.int32):
        model.predict()
        start, width = model.advance(step_ids)
        span >>= _TOTAL_BITS
        start *= span
        span *= width
        low += start
        overflowed |= low < start
        needs_renorm = span < _WORD_MODULUS
        (renorm_lanes,) = needs_renorm.nonzero()
        word_offsets = lengths[renorm_lanes]
        lows = low[renorm_lanes]
        emitted.append((renorm_lanes, word_offsets, lows, overflowed[renorm_lanes]))
        overflowed &= ~needs_renorm
        lengths[renorm_lanes] = word_offsets + 1
        low[renorm_lanes] = lows << _WORD_BITS
        span[renorm_lanes] <<= _WORD_BITS
    # Flush one last word per lane that, padded with zeros, falls within the lane's final range.
    low += _WORD_MODULUS - 1
    emitted.append(
        (np.arange(num_lanes), lengths, low, overflowed | (low < _WORD_MODULUS - 1))
    )
    return _assemble_lanes(lengths + 1, *map(np.concatenate, zip(*emitted)))


def _assemble_lanes(
    lengths: np.ndarray,
    lanes: np.ndarray,
    word_offsets: np.ndarray,
    lows: np.ndarray,
    has_carry: np.ndarray,
) -> bytes:
    """Serialize the emitted words lane by lane, propagating carries into preceding words."""
    positions = (np.cumsum(lengths) - lengths)[lanes] + word_offsets
    words = np.empty(len(positions), "<u4")
    words[positions] = (lows >> _WORD_BITS).astype("<u4")
    carry_positions = positions[has_carry]
    while len(carry_positions):
        carry_positions -= 1
        words[carry_positions] += 1
        carry_positions = carry_positions[words[carry_positions] == 0]
    return lengths.astype("<u2").tobytes() + words.tobytes()


def decode(encoded: bytes, num_ids: int, vocab_size: int) -> np.ndarray:
    """Decode `num_ids` token ids from the output of `encode`."""
    num_lanes, num_steps = _get_lane_shape(num_ids)
    lengths = np.frombuffer(encoded, "<u2", num_lanes).astype(np.int64)
    words = np.insert(
        np.frombuffer(encoded, "<u4", offset=2 * num_lanes), np.cumsum(lengths), 0
    )
    cursors = np.cumsum(lengths + 1) - lengths + 1
    model = _ContextMixingModel(vocab_size, num_lanes)
    range_offset = (words[cursors - 2].astype(np.uint64) << _WORD_BITS) | words[
        cursors - 1
    ]
    span = np.full(num_lanes, 2**64 - 1, np.uint64)
    id_matrix = np.empty((num_steps, num_lanes), model.every_id.dtype)
    for step in range(num_steps):
        model.predict()
        span >>= _TOTAL_BITS
        id_matrix[step] = step_ids = model.find((range_offset // span).astype(np.int32))
        start, width = model.advance(step_ids)
        range_offset -= span * start
        span *= width
        (renorm_lanes,) = (span < _WORD_MODULUS).nonzero()
        positions = cursors[renorm_lanes]
        range_offset[renorm_lanes] = (range_offset[renorm_lanes] << _WORD_BITS) | words[
            positions
        ]
        cursors[renorm_lanes] = positions + 1
        span[renorm_lanes] <<= _WORD_BITS
    return id_matrix.T.ravel()[:num_ids].astype(np.uint32)


def _sign_mask(values: np.ndarray) -> np.ndarray:
    """Return an all-ones mask for each negative 32-bit value, and zero otherwise."""
    return values >> 31


def _get_lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // _IDS_PER_LANE)
    return num_lanes, -(-num_ids // num_lanes)
