"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted longest common prefix arrays.

Input texts are arrays of unsigned integers terminated by a unique 0 sentinel. A suffix is S-type if it is smaller
than the next suffix, and L-type if it is larger. An LMS (leftmost S-type) suffix is an S-type that follows an L-type.
"""

import numpy as np

from touchledger.llm.batches import sizes_to_offsets, stable_argsort

_PENDING = -1
_MIN_LOOKAHEAD = 1024


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    # A suffix is S-type if the first symbol that differs from its leading symbol is greater.
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat((text[:-1] < text[1:]).take(run_ends), np.diff(run_ends, prepend=-1)),
        True,
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    sorter = _InducedSorter(text, is_s_type)

    # Inducing from LMS suffixes in any order sorts the LMS substrings, which run from one LMS position to the next.
    order = sorter.induce(lms_positions)
    return sorter.induce(
        _sort_lms_suffixes(text, lms_positions, order.compress(is_lms.take(order)))
    )


def _sort_lms_suffixes(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Sort the LMS suffixes given the order of the LMS substrings, recursing on substring ranks to break ties."""
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices.take(sorted_lms).astype(np.intp)
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1).take(lms_indices)
    differs = (
        common_prefix_lengths(text, sorted_lms[:-1], sorted_lms[1:], lengths[1:])
        < lengths[1:]
    )
    differs |= lengths[:-1] != lengths[1:]
    is_group_start = np.append(True, differs)
    is_tied_sorted = ~(is_group_start & np.append(differs, True))
    if is_tied_sorted.any():
        # Comparisons stop at a unique rank, so only the first in each run of unique ranks is needed.
        is_tied = np.empty_like(is_tied_sorted)
        is_tied[lms_indices] = is_tied_sorted
        is_needed = np.append((is_tied | np.roll(is_tied, 1))[:-1], True)
        ranks = np.cumsum(is_group_start & is_needed.take(lms_indices)) - 1
        reduced_text = np.empty(len(lms_positions), np.min_scalar_type(ranks[-1]))
        reduced_text[lms_indices] = ranks
        needed_indices = np.flatnonzero(is_needed)
        order = needed_indices.take(suffix_array(reduced_text.take(needed_indices)))
        sorted_lms[is_tied_sorted] = lms_positions.take(
            order.compress(is_tied.take(order))
        )
    return sorted_lms


def permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray, remaining_lengths: np.ndarray
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in the suffix array, indexed by text position.

    The text may concatenate several strings. ``remaining_lengths`` is the distance from each position to the end of
    its string, and caps the match. Only irreducible values are computed by direct comparison (Kärkkäinen, Manzini
    and Puglisi, 2009). Every other value is one less than the value at the previous position.
    """
    preceding_symbols = text.take(suffixes - 1)
    irreducible = np.flatnonzero(
        (preceding_symbols[1:] != preceding_symbols[:-1])
        | (remaining_lengths == 0).take(suffixes[1:] - 1)
    )
    positions = suffixes.take(irreducible + 1)
    predecessors = suffixes.take(irreducible)
    all_positions = np.arange(len(text), dtype=np.int32)
    match_ends = all_positions.copy()
    match_ends[positions] = positions + common_prefix_lengths(
        text, positions, predecessors, remaining_lengths.take(positions)
    )
    return np.maximum.accumulate(match_ends) - all_positions


def common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, up to its limit. Compares eight bytes at a time."""
    symbols_per_word = 8 // text.itemsize
    words = np.ndarray(
        len(text),
        "<u8",
        np.append(text, np.zeros(symbols_per_word, text.dtype)),
        strides=text.strides,
    ).copy()
    lengths = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    depth = 0
    while len(active):
        diff_bits = words.take(left + depth) ^ words.take(right + depth)
        match_lengths = np.bitwise_count(~diff_bits & (diff_bits - 1)) // (
            8 * text.itemsize
        )
        lengths[active] = match_lengths.astype(np.int32) + depth
        depth += symbols_per_word
        still_active = np.flatnonzero(
            (match_lengths == symbols_per_word) & (limits.take(active) > depth)
        )
        active = active.take(still_active)
        left = left.take(still_active)
        right = right.take(still_active)
    return np.minimum(lengths, limits)


class _InducedSorter:
    """Induces the order of all suffixes from the LMS suffixes. L-type suffixes come first in each symbol's bucket."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        sub_bucket_ids = 2 * text.astype(np.intp) + is_s_type
        counts = np.bincount(sub_bucket_ids, minlength=2 * int(text.max()) + 2)
        starts = sizes_to_offsets(counts)
        self._text = text
        self._buckets = starts[::2]
        self._smaller_slots = np.repeat(
            np.tile([False, True], len(counts) // 2), counts
        )
        # A suffix with a unique (symbol, type) pair can be placed in its final slot immediately.
        is_singleton = (counts == 1).take(sub_bucket_ids)
        self._settled = np.full(len(text), _PENDING, np.int32)
        self._settled[starts.take(sub_bucket_ids[is_singleton])] = np.flatnonzero(
            is_singleton
        )
        # For each suffix, the preceding symbol if it starts an unplaced suffix of the respective type, otherwise 0.
        self._larger_before = np.roll(text * (~is_s_type & ~is_singleton), 1)
        self._smaller_before = np.roll(text * (is_s_type & ~is_singleton), 1)

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        # Position 0 induces nothing, so it serves as a placeholder in slots that the first pass must skip.
        slots = self._settled * ~self._smaller_slots
        tails = len(slots) - self._buckets[1:]
        _append_to_buckets(
            slots[::-1],
            tails.copy(),
            lms_positions[::-1],
            self._text.take(lms_positions[::-1]),
        )
        _induce_pass(slots, self._buckets[:-1].copy(), self._larger_before)
        reversed_slots = np.where(self._smaller_slots, self._settled, slots)[
            ::-1
        ].copy()
        _induce_pass(reversed_slots, tails, self._smaller_before)
        return reversed_slots[::-1].astype(np.intp)


def _induce_pass(
    slots: np.ndarray, heads: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    """Scan the slots once, appending each suffix's predecessor to its bucket.

    All slots before the next pending slot are final, so they are processed in one vectorized step.
    """
    start, lookahead = 0, _MIN_LOOKAHEAD
    while start < len(slots):
        block = slots[start : start + lookahead]
        min_index = block.argmin()
        if block[min_index] == _PENDING:
            block = block[:min_index]
        symbols = preceding_symbols.take(block)
        (inducing_indices,) = (symbols != 0).nonzero()
        if len(inducing_indices):
            _append_to_buckets(
                slots,
                heads,
                block.take(inducing_indices) - 1,
                symbols.take(inducing_indices),
            )
        start = start + len(block)
        lookahead = 2 * len(block) + _MIN_LOOKAHEAD


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, positions: np.ndarray, symbols: np.ndarray
) -> None:
    """Write positions at the heads of their symbols' buckets in input order, and advance the heads."""
    order = stable_argsort(symbols)
    symbols = symbols.take(order)
    boundaries = np.concatenate(
        ([0], (symbols[1:] != symbols[:-1]).nonzero()[0] + 1, [len(symbols)])
    )
    buckets = symbols.take(boundaries[:-1])
    counts = boundaries[1:] - boundaries[:-1]
    starts = heads.take(buckets)
    slots[(starts - boundaries[:-1]).repeat(counts) + np.arange(len(order))] = (
        positions.take(order)
    )
    heads.put(buckets, starts + counts)
